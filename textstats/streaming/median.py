"""Streaming running medians.

The state is a histogram of unique-word counts: it grows with the number of
distinct counts, not with rows, so it needs no timeout or watermark. Within a
micro-batch rows are processed in order of the order key, and across batches
in arrival order; earlier output is never revised.

A single task per histogram would gather every row of a batch (or of a hot
author) in one place. Instead each micro-batch runs the distributed running
median in ``foreachBatch``, started from the stored histograms: one for the
whole stream, or one per author (``by``).

Lines of files landing in a folder have no order key until they are numbered,
which needs ids that streaming frames cannot assign, so that job works per
micro-batch in ``foreachBatch``: number the batch's lines after the last id
so far, run the batch running median from the stored histogram, append the
output and store the new histogram and id, all versioned by batch id.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textstats.functions.text import distinct_word_count, has_word
from textstats.operators.median import histogram, running_median
from textstats.streaming import tables

#: Text files are often small, and a batch costs the same few seconds for one as for many.
BATCH_BYTES = 256 << 20


def _seen(spark: SparkSession, state_root: str, groups: str = "", by: Sequence[str] = ()) -> tables.KeptTable:
    """How often each value was seen so far, per group; ``groups`` declares the columns ``by``."""
    schema = f"{groups}, value bigint, freq bigint" if groups else "value bigint, freq bigint"
    return tables.KeptTable(spark, f"{state_root}/seen", schema, tables.summed([*by, "value"], "freq"))


def unique_counts_stream(stream: DataFrame, id_col: str = "line_no", text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Stateless: (*keep, id_col, cnt) for every arriving row with a word."""
    return stream.where(has_word(text_col)).select(*keep, F.col(id_col), distinct_word_count(text_col).alias("cnt"))


class FileMedianBatches:
    """``foreachBatch`` handler: running median over lines of files as they land.

    ``state_root`` holds, per batch id, one row per distinct count seen so far
    (value, freq) plus the number of lines numbered so far; ``sink_root``
    receives (id, path, median) per batch. Files of one batch are ordered by
    modification time, then path; lines by position.
    """

    def __init__(self, spark: SparkSession, folder: str, sink_root: str, state_root: str):
        self.spark = spark
        self.folder_uri = None
        self.folder = folder
        self.sink_root = sink_root
        self.state_root = state_root

    def _root_uri(self) -> str:
        if self.folder_uri is None:
            from textstats.sources.text_files import qualified_path

            self.folder_uri = qualified_path(self.spark, self.folder)
        return self.folder_uri

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        root = self._root_uri()
        seen = _seen(spark, self.state_root)
        numbered_before = tables.KeptTable(spark, f"{self.state_root}/lines", "lines bigint", tables.summed([], "lines"))
        start = numbered_before.read(batch_id).first()["lines"] or 0

        lines = batch.withColumn("_mono", F.monotonically_increasing_id()).persist()
        try:
            splits = lines.groupBy("_mtime", "_file", "_start").agg(
                F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first_mono")
            )
            w = Window.orderBy("_mtime", "_file", "_start")
            offsets = splits.withColumn(
                "_offset", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
            )
            numbered = lines.join(F.broadcast(offsets), ["_mtime", "_file", "_start"]).select(
                (F.lit(start) + F.col("_offset") + F.col("_mono") - F.col("_first_mono") + 1).alias("id"),
                F.expr(f"substring(_file, {len(root) + 2})").alias("path"),
                F.when(F.is_valid_utf8("value"), F.col("value")).alias("text"),
            )
            uniq = numbered.where(has_word("text")).select("id", "path", distinct_word_count("text").alias("cnt"))
            # The id alone orders the lines; the path comes along as a second key.
            meds = running_median(uniq, ["id", "path"], "cnt", initial=seen.read(batch_id))
            tables.write_version(meds, self.sink_root, batch_id)
            seen.write(histogram(uniq, "cnt"), batch_id)
            numbered_before.write(lines.agg(F.count("*").alias("lines")), batch_id)
        finally:
            lines.unpersist()


class MedianBatches:
    """``foreachBatch`` handler: running median of a table stream, distributed per batch.

    Each micro-batch is one exact running median over the batch's rows in
    ``order`` (range slices across tasks, see
    :func:`textstats.operators.median.running_median`), per group of ``by`` if
    given, started from the histograms of all earlier batches. ``state_root``
    keeps these; a batch adds its own counts to them. ``sink_root`` receives
    (*by, *order, median) per batch id, so a replayed batch rewrites the same
    output from the same state.
    """

    def __init__(self, spark: SparkSession, sink_root: str, state_root: str, order: Sequence[str], value_col: str = "cnt", by: Sequence[str] = ()):
        self.spark = spark
        self.sink_root = sink_root
        self.state_root = state_root
        self.order = list(order)
        self.value_col = value_col
        self.by = list(by)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        groups = ", ".join(f"{c} {batch.schema[c].dataType.simpleString()}" for c in self.by)
        seen = _seen(self.spark, self.state_root, groups, self.by)
        rows = batch.select(*self.by, *self.order, F.col(self.value_col).cast("long").alias("_v")).where(F.col("_v").isNotNull())
        rows = rows.persist()
        try:
            before = seen.read(batch_id)
            if self.by:
                here = rows.select(*[F.col(c).alias(f"_{c}") for c in self.by]).distinct()
                before = before.join(here, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in self.by]), "left_semi")
            meds = running_median(rows, self.order, "_v", by=self.by, initial=before)
            tables.write_version(meds, self.sink_root, batch_id)
            seen.write(histogram(rows, "_v", self.by), batch_id)
        finally:
            rows.unpersist()


def run_running_median(
    spark: SparkSession, stream: DataFrame, order: Sequence[str], value_col: str, sink_root: str, checkpoint: str, by: Sequence[str] = ()
) -> None:
    """Process all available input of ``stream`` (resuming from ``checkpoint``) and stop.

    With ``by``, each group (an author, say) has its own running median.
    """
    handler = MedianBatches(spark, sink_root, f"{checkpoint}/state", order, value_col, by)
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{checkpoint}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def file_lines_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming lines of text files landing anywhere under ``folder``, with file metadata.

    A batch takes the waiting files up to :data:`BATCH_BYTES`, or ``files_per_batch`` of them.
    """
    most = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option(*most)
        .option("maxFileAge", "36500d")
        .load(folder)
        .select(
            "value",
            F.col("_metadata.file_modification_time").alias("_mtime"),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
        )
    )


def run_file_running_median(
    spark: SparkSession, folder: str, sink_root: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Process every file now in ``folder`` (resuming from ``checkpoint``) and stop."""
    handler = FileMedianBatches(spark, folder, sink_root, f"{checkpoint}/state")
    query = (
        file_lines_stream(spark, folder, files_per_batch)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{checkpoint}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_versions(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All complete versions of a per-batch sink, as one table."""
    vs = tables.versions(spark, root)
    if not vs:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*[tables.version_path(root, v) for v in vs])
