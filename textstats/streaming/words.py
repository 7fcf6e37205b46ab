"""Streaming word statistics over a tweet stream.

* Unique words per arriving tweet: stateless, appended to a file sink whose
  commit log makes each batch land exactly once.
* Word counts: each batch counts its own words and adds them to a kept table,
  which sums up the counts of a word. The table is the state: executors hold
  no words between batches, however many the feed has used. A replayed batch
  takes the place of its first attempt, so nothing counts twice.
* Hourly word counts: a streaming aggregation per UTC hour of posting time,
  with a watermark on ``created_at`` so hours older than the allowed lateness
  leave the state and later rows for them are dropped. ``update`` mode emits the
  totals that changed in a batch; in the kept table the newest total counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textstats.functions.text import words
from textstats.streaming import tables


# Hourly word counts when no row arrives later than the watermark allows
# (DuckDB dialect, over the feed table): the final upserted table equals it.
HOURLY_WORD_COUNT_SQL = r"""
SELECT date_trunc('hour', timezone('UTC', created_at)) AS hour, word, count(*) AS cnt FROM (
  SELECT created_at, unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r]+')) AS word FROM tweet_feed)
GROUP BY 1, 2
"""


def word_counts_stream(stream: DataFrame, text_col: str = "text") -> DataFrame:
    """Streaming (word, cnt) with a count of 1 for each occurrence, to be added up by :func:`run_upsert_stream`."""
    return stream.select(F.explode(words(text_col)).alias("word"), F.lit(1).cast("long").alias("cnt"))


def hourly_word_counts_stream(
    stream: DataFrame, time_col: str = "created_at", text_col: str = "text", lateness: str = "72 hours"
) -> DataFrame:
    """Streaming (hour, word, cnt) per UTC hour of ``time_col``, late rows bounded by a watermark."""
    return (
        stream.withWatermark(time_col, lateness)
        .select(F.window(time_col, "1 hour").alias("_w"), F.explode(words(text_col)).alias("word"))
        .groupBy("_w", "word")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(F.col("_w.start").alias("hour"), "word", "cnt")
    )


def counts_table(spark: SparkSession, root: str, schema: str, keys: list[str], totals: bool) -> tables.KeptTable:
    """The table under ``root`` that a stream keeps ``cnt`` in, by ``keys``."""
    return tables.KeptTable(spark, root, schema, tables.newest(keys) if totals else tables.summed(keys, "cnt"))


def run_upsert_stream(
    spark: SparkSession, counts: DataFrame, table_root: str, keys: list[str], checkpoint: str, totals: bool = False
) -> None:
    """Run a stream of ``keys`` and ``cnt`` over all available input, upserting by ``keys``.

    Counts are added to those of earlier batches. With ``totals``, the stream
    is an aggregation that keeps totals itself, and they replace earlier ones.
    A batch writes the keys that it changed, not the table.
    """
    table = counts_table(spark, table_root, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in counts.schema), keys, totals)

    def upsert(batch: DataFrame, version: int) -> None:
        table.write(batch if totals else batch.groupBy(*keys).agg(F.sum("cnt").alias("cnt")), version)

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_append_stream(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append every row of ``stream`` to a Parquet sink over all available input, then stop."""
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_upserted(spark: SparkSession, table_root: str, schema: str, keys: list[str], totals: bool = False) -> DataFrame:
    """The upserted table as of its newest version; ``totals`` as in :func:`run_upsert_stream`."""
    return counts_table(spark, table_root, schema, keys, totals).read()
