"""Histogram, exact median and exact running median of an integer column.

A median is not mergeable, but a histogram is. The running median after row i
is the middle of the multiset of all earlier values of its group plus its own,
so the work is split into contiguous chunks of the (group, order) sequence:

1. Range-partition rows on (group, order) into ``chunks`` slices. Each slice is
   a contiguous run of the global order, so a group is either inside one
   slice or spans a run of neighbouring slices; only the *first* group of a
   slice can have rows in earlier slices.
2. Per slice, find its first and last group (one row per slice).
3. For every slice whose last group continues into the next slice, count that
   group's values in the slice. A running sum over slices, per value, gives
   for each later slice the histogram of everything before it. Only values
   that occur produce rows, so this table has at most ``chunks * V`` rows for
   V distinct values, independent of the number of rows.
4. Run the vectorised kernel (:mod:`textstats.operators.median_kernel`) on
   each slice with its starting histogram: in place on the written slices
   when the histogram table is measured small enough to broadcast, else by
   cogrouping rows and histograms by slice.

No step gathers rows in one task: the largest unit is one slice, whose size is
the row count divided by ``chunks``. A hot group (one author with a third of
all posts) is simply cut across many slices like any other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textstats.operators.median_kernel import group_starts, running_medians, sort_rows, values_so_far
from textstats.operators.numbering import default_parallelism, materialize

ROWS_PER_CHUNK = 2_000_000
MAX_BROADCAST_ROWS = 2_000_000


def histogram(df: DataFrame, value_col: str = "cnt", by: Sequence[str] = ()) -> DataFrame:
    """Frequency of each non-null value: (*by, value, freq)."""
    by = list(by)
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*by, F.col(value_col).cast("long").alias("value"))
        .agg(F.count(F.lit(1)).alias("freq"))
    )


def exact_median(df: DataFrame, value_col: str = "cnt", by: Sequence[str] = ()) -> DataFrame:
    """Exact median (mean of the two middles) of a column, optionally per group.

    Aggregates to a histogram first, so the percentile buffer holds one entry
    per distinct value rather than per row. Null when there are no values.
    """
    by = list(by)
    hist = histogram(df, value_col, by)
    agg = F.percentile(F.col("value"), F.lit(0.5), F.col("freq")).cast("double").alias("median")
    if by:
        return hist.groupBy(*by).agg(agg)
    return hist.agg(agg)


def _key_schema(df: DataFrame, cols: Sequence[str]) -> list[T.StructField]:
    return [df.schema[c] for c in cols]


def running_median(
    df: DataFrame,
    order: Sequence[str],
    value_col: str = "cnt",
    by: Sequence[str] = (),
    *,
    out_col: str = "median",
    chunks: int | None = None,
    initial: DataFrame | None = None,
    rows_per_chunk: int = ROWS_PER_CHUNK,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    count_col: str | None = None,
) -> DataFrame:
    """Exact running median of ``value_col`` in ``order``, restarting per ``by`` group.

    ``initial`` (*by, value, freq) is a histogram of the values seen before the
    first row (of each group), as a stream carries from earlier batches. Those of
    groups go in as rows ahead of their group, each standing for ``freq`` values, so
    that a group is cut across slices wherever its own rows lie.

    Returns (*by, *order, out_col) for every row with a non-null value; the
    median includes the row itself. ``order`` must be unique within a group.
    ``count_col`` adds how many values the median is over, ``initial`` included;
    then the result's partitions, and the rows in them, are in order too.
    Each chunk is processed as one Arrow table. ``chunks`` defaults to the
    larger of the session's shuffle partition count and rows /
    ``rows_per_chunk``, so a chunk stays near ``rows_per_chunk`` rows
    whatever the input size.
    """
    by, order = list(by), list(order)
    keys = by + order
    rows = df.select(*keys, F.col(value_col).cast("long").alias("_v")).where(F.col("_v").isNotNull())
    start_of_group = bool(by) and initial is not None
    if start_of_group:
        before = initial.select(*by, *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in order], F.col("value").cast("long").alias("_v"), F.col("freq").cast("long").alias("_stands_for"))
        rows = rows.withColumn("_stands_for", F.lit(None).cast("long")).unionByName(before)
    stands_for = F.coalesce("_stands_for", F.lit(1)) if start_of_group else F.lit(1)
    # The narrow rows are computed once and kept while they are counted,
    # sampled for range bounds and written as slices.
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_chunks = chunks or max(default_parallelism(df), math.ceil(rows.count() / rows_per_chunk))
        # Written once: the three readers below must see identical slices.
        sliced = materialize(rows.repartitionByRange(n_chunks, *keys).withColumn("_chunk", F.spark_partition_id()))
    finally:
        rows.unpersist()

    if by:
        group = F.struct(*[F.col(c) for c in by])
        bounds = sliced.groupBy("_chunk").agg(F.min(group).alias("_first"), F.max(group).alias("_last"))
    else:
        bounds = sliced.groupBy("_chunk").agg(F.lit(0).alias("_first"), F.lit(0).alias("_last"))
    # One row per non-empty chunk (rows / rows_per_chunk: small). A chunk
    # "carries" when its last group is the first group of the next non-empty
    # chunk. Consecutive carrying chunks with the same last group form a run:
    # one group's span. The run ends at the chunk after its last carrier.
    w = Window.orderBy("_chunk")
    links = (
        bounds.withColumn("_next_chunk", F.lead("_chunk").over(w))
        .withColumn("_next_first", F.lead("_first").over(w))
        .withColumn("_cont", F.col("_next_chunk").isNotNull() & F.col("_next_first").eqNullSafe(F.col("_last")))
        .withColumn(
            "_same_run",
            F.coalesce(F.lag("_cont").over(w), F.lit(False))
            & F.col("_cont")
            & F.coalesce(F.lag("_last").over(w).eqNullSafe(F.col("_last")), F.lit(False)),
        )
        .withColumn("_run", F.sum((~F.col("_same_run")).cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_run_end", F.max(F.when(F.col("_cont"), F.col("_next_chunk"))).over(Window.partitionBy("_run")))
        .select("_chunk", "_last", "_cont", "_run", "_run_end")
    )
    carried = links.where("_cont")

    # Values of each chunk's last group when that group continues: chunk x V.
    tail_rows = sliced.join(F.broadcast(carried), "_chunk")
    if by:
        tail_rows = tail_rows.where(F.struct(*[F.col(c) for c in by]).eqNullSafe(F.col("_last")))
    tail_hist = tail_rows.groupBy("_chunk", "_run", "_run_end", "_v").agg(F.sum(stands_for).alias("_f"))
    wv = Window.partitionBy("_run", "_v").orderBy("_chunk")
    base = (
        tail_hist.withColumn("_cum", F.sum("_f").over(wv.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_upto", F.coalesce(F.lead("_chunk").over(wv), F.col("_run_end")))
        .select(
            F.explode(F.sequence(F.col("_chunk") + 1, F.col("_upto"))).alias("_chunk"),
            F.col("_v").alias("_base_v"),
            F.col("_cum").alias("_base_f"),
        )
    )

    # Values seen before the first row (a stream's earlier batches) start
    # every chunk. One row per distinct value: collected under the same
    # bounded check and added inside the kernel; beyond the bound, Spark
    # copies it to each chunk's start (chunks x values rows).
    initial_v = initial_f = np.empty(0, dtype=np.int64)
    if initial is not None and not by:
        carried_in = initial.select(F.col("value").cast("long").alias("_base_v"), F.col("freq").cast("long").alias("_base_f"))
        start_table = carried_in.limit(max_broadcast_rows + 1).toArrow()
        if start_table.num_rows <= max_broadcast_rows:
            initial_v = start_table.column("_base_v").to_numpy().astype(np.int64)
            initial_f = start_table.column("_base_f").to_numpy().astype(np.int64)
        else:
            every_chunk = F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1))).alias("_chunk")
            base = base.unionByName(carried_in.select(every_chunk, "_base_v", "_base_f"))

    key_fields = _key_schema(rows, keys)
    out_schema = T.StructType(key_fields + [T.StructField(out_col, T.DoubleType(), True)])
    if count_col:
        out_schema = out_schema.add(count_col, T.LongType())
    n_by = len(by)

    def medians_of(part: pa.Table, base_v: np.ndarray, base_f: np.ndarray) -> pa.Table:
        if len(initial_v):
            base_v = np.concatenate([np.asarray(base_v, dtype=np.int64), initial_v])
            base_f = np.concatenate([np.asarray(base_f, dtype=np.int64), initial_f])
        part = sort_rows(part, keys)
        starts = group_starts([part[c] for c in by]) if n_by else np.zeros(len(part), dtype=np.int64)
        weights = pc.fill_null(part["_stands_for"], 1).to_numpy() if start_of_group else None
        count = values_so_far(np.ones(len(part), dtype=np.int64) if weights is None else weights, starts, base_f)
        med = running_medians(part["_v"].to_numpy().astype(np.int64), starts, base_v, base_f, weights=weights)
        if start_of_group:
            own = part["_stands_for"].is_null()
            part, med, count = part.filter(own), med[own.to_numpy()], count[own.to_numpy()]
        # Keys stay Arrow columns from end to end: only the values become numbers here.
        done = part.select(keys).append_column(out_col, pa.array(med, pa.float64()))
        return done.append_column(count_col, pa.array(count, pa.int64())) if count_col else done

    # The starting histograms are a summary: at most chunks x distinct values
    # rows. Measured under the limit, they are broadcast and each written
    # slice (one checkpoint partition per chunk) is processed where it lies,
    # with no second shuffle of the rows. Otherwise rows and histograms are
    # cogrouped by chunk. The size check is one bounded collect: at most
    # max_broadcast_rows + 1 rows reach the driver.
    table = base.select("_chunk", "_base_v", "_base_f").limit(max_broadcast_rows + 1).toArrow()
    if table.num_rows <= max_broadcast_rows:
        chunk_ids = table.column("_chunk").to_numpy()
        base_v = table.column("_base_v").to_numpy()
        base_f = table.column("_base_f").to_numpy()
        order_idx = np.argsort(chunk_ids, kind="stable")
        chunk_ids, base_v, base_f = chunk_ids[order_idx], base_v[order_idx], base_f[order_idx]
        bounds_at = np.flatnonzero(np.diff(chunk_ids)) + 1
        starts_by_chunk = {
            int(c[0]): (v, f)
            for c, v, f in zip(np.split(chunk_ids, bounds_at), np.split(base_v, bounds_at), np.split(base_f, bounds_at))
            if len(c)
        }
    else:
        starts_by_chunk = None

    if starts_by_chunk is not None:
        shared = df.sparkSession.sparkContext.broadcast(starts_by_chunk)

        def per_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filled = [b for b in batches if b.num_rows]
            if not filled:
                return
            part = pa.Table.from_batches(filled)
            chunk_of_row = part["_chunk"].to_numpy()
            empty = np.empty(0, dtype=np.int64)
            for chunk in np.unique(chunk_of_row):
                vals, freqs = shared.value.get(int(chunk), (empty, empty))
                rows_of_chunk = part.filter(pa.array(chunk_of_row == chunk))
                yield from medians_of(rows_of_chunk, np.asarray(vals, dtype=np.int64), np.asarray(freqs, dtype=np.int64)).to_batches()

        return sliced.mapInArrow(per_slice, out_schema)

    def per_chunk(part: pa.Table, start: pa.Table) -> pa.Table:
        done = medians_of(part, start["_base_v"].to_numpy(), start["_base_f"].to_numpy())
        # Grouped results must label their instants as UTC; the instants are the same.
        label = lambda t: pa.timestamp("us", tz="UTC") if pa.types.is_timestamp(t) and t.tz else t
        return done.cast(pa.schema([(f.name, label(f.type)) for f in done.schema]))

    done = sliced.groupBy("_chunk").cogroup(base.groupBy("_chunk")).applyInArrow(per_chunk, out_schema)
    return done.repartitionByRange(n_chunks, *keys).sortWithinPartitions(*keys) if count_col else done


def running_median_by_window(df: DataFrame, order: Sequence[str], value_col: str = "cnt", by: Sequence[str] = ()) -> DataFrame:
    """The same result as :func:`running_median` from one SQL window.

    ``percentile`` over a growing frame: simple but an unpartitioned window
    runs in a single task, so this is only a test oracle for small inputs.
    """
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.where(F.col(value_col).isNotNull()).select(
        *by, *order, F.percentile(F.col(value_col), F.lit(0.5)).over(w).cast("double").alias("median")
    )
