"""Dense 1-based row numbering by an order key, without a single-task window.

``row_number() over (order by k)`` with no partition runs in one task. Instead
the table is range-partitioned on the key (Spark samples the key to choose
bounds), each partition is sorted locally, the rows of each partition are
counted (after one reliable checkpoint, so both passes see the same
slices), and a prefix sum over those counts (one row per partition, a number
fixed by configuration) gives each partition's offset. The offsets are
broadcast back; the row's position inside its partition comes from
``monotonically_increasing_id``, whose low 33 bits are the index in the
partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_LOW_33_BITS = (1 << 33) - 1


def materialize(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and read it back.

    ``source``, when given, is the input of a range partitioning in ``df``:
    it is kept while the checkpoint runs, so sampling the range bounds and
    writing the slices compute it once, then released.

    Range partitioning samples its input to pick bounds; when two branches of
    a plan each run the exchange, an input whose row order is not fixed (a
    shuffle output) can be cut at different bounds. Reading one written copy
    makes every branch see the same slices, and cuts the lineage so a lost
    executor re-reads files instead of recomputing the input.
    """
    from textstats.plans.workspace import checkpoint_root

    checkpoint_root(df.sparkSession)
    if source is None:
        return df.checkpoint(eager=True)
    source.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        source.unpersist()


def default_parallelism(df: DataFrame) -> int:
    """Number of range partitions to use: the session's shuffle partition count."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


@contextmanager
def shuffle_partitions(spark: SparkSession, least: int) -> Iterator[None]:
    """What runs within this block shuffles into at least ``least`` partitions, so that tasks do not grow with the input."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name, "200")
    spark.conf.set(name, str(max(int(before), least)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def number_rows(df: DataFrame, order: Sequence[str], id_col: str = "id", partitions: int | None = None, stored: bool = False) -> DataFrame:
    """Add ``id_col``: the row's 1-based rank by ``order`` (ascending, nulls first).

    The order key should be unique; ties get distinct but arbitrary ranks. Set
    ``stored`` if ``df`` comes straight from files: it is then read again rather
    than kept while its range bounds are sampled.
    """
    order = list(order)
    n = partitions or default_parallelism(df)
    ranged = materialize(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_33_BITS))),
        source=None if stored else df,
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a single-task window over n rows is cheap.
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_part")
    cols = [c for c in df.columns]
    return numbered.select(
        (F.col("_offset") + F.col("_local") + F.lit(1)).cast("long").alias(id_col), *[F.col(c) for c in cols]
    )


def running_total(df: DataFrame, order: str, value: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over all rows up to and including this one, by the unique key ``order``.

    Each range of the key is summed by itself; a sum over the ranges before it is added.
    """
    ranged = materialize(df.repartitionByRange(default_parallelism(df), order).withColumn("_part", F.spark_partition_id()), source=df)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    starts = ranged.groupBy("_part").agg(F.sum(value).alias("_sum")).select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumn("_within", F.sum(value).over(within)).join(F.broadcast(starts), "_part")
    return summed.select(*df.columns, (F.col("_start") + F.col("_within")).alias(total))
