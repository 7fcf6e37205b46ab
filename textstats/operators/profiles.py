"""Join posts with what was known about their author at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textstats.operators.joins import DEFAULT_BROADCAST_ROWS


def with_profile_at(
    posts: DataFrame, snapshots: DataFrame, value: str, *, key: str = "user_id", at: str = "created_at", taken: str = "snapshot_at",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``value`` of the latest snapshot taken at or before each post; null if there is none.

    Each snapshot holds until the next one of the same ``key``, so a post meets
    one interval. Snapshots with equal key and time are copies; should they differ,
    the largest value counts. Snapshots are broadcast up to ``max_broadcast_rows``
    of them; beyond, both sides are shuffled and Spark splits hot authors.
    """
    history = snapshots.where(F.col(taken).isNotNull()).groupBy(F.col(key).alias("_key"), F.col(taken).alias("_from")).agg(F.max(value).alias(value))
    history = history.withColumn("_until", F.lead("_from").over(Window.partitionBy("_key").orderBy("_from")))
    holds = (F.col(at) >= F.col("_from")) & (F.col("_until").isNull() | (F.col(at) < F.col("_until")))
    side = F.broadcast(history) if history.count() <= max_broadcast_rows else history
    return posts.join(side, (F.col(key) == F.col("_key")) & holds, "left").drop("_key", "_from", "_until")
