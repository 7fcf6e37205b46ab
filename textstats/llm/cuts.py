"""Weighted quantiles of many groups at once, by refining histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textstats.llm.scratch import Scratch

#: Keys are below 2**60 and are resolved by 15 bits a pass.
KEY_BITS, DIGIT_BITS = 60, 15


def weighted_cuts(rows: DataFrame, goals: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """For each group the key up to which its weights add up to the goal, as closely as whole keys allow.

    ``rows`` has (group, key, weight), with keys from 0 to 2**60 - 1, and
    should be cheap to read again; ``goals`` has (group, goal), one row per
    group. Returns (group, cut): take the rows with key <= cut. A goal of 0 or
    less gives -1. A pass sums the weights by the next 15 bits of the key, so
    no group is sorted or gathered, however many rows it has.
    """
    last = Window.partitionBy("group").orderBy("digit")
    state = scratch.save(goals.select("group", F.lit(0).cast("long").alias("prefix"), F.col("goal").cast("double")), f"{name}-{KEY_BITS}")
    for shift in range(KEY_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        digits = (
            rows.join(state, "group")
            .where(F.shiftright("key", shift + DIGIT_BITS) == F.col("prefix"))
            .groupBy("group", "prefix", "goal", F.shiftright("key", shift).alias("digit"))
            .agg(F.sum("weight").alias("weight"))
            .withColumn("sum", F.sum("weight").over(last))
            .withColumn("more", F.lead("digit").over(last).isNotNull())
            .where((F.col("sum") >= F.col("goal")) | ~F.col("more"))
            .withColumn("place", F.row_number().over(last))
            .where("place = 1")
        )
        digits = digits.select("group", F.col("digit").alias("prefix"), (F.col("goal") - F.col("sum") + F.col("weight")).alias("goal"), "weight")
        state = scratch.save(digits, f"{name}-{shift}")
        scratch.drop(f"{name}-{shift + DIGIT_BITS}")
        if shift:
            state = state.drop("weight")
    # Nearest: the last key counts if at least half of its weight is still wanted.
    return state.select("group", F.when(F.col("goal") * 2 >= F.col("weight"), F.col("prefix")).otherwise(F.col("prefix") - 1).alias("cut"))
