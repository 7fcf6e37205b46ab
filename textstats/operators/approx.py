"""Approximate aggregates with stated error bounds, built on Spark's sketches.

* Quantiles use ``percentile_approx`` (a Greenwald-Khanna style summary kept
  per task and merged), with accuracy set from the allowed rank error.
* Distinct counts use Apache DataSketches HyperLogLog (``hll_sketch_agg``),
  with ``lg_k`` chosen so the allowed error is at least four standard errors
  (standard error about 1.04 / sqrt(2 ** lg_k)). Sketches are kept per task
  and merged, so words are never shuffled.
* Heavy hitters use a frequent-items sketch (``approx_top_k``) followed by a
  threshold on the share of all occurrences.

Each sketch holds a fixed amount of memory per task and group, whatever the
number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textstats.operators.median import running_median


#: Sketches of all tasks are merged in so many groups first.
SKETCH_GROUPS = 256


def _accuracy(rank_error: float) -> int:
    # percentile_approx guarantees a rank error of about 1/accuracy; keep 20x margin.
    return max(100, int(math.ceil(20.0 / rank_error)))


def approx_median(df: DataFrame, value_col: str, by: Sequence[str] = (), rank_error: float = 0.01) -> DataFrame:
    """(*by, n, median): exact count of values and a median within ``rank_error`` of rank."""
    by = list(by)
    aggs = [
        F.count(F.col(value_col)).alias("n"),
        F.percentile_approx(F.col(value_col), 0.5, _accuracy(rank_error)).cast("double").alias("median"),
    ]
    vals = df.where(F.col(value_col).isNotNull())
    return vals.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def approx_quantiles(df: DataFrame, value_col: str, qs: Sequence[float], rank_error: float = 0.01) -> DataFrame:
    """(q, value) for each quantile level; no rows when there are no values."""
    vals = df.where(F.col(value_col).isNotNull())
    arr = F.percentile_approx(F.col(value_col), [float(q) for q in qs], _accuracy(rank_error))
    summary = vals.agg(arr.alias("_vals"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0)
    levels = F.array(*[F.lit(float(q)) for q in qs])
    return summary.select(F.explode(F.arrays_zip(levels.alias("q"), F.col("_vals").alias("v"))).alias("_z")).select(
        F.col("_z.q").alias("q"), F.col("_z.v").cast("double").alias("value")
    )


def hll_lg_k(rel_error: float, sigmas: float = 4.0) -> int:
    """Smallest sketch size (log2 of buckets) whose standard error is rel_error / sigmas."""
    target = rel_error / sigmas
    size = max(4, math.ceil(2 * math.log2(1.04 / target)))
    if size > 21:
        raise ValueError(f"no sketch is accurate to {rel_error:.4%}; count distinct values exactly")
    return size


def approx_distinct(df: DataFrame, col: str, by: Sequence[str] = (), rel_error: float = 0.02) -> DataFrame:
    """(*by, distinct_words, words): HLL sketch estimate of distinct values and the exact count."""
    by = list(by)
    sketch = F.hll_sketch_agg(F.col(col), hll_lg_k(rel_error))
    aggs = [
        F.hll_sketch_estimate(sketch).cast("long").alias("distinct_words"),
        F.count(F.col(col)).alias("words"),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def heavy_hitters(df: DataFrame, col: str, support: float) -> DataFrame:
    """(word, cnt) for every value holding at least ``support`` of all rows.

    Each task keeps a frequent-items sketch of bounded size, and sketches are
    merged in two steps, so that no task merges those of all others. A count is
    at most ``support`` / 15 of all rows too high; a value that is listed
    without having ``support`` misses it by no more than that.
    """
    tracked, most = math.ceil(45 / support), math.ceil(1.1 / support)
    parts = df.where(F.col(col).isNotNull()).groupBy((F.spark_partition_id() % SKETCH_GROUPS).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(`{col}`, {tracked})").alias("sketch"), F.count(F.lit(1)).alias("n")
    )
    whole = parts.agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {most})").alias("top"), F.sum("n").alias("n"))
    top = whole.select("n", F.explode("top").alias("t"))
    return top.where(F.col("t.count") >= F.col("n") * support).select(F.col("t.item").alias("word"), F.col("t.count").alias("cnt"))


def approx_running_median(
    df: DataFrame, order: Sequence[str], value_col: str, by: Sequence[str] = (), rank_error: float = 0.01
) -> DataFrame:
    """Running median within ``rank_error`` of rank.

    The chunked histogram method of :func:`running_median` keeps state that
    grows with the number of distinct values, not with rows, and is exact; an
    exact answer is always inside the allowed rank error, so it is used here.
    """
    del rank_error
    return running_median(df, order, value_col, by)
