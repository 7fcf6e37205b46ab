"""Exact medians of any stretch of an ordered table, from a stored index.

Rows are numbered and cut into blocks. The index keeps, per block, its values
in order and a histogram of all values before it. How many values up to a
position are at most x is then one look into the histogram and one into the
block, and the difference of two such numbers counts any stretch. The median is
found by narrowing down its value: each pass asks for sixteen values at once, so
a few passes answer all stretches together, however long they are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textstats.operators.numbering import number_rows
from textstats.plans.workspace import output_dir

ROWS_PER_BLOCK = 1 << 16
_WAYS, _STEP = 16, 256


def write_span_index(df: DataFrame, order: Sequence[str], value_col: str, path: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Number the rows of ``df`` by the unique key ``order``, write their index to ``path`` and return them with ``pos``.

    The index has (block, pos, value, freq): a row of the table has its ``pos``
    and a freq of 1; without ``pos``, it is how often the value occurs before the
    block. Rows without a value are left out.
    """
    rows = number_rows(df.where(F.col(value_col).isNotNull()), order, "pos")
    block = F.floor((F.col("pos") - 1) / rows_per_block).alias("block")
    values = rows.select(block, "pos", F.col(value_col).cast("long").alias("value"), F.lit(1).cast("long").alias("freq"))
    # A value's running sum holds from the block after it occurs until it occurs again.
    by_value = Window.partitionBy("value").orderBy("block")
    last = values.agg(F.coalesce(F.max("block"), F.lit(0))).first()[0]
    sums = values.groupBy("value", "block").agg(F.count("*").alias("freq")).select(
        "value", "block", F.sum("freq").over(by_value.rowsBetween(Window.unboundedPreceding, 0)).alias("freq"), F.coalesce(F.lead("block").over(by_value), F.lit(last)).alias("until")
    )
    before = sums.where("block < until").select(F.explode(F.sequence(F.col("block") + 1, "until")).alias("block"), F.lit(None).cast("long").alias("pos"), "value", "freq")
    values.unionByName(before).repartition("block").sortWithinPartitions("block", "pos").write.parquet(path)
    return rows


def count_up_to(values: np.ndarray, upto: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many of the first ``upto[i]`` values are at most ``limits[i, j]``."""
    steps = len(values) // _STEP + 1
    filled = np.full(steps * _STEP, np.iinfo(np.int64).max)
    filled[: len(values)] = values
    domain, codes = np.unique(filled, return_inverse=True)
    met = np.bincount(np.arange(len(filled)) // _STEP * len(domain) + codes, minlength=steps * len(domain))
    # Values in the steps before, up to each value of the domain.
    table = np.zeros((steps + 1, len(domain) + 1), np.int64)
    table[1:, 1:] = met.reshape(steps, -1).cumsum(0).cumsum(1)
    step, rest = upto // _STEP, upto % _STEP
    edge = np.where(np.arange(_STEP) < rest[:, None], filled.reshape(steps, -1)[step], np.iinfo(np.int64).max)
    return table[step[:, None], np.searchsorted(domain, limits, "right")] + (edge[:, :, None] <= limits[:, None, :]).sum(1)


def _count(key: tuple, block: pa.Table, asked: pa.Table, rows_per_block: int) -> pa.Table:
    """Answer all questions that fall into one block."""
    limits = np.stack([asked[f"limit{i}"].to_numpy() for i in range(_WAYS)], 1) if len(asked) else np.zeros((0, _WAYS), np.int64)
    own = block["pos"].is_valid().to_numpy()
    values, freqs = block["value"].to_numpy(), block["freq"].to_numpy()
    order = np.argsort(values[~own])
    before = np.concatenate([[0], np.cumsum(freqs[~own][order])])
    found = before[np.searchsorted(values[~own][order], limits, "right")]
    values = values[own][np.argsort(block["pos"].to_numpy()[own])]
    upto = asked["upto"].to_numpy() - key[0].as_py() * rows_per_block
    for at in range(0, len(upto), 1024):
        found[at : at + 1024] += count_up_to(values, upto[at : at + 1024], limits[at : at + 1024])
    found *= asked["sign"].to_numpy()[:, None]
    return pa.table({"span": asked["span"], "rank": asked["rank"], **{f"n{i}": found[:, i] for i in range(_WAYS)}})


def span_medians(index: DataFrame, spans: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """The median of all values from position ``first`` to ``last``, for each row of ``spans`` (span, first, last).

    ``index`` is what :func:`write_span_index` wrote, with the same
    ``rows_per_block``; of it only blocks in which a span starts or ends are used.
    Spans have a long as their key and at least one row. Returns (span, median).
    """
    spark, folder = spans.sparkSession, output_dir(spans.sparkSession, "span-medians")
    # Both middles are looked for; they are the same for an odd number of rows.
    size = F.col("last") - F.col("first") + 1
    ranks = F.explode(F.array(F.floor((size + 1) / 2), F.floor(size / 2) + 1)).alias("rank")
    ends = index.agg(F.min("value"), F.max("value")).first()
    low, width = ends[0] or 0, (ends[1] or 0) - (ends[0] or 0) + 1
    state = spans.select("span", "first", "last", ranks).distinct().withColumn("low", F.lit(low).cast("long"))
    step = 0
    while width > 1:
        part = -(-width // _WAYS)
        limits = [(F.col("low") + part * (i + 1) - 1).alias(f"limit{i}") for i in range(_WAYS)]
        sides = F.explode(F.array(F.struct((F.col("first") - 1).alias("upto"), F.lit(-1).alias("sign")), F.struct(F.col("last").alias("upto"), F.lit(1).alias("sign")))).alias("side")
        asked = state.select("span", "rank", *limits, sides).select("span", "rank", *[f"limit{i}" for i in range(_WAYS)], "side.upto", F.col("side.sign").cast("long").alias("sign"))
        asked = asked.where("upto > 0").withColumn("of", F.floor((F.col("upto") - 1) / rows_per_block))
        needed = index.join(asked.select(F.col("of").alias("block")).distinct(), "block", "left_semi")
        numbers = ", ".join(f"n{i} long" for i in range(_WAYS))
        found = needed.groupBy("block").cogroup(asked.groupBy("of")).applyInArrow(
            lambda key, block, questions: _count(key, block, questions, rows_per_block), f"span long, rank long, {numbers}"
        )
        # The value is in the first part up to which the stretch has enough values.
        sums = found.groupBy("span", "rank").agg(*[F.sum(f"n{i}").alias(f"n{i}") for i in range(_WAYS)])
        parts_below = sum(((F.col(f"n{i}") < F.col("rank")).cast("long") for i in range(_WAYS)), F.lit(0))
        state = state.join(sums, ["span", "rank"]).select("span", "first", "last", "rank", (F.col("low") + parts_below * part).alias("low"))
        state.write.parquet(f"{folder}/{step}")
        state = spark.read.schema(state.schema).parquet(f"{folder}/{step}")
        width, step = part, step + 1
    return state.groupBy("span").agg(((F.min("low") + F.max("low")) / 2).alias("median"))
