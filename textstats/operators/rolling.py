"""Exact median over the latest rows of an ordered table."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textstats.operators.median_kernel import running_medians
from textstats.operators.numbering import number_rows

ROWS_PER_BLOCK = 1_000_000


def rolling_median(
    df: DataFrame, order: Sequence[str], value_col: str = "cnt", last: int = 500, *, out_col: str = "median", rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """After each row, the median of its value and of the ``last - 1`` non-null values directly before it.

    Rows are numbered in ``order`` (a unique key) and cut into blocks. The last
    rows of a block are handed over to the next one, where they only serve the
    windows that reach back. A block has at least ``last`` rows, so a row goes to
    two blocks at most, and a task holds fewer than two blocks. Within a block, one
    vectorised pass answers all windows. Returns (*order, out_col) for every row
    with a value; while there are fewer than ``last`` rows, the median is over those.
    """
    if last < 1:
        raise ValueError("the median is over at least one row")
    order, size = list(order), max(last, rows_per_block)
    rows = df.select(*order, F.col(value_col).cast("long").alias("_v")).where(F.col("_v").isNotNull())
    at = F.col("_pos") - 1
    blocks = F.sequence(F.floor(at / size), F.floor((at + last - 1) / size))
    dealt = number_rows(rows, order, "_pos").withColumn("_block", F.explode(blocks))

    def medians_of(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("_pos")
        position = block["_pos"].to_numpy() - 1
        start = np.maximum(position - last + 1, position[0]) - position[0]
        own = position >= key[0].as_py() * size
        # Rows handed over have no full window here; their medians come from their own block.
        medians = running_medians(block["_v"].to_numpy(), start)
        return block.filter(pa.array(own)).select(order).append_column(out_col, pa.array(medians[own]))

    schema = T.StructType([rows.schema[c] for c in order] + [T.StructField(out_col, T.DoubleType())])
    return dealt.groupBy("_block").applyInArrow(medians_of, schema)
