"""Streaming removal of redelivered posts.

A row is kept when no row with the same tweet id came before it (smaller
order key), however late the copy comes. Two steps, both per micro-batch:

1. Rows are hash-partitioned on the tweet id, so all copies of an id in the
   batch meet in one task; one vectorised Arrow call per task keeps the
   copy with the smallest order key (no Python call per id).
2. Spark's native streaming deduplication keeps every id it has emitted as
   state and drops ids seen in earlier batches. Its state holds keys only.

``dropDuplicates`` alone would keep whichever copy of an id a task meets
first inside a batch, which need not be the earliest one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from textstats.operators.median_kernel import group_starts, sort_rows
from textstats.operators.numbering import default_parallelism


def first_copies_stream(stream: DataFrame, key: str = "tweet_id", order: str = "line_no") -> DataFrame:
    """Append-only stream of the first row per ``key``; all columns unchanged."""

    def first_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [b for b in batches if b.num_rows]
        if not filled:
            return
        rows = sort_rows(pa.Table.from_batches(filled), [key, order])
        starts = group_starts([rows[key]])
        yield from rows.filter(pa.array(starts == np.arange(len(rows)))).to_batches()

    by_key = stream.repartition(default_parallelism(stream), key)
    return by_key.mapInArrow(first_in_task, stream.schema).dropDuplicates([key])
