"""Join a wide table with a narrow one without moving the wide one, where the narrow one is small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most rows of a broadcast table, or entries of the lists in it; each is a few short values, so this is under 100 MB.
BROADCAST_ROWS = 1_000_000


def join_narrow(wide: DataFrame, narrow: DataFrame, on: str | list[str] | Column, how: str = "inner", entries: Column | None = None) -> DataFrame:
    """Join on ``on``; ``narrow`` holds short values only and is broadcast if it has few rows.

    ``narrow`` is counted first; where its rows hold lists, ``entries`` is the
    length of a row's list, and those are counted. With more of them both sides
    are shuffled by the key. The result is the same.
    """
    if entries is None:
        held = narrow.limit(BROADCAST_ROWS + 1).count()
    else:
        held = narrow.agg(F.sum(entries)).first()[0] or 0
    return wide.join(F.broadcast(narrow) if held <= BROADCAST_ROWS else narrow, on, how)
