"""Written reports: exact bytes, part files in name order, replacement of earlier output."""

from __future__ import annotations

import glob
import os

import pytest

LINES = ["b a b", "", "The the THE the.", "\tx  y\t", "solo", "a a a a a a a a a a"]


def _concat(folder: str) -> bytes:
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    return b"".join(open(p, "rb").read() for p in parts)


@pytest.fixture
def posts_dir(scratch_dir):
    os.makedirs(f"{scratch_dir}/in")
    with open(f"{scratch_dir}/in/t.txt", "w") as fh:
        fh.write("\n".join(LINES) + "\n")
    return f"{scratch_dir}/in"


def test_medians_written_in_order_whatever_the_start_table_weighs(spark):
    from textstats.operators.median import running_median

    df = spark.createDataFrame([(i * 3, i % 17) for i in range(500)], "id long, cnt long").repartition(5)
    for most in (0, 1000):
        rows = running_median(df, ["id"], count_col="pos", chunks=6, max_broadcast_rows=most).collect()
        assert [r["pos"] for r in rows] == list(range(1, 501)) and [r["id"] for r in rows] == [i * 3 for i in range(500)]
