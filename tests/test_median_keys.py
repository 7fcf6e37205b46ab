"""Running medians return their keys exactly, whatever their type."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from textstats.operators.median import running_median


@pytest.mark.parametrize("limit", [2_000_000, 0], ids=["broadcast", "cogroup"])
def test_nullable_long_groups_stay_apart(spark, limit):
    rows = [(None, 1, 5), (2**60 + 1, 1, 1), (2**60 + 1, 2, 3), (2**60 + 2, 1, 9)]
    df = spark.createDataFrame(rows, "k long, n int, cnt long")
    got = running_median(df, ["n"], by=["k"], chunks=2, max_broadcast_rows=limit).collect()
    assert {(r.k, r.n): r["median"] for r in got} == {(None, 1): 5.0, (2**60 + 1, 1): 1.0, (2**60 + 1, 2): 2.0, (2**60 + 2, 1): 9.0}


@pytest.mark.parametrize("limit", [2_000_000, 0], ids=["broadcast", "cogroup"])
def test_times_in_a_repeated_local_hour(spark, limit):
    zone = spark.conf.get("spark.sql.session.timeZone")
    first = 1_793_511_000  # in New York, clocks go back half an hour later
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(first + 1800 * i, i) for i in range(4)], "s long, cnt long").withColumn("at", F.timestamp_seconds("s"))
        rows = running_median(df, ["at"], chunks=2, max_broadcast_rows=limit).select(F.unix_seconds("at").alias("s"), "median").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted((r.s, r["median"]) for r in rows) == [(first + 1800 * i, i / 2) for i in range(4)]
