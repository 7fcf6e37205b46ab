"""Tables stored as a base and changes: right after any version, bounded over many runs."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from textstats.operators.median import histogram, running_median
from textstats.plans import upsert
from textstats.streaming import tables


def test_many_runs_keep_few_files_and_the_right_sums(spark, scratch_dir):
    root, totals, chance = f"{scratch_dir}/kept", Counter(), random.Random(1)
    places = []
    for version in range(3, 17):
        # Each version is a run of its own: nothing is carried over in memory.
        table = tables.KeptTable(spark, root, "word string, cnt bigint", tables.summed(["word"], "cnt"), every=3)
        before = {r["word"]: r["cnt"] for r in table.read(version).collect()}
        assert before == dict(totals)
        rows = [(chance.choice(["a", "b", None, "d"]), chance.randint(1, 5)) for _ in range(3)]
        if version % 2:  # an attempt that is replaced
            table.write(spark.createDataFrame([("wrong", 1)], "word string, cnt bigint"), version)
        table.write(spark.createDataFrame(rows, "word string, cnt bigint"), version)
        for word, n in rows:
            totals[word] += n
        assert {r["word"]: r["cnt"] for r in table.read().collect()} == dict(totals)
        places.append(len(os.listdir(root)))
    assert max(places) <= 2 + 2 * 3 and places[-1] == places[-4]


def test_the_newest_row_of_a_key_counts(spark, scratch_dir):
    table = tables.KeptTable(spark, f"{scratch_dir}/newest", "k bigint, a string, b bigint", tables.newest(["k"]), every=2)
    assert table.read().collect() == []
    for version, rows in enumerate([[(1, "x", 5), (2, "y", 1)], [(1, None, 4)], [], [(2, "z", None)]]):
        table.write(spark.createDataFrame(rows, "k bigint, a string, b bigint"), version)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, None, 4), (2, "z", None)]
    assert sorted(tuple(r) for r in table.read(1).collect()) == [(1, "x", 5), (2, "y", 1)]


def test_a_median_continues_each_group_where_it_stopped(spark):
    """One group has most rows and is cut across slices; its start counts in all of them."""
    chance = random.Random(2)
    rows = [(chance.choice([7, 7, 7, 7, 8, 9, None]), i, chance.randint(0, 30)) for i in range(900)]
    df = spark.createDataFrame(rows, "who bigint, at bigint, cnt bigint")
    whole = {tuple(r)[:2]: r["median"] for r in running_median(df, ["at"], by=["who"]).collect()}
    seen = histogram(df.where("at < 500"), by=["who"])
    for slices in (1, 9):
        later = running_median(df.where("at >= 500"), ["at"], by=["who"], initial=seen, chunks=slices).collect()
        assert len(later) == 400
        assert all(whole[r["who"], r["at"]] == r["median"] for r in later)


def test_newest_totals_are_found_without_sorting(spark):
    rows = spark.createDataFrame([("a", 1, 1), ("a", 5, 3), ("a", 3, 2), ("b", None, 4), ("b", 2, 1)], "word string, cnt bigint, version bigint")
    merged = tables.newest(["word"])(rows)
    assert sorted(tuple(r) for r in merged.collect()) == [("a", 5, 3), ("b", None, 4)]
    assert "Sort" not in merged._jdf.queryExecution().executedPlan().toString()


def test_daily_reports_read_each_row_once(spark, scratch_dir):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(text):
        read.add(1)
        return text

    start = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(i, start + dt.timedelta(days=i % 2), f"a b{i}") for i in range(20)]
    stored = f"{scratch_dir}/feed"
    spark.createDataFrame(rows, "line_no bigint, received_at timestamp, text string").write.parquet(stored)
    feed = spark.read.parquet(stored).withColumn("text", seen("text"))
    lines = upsert.update_daily_reports(spark, feed, f"{scratch_dir}/reports").collect()
    assert len(lines) == 21 + 20
    assert read.value == 20
