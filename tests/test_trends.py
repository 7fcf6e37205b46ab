"""Windows over the latest posts, recurring phrases and profiles at posting time, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest
from textstats.operators.profiles import with_profile_at
from textstats.operators.rolling import rolling_median
from textstats.operators.spans import span_medians, write_span_index


@pytest.mark.parametrize("last,block", [(1, 10), (7, 10), (7, 1000), (60, 10), (5000, 10)])
def test_rolling_median_equals_each_window(spark, last, block):
    chance = random.Random(last)
    rows = [(i * 3, None if chance.random() < 0.1 else chance.randint(0, 40)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, cnt long").repartition(4)
    got = {r["id"]: r["median"] for r in rolling_median(df, ["id"], last=last, rows_per_block=block).collect()}
    kept = [(i, v) for i, v in rows if v is not None]
    assert got == {i: float(statistics.median(v for _, v in kept[max(0, n - last + 1) : n + 1])) for n, (i, _) in enumerate(kept)}


def test_rolling_median_of_nothing(spark):
    nothing = spark.createDataFrame([], "id long, cnt long")
    assert rolling_median(nothing, ["id"]).collect() == []
    with pytest.raises(ValueError):
        rolling_median(nothing, ["id"], last=0)


def _phrases(texts, least):
    held = defaultdict(set)
    for post, text in enumerate(texts):
        words = (text or "").split()
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                held[tuple(words[i:j])].add(post)
    found = {p: len(h) for p, h in held.items() if len(h) >= least}
    covered = {(q, n) for p, n in found.items() for q in (p[1:], p[:-1])}
    return {(" ".join(p), len(p), n) for p, n in found.items() if (p, n) not in covered}


@pytest.mark.parametrize("most", [0, 100])
def test_profile_at_posting_time(spark, most):
    def day(n):
        return dt.datetime(2026, 5, n)

    profiles = [(1, day(2), 10), (1, day(2), 10), (1, day(5), 20), (2, day(9), 5), (None, day(1), 7), (3, day(1), None)]
    posts = [(i, who, day(at)) for i, (who, at) in enumerate([(1, 1), (1, 2), (1, 4), (1, 5), (1, 9), (2, 8), (2, 9), (3, 3), (4, 3), (None, 3)])]
    got = with_profile_at(
        spark.createDataFrame(posts, "id long, user_id long, created_at timestamp"),
        spark.createDataFrame(profiles, "user_id long, snapshot_at timestamp, followers long"), "followers", max_broadcast_rows=most,
    )
    assert [r["followers"] for r in got.orderBy("id").collect()] == [None, 10, 10, 20, 20, None, 5, None, None, None]


def test_medians_of_any_stretch(spark, scratch_dir):
    chance = random.Random(9)
    values = [chance.choice([chance.randint(0, 9), chance.randint(-40, 3000)]) for _ in range(1500)]
    df = spark.createDataFrame([(i * 2, v) for i, v in enumerate(values)] + [(-1, None)], "id long, cnt long").repartition(3)
    index, size = f"{scratch_dir}/index", 300
    assert write_span_index(df, ["id"], "cnt", index, size).count() == 1500
    stretches = [(1, 1), (1, 1500), (300, 301), (301, 600), (1500, 1500), (257, 1280)]
    stretches += [tuple(sorted(chance.choices(range(1, 1501), k=2))) for _ in range(60)]
    spans = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(stretches)], "span long, first long, last long")
    got = {r["span"]: r["median"] for r in span_medians(spark.read.parquet(index), spans, size).collect()}
    assert got == {i: float(statistics.median(values[a - 1 : b])) for i, (a, b) in enumerate(stretches)}
