"""Word and median rules on small tables built here, including odd rows."""

from __future__ import annotations

import random
import statistics

import pytest

from textstats.operators.median import exact_median, histogram, running_median, running_median_by_window
from textstats.operators.numbering import number_rows
from textstats.operators.words import drop_blank, token_stats, tokens, unique_words

EDGE_LINES = [
    "b a b",
    "",
    "  \t ",
    "The the THE the.",
    "\tx  y\t",
    "solo",
    "a a a a a a a a a a",
]


@pytest.fixture
def edge(spark):
    rows = [(i + 1, t) for i, t in enumerate(EDGE_LINES)] + [(len(EDGE_LINES) + 1, None)]
    return spark.createDataFrame(rows, "id bigint, text string")


def test_unique_words_skip_blank_and_null(spark, edge):
    got = sorted(tuple(r) for r in unique_words(edge).collect())
    assert got == [(1, 2), (4, 4), (5, 2), (6, 1), (7, 1)]
    assert sorted(r["id"] for r in drop_blank(edge).collect()) == [1, 4, 5, 6, 7]


def test_whitespace_rules(spark):
    # Vertical tab splits; no-break space (U+00A0) and ideographic space do not.
    rows = [(1, "a\x0bb\xa0c"), (2, "x　y"), (3, "p\r\nq\fr")]
    df = spark.createDataFrame(rows, "id bigint, text string")
    got = sorted(tuple(r) for r in tokens(df).collect())
    assert got == [(1, "a"), (1, "b\xa0c"), (2, "x　y"), (3, "p"), (3, "q"), (3, "r")]
    uni = sorted(tuple(r) for r in tokens(df, unicode=True).collect())
    assert uni == [(1, "a"), (1, "b"), (1, "c"), (2, "x"), (2, "y"), (3, "p"), (3, "q"), (3, "r")]


def test_token_stats(spark, edge):
    got = sorted(tuple(r) for r in token_stats(edge).collect())
    assert got == [(1, 3, 2), (4, 4, 4), (5, 2, 2), (6, 1, 1), (7, 10, 1)]


SEQUENCES = [
    ([5], [5]),
    ([1, 9, 4], [1, 5, 4]),
    ([1, 9, 1], [1, 5, 1]),
    ([1, 2, 3, 4], [1, 1.5, 2, 2.5]),
    ([4, 3, 2, 1], [4, 3.5, 3, 2.5]),
    ([2, 2, 2, 2], [2, 2, 2, 2]),
    ([1, 1, 2, 2, 2, 3], [1, 1, 1, 1.5, 2, 2]),
    ([0, 840], [0, 420]),
]


@pytest.mark.parametrize("limit", [2_000_000, 0])
@pytest.mark.parametrize("chunks", [1, 2, 5])
@pytest.mark.parametrize("values,expected", SEQUENCES)
def test_median_sequences(spark, values, expected, chunks, limit):
    df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "id bigint, value bigint")
    result = running_median(df, ["id"], "value", chunks=chunks, max_broadcast_rows=limit)
    got = [r["median"] for r in result.orderBy("id").collect()]
    assert got == [float(e) for e in expected]


def test_running_median_random_groups_with_nulls(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        group = rng.choice(["x", "y", None, "hot", "hot", "hot"])
        value = None if rng.random() < 0.05 else rng.randint(0, 50)
        rows.append((group, i * 3 + rng.randint(0, 2), value))
    df = spark.createDataFrame(rows, "g string, k bigint, value bigint")
    def key(r):
        return (r[0] or "", r[1])

    ref = sorted((tuple(r) for r in running_median_by_window(df, ["k"], "value", by=["g"]).collect()), key=key)
    for chunks in (1, 4, 13):
        # Broadcast starting histograms, and the cogroup path beyond the limit.
        for limit in (2_000_000, 0):
            result = running_median(df, ["k"], "value", by=["g"], chunks=chunks, max_broadcast_rows=limit)
            assert sorted((tuple(r) for r in result.collect()), key=key) == ref


def test_running_median_null_numeric_group(spark):
    rows = [(None, 1, 4), (None, 2, 8), (7, 3, 1), (None, 4, 6), (7, 5, 3), (None, 6, 2)]
    df = spark.createDataFrame(rows, "g bigint, k bigint, v bigint")
    for limit in (2_000_000, 0):
        got = sorted(
            (tuple(r) for r in running_median(df, ["k"], "v", by=["g"], chunks=2, max_broadcast_rows=limit).collect()),
            key=lambda r: r[1],
        )
        assert got == [(None, 1, 4.0), (None, 2, 6.0), (7, 3, 1.0), (None, 4, 6.0), (7, 5, 2.0), (None, 6, 5.0)]


@pytest.mark.parametrize("limit", [2_000_000, 1, 0])
def test_running_median_with_initial_histogram(spark, limit):
    df = spark.createDataFrame([(1, 3), (2, 9), (3, 1)], "id bigint, v bigint")
    start = spark.createDataFrame([(5, 2), (7, 1)], "value bigint, freq bigint")
    result = running_median(df, ["id"], "v", initial=start, chunks=2, max_broadcast_rows=limit)
    got = [r["median"] for r in result.orderBy("id").collect()]
    base = [5, 5, 7]
    assert got == [float(statistics.median(base + [3, 9, 1][: i + 1])) for i in range(3)]


def test_exact_median_and_histogram(spark):
    vals = [3, 1, 4, 1, 5, 9, 2, 6]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "cnt bigint")
    assert exact_median(df).first()["median"] == statistics.median(vals)
    assert sorted(tuple(r) for r in histogram(df).collect()) == [(1, 2), (2, 1), (3, 1), (4, 1), (5, 1), (6, 1), (9, 1)]
    empty = spark.createDataFrame([], "cnt bigint")
    assert exact_median(empty).first()["median"] is None


def test_number_rows_dense_over_shuffled_input(spark):
    words = [f"w{i:04d}" for i in range(500)]
    random.Random(3).shuffle(words)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(7)
    got = sorted((r["id"], r["word"]) for r in number_rows(df, ["word"], partitions=5).collect())
    assert got == [(i + 1, w) for i, w in enumerate(sorted(words))]
