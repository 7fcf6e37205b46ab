"""Approximate, strict, folded and merged feed jobs against their stated bounds."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata
from collections import Counter

import pytest

from tests.oracle import assert_same_rows, duckdb_rows
from textstats.plans import feed
from textstats.plans.upsert import load_days
from textstats.streaming.tables import KeptTable


def _uniques(folder):
    _, rows = duckdb_rows(folder, feed.UNIQUE_WORDS_SQL)
    return sorted(c for _, c in rows)


def _acceptable(values, m, q, e):
    n = len(values)
    below = sum(1 for v in values if v <= m)
    above = sum(1 for v in values if v >= m)
    return below >= math.ceil((q - e) * n) and above >= math.ceil((1 - q - e) * n)


def test_approx_median(spark, mid_dir):
    vals = _uniques(mid_dir)
    row = feed.feed_approx_median(spark, mid_dir).first()
    assert row["n"] == len(vals)
    assert _acceptable(vals, row["median"], 0.5, 0.005)


def test_approx_quantiles(spark, mid_dir):
    vals = _uniques(mid_dir)
    rows = feed.feed_approx_quantiles(spark, mid_dir).collect()
    assert [r["q"] for r in rows] == [round(0.1 * i, 1) for i in range(1, 10)]
    for r in rows:
        assert _acceptable(vals, r["value"], r["q"], 0.01)


def test_approx_median_per_day(spark, mid_dir):
    _, rows = duckdb_rows(
        mid_dir,
        feed.RUNNING_MEDIAN_PER_DAY_SQL.replace(
            "CAST(median(cnt) OVER (PARTITION BY day ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS median",
            "cnt",
        ),
    )
    by_day: dict = {}
    for day, _, cnt in rows:
        by_day.setdefault(day, []).append(cnt)
    got = feed.feed_approx_median_per_day(spark, mid_dir).collect()
    assert {r["day"] for r in got} == set(by_day)
    for r in got:
        assert r["n"] == len(by_day[r["day"]])
        assert _acceptable(by_day[r["day"]], r["median"], 0.5, 0.01)


def test_approx_running_median(spark, small_dir):
    assert_same_rows(feed.feed_approx_running_median(spark, small_dir), small_dir, feed.RUNNING_MEDIAN_SQL)


def test_approx_distinct_words(spark, mid_dir):
    _, rows = duckdb_rows(mid_dir, feed.TOKENS_SQL)
    exact = len({w for _, w in rows})
    got = feed.feed_approx_distinct_words(spark, mid_dir).first()
    assert got["words"] == len(rows)
    assert abs(got["distinct_words"] - exact) <= 0.02 * exact


def test_approx_distinct_words_per_day(spark, mid_dir):
    _, rows = duckdb_rows(
        mid_dir,
        r"""SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS words, count(DISTINCT word) AS d FROM (
              SELECT created_at, unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r]+')) AS word FROM tweet_feed)
            GROUP BY 1""",
    )
    exact = {d: (w, n) for d, w, n in rows}
    got = feed.feed_approx_distinct_words_per_day(spark, mid_dir).collect()
    assert {r["day"] for r in got} == set(exact)
    for r in got:
        words, distinct = exact[r["day"]]
        assert r["words"] == words
        assert abs(r["distinct_words"] - distinct) <= 0.02 * distinct


def test_approx_top_words(spark, mid_dir):
    _, rows = duckdb_rows(mid_dir, feed.WORD_COUNT_SQL)
    counts = dict(rows)
    total = sum(counts.values())
    got = {r["word"]: r["cnt"] for r in feed.feed_approx_top_words(spark, mid_dir).collect()}
    assert {w for w, c in counts.items() if c >= 0.001 * total} <= set(got)
    for w, c in got.items():
        assert counts[w] >= 0.0005 * total
        assert abs(c - counts[w]) <= 0.0001 * total


def _fold(w):
    return unicodedata.normalize("NFKD", w).encode("ascii", "ignore").decode("ascii")


def test_word_count_ascii_and_folded(spark, small_dir):
    _, rows = duckdb_rows(small_dir, feed.WORD_COUNT_SQL)
    got = sorted(tuple(r) for r in feed.feed_word_count_ascii(spark, small_dir).collect())
    assert got == sorted((w, _fold(w), c) for w, c in rows)
    merged = Counter()
    for w, c in rows:
        if _fold(w):
            merged[_fold(w)] += c
    got_folded = {r["ascii_word"]: r["cnt"] for r in feed.feed_folded_word_count(spark, small_dir).collect()}
    assert got_folded == dict(merged)


def test_word_count_upsert_is_idempotent(spark, small_dir, scratch_dir):
    out = f"{scratch_dir}/totals"
    first = feed.feed_word_count_upsert(spark, small_dir, out)
    assert_same_rows(first, small_dir, feed.WORD_COUNT_UPSERT_SQL)
    again = feed.feed_word_count_upsert(spark, small_dir, out)
    assert_same_rows(again, small_dir, feed.WORD_COUNT_UPSERT_SQL)


def test_tokens_unicode_matches_python(spark, small_dir):
    # Python's str.split() also splits on U+001C..U+001F, as the rule asks.
    _, rows = duckdb_rows(small_dir, "SELECT line_no, text FROM tweet_feed")
    expected = Counter((ln, w) for ln, t in rows for w in (t or "").split())
    got = Counter(tuple(r) for r in feed.feed_tokens_unicode(spark, small_dir).collect())
    assert got == expected


def _stop_at_log_entry(monkeypatch, number):
    """Let the writing of this log entry fail."""
    write, logged = KeptTable.write, []

    def stop(self, changes, version):
        if self.root.endswith("/log"):
            logged.append(version)
            if len(logged) == number:
                raise RuntimeError("stopped")
        write(self, changes, version)

    monkeypatch.setattr(KeptTable, "write", stop)


@pytest.mark.parametrize("number", [1, 3])
def test_word_count_upsert_after_a_stop_between_its_two_writes(spark, small_dir, scratch_dir, monkeypatch, number):
    with monkeypatch.context() as patch:
        _stop_at_log_entry(patch, number)
        with pytest.raises(RuntimeError, match="stopped"):
            feed.feed_word_count_upsert(spark, small_dir, f"{scratch_dir}/stopped")
    assert_same_rows(feed.feed_word_count_upsert(spark, small_dir, f"{scratch_dir}/stopped"), small_dir, feed.WORD_COUNT_UPSERT_SQL)


def test_daily_reports_after_a_stop_and_again(spark, small_dir, scratch_dir, monkeypatch):
    with monkeypatch.context() as patch:
        _stop_at_log_entry(patch, 3)
        with pytest.raises(RuntimeError, match="stopped"):
            feed.feed_daily_reports(spark, small_dir, f"{scratch_dir}/daily")
    for _ in range(2):
        assert_same_rows(feed.feed_daily_reports(spark, small_dir, f"{scratch_dir}/daily"), small_dir, feed.DAILY_REPORTS_SQL)


def test_merged_days_are_not_looked_at_again(spark):
    """Only ranges outside the merged days are asked for, gaps included."""
    at = [dt.datetime(2026, 5, d, 12, tzinfo=dt.timezone.utc) for d in (1, 2, 3, 5, 6, 9)] + [None]
    loads = spark.createDataFrame([(t,) for t in at], "received_at timestamp")
    days = [dt.date(2026, 5, d) for d in (2, 3, 6)]
    assert load_days(loads, set(days)) == [dt.date(2026, 5, d) for d in (1, 5, 9)]
