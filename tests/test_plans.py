"""Physical plans have the intended shape: pruned scans, no Python or shuffle where none is needed."""

from __future__ import annotations

from textstats.plans import feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_is_jvm_only_with_partial_aggregation(spark, small_dir):
    plan = _plan(feed.feed_word_count(spark, small_dir))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "partial_count" in plan
    assert "ReadSchema: struct<text:string>" in plan


def test_unique_words_needs_no_shuffle(spark, small_dir):
    plan = _plan(feed.feed_unique_words(spark, small_dir).select("line_no", "cnt"))
    assert "Python" not in plan
    assert "Exchange" not in plan
    assert "ReadSchema: struct<line_no:bigint,text:string>" in plan


def test_filters_reach_the_scan(spark, small_dir):
    plan = _plan(feed.feed_non_ascii(spark, small_dir))
    assert "PushedFilters: [IsNotNull(text)]" in plan
    assert "ReadSchema: struct<line_no:bigint,text:string>" in plan


def test_top_words_keeps_k_rows_per_task(spark, small_dir):
    plan = _plan(feed.feed_top_words(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_words_by_author_language_are_not_counted_per_author(spark, small_dir):
    plan = _plan(feed.feed_word_count_by_author_lang(spark, small_dir))
    assert "partial_count" in plan
    assert "keys=[user_id" not in plan
