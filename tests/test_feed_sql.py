"""Every feed job with an exact answer equals its reference SQL on the same tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from textstats.plans import feed


@pytest.mark.parametrize(
    "job,sql",
    [
        (feed.feed_word_count, feed.WORD_COUNT_SQL),
        (feed.feed_running_median, feed.RUNNING_MEDIAN_SQL),
        (feed.feed_running_median_per_user, feed.RUNNING_MEDIAN_PER_USER_SQL),
        (feed.feed_running_median_by_created, feed.RUNNING_MEDIAN_BY_CREATED_SQL),
        (feed.feed_word_count_report, feed.WORD_COUNT_REPORT_SQL),
        (feed.feed_mention_authors, feed.MENTION_AUTHORS_SQL),
        (feed.feed_running_median_per_source, feed.RUNNING_MEDIAN_PER_SOURCE_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_feed_job_matches_sql_mid(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), mid_dir, sql)
