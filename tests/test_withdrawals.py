"""Withdrawing authors from stored reports: right after a stop, and once only."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from textstats.plans import withdrawals
from textstats.streaming.tables import KeptTable


def test_reports_without_the_busiest_author(spark, small_dir):
    assert_same_rows(withdrawals.feed_reports_without_busiest(spark, small_dir), small_dir, withdrawals.WITHDRAWN_REPORTS_SQL)
