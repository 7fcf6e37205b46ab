"""Mentions and profile languages joined from author snapshots, on rows built here."""

from __future__ import annotations

import datetime as dt
from textstats.operators.mentions import mention_counts_by_author

# Made-up handles and profiles for the test.
AUTHORS = [
    (1, "Alice_1", "en", dt.datetime(2026, 1, 1)),
    (1, "alice_new", "en", dt.datetime(2026, 3, 1)),  # renamed later
    (2, "BOB", None, dt.datetime(2026, 1, 1)),
    (2, "BOB", None, dt.datetime(2026, 1, 1)),  # an identical copy
    (3, "carol", "fr", dt.datetime(2026, 2, 1)),
]
POSTS = [
    (1, "hi @alice_1: and @ALICE_NEW!"),
    (2, "@bob @Bob, @bob."),
    (3, "@nobody here @ and @@x"),
    (4, None),
    (5, "RT @carol: hello @carol"),
]


def test_mentions_resolve_any_case_and_old_handles(spark):
    authors = spark.createDataFrame(AUTHORS, "user_id bigint, handle string, profile_lang string, snapshot_at timestamp")
    posts = spark.createDataFrame(POSTS, "line_no bigint, text string")
    got = sorted(tuple(r) for r in mention_counts_by_author(posts, authors).collect())
    assert got == [(1, "alice_new", 2), (2, "BOB", 3), (3, "carol", 2)]
