"""Mentions resolved to authors.

A mention word ('@' plus more) names an author by handle, in any letter case
and with punctuation attached ('@Name:'). The handle is the leading run of
letters, digits and '_' after the '@'. Mentions are counted per lower-cased
handle first (a partial aggregate, so a handle mentioned millions of times
is one row per task before the shuffle); only then are they joined to the
authors' handles, one row per (author, lower-cased handle) over all profile
snapshots, so a mention of an earlier handle still finds its author. Both
join sides grow with the number of authors, never with the number of posts;
Spark's adaptive planner broadcasts a side when its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textstats.functions.text import is_mention, words

HANDLE_PATTERN = r"^@([A-Za-z0-9_]+)"


def mentioned_handles(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """(handle_key, mentions): lower-cased handles with their mention counts."""
    toks = posts.select(F.explode(words(text_col)).alias("word")).where(is_mention("word"))
    keys = toks.select(F.lower(F.regexp_extract("word", HANDLE_PATTERN, 1)).alias("handle_key"))
    return keys.where(F.col("handle_key") != "").groupBy("handle_key").agg(F.count(F.lit(1)).alias("mentions"))


def latest_profiles(authors: DataFrame) -> DataFrame:
    """One row per author: the latest snapshot (identical duplicate snapshots collapse)."""
    w = Window.partitionBy("user_id").orderBy(F.col("snapshot_at").desc(), F.col("handle").asc())
    return authors.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def mention_counts_by_author(posts: DataFrame, authors: DataFrame, text_col: str = "text") -> DataFrame:
    """(user_id, handle, mentions): mentions of each author under any of their handles.

    ``handle`` is the author's latest handle. Authors never mentioned are
    left out; a handle shared (case-insensitively) by two authors counts for
    both.
    """
    names = authors.select("user_id", F.lower("handle").alias("handle_key")).distinct()
    per_author = (
        mentioned_handles(posts, text_col)
        .join(names, "handle_key")
        .groupBy("user_id")
        .agg(F.sum("mentions").cast("long").alias("mentions"))
    )
    latest = latest_profiles(authors).select("user_id", "handle")
    return per_author.join(latest, "user_id").select("user_id", "handle", "mentions")


def author_links(posts: DataFrame, authors: DataFrame, text_col: str = "text") -> DataFrame:
    """Distinct (a, b): a post of author ``a`` mentions a handle that another author ``b`` has in any snapshot."""
    words_of = posts.select("user_id", F.explode(words(text_col)).alias("word")).where(is_mention("word"))
    named = words_of.select(F.col("user_id").alias("a"), F.lower(F.regexp_extract("word", HANDLE_PATTERN, 1)).alias("handle_key")).distinct()
    names = authors.select(F.col("user_id").alias("b"), F.lower("handle").alias("handle_key")).distinct()
    return named.join(names, "handle_key").where("a != b").select("a", "b").distinct()
