"""Word-level operators over a table of posts.

A tweet table is any DataFrame with a unique order key (``id_col``) and a text
column. Null text is blank. All operators are lazy DataFrame transformations
made of built-in expressions: tokenising is a generator in the scan stage,
counting is a partial (map-side) hash aggregate followed by one shuffle on the
word, so very common words are pre-summed per task before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textstats.functions.text import (
    distinct_word_count,
    has_word,
    is_hashtag,
    is_mention,
    is_non_ascii,
    word_occurrences,
    words,
)


def tokens(posts: DataFrame, id_col: str = "id", text_col: str = "text", *, unicode: bool = False) -> DataFrame:
    """One row per word occurrence: (id_col, word). Blank posts give no row.

    ``unicode=True`` splits on every Unicode whitespace character instead of
    the six ASCII ones.
    """
    split = words(text_col, unicode=unicode)
    return posts.select(F.col(id_col), F.explode(split).alias("word"))


def drop_blank(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Keep only posts with at least one word; all columns and ids unchanged."""
    return posts.where(has_word(text_col))


def word_count(posts: DataFrame, text_col: str = "text", by: Sequence[str] = (), *, unicode: bool = False) -> DataFrame:
    """Occurrences of each word, optionally per group: (*by, word, cnt). ``unicode`` as in :func:`tokens`."""
    by = list(by)
    split = words(text_col, unicode=unicode)
    return (
        posts.select(*by, F.explode(split).alias("word"))
        .groupBy(*by, "word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def count_words(token_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each word in an existing token table: (*by, word, cnt)."""
    by = list(by)
    return token_rows.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def hashtag_count(posts: DataFrame, text_col: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each hashtag word ('#' plus at least one character)."""
    by = list(by)
    toks = posts.select(*by, F.explode(words(text_col)).alias("word")).where(is_hashtag("word"))
    return count_words(toks, by)


def mention_count(posts: DataFrame, text_col: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each mention word ('@' plus at least one character)."""
    by = list(by)
    toks = posts.select(*by, F.explode(words(text_col)).alias("word")).where(is_mention("word"))
    return count_words(toks, by)


def non_ascii_word_count(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of each word holding a character above U+007F.

    Posts whose whole text is ASCII are skipped before tokenising.
    """
    toks = (
        posts.where(is_non_ascii(text_col))
        .select(F.explode(words(text_col)).alias("word"))
        .where(is_non_ascii("word"))
    )
    return count_words(toks)


def unique_words(
    posts: DataFrame, id_col: str = "id", text_col: str = "text", keep: Sequence[str] = (), *, unicode: bool = False
) -> DataFrame:
    """Distinct words per tweet with at least one word: (*keep, id_col, cnt).

    Computed on each row's word array, so it needs no shuffle at all. Blank
    posts are filtered with a cheap character test before tokenising. ``unicode`` as in
    :func:`tokens`.
    """
    found = drop_blank(posts, text_col).select(*keep, F.col(id_col), distinct_word_count(text_col, unicode=unicode).alias("cnt"))
    return found.where("cnt > 0") if unicode else found


def token_stats(posts: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """Per tweet with a word: (id_col, n_words, n_unique); no shuffle."""
    arr = words(text_col)
    return (
        drop_blank(posts, text_col)
        .select(F.col(id_col), arr.alias("_w"))
        .select(
            F.col(id_col),
            F.size("_w").cast("long").alias("n_words"),
            F.size(F.array_distinct("_w")).cast("long").alias("n_unique"),
        )
    )


def words_per_tweet(posts: DataFrame, id_col: str = "id", text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Word occurrences per tweet with at least one word: (*keep, id_col, cnt)."""
    return drop_blank(posts, text_col).select(*keep, F.col(id_col), word_occurrences(text_col).alias("cnt"))


def register_tokens(
    posts: DataFrame, view_name: str, id_col: str = "id", text_col: str = "text", *, keep: bool = True
) -> DataFrame:
    """Build the token table once, optionally keep it, and register it as a temp view.

    Later SQL (``spark.sql(f"select ... from {view_name}")``) reads the kept
    table instead of re-tokenising. Returns the token DataFrame; call
    ``unpersist()`` on it when done.
    """
    if not view_name or not view_name.replace("_", "").isalnum():
        raise ValueError(f"invalid view name: {view_name!r}")
    spark = posts.sparkSession
    if spark.catalog.tableExists(view_name):
        # Release a table kept under the same name by an earlier call.
        spark.catalog.uncacheTable(view_name)
    toks = tokens(posts, id_col, text_col)
    if keep:
        toks = toks.persist()
    toks.createOrReplaceTempView(view_name)
    return toks


def top_k(counts: DataFrame, k: int, by: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the highest ``cnt`` per group, ties by word ascending.

    Spark plans ``row_number() <= k`` as a per-task group limit before the
    shuffle, so each task forwards at most ``k`` rows per group.
    """
    by = list(by)
    if not by:
        # Global top-k: each task keeps its best k rows, the merge sees at most
        # tasks * k rows (TakeOrderedAndProject); ranking k rows is trivial.
        best = counts.orderBy(F.col("cnt").desc(), F.col("word").asc()).limit(k)
        w = Window.orderBy(F.col("cnt").desc(), F.col("word").asc())
        return best.select(F.row_number().over(w).cast("long").alias(rank_col), "word", "cnt")
    w = Window.partitionBy(*by).orderBy(F.col("cnt").desc(), F.col("word").asc())
    return (
        counts.withColumn(rank_col, F.row_number().over(w).cast("long"))
        .where(F.col(rank_col) <= k)
        .select(*by, rank_col, "word", "cnt")
    )
