"""Jobs over the tweet feed table (``tweet_feed.parquet`` in a folder).

A tweet is a feed row; ``line_no`` is its id and the feed's order key, text
may be null (blank). Redelivered copies are separate posts unless a job says
otherwise. Each public function takes (spark, folder) and returns a lazy
DataFrame, except jobs that must write or check before answering; those write
under the session's shared checkpoint folder and return what they wrote.

Reference SQL (DuckDB dialect) for jobs with an exact answer sits beside the
code as ``*_SQL`` constants; the test suite runs them over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textstats.functions.fold import ascii_fold
from textstats.functions.text import (
    is_non_ascii,
    utc_day,
    words,
)
from textstats.operators import approx
from textstats.operators.checks import DEFAULT_MAXSIZE, DataCheckError, first_offender
from textstats.operators.median import exact_median, histogram, running_median
from textstats.operators.numbering import number_rows
from textstats.operators.words import (
    drop_blank,
    hashtag_count,
    mention_count,
    non_ascii_word_count,
    register_tokens,
    token_stats,
    tokens,
    top_k,
    unique_words,
    word_count,
    words_per_tweet,
)
from textstats.plans import reports, upsert
from textstats.plans.workspace import output_dir
from textstats.operators.joins import join_dimension
from textstats.operators.mentions import latest_profiles, mention_counts_by_author
from textstats.sources.tables import AUTHORS_TABLE, first_copies, read_feed, read_table

MAXSIZE = DEFAULT_MAXSIZE

# Shared DuckDB prelude: posts, tokens, word counts, per-tweet distinct counts.
FEED_PRELUDE_SQL = r"""
WITH tw  AS (SELECT line_no, text FROM tweet_feed),
     tok AS (SELECT line_no, unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r]+')) AS word FROM tw),
     wc  AS (SELECT word, count(*) AS cnt FROM tok GROUP BY word),
     uw  AS (SELECT line_no, count(DISTINCT word) AS cnt FROM tok GROUP BY line_no)
"""


def _feed(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return read_feed(spark, folder).select(*cols)


def _feed_posts(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    return _feed(spark, folder, *keep, "line_no", "text")


def _day(feed: DataFrame) -> DataFrame:
    return feed.withColumn("day", utc_day("created_at"))


# --- word counts -----------------------------------------------------------

WORD_COUNT_SQL = FEED_PRELUDE_SQL + "SELECT word, cnt FROM wc"


def feed_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word over all posts: (word, cnt)."""
    return word_count(_feed_posts(spark, folder))


WORD_COUNT_SORTED_SQL = FEED_PRELUDE_SQL + "SELECT row_number() OVER (ORDER BY word) AS pos, word, cnt FROM wc"


def feed_word_count_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts in report order, numbered from 1: (pos, word, cnt)."""
    return number_rows(feed_word_count(spark, folder), ["word"], id_col="pos")


WORD_COUNT_BY_LANG_SQL = r"""
SELECT lang, word, count(*) AS cnt FROM (
  SELECT lang, unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r]+')) AS word FROM tweet_feed)
GROUP BY lang, word
"""


def feed_word_count_by_lang(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per (lang, word); null lang is its own group."""
    return word_count(_feed(spark, folder, "lang", "text"), by=["lang"])


WORD_COUNT_BY_DAY_SQL = r"""
SELECT day, word, count(*) AS cnt FROM (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS day,
         unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r]+')) AS word FROM tweet_feed)
GROUP BY day, word
"""


def feed_word_count_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per (posting day in UTC, word)."""
    return word_count(_day(_feed(spark, folder, "created_at", "text")), by=["day"])


HASHTAG_COUNT_SQL = FEED_PRELUDE_SQL + "SELECT word, sum(cnt) AS cnt FROM wc WHERE word LIKE '#_%' GROUP BY word"


def feed_hashtag_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each hashtag word, punctuation and case kept."""
    return hashtag_count(_feed_posts(spark, folder))


MENTION_COUNT_SQL = FEED_PRELUDE_SQL + "SELECT word, sum(cnt) AS cnt FROM wc WHERE word LIKE '@_%' GROUP BY word"


def feed_mention_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each mention word, punctuation and case kept."""
    return mention_count(_feed_posts(spark, folder))


TOP_WORDS_SQL = FEED_PRELUDE_SQL + """
SELECT rank, word, cnt FROM (
  SELECT row_number() OVER (ORDER BY cnt DESC, word) AS rank, word, cnt FROM wc) WHERE rank <= 100
"""


def feed_top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word: (rank, word, cnt)."""
    return top_k(feed_word_count(spark, folder), k)


TOP_HASHTAGS_PER_DAY_SQL = r"""
WITH t AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS day,
         unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r]+')) AS word FROM tweet_feed),
c AS (SELECT day, word, count(*) AS cnt FROM t WHERE word LIKE '#_%' GROUP BY day, word)
SELECT day, rank, word, cnt FROM (
  SELECT day, row_number() OVER (PARTITION BY day ORDER BY cnt DESC, word) AS rank, word, cnt FROM c)
WHERE rank <= 10
"""


def feed_top_hashtags_per_day(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent hashtag words of each posting day: (day, rank, word, cnt)."""
    counts = hashtag_count(_day(_feed(spark, folder, "created_at", "text")), by=["day"])
    return top_k(counts, k, by=["day"])


WORD_COUNT_DEDUP_SQL = r"""
WITH kept AS (SELECT text FROM (
    SELECT text, row_number() OVER (PARTITION BY tweet_id ORDER BY line_no) AS rn FROM tweet_feed) WHERE rn = 1)
SELECT word, count(*) AS cnt FROM (
  SELECT unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r]+')) AS word FROM kept) GROUP BY word
"""


def feed_word_count_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over the first copy of each tweet id only."""
    feed = _feed(spark, folder, "tweet_id", "line_no", "text")
    return word_count(first_copies(feed))


# --- tokens and per-tweet counts ---------------------------------------------

TOKENS_SQL = FEED_PRELUDE_SQL + "SELECT line_no, word FROM tok"


def feed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word occurrence: (line_no, word)."""
    return tokens(_feed_posts(spark, folder), "line_no")


def feed_tokens_unicode(spark: SparkSession, folder: str) -> DataFrame:
    """Word occurrences split on Unicode whitespace: (line_no, word)."""
    return tokens(_feed_posts(spark, folder), "line_no", unicode=True)


TOKEN_VIEW_NAME = "tweet_tokens"
TOKEN_VIEW_SQL = FEED_PRELUDE_SQL + "SELECT line_no, count(*) AS n_words FROM tok GROUP BY line_no"


def feed_token_view(spark: SparkSession, folder: str) -> DataFrame:
    """Register the kept token table as ``tweet_tokens`` and query it with SQL."""
    register_tokens(_feed_posts(spark, folder), TOKEN_VIEW_NAME, "line_no")
    return spark.sql(f"SELECT line_no, count(*) AS n_words FROM {TOKEN_VIEW_NAME} GROUP BY line_no")


DROP_BLANK_SQL = r"SELECT line_no, text FROM tweet_feed WHERE regexp_matches(coalesce(text, ''), '[^ \t\n\x0B\f\r]')"


def feed_drop_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Posts with at least one word: (line_no, text) unchanged."""
    return drop_blank(_feed_posts(spark, folder))


UNIQUE_WORDS_SQL = FEED_PRELUDE_SQL + "SELECT line_no, cnt FROM uw"


def feed_unique_words(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct words per tweet with a word: (line_no, cnt)."""
    return unique_words(_feed_posts(spark, folder), "line_no")


TOKEN_STATS_SQL = FEED_PRELUDE_SQL + """
SELECT line_no, count(*) AS n_words, count(DISTINCT word) AS n_unique FROM tok GROUP BY line_no
"""


def feed_token_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per tweet with a word: (line_no, n_words, n_unique)."""
    return token_stats(_feed_posts(spark, folder), "line_no")


NUMBERED_ROWS_SQL = "SELECT row_number() OVER (ORDER BY line_no) AS id, line_no, text FROM tweet_feed"


def feed_numbered_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row ranked densely from 1 by line_no: (id, line_no, text)."""
    return number_rows(_feed_posts(spark, folder), ["line_no"], id_col="id", stored=True)


# --- histogram and medians ---------------------------------------------------

HISTOGRAM_SQL = FEED_PRELUDE_SQL + "SELECT cnt AS value, count(*) AS freq FROM uw GROUP BY cnt"


def feed_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many posts have each distinct-word count: (value, freq)."""
    return histogram(feed_unique_words(spark, folder), "cnt")


HISTOGRAM_BY_LANG_SQL = r"""
WITH uw AS (
  SELECT lang, line_no, count(DISTINCT word) AS cnt FROM (
    SELECT lang, line_no, unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r]+')) AS word FROM tweet_feed)
  GROUP BY lang, line_no)
SELECT lang, cnt AS value, count(*) AS freq FROM uw GROUP BY lang, cnt
"""


def feed_histogram_by_lang(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of distinct-word counts per language: (lang, value, freq)."""
    uw = unique_words(_feed_posts(spark, folder, "lang"), "line_no", keep=["lang"])
    return histogram(uw, "cnt", by=["lang"])


EXACT_MEDIAN_SQL = FEED_PRELUDE_SQL + "SELECT CAST(median(cnt) AS DOUBLE) AS median FROM uw"


def feed_exact_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of distinct-word counts over all posts with a word."""
    return exact_median(feed_unique_words(spark, folder), "cnt")


RUNNING_MEDIAN_SQL = FEED_PRELUDE_SQL + """
SELECT line_no, CAST(median(cnt) OVER (ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS median FROM uw
"""


def feed_running_median(spark: SparkSession, folder: str) -> DataFrame:
    """After each tweet with a word, the exact median so far: (line_no, median)."""
    return running_median(feed_unique_words(spark, folder), ["line_no"], "cnt")


RUNNING_MEDIAN_PER_USER_SQL = r"""
WITH uw AS (
  SELECT user_id, line_no, count(DISTINCT word) AS cnt FROM (
    SELECT user_id, line_no, unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r]+')) AS word FROM tweet_feed)
  GROUP BY user_id, line_no)
SELECT user_id, line_no,
       CAST(median(cnt) OVER (PARTITION BY user_id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS median
FROM uw
"""


def feed_running_median_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Running median within each author's posts: (user_id, line_no, median)."""
    uw = unique_words(_feed_posts(spark, folder, "user_id"), "line_no", keep=["user_id"])
    return running_median(uw, ["line_no"], "cnt", by=["user_id"])


RUNNING_MEDIAN_PER_LANG_SQL = r"""
WITH uw AS (
  SELECT lang, line_no, count(DISTINCT word) AS cnt FROM (
    SELECT lang, line_no, unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r]+')) AS word FROM tweet_feed)
  GROUP BY lang, line_no)
SELECT lang, line_no,
       CAST(median(cnt) OVER (PARTITION BY lang ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS median
FROM uw
"""


def feed_running_median_per_lang(spark: SparkSession, folder: str) -> DataFrame:
    """Running median within each language (null its own): (lang, line_no, median)."""
    uw = unique_words(_feed_posts(spark, folder, "lang"), "line_no", keep=["lang"])
    return running_median(uw, ["line_no"], "cnt", by=["lang"])


RUNNING_MEDIAN_PER_DAY_SQL = r"""
WITH uw AS (
  SELECT day, line_no, count(DISTINCT word) AS cnt FROM (
    SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, line_no,
           unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r]+')) AS word FROM tweet_feed)
  GROUP BY day, line_no)
SELECT day, line_no,
       CAST(median(cnt) OVER (PARTITION BY day ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS median
FROM uw
"""


def feed_running_median_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Running median restarting on each UTC posting day: (day, line_no, median)."""
    feed = _day(_feed(spark, folder, "created_at", "line_no", "text"))
    uw = unique_words(feed, "line_no", keep=["day"])
    return running_median(uw, ["line_no"], "cnt", by=["day"])


RUNNING_MEDIAN_BY_CREATED_SQL = r"""
WITH uw AS (
  SELECT line_no, created_at, count(DISTINCT word) AS cnt FROM (
    SELECT line_no, created_at,
           unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r]+')) AS word FROM tweet_feed)
  GROUP BY line_no, created_at)
SELECT line_no, created_at,
       CAST(median(cnt) OVER (ORDER BY created_at, line_no ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS median
FROM uw
"""


def feed_running_median_by_created(spark: SparkSession, folder: str) -> DataFrame:
    """Running median in posting-time order, ties by line_no: (line_no, created_at, median)."""
    uw = unique_words(_feed_posts(spark, folder, "created_at"), "line_no", keep=["created_at"])
    med = running_median(uw, ["created_at", "line_no"], "cnt")
    return med.select("line_no", "created_at", "median")


RUNNING_MEDIAN_DEDUP_SQL = r"""
WITH kept AS (SELECT line_no, text FROM (
    SELECT line_no, text, row_number() OVER (PARTITION BY tweet_id ORDER BY line_no) AS rn FROM tweet_feed) WHERE rn = 1),
uw AS (SELECT line_no, count(DISTINCT word) AS cnt FROM (
    SELECT line_no, unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r]+')) AS word FROM kept)
  GROUP BY line_no)
SELECT line_no, CAST(median(cnt) OVER (ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS median FROM uw
"""


def feed_running_median_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Running median over first copies only: (line_no, median)."""
    kept = first_copies(_feed(spark, folder, "tweet_id", "line_no", "text"))
    return running_median(unique_words(kept, "line_no"), ["line_no"], "cnt")


RUNNING_MEDIAN_TOKEN_COUNT_SQL = FEED_PRELUDE_SQL + """,
wn AS (SELECT line_no, count(*) AS cnt FROM tok GROUP BY line_no)
SELECT line_no, CAST(median(cnt) OVER (ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS median FROM wn
"""


def feed_running_median_token_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running median of words per tweet (repeats counted): (line_no, median)."""
    return running_median(words_per_tweet(_feed_posts(spark, folder), "line_no"), ["line_no"], "cnt")


# --- approximate answers -----------------------------------------------------


def feed_approx_median(spark: SparkSession, folder: str) -> DataFrame:
    """(n, median): exact count of posts with words and a median within 0.5% of rank."""
    return approx.approx_median(feed_unique_words(spark, folder), "cnt", rank_error=0.005)


def feed_approx_running_median(spark: SparkSession, folder: str) -> DataFrame:
    """Running median with at most 1% rank error: (line_no, median)."""
    return approx.approx_running_median(feed_unique_words(spark, folder), ["line_no"], "cnt", rank_error=0.01)


def feed_approx_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Deciles 0.1..0.9 of distinct-word counts within 1% of rank: (q, value)."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    return approx.approx_quantiles(feed_unique_words(spark, folder), "cnt", qs, rank_error=0.01)


def feed_approx_median_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """(day, n, median) per posting day, median within 1% of rank."""
    feed = _day(_feed(spark, folder, "created_at", "line_no", "text"))
    uw = unique_words(feed, "line_no", keep=["day"])
    return approx.approx_median(uw, "cnt", by=["day"], rank_error=0.01)


def feed_approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """(distinct_words, words): a sketch estimate of distinct words and the exact occurrences."""
    toks = _feed_posts(spark, folder).select(F.explode(words("text")).alias("word"))
    return approx.approx_distinct(toks, "word", rel_error=0.02)


def feed_approx_distinct_words_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """(day, words, distinct_words) per posting day."""
    feed = _day(_feed(spark, folder, "created_at", "text"))
    toks = feed.select("day", F.explode(words("text")).alias("word"))
    return approx.approx_distinct(toks, "word", by=["day"], rel_error=0.02).select("day", "words", "distinct_words")


def feed_approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words with at least 0.1% of all occurrences, with their approximate counts."""
    toks = _feed_posts(spark, folder).select(F.explode(words("text")).alias("word"))
    return approx.heavy_hitters(toks, "word", support=0.001)


# --- input checks -------------------------------------------------------------

OUT_OF_RANGE_SQL = FEED_PRELUDE_SQL + f"SELECT line_no, cnt FROM uw WHERE cnt NOT BETWEEN 0 AND {MAXSIZE}"


def out_of_range(unique: DataFrame, maxsize: int = MAXSIZE) -> DataFrame:
    return unique.where(~F.col("cnt").between(0, maxsize))


def feed_out_of_range(spark: SparkSession, folder: str, maxsize: int = MAXSIZE) -> DataFrame:
    """Posts whose distinct-word count is outside 0..maxsize: (line_no, cnt)."""
    return out_of_range(feed_unique_words(spark, folder), maxsize)


def feed_out_of_range_strict(spark: SparkSession, folder: str, maxsize: int = MAXSIZE) -> DataFrame:
    """The unique-word counts, but fail first when any lies outside 0..maxsize."""
    unique = feed_unique_words(spark, folder)
    bad = first_offender(out_of_range(unique, maxsize))
    if bad is not None:
        raise DataCheckError(
            f"distinct-word count {bad['cnt']} of line_no {bad['line_no']} is outside 0..{maxsize}"
        )
    return unique


NON_ASCII_SQL = r"SELECT line_no FROM tweet_feed WHERE regexp_matches(text, '[^\x00-\x7F]')"


def feed_non_ascii(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose text holds a character above U+007F: (line_no)."""
    return read_feed(spark, folder).where(is_non_ascii("text")).select("line_no")


NON_ASCII_WORDS_SQL = FEED_PRELUDE_SQL + r"SELECT word, cnt FROM wc WHERE regexp_matches(word, '[^\x00-\x7F]')"


def feed_non_ascii_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words holding a character above U+007F, with occurrences: (word, cnt)."""
    return non_ascii_word_count(_feed_posts(spark, folder))


def feed_non_ascii_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The word counts, but fail first when any word holds a non-ASCII character."""
    feed = _feed_posts(spark, folder)
    # Split first: a pattern that looks for the word would retry every ASCII word from each of its letters.
    offenders = F.filter(words("text"), is_non_ascii)
    probe = feed.where(is_non_ascii("text")).select("line_no", F.get(offenders, F.lit(0)).alias("word"))
    bad = first_offender(probe)
    if bad is not None:
        raise DataCheckError(f"non-ASCII word {bad['word']!r} in line_no {bad['line_no']}")
    return word_count(feed)


# --- ASCII folding ---------------------------------------------------------------


def feed_word_count_ascii(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts with each word's ASCII fold beside it: (word, ascii_word, cnt).

    Folding runs once per distinct word; all-ASCII words fold to themselves
    without leaving the JVM.
    """
    counts = feed_word_count(spark, folder)
    plain = counts.where(~is_non_ascii("word")).select("word", F.col("word").alias("ascii_word"), "cnt")
    other = counts.where(is_non_ascii("word")).select("word", ascii_fold("word").alias("ascii_word"), "cnt")
    return plain.unionByName(other)


def feed_folded_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Counts merged by non-empty ASCII fold: (ascii_word, cnt)."""
    folded = feed_word_count_ascii(spark, folder).where(F.col("ascii_word") != "")
    return folded.groupBy("ascii_word").agg(F.sum("cnt").cast("long").alias("cnt"))


# --- reports and written outputs -----------------------------------------------

WORD_COUNT_REPORT_SQL = FEED_PRELUDE_SQL + r""",
wd AS (SELECT CAST(max(length(word)) AS INTEGER) AS wl, CAST(max(length(CAST(cnt AS VARCHAR))) AS INTEGER) AS cl FROM wc)
SELECT row_number() OVER (ORDER BY word) AS pos,
       concat(rpad(word, wl + 1, ' '), '    ', lpad(CAST(cnt AS VARCHAR), cl + 1, ' ')) AS line
FROM wc, wd
"""

RUNNING_MEDIAN_REPORT_SQL = FEED_PRELUDE_SQL + r""",
rm AS (SELECT line_no, median(cnt) OVER (ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS median FROM uw)
SELECT row_number() OVER (ORDER BY line_no) AS pos, printf('%.2f', median) AS line FROM rm
"""

REPORT_WIDTHS_SQL = FEED_PRELUDE_SQL + """
SELECT CAST(coalesce(max(length(word)), 0) AS INTEGER) AS wl,
       CAST(coalesce(max(length(CAST(cnt AS VARCHAR))), 0) AS INTEGER) AS cl FROM wc
"""

TABLE_REPORTS_SQL = (
    "SELECT 'words' AS report, pos, line FROM (" + WORD_COUNT_REPORT_SQL + ") "
    "UNION ALL SELECT 'median' AS report, pos, line FROM (" + RUNNING_MEDIAN_REPORT_SQL + ")"
)


def feed_report_widths(spark: SparkSession, folder: str) -> DataFrame:
    """(wl, cl) of the word-count report."""
    return reports.report_widths(feed_word_count(spark, folder))


def feed_word_count_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the word-count report as text and return its lines: (pos, line)."""
    out = out or output_dir(spark, "word-count-report")
    return reports.write_word_count_report(feed_word_count(spark, folder), out)


def feed_running_median_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the running-median report as text and return its lines: (pos, line)."""
    out = out or output_dir(spark, "median-report")
    return reports.write_median_report(unique_words(read_feed(spark, folder), "line_no"), "line_no", out)


def feed_table_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Both reports from the feed table with line_no as the order key: (report, pos, line)."""
    out = out or output_dir(spark, "table-reports")
    feed = read_feed(spark, folder)
    if feed.isEmpty():
        raise DataCheckError(f"the tweet table in {folder} has no rows")
    return reports.write_reports(word_count(feed), unique_words(feed, "line_no"), words_path=f"{out}/words", median_path=f"{out}/median", id_col="line_no")


def feed_dedup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the feed with one row (the first copy) per tweet_id and return it."""
    out = out or output_dir(spark, "dedup-feed")
    first_copies(read_feed(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


DEDUP_FEED_SQL = """
SELECT line_no, tweet_id, user_id, created_at, received_at, lang, source, text FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY line_no) AS rn FROM tweet_feed) WHERE rn = 1
"""


WORD_COUNT_UPSERT_SQL = r"""
SELECT word, count(*) AS cnt, min(day) AS first_day, max(day) AS last_day FROM (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS day,
         unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r]+')) AS word FROM tweet_feed)
GROUP BY word
"""


def feed_word_count_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the feed's daily loads (by received_at date) into a totals table, in date order.

    Each load is merged once; running the job again over the same table
    changes nothing. Returns (word, cnt, first_day, last_day).
    """
    out = out or output_dir(spark, "word-count-totals")
    return upsert.merge_daily_loads(spark, read_feed(spark, folder).select("received_at", "text"), out)


DAILY_REPORTS_SQL = (
    "SELECT 'words' AS report, pos, line FROM (" + WORD_COUNT_REPORT_SQL + ") UNION ALL "
    "SELECT 'median' AS report, pos, line FROM (" + FEED_PRELUDE_SQL + r""",
days AS (SELECT line_no, cnt, CAST(timezone('UTC', received_at) AS DATE) AS day FROM uw JOIN tweet_feed USING (line_no)),
rm AS (SELECT day, line_no, median(cnt) OVER (ORDER BY day, line_no ROWS UNBOUNDED PRECEDING) AS median FROM days)
SELECT row_number() OVER (ORDER BY day, line_no) AS pos, printf('%.2f', median) AS line FROM rm)
"""
)


def feed_daily_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bring both reports up to date with each daily load (by received_at date), in date order.

    A load is read once: word totals and the histogram of distinct-word counts
    carry over from the loads before. Loads merged by an earlier run into the same
    ``out`` are skipped. Returns (report, pos, line) after the last load.
    """
    out = out or output_dir(spark, "daily-reports")
    return upsert.update_daily_reports(spark, read_feed(spark, folder).select("line_no", "received_at", "text"), out)


MENTION_AUTHORS_SQL = r"""
WITH tok AS (SELECT unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r]+')) AS word FROM tweet_feed),
m AS (SELECT lower(regexp_extract(word, '^@([A-Za-z0-9_]+)', 1)) AS h, count(*) AS n
      FROM tok WHERE word LIKE '@_%' GROUP BY 1),
names AS (SELECT DISTINCT user_id, lower(handle) AS h FROM authors),
latest AS (SELECT user_id, handle FROM (
    SELECT user_id, handle, row_number() OVER (PARTITION BY user_id ORDER BY snapshot_at DESC, handle) AS rn
    FROM authors) WHERE rn = 1)
SELECT l.user_id, l.handle, CAST(sum(m.n) AS BIGINT) AS mentions
FROM m JOIN names USING (h) JOIN latest l USING (user_id)
WHERE m.h <> ''
GROUP BY l.user_id, l.handle
"""


def feed_mention_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions per author, matching handles case-insensitively: (user_id, handle, mentions)."""
    posts = _feed(spark, folder, "text")
    return mention_counts_by_author(posts, read_table(spark, folder, AUTHORS_TABLE))


WORD_COUNT_BY_AUTHOR_LANG_SQL = r"""
WITH latest AS (SELECT user_id, profile_lang FROM (
    SELECT user_id, profile_lang, row_number() OVER (PARTITION BY user_id ORDER BY snapshot_at DESC, handle) AS rn
    FROM authors) WHERE rn = 1),
tok AS (SELECT user_id, unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r]+')) AS word FROM tweet_feed)
SELECT l.profile_lang, t.word, count(*) AS cnt
FROM tok t LEFT JOIN latest l USING (user_id)
GROUP BY l.profile_lang, t.word
"""


def feed_word_count_by_author_lang(spark: SparkSession, folder: str) -> DataFrame:
    """Word occurrences per author profile language: (profile_lang, word, cnt).

    The profile language is the one of the author's latest snapshot; posts of
    authors without a snapshot or without a profile language count under a
    null profile_lang. Posts get their language before they are cut into words,
    so tasks count words per language, of which there are far fewer than words
    per author.
    """
    profiles = latest_profiles(read_table(spark, folder, AUTHORS_TABLE)).select("user_id", "profile_lang")
    return word_count(join_dimension(_feed(spark, folder, "user_id", "text"), profiles, ["user_id"], "left"), by=["profile_lang"])


RUNNING_MEDIAN_PER_SOURCE_SQL = r"""
WITH uw AS (
  SELECT source, line_no, count(DISTINCT word) AS cnt FROM (
    SELECT source, line_no, unnest(regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r]+')) AS word FROM tweet_feed)
  GROUP BY source, line_no)
SELECT source, line_no,
       CAST(median(cnt) OVER (PARTITION BY source ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS median
FROM uw
"""


def feed_running_median_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Running median within each posting client (null its own): (source, line_no, median).

    One automated client carries a large share of the feed; like any hot
    group it is cut across many slices of the running median.
    """
    uw = unique_words(_feed_posts(spark, folder, "source"), "line_no", keep=["source"])
    return running_median(uw, ["line_no"], "cnt", by=["source"])
