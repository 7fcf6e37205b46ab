"""Column expressions for splitting tweet text into words.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters other than the six ASCII whitespace
# characters: space, tab, line feed, vertical tab, form feed, carriage return.
# No-break and ideographic spaces are therefore part of words.
WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"

# One character of a word; a text matching it has at least one word.
WORD_CHAR_PATTERN = r"[^ \t\n\x0B\f\r]"

# Unicode-aware words: Java's (?U)\s is the Unicode White_Space property; the
# four information separators U+001C to U+001F are also treated as spaces.
UNICODE_WORD_PATTERN = r"(?U)[^\s\x1C-\x1F]+"

# Any character above U+007F.
NON_ASCII_PATTERN = r"[^\x00-\x7F]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: str | Column, *, unicode: bool = False) -> Column:
    """Array of the words of ``text``, in order, repeats kept; empty for null. ``unicode`` splits on Unicode whitespace."""
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(UNICODE_WORD_PATTERN if unicode else WORD_PATTERN), 0)


def has_word(text: str | Column) -> Column:
    """True when ``text`` holds at least one word; false for null or blank."""
    return F.coalesce(_col(text).rlike(WORD_CHAR_PATTERN), F.lit(False))


def distinct_word_count(text: str | Column, *, unicode: bool = False) -> Column:
    """Number of distinct words (compared by code point) as a long."""
    return F.size(F.array_distinct(words(text, unicode=unicode))).cast("long")


def word_occurrences(text: str | Column) -> Column:
    """Number of words, repeats counted, as a long."""
    return F.size(words(text)).cast("long")


def is_non_ascii(text: str | Column) -> Column:
    """True when ``text`` holds a character above U+007F; null for null."""
    return _col(text).rlike(NON_ASCII_PATTERN)


def is_hashtag(word: str | Column) -> Column:
    """A word that starts with '#' and has at least one more character."""
    w = _col(word)
    return w.startswith("#") & (F.length(w) > 1)


def is_mention(word: str | Column) -> Column:
    """A word that starts with '@' and has at least one more character."""
    w = _col(word)
    return w.startswith("@") & (F.length(w) > 1)


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400 * 1_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))
