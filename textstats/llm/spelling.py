"""Group spelling variants: words one edit apart, and the form most texts use.

One inserted, deleted or replaced letter changes the multiset of a word's
letters in at most two places. Seen as a binary vector (first a, second a,
first b, ...), two such words have a Hamming distance of at most two. Letters
are dealt to eight parts; whatever two places differ, the letters in at least
six parts agree. So each word is listed under its letters in every
choice of six parts, words with an equal list entry are joined, and the join
verifies each pair by its vectors and then by its edit distance.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textstats.llm.scratch import Scratch

#: A word is a run of these letters; of them only A-Z have their case folded.
LETTERS = r"[A-Za-zÀ-ÿ]+"
_PARTS = 8


def letter_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of letters in the texts, A-Z in lower case; null texts have none."""
    text = F.translate(F.col("text").cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit(LETTERS), 0)).alias("word"))


def _vector(letters: Column) -> Column:
    """Bits for the first and the second of each letter a-z in a word's sorted letters."""
    bits = [
        F.when(F.instr(letters, letter * copies) > 0, F.lit(1 << (26 * copies - 26 + place))).otherwise(F.lit(0))
        for place, letter in enumerate("abcdefghijklmnopqrstuvwxyz")
        for copies in (1, 2)
    ]
    return reduce(Column.bitwiseOR, bits).cast("long")


def _part(number: int) -> Column:
    return F.array_join(F.filter("letters", lambda c: F.ascii(c) % _PARTS == number), "")


def _end(word: Column) -> Column:
    """The first two letters as a number, or 0 for fewer than five letters.

    An edit leaves two letters at the start or at the end of longer words as they were.
    """
    return F.when(F.char_length(word) >= 5, F.ascii(word) * (1 << 21) + F.ascii(F.substring(word, 2, 1))).otherwise(0).cast("long")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (word, n) exactly one inserted, deleted or replaced code point apart.

    Returns (word, near, near_n), each pair in both directions. Words must be distinct.
    """
    letters = F.array_sort(F.split("word", ""))
    parts = [_part(p).alias(f"part{p}") for p in range(_PARTS)]
    listed = words.withColumn("letters", letters).select("word", "n", _vector(F.array_join("letters", "")).alias("vector"), *parts)
    keys = [
        F.struct(F.lit(i).alias("choice"), F.concat_ws(" ", *[f"part{p}" for p in chosen]).alias("rest"))
        for i, chosen in enumerate(combinations(range(_PARTS), _PARTS - 2))
    ]
    listed = listed.select("word", "n", "vector", F.explode(F.array(*keys)).alias("key"))
    # Both sides are the same rows, so that they are listed and shuffled once.
    listed = listed.select("key.choice", "key.rest", "word", "n", "vector", _end(F.col("word")).alias("head"), _end(F.reverse("word")).alias("tail"))
    one, other = listed.alias("one"), listed.alias("other")
    close = (
        (F.bit_count(F.col("one.vector").bitwiseXOR(F.col("other.vector"))) <= 2)
        & ((F.col("one.head") == F.col("other.head")) | (F.col("one.tail") == F.col("other.tail")) | (F.col("one.head") == 0) | (F.col("other.head") == 0))
        & (F.col("one.word") < F.col("other.word"))
        & (F.levenshtein("one.word", "other.word", 1) == 1)
    )
    same = (F.col("one.choice") == F.col("other.choice")) & (F.col("one.rest") == F.col("other.rest"))
    found = one.join(other, same & close)
    found = found.select("one.word", "one.n", F.col("other.word").alias("near"), F.col("other.n").alias("near_n")).distinct()
    both = F.explode(F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return found.select(both.alias("pair")).select("pair.*")


def spelling_variants(uses: DataFrame, least_letters: int = 5, least_uses: int = 3, ratio: int = 2) -> DataFrame:
    """The usual form of each word, where a much more frequent word is one edit away.

    ``uses`` has one row per occurrence in column ``word``; nulls and other
    columns are ignored. Words with fewer than ``least_letters`` code points or
    ``least_uses`` occurrences are left out. Returns one row per word: word, n
    (occurrences), n_near (words one edit away), form (the most frequent of
    them, ties by code point, if it occurs at least ``ratio`` times as often;
    else null), form_n (its occurrences) and root (the word reached by following
    forms to the last, or the word itself). An empty table gives an empty result.
    """
    scratch = Scratch(uses.sparkSession, "spelling")
    words = uses.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_uses)
    words = scratch.save(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.n") >= F.col("n") * ratio
    table = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n"),
    )
    table = scratch.save(table, "forms")

    # Forms grow by the ratio each step, so chains are short; each pass doubles how far a word sees.
    ahead = scratch.save(table.where("form is not null").select("word", F.col("form").alias("root")), "roots-0")
    step = 0
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step += 1
        moved = scratch.save(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), f"roots-{step}")
        scratch.drop(f"roots-{step - 1}")
        ahead = moved.drop("next")
        if moved.where("next is not null").isEmpty():
            break
    return table.join(ahead, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
