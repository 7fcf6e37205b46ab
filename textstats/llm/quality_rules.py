"""Quality rules whose cutoffs keep a stated limit on wrongly rejected documents."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textstats.llm.joins import join_narrow
from textstats.llm.scratch import Scratch

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Rules compare a share, in thousandths, with a cutoff; a higher share is worse.
RULES = ("symbols", "shouting", "repeated_lines", "repeated_words")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` repeats it or iterates."""
    return F.transform(F.array(value), use)[0]


def _in_repeats(words: Column) -> Column:
    """Number of words in 3-word windows that are found twice or more.

    Windows are packed as hash and position into one number and sorted, so
    that equal ones are neighbours; the hash has as many bits as the positions
    of this text leave free.
    """

    def of(w: Column) -> Column:
        n = F.size(w).cast("long")
        span = F.floor(F.lit(1 << 62) / n)
        packed = F.transform(F.slice(w, 1, F.size(w) - 2), lambda x, i: F.pmod(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)), span) * n + i)

        def repeated(p: Column) -> Column:
            def same(x: Column, other: Column) -> Column:
                return F.coalesce(x - x % n == other - other % n, F.lit(False))

            return F.filter(p, lambda x, i: same(x, F.get(p, i - 1)) | same(x, F.get(p, i + 1)))

        def covered(at: Column) -> Column:
            steps = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

        return _let(_let(F.sort_array(packed), repeated), lambda r: _let(F.sort_array(F.transform(r, lambda x: x % n)), covered))

    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(_let(words, of))


def text_measures(docs: DataFrame) -> DataFrame:
    """Add the counts the rules use; a null text counts like an empty one."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    plain = F.btrim(text, F.lit(SPACES))
    words = F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, "[ \\x09-\\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")

    def without(chars: str) -> Column:
        return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")

    def counts(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"), _in_repeats(w).alias("n_repeat_words"))

    line_counts = _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return docs.withColumns({"w": _let(words, counts), "l": line_counts, "n_symbols": without(SYMBOLS), "n_capitals": without(CAPITALS + "!")}).select(
        *[F.col(c) for c in docs.columns if c != "text"], "w.*", "l.*", "n_symbols", "n_capitals"
    )


def tail_at_most(k: int, n: int, p: float) -> float:
    """Exact probability of at most ``k`` successes in ``n`` trials of chance ``p``."""
    if k >= n:
        return 1.0
    if k > n * p:  # the complement has the shorter tail
        return 1 - tail_at_most(n - k - 1, n, 1 - p)
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    while k >= 0 and term > total * 1e-17:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return min(1.0, total)


def certified_cutoff(good: dict[int, int], bad: dict[int, int], n_good: int, risk: float, error: float, cost: float) -> int | None:
    """The most useful cutoff that provably rejects at most ``risk`` of good documents, or None.

    Cutoffs are tried from the most lenient down, and the first whose exact
    binomial bound fails ends the search, so the order needs no correction of
    its own. Of those that hold, the one with the most bad documents rejected
    wins, a good one counting ``cost`` bad ones; the most lenient among equals.
    """
    best, choice, rejected_good, rejected_bad = 0.0, None, 0, 0
    for cutoff in range(999, -1, -1):
        rejected_good += good.get(cutoff + 1, 0)
        rejected_bad += bad.get(cutoff + 1, 0)
        if tail_at_most(rejected_good, n_good, risk) > error:
            break
        if rejected_bad - cost * rejected_good > best:
            best, choice = rejected_bad - cost * rejected_good, cutoff
    return choice


def quality_verdicts(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.02, error: float = 0.05, cost: float = 10.0) -> DataFrame:
    """Measure documents and keep those that pass the base rules and the certified cutoffs.

    ``docs`` has doc_id, text and the ``stratum`` column, ``labels`` doc_id and
    quality (1 good, 0 bad). With confidence 1 - ``error`` over all strata and
    rules together, the cutoffs reject at most ``risk`` of the good documents
    of any stratum; both are divided evenly among the rules, ``error`` among
    the strata too. Where the labels are too few to promise that, a rule
    rejects nothing.

    Base rules reject texts of under 50 words and those with over half of
    their words in repeated 3-word windows; null and empty texts are among
    them. A null stratum is one of its own. The number of strata must be small
    enough for a table on the driver (languages, not documents). Repeated
    rows stay; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "quality-rules")
    measured = text_measures(docs.select("doc_id", "text", F.col(stratum).cast("string").alias("stratum")))
    base_failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    shares = {
        "symbols": ("n_symbols", "word_chars"), "shouting": ("n_capitals", "word_chars"),
        "repeated_lines": ("n_dup_lines", "n_lines"), "repeated_words": ("n_repeat_words", "n_words"),
    }
    measured = measured.withColumn("base_failed", base_failed).withColumns(
        {r: F.coalesce(F.least(F.lit(1000), F.ceil(F.try_divide(F.col(a) * 1000, F.col(b)))), F.lit(0)).cast("int") for r, (a, b) in shares.items()}
    )
    measured = scratch.save(measured, "measures")

    judged = measured.where("not base_failed").join(labels.where("quality is not null").select("doc_id", (F.col("quality") == 1).alias("good")), "doc_id")
    values = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("value")) for r in RULES]))
    found: dict = defaultdict(lambda: {True: defaultdict(int), False: defaultdict(int)})
    for r in judged.select("stratum", "good", values.alias("v")).groupBy("stratum", "good", "v.rule", "v.value").count().collect():
        found[r["stratum"], r["rule"]][r["good"]][r["value"]] += r["count"]
    cuts = {
        at: certified_cutoff(seen[True], seen[False], sum(seen[True].values()), risk / len(RULES), error / len(found), cost)
        for at, seen in found.items()
    }
    rejected = F.lit(False)
    for (name, rule), cutoff in cuts.items():
        if cutoff is not None:
            rejected = rejected | (F.col("stratum").eqNullSafe(F.lit(name)) & (F.col(rule) > cutoff))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & ~rejected).alias("kept")
    )


def keep_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_verdicts` keeps, unchanged."""
    rejected = quality_verdicts(docs, labels, **options).where("not kept").select("doc_id").distinct()
    return join_narrow(docs, rejected, "doc_id", "left_anti")
