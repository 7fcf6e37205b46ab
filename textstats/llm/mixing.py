"""Mix sources to target weights with Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textstats.llm.cuts import KEY_BITS, weighted_cuts
from textstats.llm.joins import join_narrow
from textstats.llm.scratch import Scratch


def word_count(text: Column) -> Column:
    """Number of runs without ASCII whitespace; null has none."""
    spaces = F.lit(" \t\n\x0b\f\r")
    plain = F.btrim(F.coalesce(text.cast("string"), F.lit("")), spaces)
    return F.when(plain == "", 0).otherwise(F.size(F.split(plain, "[ \\x09-\\x0D]+"))).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: int) -> DataFrame:
    """Share the total size among sources by weight, none above ``most_copies`` times its own.

    ``sizes`` has (source, source_size), one row per source. Weights go to the
    sources by code point, null last, and repeat. The excess of a source at
    its limit is shared anew among the others. Adds group and target.
    """
    n = len(weights)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    table = sizes.withColumn("group", place - 1)
    table = table.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("group") % n + 1))
    table = table.withColumn("most", F.col("source_size").cast("double") * most_copies)
    # Filling up by weight, sources reach their limits in the order of limit over weight.
    order = Window.orderBy(F.col("most") / F.col("weight"), "group")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    table = table.withColumn("level", rest / F.sum("weight").over(onward))
    level = F.max(F.when(F.col("most") >= F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    return table.withColumn("target", F.least("most", F.coalesce(level, F.lit(0.0)) * F.col("weight"))).select("source", "source_size", "group", "target")


def _row_hash(preference: str | None) -> Column:
    """Hash of all that a row's copies depend on besides its id, and of its text."""
    return F.xxhash64(F.col("source").isNull(), "source", "text", *([preference] if preference else []))


def mix_sources(docs: DataFrame, weights: Sequence[float], most_copies: int = 3, seed: int = 0, preference: str | None = None) -> DataFrame:
    """Choose how many copies of each document a mix takes so that sources come to their target sizes.

    A document's expected copies are its source's target over its size, times
    ``preference`` (a column of positive numbers, against their mean) if given,
    at most ``most_copies``. The whole part is certain. For the rest, documents
    are ranked by random odds over inclusion odds, and the first of each source
    are taken until the source has its target in words, to within half a
    document. The random numbers come from doc_id and ``seed``, so reruns agree;
    for a document without an id, its source and text stand in for doc_id.

    Returns doc_id, size (words), source_size, target and copies. Null and
    empty texts have size 0 and do not matter to a target. A null source is a
    source of its own. An empty table gives an empty result.
    """
    return _copies(docs, weights, most_copies, seed, preference).drop("row_hash")


def _copies(docs: DataFrame, weights: Sequence[float], most_copies: int = 3, seed: int = 0, preference: str | None = None) -> DataFrame:
    """What :func:`mix_sources` returns, with row_hash to find the rows again."""
    scratch = Scratch(docs.sparkSession, "mix")
    liking = F.coalesce(F.col(preference).cast("double"), F.lit(0.0)) if preference else F.lit(1.0)
    rows = scratch.save(docs.select("doc_id", _row_hash(preference).alias("row_hash"), "source", word_count(F.col("text")).alias("size"), liking.alias("liking")), "sizes")
    sums = scratch.save(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("liking")).alias("liked")), "sources")
    targets = source_targets(sums.select("source", "source_size"), weights, most_copies)
    targets = scratch.save(targets.join(sums.select(F.col("source").alias("s"), "liked"), F.col("source").eqNullSafe(F.col("s"))).drop("s"), "targets")

    expected = F.coalesce(F.try_divide(F.col("target") * F.col("liking"), F.col("liked")), F.lit(0.0))
    rows = join_narrow(rows.withColumnRenamed("source", "own"), targets, F.col("own").eqNullSafe(F.col("source")))
    rows = rows.withColumn("expected", F.least(F.lit(float(most_copies)), expected)).withColumn("certain", F.floor("expected"))
    chance = F.col("expected") - F.col("certain")
    # Nulls leave a hash as it is, so the second column counts only where there is no id.
    hashed = F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("row_hash")))
    uniform = (F.pmod(hashed, F.lit(1 << 52)) + 0.5) / float(1 << 52)
    # Odds against odds, brought from 0..infinity to 0..1 without changing their order.
    rank = uniform * (1 - chance) / (uniform * (1 - chance) + (1 - uniform) * chance)
    key = F.least(F.floor(rank * float(1 << KEY_BITS)), F.lit((1 << KEY_BITS) - 1))
    rows = rows.select("doc_id", "row_hash", "size", "source_size", "target", "group", "certain", F.when(F.col("certain") < most_copies, key).alias("key"))
    rows = scratch.save(rows, "ranks")
    goals = rows.groupBy("group").agg((F.max("target") - F.sum(F.col("certain") * F.col("size"))).alias("goal"))
    open_rows = rows.where("key is not null").select("group", "key", F.col("size").alias("weight"))
    cuts = scratch.save(weighted_cuts(open_rows, goals, scratch, "cuts"), "cuts")
    copies = F.col("certain") + F.coalesce((F.col("key") <= F.col("cut")).cast("long"), F.lit(0))
    return join_narrow(rows, cuts, "group", "left").select("doc_id", "row_hash", "size", "source_size", "target", copies.cast("long").alias("copies"))


def mixed_documents(docs: DataFrame, weights: Sequence[float], **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, unchanged, each as often as :func:`mix_sources` takes it.

    Documents without an id, or with the same id in several sources, are each
    taken by their own number of copies.
    """
    copies = _copies(docs, weights, **options).where("copies > 0").select(F.col("doc_id").alias("_id"), F.col("row_hash").alias("_hash"), "copies").distinct()
    taken = docs.withColumnRenamed("copies", "copies_before") if "copies" in docs.columns else docs
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_row") == F.col("_hash"))
    taken = join_narrow(taken.withColumn("_row", _row_hash(options.get("preference"))), copies, same)
    repeated = taken.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("_copy", "copies")
    return repeated.select(*[F.col("copies_before").alias("copies") if c == "copies" else F.col(c) for c in docs.columns])
