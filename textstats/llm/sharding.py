"""Even shards of related documents: a k-d tree over their metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textstats.llm.cuts import weighted_cuts
from textstats.llm.scratch import Scratch

#: A dimension is told apart at so many places; equal places are split by text, then by id.
PLACES = (1 << 20) - 1
#: Slots are numbered within so many parts of a shard.
PARTS = 1024


def _coordinate(docs: DataFrame, name: str) -> Column:
    """A number that orders the column: itself, or the first six bytes of a string."""
    if dict(docs.dtypes)[name] == "string":
        return F.conv(F.rpad(F.hex(F.substring(F.encode(name, "UTF-8"), 1, 6)), 12, "0"), 16, 10).cast("double")
    return F.col(name).cast("double")


def number_slots(rows: DataFrame) -> DataFrame:
    """Add ``slot``: 0, 1, 2, ... within each ``shard``, by parts, so that no task numbers a whole shard."""
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)))
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id"))
    return rows.withColumn("place", place).join(starts, ["shard", "part"]).withColumn("slot", F.col("start") + F.col("place") - 1).drop("part", "place", "start")


def kd_shards(docs: DataFrame, dimensions: Sequence[str] = ("lang", "source", "n_chars"), target_bytes: int | None = None, shards: int | None = None) -> DataFrame:
    """Deal documents to shards of nearly equal bytes, similar metadata together.

    A node of the tree holds some shards' worth of documents. It is split at
    the weighted median (or the matching quantile, for an odd number) of the
    dimension in which it is widest, against the width of the whole table,
    until each leaf is one shard. ``shards`` sets their number, or else
    ``target_bytes`` what each should hold.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; null text counts as
    none), text_crc32, shard (from 0) and slot (from 0, without gaps). Null
    metadata sorts lowest. Equal texts with equal metadata are neighbours, so
    a split parts them only if they would unbalance the shards. Repeated rows
    of one doc_id stay together. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "shards")
    text = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    axes = [f"d{i}" for i in range(len(dimensions))]
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        *[_coordinate(docs, d).alias(a) for d, a in zip(dimensions, axes, strict=True)],
    )
    rows = scratch.save(rows, "sizes")
    whole = rows.agg(F.sum("size").alias("size"), *[f(a).alias(f"{n}_{a}") for a in axes for n, f in (("low", F.min), ("high", F.max))]).first()
    leaves = shards or max(1, -(-(whole["size"] or 0) // (target_bytes or 1 << 30)))
    for a in axes:
        low, wide = whole[f"low_{a}"], (whole[f"high_{a}"] or 0) - (whole[f"low_{a}"] or 0)
        place = F.floor((F.col(a) - F.lit(low)) / F.lit(wide) * (PLACES - 1)) + 1 if wide else F.lit(0)
        rows = rows.withColumn(a, F.coalesce(place.cast("long"), F.lit(0).cast("long")))
    tie = F.shiftleft(F.shiftright("text_crc32", 12), 20) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    rows = rows.withColumns({"tie": tie, "shard": F.lit(0), "leaves": F.lit(leaves)})

    level = 0
    while leaves > 1:
        node = rows.where("leaves > 1").groupBy("shard", "leaves").agg(F.sum("size").alias("size"), *[(F.max(a) - F.min(a)).alias(a) for a in axes])
        widest = F.greatest(*axes) if len(axes) > 1 else F.col(axes[0])
        axis = F.coalesce(*[F.when(F.col(a) == widest, i) for i, a in enumerate(axes)])
        left = F.floor(F.col("leaves") / 2).cast("int")
        node = scratch.save(node.select("shard", axis.alias("axis"), left.alias("left"), (F.col("size") * left / F.col("leaves")).alias("goal")), f"nodes-{level}")
        own = F.element_at(F.array(*axes), F.col("axis") + 1)
        rows = rows.join(node.drop("goal"), "shard", "left").withColumn("key", F.shiftleft(own, 40) + F.col("tie"))
        cuts = weighted_cuts(
            rows.where("key is not null").select(F.col("shard").alias("group"), "key", F.col("size").alias("weight")),
            node.select(F.col("shard").alias("group"), "goal"), scratch, f"cuts-{level}",
        )
        rows = rows.join(cuts.withColumnRenamed("group", "shard"), "shard", "left")
        right = F.coalesce(F.col("key") > F.col("cut"), F.lit(False))
        rows = rows.withColumns({
            "shard": F.when(right, F.col("shard") + F.col("left")).otherwise(F.col("shard")),
            "leaves": F.when(right, F.col("leaves") - F.col("left")).otherwise(F.coalesce("left", "leaves")),
        }).drop("axis", "left", "key", "cut")
        rows = scratch.save(rows, f"level-{level}")
        leaves, level = leaves - leaves // 2, level + 1
    return number_slots(rows.select("doc_id", "size", "text_crc32", "shard")).withColumn("slot", F.col("slot").cast("long"))
