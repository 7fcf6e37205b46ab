"""Rank the nodes of a link table by who links to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textstats.plans.workspace import output_dir

#: Hops between two written tables.
_HOPS = 5


def influence(nodes: DataFrame, links: DataFrame, passed_on: float = 0.85, error: float = 1e-6) -> DataFrame:
    """Share of attention each node gets when nodes pass theirs on along links.

    ``nodes`` has distinct ids in ``id``; ``links`` (a, b) are distinct, between
    two of them. A node gets an equal basic share and ``passed_on`` of what the
    nodes linking to it hand out in equal parts; nodes without links hand theirs to
    all alike. Shares sum to 1 and are right to the relative ``error``.

    What goes to all alike only changes the scale. So each node starts with 1,
    and what it takes in is handed on, again and again, until hardly anything
    more can arrive; the sums are scaled at the end. Links stay where the node
    that hands on is, so a hop moves only what arrives. Returns (id, influence).
    """
    spark, folder = nodes.sparkSession, output_dir(nodes.sparkSession, "influence")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def arriving(amounts: DataFrame) -> DataFrame:
        handed = links.join(amounts.select(F.col("id").alias("a"), "amount"), "a")
        return handed.groupBy(F.col("b").alias("id")).agg(F.sum(F.col("amount") * F.col("part")).alias("amount"))

    parts = links.groupBy("a").agg((F.lit(passed_on) / F.count("*")).alias("part"))
    links = stored(links.join(parts, "a"), "links")
    # As many parts as a grouping has, so that what arrives meets the links without moving again.
    links = links.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "a").persist()
    try:
        nodes = stored(nodes.select("id"), "nodes")
        state, step = nodes.withColumn("amount", F.lit(1.0)), 0
        for _ in range(_HOPS - 1):
            arrived = arriving(state).withColumnRenamed("amount", "arrived")
            state = nodes.join(arrived, "id", "left").select("id", (F.coalesce("arrived", F.lit(0.0)) + 1).alias("amount"))
        # ``recent`` is what the latest hops brought. Handed on as often, it gives what as many hops more bring.
        state = stored(state.withColumn("recent", F.col("amount")), "start")
        while True:
            arrived = state.select("id", F.col("recent").alias("amount"))
            for _ in range(_HOPS):
                arrived = arriving(arrived)
            more = F.coalesce("arrived", F.lit(0.0))
            state = state.join(arrived.withColumnRenamed("amount", "arrived"), "id", "left")
            state = stored(state.select("id", (F.col("amount") + more).alias("amount"), more.alias("recent"), F.col("recent").alias("before")), f"after-{step}")
            total, brought, most, kept = state.agg(
                F.sum("amount"), F.sum("recent"), F.max(F.col("recent") / F.col("amount")), F.max(F.when(F.col("recent") > 0, F.col("recent") / F.col("before")))
            ).first()
            # Two bounds for all that is still to come: all nodes together get at most ``passed_on`` of the last hop's sum
            # in each hop, against the 1 that every node has at least; and if no node got more than a share ``kept`` of
            # what it had got in as many hops before, none ever will.
            kept, passed = kept or 0.0, passed_on**_HOPS
            if not total or brought * passed / (1 - passed) <= error / 2 or kept < 1 and most * kept / (1 - kept) <= error / 2:
                return state.select("id", (F.col("amount") / total).alias("influence"))
            step += 1
    finally:
        links.unpersist()
