"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textstats.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, name: str = "links") -> DataFrame:
    """Point every node of ``edges`` (a, b) at the smallest node it can reach.

    Returns (node, low): one row per node that is not itself the smallest of
    its component. Alternating star contraction: each node first hands its
    larger neighbours to its smallest one, then its smaller neighbours too,
    until nothing changes, which takes a number of rounds logarithmic in the
    longest path. No step gathers a neighbourhood; minima are pre-aggregated.
    An edge from a node to itself is ignored.
    """
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).where("node != low").distinct()
    links = scratch.save(links, f"{name}-0")
    seen, step = None, 0
    while True:
        both = links.union(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("m").alias("low"))
        smallest = large.groupBy("node").agg(F.min("low").alias("m"))
        small = large.join(smallest, "node").select(F.explode(F.array("node", "low")).alias("node"), F.col("m").alias("low"))
        step += 1
        links = scratch.save(small.where("node != low").distinct(), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if now == seen or not now[0]:
            return links
        seen = now
