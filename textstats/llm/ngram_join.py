"""Similarity join of documents on the Jaccard index of their word n-gram sets.

The documents and their n-grams form a sparse incidence matrix; two documents
overlap in as many n-grams as its product with its transpose says. The product
is computed in blocks, and only where the sizes allow a link:

* Equal sets are one row of the matrix, however many copies there are.
* A linked pair shares an n-gram among the rarest few columns of each row, as
  many as the row may lack of its partner plus one. A row whose rarest columns
  are all its own has no partner and leaves.
* Rows that share such a column are gathered into candidate classes, and each
  class is multiplied tile by tile: overlaps are added up over blocks of
  columns, and rows whose bound falls below what their sizes need are dropped.

Memory is bounded by the tile, not by the class; every pair of rows meets in
exactly one tile pair, so links and their numbers are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textstats.llm.components import connected_components
from textstats.llm.joins import join_narrow
from textstats.llm.scratch import Scratch
from textstats.llm.wordhash import as_bytes, mix, shingle_sets, slices

#: Most rows and n-grams of a class in one tile, on average.
TILE_ROWS, TILE_GRAMS = 512, 1 << 18

_ROW = "doc_id long, n_shingles long, node long, grams array<long>"


def _rows(words: int, percent: int):
    """Function from (doc_id, text) batches to set size, set identity and the lowest n-grams."""
    # A row needs 1 + n - percent * n / 100 columns. With over twice as many, rows that share
    # half of their n-grams with others still show enough of their own to leave.
    limit = np.uint64(min(2**64 - 1, int((100 - percent) / 40 * 2**64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, sizes, nodes, grams = batch.column(0).to_pylist(), [], [], []
            for doc, found in zip(ids, shingle_sets(as_bytes(batch.column(1)), words), strict=True):
                n = len(found)
                own = mix(found).sum(dtype=np.uint64) + np.uint64(n) if n else np.uint64((doc or 0) % 2**64)
                nodes.append(mix(np.array([own, n], np.uint64))[:1].view(np.int64)[0])
                sizes.append(n)
                need = n + percent * n // -100 + 1 if n else 0
                grams.append(found[: max(need, int(np.searchsorted(found, limit)))].view(np.int64))
            bounds = np.concatenate([[0], np.cumsum([len(g) for g in grams])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(grams)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), lists],
                ["doc_id", "n_shingles", "node", "grams"],
            )

    return run


def _candidates(grams: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that join all rows sharing one of their rarest possible columns.

    ``grams`` has (doc_id, gram), ``rows`` each row's size n and how many grams it ``held``.
    """
    # What only one row has cannot be shared; it still counts among the row's rarest columns.
    shared = grams.withColumn("rows", F.count("*").over(Window.partitionBy("gram"))).where("rows > 1")
    need = (F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1).alias("need")
    by_row = Window.partitionBy("doc_id")
    rarest = (
        shared.join(rows.select("doc_id", "held", need), "doc_id")
        .withColumn("alone", F.col("held") - F.count("*").over(by_row))
        .withColumn("rank", F.row_number().over(by_row.orderBy("rows", "gram")))
        .where("rank <= need - alone")
    )
    first = F.min("doc_id").over(Window.partitionBy("gram"))
    return rarest.select(F.col("doc_id").alias("a"), first.alias("b")).where("a != b").distinct()


def overlap_links(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> np.ndarray:
    """Which sets link, as a square truth table: 100 * intersection >= percent * union.

    ``side`` numbers the tile each set is from; with two tiles only pairs
    across them are looked at.
    """
    k, size = len(sets), np.array([len(s) for s in sets], np.float64)
    links = np.zeros((k, k), bool)
    wanted = ~np.eye(k, dtype=bool)
    if side is not None and len(set(side.tolist())) > 1:
        wanted &= side[:, None] != side[None, :]
    row = np.repeat(np.arange(k), size.astype(np.int64))
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, column = row[count[column] > 1], column[count[column] > 1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    column = np.cumsum(np.diff(column, prepend=column[:1]) != 0)
    left = np.bincount(row, minlength=k).astype(np.float64)
    alive, overlap, at = np.arange(k), np.zeros((k, k)), 0
    while True:
        # The most these pairs can still share, against what their sizes ask for.
        most = overlap + np.minimum(left[alive][:, None], left[alive][None, :])
        total = size[alive][:, None] + size[alive][None, :]
        able = ((100 + percent) * most >= percent * total) & wanted[np.ix_(alive, alive)]
        keep = able.any(1)
        if at == len(row) or not keep.any():
            links[np.ix_(alive, alive)] = able if at == len(row) else False
            return links
        alive, overlap = alive[keep], overlap[np.ix_(keep, keep)]
        width = max(256, (1 << 21) // len(alive))
        end = int(np.searchsorted(column, column[at] + width))
        place = np.full(k, -1)
        place[alive] = np.arange(len(alive))
        r, c = row[at:end], column[at:end] - column[at]
        block = np.zeros((len(alive), width), np.float32)
        here = place[r] >= 0
        block[place[r[here]], c[here]] = 1
        overlap = overlap + block @ block.T
        left -= np.bincount(r, minlength=k)
        at = end


def _multiply(words: int, percent: int):
    """Function from the rows of one tile pair to (doc_id, root, links): links found, joined up."""

    def run(table: pa.Table) -> pa.Table:
        # A doc_id on several rows brings its text as often; one of them will do.
        _, once = np.unique(table["doc_id"].to_numpy(), return_index=True)
        table = table.take(once).combine_chunks()
        docs = table["doc_id"].to_numpy()
        texts = [t for c in table["text"].chunks for t in as_bytes(c)]
        links = overlap_links(list(shingle_sets(texts, words)), percent, table["tile"].to_numpy())
        found = links.any(1)
        root = docs.copy()
        while True:
            low = np.minimum(root, np.where(links, root[None, :], np.iinfo(np.int64).max).min(1))
            if (low == root).all():
                break
            root = low
        weight = links @ table["copies"].to_numpy()
        return pa.table({"doc_id": docs[found], "root": root[found], "links": weight[found].astype(np.int64)})

    return run


def ngram_jaccard_join(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard index of ``percent`` % or more.

    ``docs`` has doc_id (long) and text; other columns are ignored. Words are
    runs without ASCII whitespace, A-Z lower-cased. Returns one row per row of
    ``docs``: doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links) and n_links (how many other rows it links with).

    A text with fewer than ``words`` words has its whole word sequence as its
    one shingle. Null, empty and blank texts have none, link with nothing and
    are their own component. Repeated rows link with each other. An empty
    table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "ngram-join")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = scratch.save(docs.mapInArrow(_rows(words, percent), _ROW), "rows")
    # Copies with equal sets are one row of the matrix, known by their smallest doc_id.
    same = rows.groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    alike = rows.select("doc_id", "n_shingles", F.size("grams").alias("held"), "node").join(same, "node").drop("node")
    alike = scratch.save(alike, "alike")
    single = alike.where("doc_id = first").dropDuplicates(["doc_id"])
    distinct = join_narrow(rows.select("doc_id", "grams"), alike.where("doc_id != first").select("doc_id"), "doc_id", "left_anti")
    grams = distinct.select("doc_id", F.explode("grams").alias("gram"))
    near = connected_components(scratch.save(_candidates(grams, single, percent), "candidates"), scratch, "near")
    scratch.drop("rows")

    # Candidate classes, cut into tiles; a row joins its tile with every tile of its class.
    low = near.select("low").distinct()
    member = near.select(F.col("node").alias("doc_id"), F.col("low").alias("class")).union(low.select("low", "low"))
    member = scratch.save(member.join(single.select("doc_id", "copies", "n_shingles"), "doc_id"), "members")
    tiles = member.groupBy("class").agg(
        F.ceil(F.greatest(F.count("*") / TILE_ROWS, F.sum("n_shingles") / TILE_GRAMS)).cast("int").alias("tiles")
    )
    placed = member.join(tiles, "class").withColumn("tile", F.pmod(F.xxhash64("doc_id"), "tiles").cast("int"))
    placed = scratch.save(placed.select("doc_id", "copies", "class", "tile", "tiles"), "placed")
    pairs = join_narrow(docs, placed, "doc_id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    pairs = pairs.select("doc_id", "copies", "text", "tile", "class", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"))
    links = pairs.groupBy("class", "i", "j").applyInArrow(_multiply(words, percent), "doc_id long, root long, links long")
    links = scratch.save(links, "links")

    joined = connected_components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")), scratch, "joined")
    linked = links.groupBy("doc_id").agg(F.sum("links").alias("links")).join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    linked = linked.withColumnRenamed("doc_id", "first")
    return alike.join(linked, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("low", "first").alias("component_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, unchanged, less those linked with a document of a smaller doc_id, directly or over others."""
    joined = ngram_jaccard_join(docs, words, percent)
    return join_narrow(docs, joined.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti")
