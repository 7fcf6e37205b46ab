"""Nearest neighbours by counting collisions of single projections.

Every vector is projected on many random directions, and each direction keeps
its own sorted array. Around a query's own projection a window is opened in
each array; a vector collides with the query once for each window it lies in.
Near vectors collide often, so those above a threshold of collisions are
verified with their true score. Windows are widened (the sorted arrays serve
every width) until they reach as far as the best found so far make necessary.

For the largest inner product, vectors are completed by one more component to
equal lengths; then the nearest vector has the largest product with the query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textstats.llm.scratch import Scratch
from textstats.llm.vector_codes import usable

#: Sorted arrays, at most 255. Twice as many halve the variance of a collision count.
DIRECTIONS = 64
#: Share of the windows that a vector must lie in to be verified.
THRESHOLD = 0.75
#: Windows reach this many times the distance of the last result wanted: a vector at that
#: distance lies in 81 % of them on average, which is 1.1 deviations above the threshold.
REACH = 1.3
#: Vectors of a block and queries of a group, about; blocks beyond what a 16-bit rank can hold are cut.
BLOCK_ROWS, GROUP_QUERIES, MOST_RANKS = 50_000, 16_384, (1 << 16) - 1
_AT_ONCE = 16


class SortedProjections:
    """The sorted arrays of one block of vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        norms = np.sqrt((vectors**2).sum(1))
        self.longest = norms.max()
        self.vectors = vectors
        self.rounded = (vectors / self.longest).astype(np.float32)
        self.directions = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, DIRECTIONS))
        rest = np.sqrt(np.maximum(0, 1 - (norms / self.longest) ** 2))
        points = np.column_stack([vectors / self.longest, rest]) @ self.directions
        order = points.argsort(0, kind="stable")
        self.sorted = np.take_along_axis(points, order, 0).T.copy()
        self.ranks = np.empty((DIRECTIONS, len(vectors)), np.uint16)
        np.put_along_axis(self.ranks, order.T, np.arange(len(vectors), dtype=np.uint16)[None, :], 1)

    def collisions(self, points: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """How many windows of each query, ``reach`` to either side of its projections, hold each vector."""
        count = np.zeros((len(points), self.ranks.shape[1]), np.uint8)
        for i, ranks in enumerate(self.ranks):
            low = np.searchsorted(self.sorted[i], points[:, i] - reach, "left")
            width = np.searchsorted(self.sorted[i], points[:, i] + reach, "right") - low
            # One comparison for both ends: below the window, the difference wraps around.
            inside = (ranks[None, :] - low.astype(np.uint16)[:, None]) < width.astype(np.uint16)[:, None]
            count += inside.view(np.uint8)
        return count

    def _best(self, query: np.ndarray, place: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
        """The ``k`` of these places with the largest products, ties to the smaller id."""
        if len(place) > k:
            # Products of rounded vectors, of length 1 at most, are off by far less than the margin.
            rough = self.rounded[place] @ (query / np.sqrt((query**2).sum())).astype(np.float32)
            place = place[rough >= np.partition(rough, -k)[-k] - 1e-5]
        score = (self.vectors[place] * query).sum(1)
        return place[np.lexsort((ids[place], -score))[:k]]

    def search(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the places and scores of its ``k`` best, ties to the smaller id.

        ``own`` is each query's id, which is no result of its own search.
        """
        length = np.sqrt((queries**2).sum(1))
        points = np.column_stack([queries / length[:, None], np.zeros(len(queries))]) @ self.directions
        start, results = 0.5, []
        for at in range(0, len(queries), _AT_ONCE):
            batch = np.arange(at, min(at + _AT_ONCE, len(queries)))
            reach, wanted, best = np.full(len(batch), start), np.zeros(len(batch)), [np.zeros(0, int)] * len(batch)
            seen = np.zeros((len(batch), len(ids)), bool)
            active = np.arange(len(batch))
            while len(active):
                enough = self.collisions(points[batch[active]], reach[active]) >= math.ceil(THRESHOLD * DIRECTIONS)
                # No distance is above 2, so windows this wide say nothing any more: verify everything.
                enough |= (reach[active] > 8)[:, None]
                left = []
                for a, hits in zip(active, enough, strict=True):
                    q = batch[a]
                    place = np.flatnonzero(hits & ~seen[a] & (ids != own[q]))
                    seen[a] |= hits
                    best[a] = self._best(queries[q], np.concatenate([best[a], place]), ids, k)
                    needed = 16.0
                    if len(best[a]) == k:
                        worst = (self.vectors[best[a][-1]] * queries[q]).sum()
                        needed = REACH * math.sqrt(max(0.0, 2 - 2 * worst / length[q] / self.longest))
                    wanted[a] = needed
                    if reach[a] < needed and reach[a] <= 8:
                        reach[a] = min(needed, reach[a] * 1.5)
                        left.append(a)
                active = np.array(left, int)
            # Most of the next queries will need no second look.
            start = 1.03 * float(np.median(wanted))
            results += [(b, (self.vectors[b] * queries[q]).sum(1)) for q, b in zip(batch, best, strict=True)]
        return results


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _search(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(vectors) and len(queries):
            ids, own = vectors["vec_id"].to_numpy(), queries["own"].to_numpy()
            data, asked = _matrix(vectors["vector"], len(vectors)), _matrix(queries["query"], len(queries))
            for at in range(0, len(ids), MOST_RANKS):
                part = ids[at : at + MOST_RANKS]
                for q, (place, score) in zip(own, SortedProjections(data[at : at + MOST_RANKS]).search(asked, own, part, k), strict=True):
                    found["query_id"].append(np.full(len(place), q))
                    found["vec_id"].append(part[place])
                    found["score"].append(score)
        types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table({c: pa.array(np.concatenate(v) if v else [], types[c]) for c, v in found.items()})

    return run


def nearest_vectors(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query vector.

    ``vectors`` has vec_id and embedding (an array of numbers); other columns
    are ignored. Queries are the rows whose vec_id is divisible by ``every``;
    all rows but the query's own are searched. Returns (query_id, rank from 1,
    vec_id, score), nearest first, ties to the smaller vec_id; with fewer
    other vectors, all of them. Scores are exact; about one in twenty of the
    true neighbours may be missed where vectors lie evenly in all directions,
    fewer where they form groups.

    Vectors that are null, empty or zero, that hold a null or a non-finite
    component, or that have no vec_id take no part. The others must have one
    length. Of rows with the same vec_id, the smallest vector counts. An empty
    table gives an empty result.

    Blocks of vectors with similar lengths meet groups of queries, both of
    bounded size; each pair returns at most ``k`` rows a query.
    """
    scratch = Scratch(vectors.sparkSession, "collision-search")
    norm = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    kept = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).withColumn("norm", norm).where("norm > 0")
    kept = kept.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("embedding", "norm")).alias("v"))
    kept = scratch.save(kept.select("vec_id", F.col("v.embedding").alias("vector"), F.col("v.norm").alias("norm")), "vectors")
    asked = kept.where(F.col("vec_id") % every == 0).select("vec_id", "vector")

    rows, queries = kept.count(), asked.count()
    size = min(BLOCK_ROWS, max(8192, rows // vectors.sparkSession.sparkContext.defaultParallelism))
    # Lengths within a factor of two are of one class, and a class is dealt to blocks of one size.
    length = F.floor(F.log2("norm") / 2).cast("int").alias("length")
    classes = kept.groupBy(length).agg(F.floor((F.count("*") - 1) / size + 1).cast("int").alias("blocks"))
    so_far = F.sum("blocks").over(Window.orderBy("length").rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    classes = scratch.save(classes.withColumn("end", so_far), "classes")
    blocks, groups = classes.agg(F.max("end")).first()[0] or 0, max(-(-queries // GROUP_QUERIES), 1)

    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group")
    block = (F.col("end") - 1 - F.pmod(F.xxhash64("vec_id"), "blocks")).cast("int").alias("block")
    cut = kept.select("vec_id", "vector", length).join(F.broadcast(classes), "length").select("vec_id", "vector", block, F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    asked = asked.select(F.col("vec_id").alias("own"), F.col("vector").alias("query"), group, F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))).alias("block"))
    found = cut.groupBy("block", "group").cogroup(asked.groupBy("block", "group")).applyInArrow(_search(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
