"""Compress vectors to short codes, computed on dictionaries of their values.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in that part's codebook. Components are small integers, so a
block of vectors has few different values in a dimension. They are kept as a
dictionary with one number per vector and dimension. To compare a block with a
codebook, only the dictionary's values are subtracted and squared; the distance
of each part is then gathered from that table and added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textstats.llm.scratch import Scratch

#: Vectors that share dictionaries.
BLOCK_ROWS = 4096
#: Larger components count as this, so that squared distances fit 64 bits.
LARGEST = 1 << 26

_BLOCK = "vec_ids array<long>, labels array<long>, values array<long>, sizes array<int>, places array<int>"


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of integer vectors as dictionaries, one row each."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            vectors = part.column(2).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
            found = [np.unique(column, return_inverse=True) for column in vectors.T]
            columns = [part.column(0), part.column(1), np.concatenate([v for v, _ in found]), np.array([len(v) for v, _ in found]), np.concatenate([p.ravel() for _, p in found])]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c, t) if isinstance(c, np.ndarray) else c.cast(t)) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(lists, ["vec_ids", "labels", "values", "sizes", "places"])


def _dictionaries(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.Array, list[np.ndarray], np.ndarray]]:
    """For each block: ids, labels, the values of each dimension, and each vector's places in them."""
    for row in range(batch.num_rows):
        ids, labels, values, sizes, places = (batch.column(i)[row].values for i in range(5))
        split = np.split(values.to_numpy(), np.cumsum(sizes.to_numpy())[:-1])
        yield ids, labels, split, places.to_numpy().reshape(len(split), -1)


def nearest_entries(values: list[np.ndarray], places: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry for each (part, vector), the lowest of equally near ones, and its squared distance.

    ``codebooks`` is (parts, entries, components of a part).
    """
    parts, entries, width = codebooks.shape
    code, error = np.empty((parts, places.shape[1]), np.int64), np.empty((parts, places.shape[1]), np.int64)
    for part in range(parts):
        distance = np.zeros((places.shape[1], entries), np.int64)
        for i in range(width):
            d = part * width + i
            squares = (values[d][:, None] - codebooks[part, :, i][None, :]) ** 2
            distance += squares[places[d]]
        code[part] = distance.argmin(1)
        error[part] = distance.min(1)
    return code, error


def _sums(codebooks: np.ndarray):
    """Function from blocks to the vectors and component sums of each codebook entry, once per task."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            for _, _, values, places in _dictionaries(batch):
                code, _ = nearest_entries(values, places, codebooks)
                for part in range(parts):
                    rows[part] += np.bincount(code[part], minlength=entries)
                    for i in range(width):
                        d = part * width + i
                        # How often an entry meets a value, times the value: whole numbers throughout.
                        met = np.bincount(code[part] * len(values[d]) + places[d], minlength=entries * len(values[d]))
                        sums[part, :, i] += met.reshape(entries, -1) @ values[d]
        part, entry, place = np.indices(sums.shape).reshape(3, -1)
        columns = [pa.array(a, pa.int64()) for a in (part, entry, place, np.repeat(rows.ravel(), width), sums.ravel())]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "place", "rows", "total"])

    return run


def _codes(codebooks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = np.array([f"{i:02x}" for i in range(codebooks.shape[1])])
        for batch in batches:
            for ids, labels, values, places in _dictionaries(batch):
                code, error = nearest_entries(values, places, codebooks)
                text = ["".join(c) for c in digits[code.T]]
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array(text, pa.string()), pa.array(error.sum(0), pa.int64())], ["vec_id", "label", "code", "error"])

    return run


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks they refer to.

    ``vectors`` has vec_id, embedding (an array of numbers) and label; other
    columns are ignored. Vectors that are null or empty, or that hold a null or
    a non-finite component, are left out. The others must have one length, a
    multiple of ``parts``. Components become floor(``scale`` * x), at most
    :data:`LARGEST` either way.

    Codebooks start as the vectors with the lowest vec_ids (of equal ids, the
    smaller vector first) and are refined ``rounds`` times: each part goes to
    its nearest entry, and an entry becomes the floored mean of its parts, or
    stays if it has none. A round reads the stored dictionaries; only sums per
    entry are shuffled and reach the driver.

    Returns a DataFrame (vec_id, label, code, error), one row per vector kept,
    and the codebooks as an array (part, entry, component). ``code`` has two
    hexadecimal digits a part; ``error`` is the squared distance between the
    integer vector and its entries. With fewer vectors than ``entries``, a
    codebook has as many entries as there are vectors. An empty table gives an
    empty result and codebooks without entries.
    """
    if entries > 256:
        raise ValueError("a code has two hexadecimal digits a part, so at most 256 entries")
    scratch = Scratch(vectors.sparkSession, "vector-codes")
    kept = vectors.where(usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("long"))
    kept = kept.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))
    lengths = kept.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if lengths[0] is None:
        return kept.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    if lengths[0] != lengths[1] or lengths[0] % parts:
        raise ValueError(f"vectors of {lengths[0]} to {lengths[1]} components cannot be cut into {parts} equal parts")

    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    codebooks = np.array([r[0] for r in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    blocks = scratch.save(kept.mapInArrow(_blocks, _BLOCK), "blocks")
    for _ in range(rounds):
        sums = blocks.mapInArrow(_sums(codebooks), "part long, entry long, place long, rows long, total long")
        codebooks = codebooks.copy()
        for r in sums.groupBy("part", "entry", "place").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total")).where("rows > 0").collect():
            codebooks[r["part"], r["entry"], r["place"]] = r["total"] // r["rows"]
    return blocks.mapInArrow(_codes(codebooks), "vec_id long, label long, code string, error long"), codebooks
