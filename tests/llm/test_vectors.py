"""Vector compression and nearest-neighbour search against plain versions."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from textstats.llm import queries
from textstats.llm.collision_search import nearest_vectors
from textstats.llm.vector_codes import compress_vectors

SCHEMA = "embedding array<float>, vec_id long, label int, vector string"
ODD = [(None, 1, 0, "x"), ([], 2, 0, "x"), ([1.0] * 15 + [None], 3, 0, "x"), ([1.0] * 15 + [math.nan], 4, 0, "x"), ([1.0] * 15 + [math.inf], 5, 0, "x")]


def _rows(n: int, seed: int = 0) -> list[tuple]:
    values = np.random.default_rng(seed).normal(0, 0.3, (n, 16)).astype(np.float32)
    values[n // 2 :: 3] = values[n // 2]  # copies
    return [(v.tolist(), 10 + i, [None, 1, 2][i % 3], "clash") for i, v in enumerate(values)]


def _compressed(rows, parts=8, entries=16, rounds=6):
    """The same codes with whole numbers and loops only."""
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for v, i, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in cut.values():
                members.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for k, m in members.items():
                book[k] = [sum(c) // len(m) for c in zip(*m, strict=True)]
    result = {}
    for i, v in cut.items():
        found = [nearest(v[p], books[p]) for p in range(parts)]
        result[i] = "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found)
    return result, books


@pytest.mark.parametrize("n", [5, 300])
def test_codes_equal_a_plain_version(spark, n):
    rows = _rows(n) + ODD
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    want, want_books = _compressed(rows)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in codes.collect()} == want
    assert books.tolist() == want_books


def test_errors_are_summed_by_label(spark, scratch_dir):
    rows = _rows(40) + ODD
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/embeddings.parquet")
    want, books = _compressed(rows)
    totals = {label: sum(want[i][1] for _, i, of, _ in rows if of == label and i in want) for label in (None, 1, 2)}
    labels = {i: label for _, i, label, _ in rows}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    got = queries.vector_codes(spark, scratch_dir).collect()
    assert {tuple(r) for r in got} == {(i, code, error, totals[labels[i]], digest) for i, (code, error) in want.items()}


def test_codes_of_no_vectors_and_of_uneven_ones(spark):
    codes, books = compress_vectors(spark.createDataFrame(ODD, SCHEMA))
    assert codes.count() == 0 and codes.columns == ["vec_id", "label", "code", "error"] and books.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(spark.createDataFrame([([1.0] * 16, 1, 0, ""), ([1.0] * 8, 2, 0, "")], SCHEMA))


def _neighbours(rows, k=20, every=20):
    kept = {i: np.array(v, np.float64) for v, i, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    return {q: sorted((-float((v * kept[q]).sum()), i) for i, v in kept.items() if i != q)[:k] for q in kept if q % every == 0}


def test_search_of_few_vectors_finds_all_of_them(spark):
    rows = _rows(15) + ODD + [([0.0] * 16, 40, 0, "zero")]
    found = {}
    for r in nearest_vectors(spark.createDataFrame(rows + rows[:4], SCHEMA)).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    assert found == _neighbours(rows)
    assert nearest_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("stretch", [0, 1])
def test_search_misses_few_neighbours(spark, stretch):
    """Vectors in all directions, of one length or of very different ones."""
    data = np.random.default_rng(4).normal(size=(4000, 32))
    data *= np.exp(stretch * np.random.default_rng(5).normal(size=(4000, 1))) / np.sqrt((data**2).sum(1, keepdims=True))
    rows = [(v.astype(np.float32).tolist(), i, 0, "") for i, v in enumerate(data)]
    want, hits = _neighbours(rows), 0
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 200 * 20
    for r in found:
        hits += r["vec_id"] in {i for _, i in want[r["query_id"]]}
    assert hits / len(found) > 0.92


def test_many_copies_of_one_vector_are_ranked_by_id(spark):
    rows = [([0.6, 0.8] * 8, i, 0, "") for i in range(500)]
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA)).where("query_id = 20").orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [i for i in range(21) if i != 20]
