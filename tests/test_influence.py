"""Influence along mentions, against solving the equations directly."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np

from textstats.operators.influence import influence
from textstats.plans.workspace import checkpoint_root


def _solved(nodes: list[int], links: set[tuple[int, int]]) -> dict[int, float]:
    place, n = {v: i for i, v in enumerate(nodes)}, len(nodes)
    out = np.zeros(n)
    for a, _ in links:
        out[place[a]] += 1
    handed = np.zeros((n, n))
    handed[:, out == 0] = 1 / n
    for a, b in links:
        handed[place[b], place[a]] = 1 / out[place[a]]
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * handed, np.full(n, 0.15 / n)), strict=True))


def _assert_close(got, want):
    got = {r[0]: r[1] for r in got.collect()}
    assert got.keys() == want.keys() and abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[v] / want[v] - 1) <= 1e-6 for v in want)


def test_rings_and_nodes_without_links(spark):
    links = {(1, 2), (2, 1), (3, 1), (3, 2), (4, 3)}
    nodes = spark.createDataFrame([(i,) for i in range(1, 7)], "id long")
    _assert_close(influence(nodes, spark.createDataFrame(sorted(links), "a long, b long")), _solved([*range(1, 7)], links))
    nobody = spark.createDataFrame([], "a long, b long")
    _assert_close(influence(nodes, nobody), {i: 1 / 6 for i in range(1, 7)})
    assert influence(nodes.limit(0), nobody).count() == 0


def test_many_nodes_take_no_more_hops_than_few(spark):
    written = Path(checkpoint_root(spark).removeprefix("file:"), "textstats-out")
    links, steps = {(1, 2), (2, 1), (3, 1), (3, 2), (4, 3)}, []
    for copies in (1, 3000):
        before = set(written.glob("influence-*"))
        nodes = spark.range(10 * copies).where("id % 10 between 1 and 6")
        several = spark.range(copies).crossJoin(spark.createDataFrame(sorted(links), "a long, b long"))
        found = influence(nodes, several.selectExpr("10 * id + a AS a", "10 * id + b AS b"))
        _assert_close(found.where("id < 10").selectExpr("id", f"influence * {copies}"), _solved([*range(1, 7)], links))
        (folder,) = set(written.glob("influence-*")) - before
        steps.append(len([*folder.glob("after-*")]))
    assert steps[0] == steps[1]
