"""Helpers that run in Python workers take little memory and few steps, whatever the size of the collection."""

from __future__ import annotations

import tracemalloc

import numpy as np

from textstats.llm import repeats
from textstats.llm.transforms import repeated_starts


def test_merging_surroundings_takes_little_memory():
    rows, chance = repeats.MERGED_ROWS, np.random.default_rng(1)
    before, after = ([chance.integers(97, 101, 64, dtype=np.uint8).tobytes() for _ in range(rows)] for _ in range(2))
    tracemalloc.start()
    try:
        repeated_starts(before, np.arange(rows) // 4, after, 65)
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()


def test_merging_drops_strings_that_are_unique(monkeypatch):
    rows, chance, sort, steps = 500, np.random.default_rng(2), np.argsort, []
    before, after = ([chance.integers(97, 101, 64, dtype=np.uint8).tobytes() for _ in range(rows)] for _ in range(2))
    monkeypatch.setattr(np, "argsort", lambda a, **how: steps.append(len(a)) or sort(a, **how))
    # One pair of copies, which all passes must follow to the end.
    found = repeated_starts([*before, before[7]], np.append(np.arange(rows) // 4, 7 // 4), [*after, after[7]], 65)
    assert [a.tolist() for a in found] == [[7, rows], [0, 0], [64, 64]]
    assert sum(steps) < 30 * rows * 130
