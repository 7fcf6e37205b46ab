"""The vectorised kernel equals a plain prefix median for any values, groups and start."""

from __future__ import annotations

import statistics

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from textstats.operators.median_kernel import group_starts, running_medians


@settings(max_examples=300, deadline=None)
@given(
    rows=st.lists(st.tuples(st.integers(0, 3), st.integers(-5, 60)), min_size=1, max_size=60),
    base=st.lists(st.tuples(st.integers(-5, 80), st.integers(1, 4)), max_size=6),
)
def test_kernel_matches_prefix_median(rows, base):
    rows = sorted(rows, key=lambda r: r[0])
    groups = np.array([g for g, _ in rows])
    values = np.array([v for _, v in rows], dtype=np.int64)
    starts = group_starts([pa.array(groups)])
    base_v, base_f = np.array([v for v, _ in base]), np.array([f for _, f in base])
    got = running_medians(values, starts, base_v, base_f)
    for method in ("direct", "wavelet"):
        assert list(running_medians(values, starts, base_v, base_f, method=method)) == list(got)
    for i in range(len(rows)):
        seen = list(values[starts[i] : i + 1])
        if starts[i] == 0:
            for v, f in base:
                seen += [v] * f
        assert got[i] == float(statistics.median(seen))


@settings(max_examples=200, deadline=None)
@given(rows=st.lists(st.tuples(st.integers(0, 2), st.integers(-5, 30), st.integers(1, 4)), min_size=1, max_size=40))
def test_a_weighted_row_stands_for_several_values(rows):
    rows = sorted(rows, key=lambda r: r[0])
    groups, values, weights = (np.array(c) for c in zip(*rows, strict=True))
    starts = group_starts([pa.array(groups)])
    for method in ("direct", "wavelet"):
        got = running_medians(values, starts, weights=weights, method=method)
        for i in range(len(rows)):
            assert got[i] == float(statistics.median(np.repeat(values[starts[i] : i + 1], weights[starts[i] : i + 1])))


def test_group_starts_with_missing_keys():
    assert list(group_starts([pa.array([None, None, "a", "a", "b"])])) == [0, 0, 2, 2, 4]
    assert list(group_starts([pa.array([None, 2**60 + 1, 2**60 + 2, 2**60 + 2])])) == [0, 1, 2, 2]
    assert list(group_starts([pa.array([1.0, float("nan"), float("nan")])])) == [0, 1, 1]
    assert list(group_starts([pa.array([], pa.int64())])) == []
