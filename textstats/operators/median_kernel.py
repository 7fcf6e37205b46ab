"""Vectorised running-median kernel for one ordered slice of integer values.

Given values in order, split into consecutive groups, and an optional starting
histogram for the first group, return after every value the lower and upper
middle of all values of its group seen so far (starting histogram included).

The kernel answers "k-th smallest value in positions [s, e)" for every row at
once with a wavelet matrix (Claude & Navarro, 2012): one stable bit-partition
of the values per bit level, built with ``numpy`` in O(n log V), queried for all
rows in the same O(n log V). The starting histogram joins each query through a
prefix sum over value codes. Values are first replaced by their rank among
the distinct values present, so any integer range works.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


# Small inputs (rows x candidate values up to this size) use one cumulative
# comparison matrix instead of the wavelet matrix, whose fixed cost per bit
# level dominates for a handful of rows (a stream's per-key calls).
DIRECT_LIMIT = 50_000


def values_so_far(weights: np.ndarray, group_start: np.ndarray, base_freqs: np.ndarray) -> np.ndarray:
    """How many values of its group each row is the last of; the first group starts with the base histogram."""
    running = np.concatenate([[0], np.cumsum(weights)])
    return running[1:] - running[group_start] + np.where(group_start == 0, int(np.sum(base_freqs)), 0)


def _direct_middles(values, group_start, base_values, base_freqs, weights):
    order = np.argsort(base_values, kind="stable")
    base_values, base_freqs = base_values[order], base_freqs[order]
    cand = np.unique(np.concatenate([values, base_values]))
    base_le = np.concatenate([[0], np.cumsum(base_freqs)])[np.searchsorted(base_values, cand, side="right")]
    hits = (values[:, None] <= cand[None, :]) * weights[:, None]
    prefix_le = np.cumsum(hits, axis=0)
    # Rows of later groups must not count earlier groups' rows.
    before = np.where(group_start > 0, group_start - 1, 0)
    prefix_le = prefix_le - np.where((group_start > 0)[:, None], prefix_le[before], 0)
    uses_base = group_start == 0
    total_le = prefix_le + np.where(uses_base[:, None], base_le[None, :], 0)
    count = values_so_far(weights, group_start, base_freqs)
    lower = cand[np.argmax(total_le >= ((count + 1) // 2)[:, None], axis=1)]
    upper = cand[np.argmax(total_le >= (count // 2 + 1)[:, None], axis=1)]
    return lower, upper


def running_middles(
    values: np.ndarray,
    group_start: np.ndarray,
    base_values: np.ndarray | None = None,
    base_freqs: np.ndarray | None = None,
    *,
    weights: np.ndarray | None = None,
    method: str = "auto",
) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper middle after each row.

    ``values``: int64 array in processing order. ``group_start[i]``: index of
    the first row of row i's group (rows of a group are consecutive). The base
    histogram applies to the group that starts at row 0 only. ``weights[i]``, if
    given, is how often row i's value counts (1 otherwise). ``method`` is
    "auto", "direct" (small inputs) or "wavelet".
    """
    values = np.asarray(values, dtype=np.int64)
    n = values.shape[0]
    if n == 0:
        empty = np.empty(0, dtype=np.int64)
        return empty, empty
    group_start = np.asarray(group_start, dtype=np.int64)
    if base_values is None or len(base_values) == 0:
        base_values = np.empty(0, dtype=np.int64)
        base_freqs = np.empty(0, dtype=np.int64)
    else:
        base_values = np.asarray(base_values, dtype=np.int64)
        base_freqs = np.asarray(base_freqs, dtype=np.int64)

    weighted = weights is not None
    weights = np.asarray(weights, dtype=np.int64) if weighted else np.ones(n, dtype=np.int64)
    if method == "direct" or (method == "auto" and n * (n + base_values.shape[0]) <= DIRECT_LIMIT):
        return _direct_middles(values, group_start, base_values, base_freqs, weights)

    domain, codes = np.unique(np.concatenate([values, base_values]), return_inverse=True)
    codes = codes.astype(np.int64)
    row_codes = codes[:n]
    size = domain.shape[0]
    levels = max(1, int(size - 1).bit_length())
    span = 1 << levels

    base_hist = np.zeros(span, dtype=np.int64)
    if base_values.shape[0]:
        np.add.at(base_hist, codes[n:], base_freqs)
    base_cum = np.concatenate([[0], np.cumsum(base_hist)])
    base_total = int(base_cum[-1])

    # Build: for each level from the top bit down, the count of zero bits in
    # every prefix, then a stable partition (zeros first) for the next level.
    # Positions fit in 32 bits for any slice a task can hold; halves memory.
    pos_type = np.int32 if n < 2**31 - 1 else np.int64
    rank0 = []
    weight0 = []
    zeros = []
    cur = row_codes
    cur_weights = weights
    for level in range(levels - 1, -1, -1):
        bit = (cur >> level) & 1
        r0 = np.empty(n + 1, dtype=pos_type)
        r0[0] = 0
        np.cumsum(1 - bit, out=r0[1:])
        rank0.append(r0)
        zeros.append(int(r0[-1]))
        if weighted:
            weight0.append(np.concatenate([[0], np.cumsum((1 - bit) * cur_weights)]))
            cur_weights = np.concatenate([cur_weights[bit == 0], cur_weights[bit == 1]])
        cur = np.concatenate([cur[bit == 0], cur[bit == 1]])

    idx = np.arange(n, dtype=np.int64)
    uses_base = (group_start == 0) & (base_total > 0)
    count = values_so_far(weights, group_start, base_freqs)
    lower_rank = (count + 1) // 2 - 1  # 0-based ranks
    upper_rank = count // 2

    def kth(k: np.ndarray) -> np.ndarray:
        s = group_start.copy()
        e = idx + 1
        k = k.copy()
        lo = np.zeros(n, dtype=np.int64)
        for i, level in enumerate(range(levels - 1, -1, -1)):
            r0 = rank0[i]
            z = zeros[i]
            rs, re_ = r0[s], r0[e]
            zero_here = weight0[i][e] - weight0[i][s] if weighted else re_ - rs
            half = 1 << level
            from_base = np.where(uses_base, base_cum[lo + half] - base_cum[lo], 0)
            zero_total = zero_here + from_base
            left = k < zero_total
            s = np.where(left, rs, z + s - rs)
            e = np.where(left, re_, z + e - re_)
            k = np.where(left, k, k - zero_total)
            lo = np.where(left, lo, lo + half)
        return domain[np.minimum(lo, size - 1)]

    lower = kth(lower_rank)
    upper = lower if np.array_equal(lower_rank, upper_rank) else kth(upper_rank)
    return lower, upper


def running_medians(
    values: np.ndarray,
    group_start: np.ndarray,
    base_values: np.ndarray | None = None,
    base_freqs: np.ndarray | None = None,
    *,
    weights: np.ndarray | None = None,
    method: str = "auto",
) -> np.ndarray:
    """Running median (mean of the two middles) after each row, as float64."""
    lower, upper = running_middles(values, group_start, base_values, base_freqs, weights=weights, method=method)
    return (lower.astype(np.float64) + upper.astype(np.float64)) / 2.0


def group_starts(keys: list[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Index of the first row of each row's group, for rows sorted by ``keys``.

    Keys are compared as Arrow values, so 64-bit integers beside nulls and
    timestamps keep their exact value. Nulls are one group, and so are NaNs.
    """
    n = len(keys[0]) if keys else 0
    change = np.zeros(n, dtype=bool)
    change[:1] = True
    for key in keys:
        before, here = key.slice(0, max(0, n - 1)), key.slice(1)
        differs = pc.fill_null(pc.not_equal(here, before), False).to_numpy(zero_copy_only=False)
        null = key.is_null().to_numpy(zero_copy_only=False)
        differs = differs | (null[1:] != null[:-1])
        if pa.types.is_floating(key.type):
            nan = pc.fill_null(pc.is_nan(key), False).to_numpy(zero_copy_only=False)
            differs = differs & ~(nan[1:] & nan[:-1])
        change[1:] |= differs
    return np.maximum.accumulate(np.where(change, np.arange(n), 0)) if n else np.empty(0, dtype=np.int64)


def sort_rows(table: pa.Table, keys: list[str]) -> pa.Table:
    """Rows in ascending order of ``keys``, nulls first; equal rows keep their order."""
    if not keys or not len(table):
        return table
    order = pc.sort_indices(table, sort_keys=[(k, "ascending") for k in keys], null_placement="at_start")
    return table.take(order)
