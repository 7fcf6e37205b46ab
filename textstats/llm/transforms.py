"""Find repeated strings by merging Burrows-Wheeler transforms.

Each shard of a collection has its suffixes sorted by itself. The shards are
then merged without sorting all suffixes again (Holt and McMillan 2014): an
*interleave* says which shard the next suffix in the common order comes from.
It starts with one shard after the other, and each pass over the transforms
makes it right for one more symbol. A suffix that a pass parts from both its
neighbours leaves the interleave; those never parted are a repeated interval.
"""

from __future__ import annotations

import numpy as np

#: Symbols of a shard, about.
SHARD_SYMBOLS = 1 << 18


def transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes of some strings and the symbol before each.

    The strings lie one after the other, each with a 0 at its end. These ends
    sort in the order of the strings, so that no two suffixes are equal.
    """
    n, end = len(symbols), symbols == 0
    rank = np.where(end, np.cumsum(end) - 1, end.sum() + symbols.astype(np.int64))
    step = 0
    while True:
        following = np.zeros(n, np.int64)
        if step:
            following[: max(0, n - step)] = rank[step:]
        key = rank * (n + 1) + following
        order = np.argsort(key)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        if rank[order[-1]] == n - 1:
            return order, symbols[order - 1]
        step = max(1, step * 2)


def repeated_suffixes(transforms: list[np.ndarray], behind: np.ndarray, depth: int) -> np.ndarray:
    """Strings of ``depth`` symbols that occur twice, as the places of their suffixes in the joined transforms.

    ``behind`` has the places of the suffixes that follow the strings to compare.
    """
    before = np.concatenate(transforms)
    at = np.cumsum([0, *map(len, transforms)])
    # Where the suffix that starts one symbol earlier stands in its shard: equal symbols keep their order.
    earlier = np.empty(len(before), np.int32)
    for a, b in zip(at[:-1], at[1:], strict=True):
        earlier[np.argsort(before[a:b], kind="stable") + a] = np.arange(a, b)
    # The interleave, with the places in the shards written out, so that suffixes can leave it.
    merged, block = behind.astype(np.int32), np.zeros(len(behind), np.int32)
    for _ in range(depth):
        symbol = before[merged]
        moved = np.argsort(symbol, kind="stable")
        merged, symbol, block = earlier[merged[moved]], symbol[moved], block[moved]
        parted = np.ones(len(merged) + 1, bool)
        parted[1:-1] = (symbol[1:] != symbol[:-1]) | (block[1:] != block[:-1])
        block = np.cumsum(parted[:-1], dtype=np.int32)
        # A suffix that shares its prefix with none makes all longer ones unique.
        alone = parted[:-1] & parted[1:]
        if alone.any():
            merged, block = merged[~alone], block[~alone]
    return merged


def repeated_starts(before: list[bytes], cores: np.ndarray, after: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where strings of ``length`` symbols occur twice, in texts of bytes around one core each.

    Text i is ``before[i]``, a core, which counts as one symbol and is known by
    the number ``cores[i]`` (from 0), and ``after[i]``. Returns parallel arrays:
    text, and first and last start of a run of repeated strings in it.
    """
    sizes = np.array([len(b) for b in before])
    joined = b"".join(part for b, a in zip(before, after, strict=True) for part in (b, b"\0", a, b"\0"))
    ends = np.cumsum(sizes + [len(a) + 2 for a in after])
    starts = np.concatenate([[0], ends[:-1]])
    symbols = np.frombuffer(joined, np.uint8).astype(np.uint16 if cores.max() < 65_000 else np.uint32) + 1
    symbols[starts + sizes] = cores + 257
    symbols[ends - 1] = 0

    cuts = np.unique(np.append(ends[np.searchsorted(ends, np.arange(SHARD_SYMBOLS, len(symbols), SHARD_SYMBOLS))], [0, len(symbols)]))
    sorted_shards = [transform(symbols[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    suffixes = np.concatenate([order + a for (order, _), a in zip(sorted_shards, cuts[:-1], strict=True)])
    repeated = np.zeros(len(symbols) + 1, np.int8)
    behind = np.flatnonzero(suffixes - np.repeat(starts, ends - starts)[suffixes] >= length)
    repeated[suffixes[repeated_suffixes([t for _, t in sorted_shards], behind, length)]] = 1
    edges = np.flatnonzero(np.diff(repeated, prepend=0))
    first, last = edges[::2], edges[1::2] - 1
    text = np.searchsorted(ends, first, "right")
    return text, first - starts[text], last - starts[text]
