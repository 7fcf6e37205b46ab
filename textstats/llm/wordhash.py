"""64-bit hashes of words and of word n-grams, computed for many texts at once.

A word is a maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``. The
hash of a word is a polynomial over its bytes modulo 2**64, read off a running
sum, so the cost is a few array passes per byte and no Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_WINDOW = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct stays distinct)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, _U(base))
    steps[0] = 1
    return np.multiply.accumulate(steps)


_tables: dict[str, np.ndarray] = {}


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > _WINDOW:  # one word longer than a window: not worth keeping
        return _powers(_BASE, n), _powers(_INVERSE, n)
    if not _tables:
        _tables.update(up=_powers(_BASE, _WINDOW + 1), down=_powers(_INVERSE, _WINDOW + 1))
    return _tables["up"], _tables["down"]


def _byte_table(lower: bool) -> tuple[np.ndarray, np.ndarray]:
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    value = mix(np.arange(1, 257, dtype=_U))
    if lower:
        value[65:91] = value[97:123]
    return space, value


def hash_words(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and ``bounds``: text i has words bounds[i]:bounds[i+1]."""
    space, value = _byte_table(lower)
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    ends_of_text = np.cumsum([len(t) + 1 for t in texts]) if texts else np.zeros(0, np.int64)
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + _WINDOW, len(data))
        if end < len(data):  # cut at the last space of the window, or after a longer word
            gaps = np.flatnonzero(space[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:
                while not len(gaps):
                    start, end = end, min(end + _WINDOW, len(data))
                    gaps = np.flatnonzero(space[data[start:end]])
                end = start + int(gaps[0]) + 1
        piece = data[at:end]
        gap = space[piece]
        edge = np.flatnonzero(np.diff(gap, prepend=True, append=True))
        first, last = edge[::2], edge[1::2]
        if len(first):
            up, down = power_tables(len(piece))
            running = np.zeros(len(piece) + 1, _U)
            np.cumsum(value[piece] * up[: len(piece)], out=running[1:])
            hashes.append(mix((running[last] - running[first]) * down[first]))
            starts.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, _U), np.zeros(len(texts) + 1, np.int64)
    bounds = np.concatenate([[0], np.searchsorted(np.concatenate(starts), ends_of_text)])
    return np.concatenate(hashes), bounds


def shingle_sets(texts: list[bytes], k: int, lower: bool = True) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its k-word shingles.

    A text of 1 to k-1 words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words, bounds = hash_words(texts, lower)
    grams = np.zeros(max(0, len(words) - k + 1), _U)
    for j in range(k):
        grams += mix(words[j : j + len(grams)] + _U(j))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= k:
            yield np.unique(grams[a : b - k + 1])
        elif b > a:
            yield _short(words[a:b])
        else:
            yield np.zeros(0, _U)


def _short(words: np.ndarray) -> np.ndarray:
    parts = mix(words + np.arange(len(words), dtype=_U))
    return mix(np.array([parts.sum(dtype=_U) + _U(len(words))], _U))


def as_bytes(column: pa.Array) -> list[bytes]:
    """The values of a string column as UTF-8 bytes; null is empty."""
    return [b"" if t is None else t for t in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``most`` bytes, or a single row."""
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            n = batch.num_rows - at
            while n > 1 and batch.slice(at, n).nbytes > most:
                n = (n + 1) // 2
            yield batch.slice(at, n)
            at += n
