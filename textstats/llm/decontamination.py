"""Find benchmark items inside documents, also when slightly changed.

An item with at most k edits, cut into k + 1 pieces, keeps one piece whole. All
pieces of all items are looked for in one pass over a text, and each hit is
checked with Myers' bit-parallel edit distance around the place it points to.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textstats.llm.joins import join_narrow
from textstats.llm.scratch import Scratch
from textstats.llm.wordhash import slices

#: Benchmark text handed to the executors at once; a larger benchmark takes more passes.
BLOCK_CHARS = 8_000_000


def normal(text: str | None) -> str:
    """Lower case, with every run of whitespace as one space."""
    return " ".join((text or "").lower().split())


def distance_within(item: str, text: str) -> int:
    """Fewest edits that turn ``item`` into some part of ``text`` (Myers 1999)."""
    m = len(item)
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << m) - 1, 1 << (m - 1)
    up, down, score = full, 0, m
    best = m
    for c in text:
        equal = places.get(c, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | (full & ~(across | up)), up & across
        score += bool(rise & top) - bool(fall & top)
        best = min(best, score)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (full & ~((equal | down) | rise)), rise & (equal | down)
    return best


class ItemFinder:
    """Searches texts for items with at most ``percent`` % of their characters edited."""

    def __init__(self, items: list[tuple[int, str]], percent: int):
        self.items = [(i, t, len(t) * percent // 100) for i, t in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, errors) in enumerate(self.items):
            cuts = [len(text) * j // (errors + 1) for j in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(text[a:b], []).append((n, b - 1))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """For each item found, by position, its smallest distance."""
        found: dict[int, int] = {}
        looked: set[tuple[int, int]] = set()
        for end, places in self.automaton.iter(text):
            for n, offset in places:
                _, item, errors = self.items[n]
                start = end - offset
                # Hits that point to nearly the same place share a window wide enough for all of them.
                place = start // (errors + 1)
                if found.get(n) == 0 or (n, place) in looked:
                    continue
                looked.add((n, place))
                first = place * (errors + 1)
                window = text[max(0, first - errors) : first + len(item) + 2 * errors]
                if (d := distance_within(item, window)) <= errors:
                    found[n] = min(d, found.get(n, d))
        return found


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 5) -> DataFrame:
    """Pairs of a document and a benchmark item that its text contains.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. An item is
    contained if some part of the text is at most ``percent`` % of the item's
    characters away from it in edits, letter case and whitespace aside.
    Returns doc_id, item_id, distance (edits) and item_chars, one row a pair.

    Null, empty and blank items are found nowhere; an item too short for an
    edit must occur as it is. The benchmark is read in blocks of bounded size,
    each searched for in all documents. Repeated documents are reported for
    each row. Empty tables give an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def search(items: list[tuple[int, str]]) -> DataFrame:
        ready: list[ItemFinder] = []

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if not ready:
                ready.append(ItemFinder(items, percent))
            finder = ready[0]
            for batch in slices(batches):
                out: list[tuple[int, int, int, int]] = []
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    for n, d in finder.find(normal(text)).items():
                        out.append((doc, finder.items[n][0], d, len(finder.items[n][1])))
                columns = list(zip(*out, strict=True)) or [()] * 4
                names = ["doc_id", "item_id", "distance", "item_chars"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        return docs.mapInArrow(run, "doc_id long, item_id long, distance long, item_chars long")

    result, block, chars = None, [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct().toLocalIterator():
        if text := normal(row[1]):
            block.append((row[0], text))
            chars += len(text)
        if chars > BLOCK_CHARS:
            result = search(block) if result is None else result.unionAll(search(block))
            block, chars = [], 0
    if block or result is None:
        last = search(block) if block else docs.select("doc_id", *[F.lit(0).cast("long").alias(c) for c in ("item_id", "distance", "item_chars")]).where("false")
        result = last if result is None else result.unionAll(last)
    return result


def without_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 5) -> DataFrame:
    """The rows of ``docs``, unchanged, that contain no benchmark item."""
    found = benchmark_leaks(docs, benchmark, percent).select("doc_id").distinct()
    # Written once, as the search would otherwise run again for the join.
    return join_narrow(docs, Scratch(docs.sparkSession, "leaks").save(found, "documents"), "doc_id", "left_anti")
