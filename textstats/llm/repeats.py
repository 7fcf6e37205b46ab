"""Remove long byte strings that occur more than once in a collection of texts.

A string of ``length`` bytes is repeated if it starts at two places, in one text
or in two. Every such string holds a shorter *core* that its content alone picks
(the smallest hash among its cores), so equal strings pick equal cores, and a
core without a copy rules out all strings around it. Where the whole
surroundings of a core are repeated, so is every string in them. The other
surroundings of repeated cores are compared by merging Burrows-Wheeler
transforms, with the core as a single symbol (see :mod:`textstats.llm.transforms`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textstats.llm.joins import join_narrow
from textstats.llm.scratch import Scratch
from textstats.llm.transforms import repeated_starts
from textstats.llm.wordhash import as_bytes, mix, power_tables, slices

#: Surroundings whose transforms are merged at once, about; merging takes 8 KB for each.
MERGED_ROWS = 5_000
#: A core with more different surroundings than this is settled by counting hashes of its strings.
MOST_AROUND_A_CORE = 5_000

_PIECE = 1 << 17
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def _extreme(values: np.ndarray, width: int, of: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbours, from running ones within blocks."""
    filler = np.iinfo(np.uint64).max if of is np.minimum else 0
    blocks = np.full(-(-len(values) // width) * width, filler, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = of.accumulate(blocks, 1).ravel()
    behind = of.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return of(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


class _Hashes:
    """Hashes of any part of some bytes, each in a constant number of steps."""

    def __init__(self, data: np.ndarray):
        up, self.down = power_tables(len(data) + 1)
        self.running = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * up[: len(data)], out=self.running[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.running[end] - self.running[start]) * self.down[start] + (end - start).astype(np.uint64))


def find_cores(texts: list[bytes], length: int, core: int) -> tuple[np.ndarray, ...]:
    """Parallel arrays: text number, low, high, start of the core, its hash, hash of the surroundings.

    ``low`` and ``high`` bound the strings of ``length`` bytes around a core, within its text.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    starts = ends - [len(t) for t in texts]
    width, found = length - core + 1, []
    for at in range(0, len(data), _PIECE):
        first, last = max(0, at - 2 * length), min(len(data), at + _PIECE + 2 * length)
        if last - first < length:
            continue
        hashes = _Hashes(data[first:last])
        place = np.arange(last - first - core + 1)
        value = hashes.of(place, place + core)
        least = np.zeros(len(value) + width - 1, np.uint64)
        least[width - 1 : len(value)] = _extreme(value, width, np.minimum)
        chosen = np.flatnonzero(_extreme(least, width, np.maximum) == value)
        chosen = chosen[(chosen + first >= at) & (chosen + first < at + _PIECE)]
        owner = np.searchsorted(ends, chosen + first, "right")
        inside = chosen + first + core <= ends[owner]
        chosen, owner = chosen[inside], owner[inside]
        low = np.maximum(chosen + first - width + 1, starts[owner])
        high = np.minimum(chosen + first + length, ends[owner])
        around = hashes.of(low - first, high - first) + mix((chosen + first - low).astype(np.uint64))
        keep = high - low >= length
        found.append([a[keep] for a in (owner, low - starts[owner], high - starts[owner], chosen + first - starts[owner], value[chosen], around)])
    return tuple(np.concatenate(a) for a in zip(*found, strict=True)) if found else tuple(np.zeros(0, np.int64) for _ in range(6))


def _cores(length: int, core: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            owner, *places, _, around = find_cores(as_bytes(batch.column(1)), length, core)
            columns = [batch.column(0).take(pa.array(owner)), *[pa.array(a, pa.int32()) for a in places], pa.array(around.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "low", "high", "at", "around"])

    return run


def _kinds(length: int, core: int):
    """Function from texts to the different surroundings in a batch, with their core and number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            *_, value, around = find_cores(as_bytes(batch.column(1)), length, core)
            kinds, one, same = np.unique(around, return_index=True, return_counts=True)
            columns = [pa.array(a.view(np.int64)) for a in (value[one], kinds, same)]
            yield pa.RecordBatch.from_arrays(columns, ["core", "around", "same"])

    return run


def _strings(length: int):
    """Function from texts with places to look at to (row, low, hash) of each string there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, lows, hashes = [], [], []
            for row, text, places in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                data, done = np.frombuffer(text, np.uint8), 0
                for low, high in sorted((p["low"], p["high"]) for p in places):
                    start = np.arange(max(low, done), high - length + 1)
                    if len(start):
                        done = high - length + 1
                        part = _Hashes(data[start[0] : high])
                        rows.append(np.full(len(start), row))
                        lows.append(start)
                        hashes.append(part.of(start - start[0], start - start[0] + length))
            if rows:
                columns = [pa.array(np.concatenate(rows), pa.int64()), pa.array(np.concatenate(lows), pa.int32()), pa.array(np.concatenate(hashes).view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "low", "hash"])

    return run


def _merged(length: int, core: int):
    """Function from surroundings of some cores to the places (row, low, high) of repeated strings in them."""

    def run(group: pa.Table) -> pa.Table:
        before, after = as_bytes(group["before"].combine_chunks()), as_bytes(group["after"].combine_chunks())
        cores = np.unique(group["core"].to_numpy(), return_inverse=True)[1]
        which, first, last = repeated_starts(before, cores, after, length - core + 1)
        low = group["low"].to_numpy()[which]
        return pa.table({"row": group["row"].to_numpy()[which], "low": pa.array(low + first, pa.int32()), "high": pa.array(low + last + length, pa.int32())})

    return run


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Bytes of each text that lie in a string of ``length`` bytes found elsewhere too.

    ``docs`` has doc_id and text, taken as UTF-8 bytes. Returns one row per row
    of ``docs``: doc_id, content (the bytes) and spans, the maximal runs of
    such bytes as (low, high), high exclusive, in order. Overlapping copies
    count, also within one text; matches never cross texts. A text shorter
    than ``length``, null or empty has no spans. Rows that repeat a doc_id are
    copies of each other; rows without one are told apart by their text. An
    empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    core = length * 21 // 25
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.encode(F.col("text").cast("string"), "UTF-8"), F.lit(b"")).alias("content"))
    docs = docs.withColumn("row", F.coalesce("doc_id", F.xxhash64("content")))
    long_enough = docs.where(F.octet_length("content") >= length).select("row", "content")

    # Copies are summed up per batch first, so that a common passage sends few rows to the task of its core.
    kinds = long_enough.mapInArrow(_kinds(length, core), "core long, around long, same long").repartition("core")
    kinds = kinds.groupBy("core", "around").agg(F.sum("same").alias("same")).withColumn("kinds", F.count("*").over(Window.partitionBy("core")))
    kinds = scratch.save(kinds.where("same > 1 or kinds > 1"), "kinds")
    cores = long_enough.mapInArrow(_cores(length, core), "row long, low int, high int, at int, around long")
    # Repeated surroundings grow with the texts, so they are never broadcast.
    cores = scratch.save(cores.join(kinds.hint("merge"), "around"), "cores")
    whole = cores.where("same > 1").select("row", "low", "high")

    # One of each kind of surroundings stands for all when single strings are compared.
    hot = F.col("kinds") > MOST_AROUND_A_CORE
    open_kinds = cores.where("kinds > 1").groupBy("core", "around", hot.alias("hot")).agg(F.min(F.struct("row", "low", "high", "at")).alias("one"))
    open_kinds = scratch.save(open_kinds.select("core", "one.*", "hot"), "open")
    places = open_kinds.groupBy("row", "hot").agg(F.collect_list(F.struct("low", "high", "at", "core")).alias("places"))
    places = scratch.save(places, "places")
    entries = F.size("places")

    def flanks(p: Column) -> Column:
        before = F.substring("content", p["low"] + 1, p["at"] - p["low"])
        after = F.substring("content", p["at"] + core + 1, p["high"] - p["at"] - core)
        return F.struct(p["low"].alias("low"), p["core"].alias("core"), before.alias("before"), after.alias("after"))

    around = join_narrow(long_enough, places.where("not hot").drop("hot"), "row", entries=entries)
    around = around.select("row", F.inline(F.transform("places", flanks)))
    groups = open_kinds.where("not hot").count() // MERGED_ROWS + 1
    # As many tasks as groups: they take long for the few bytes that they read.
    around = around.withColumn("group", F.pmod(F.xxhash64("core"), F.lit(groups))).repartition(groups, "group")
    merged = around.groupBy("group").applyInArrow(_merged(length, core), "row long, low int, high int")

    strings = join_narrow(long_enough, places.where("hot").drop("hot"), "row", entries=entries).mapInArrow(_strings(length), "row long, low int, hash long")
    strings = scratch.save(strings, "strings")
    repeated = scratch.save(strings.groupBy("hash").agg(F.count("*").alias("rows")).where("rows > 1").select("hash"), "repeated")
    counted = join_narrow(strings, repeated, "hash").select("row", "low", (F.col("low") + length).alias("high"))

    in_order = Window.partitionBy("row").orderBy("low", "high")
    reached = F.max("high").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    spans = (
        whole.union(merged).union(counted)
        .withColumn("new", F.coalesce(F.col("low") > reached, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row", "run")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("spans"))
    )
    found = join_narrow(docs, scratch.save(spans, "spans"), "row", "left", entries=F.size("spans"))
    return found.select("doc_id", "content", F.coalesce("spans", F.array().cast("array<struct<low:int,high:int>>")).alias("spans"))


def kept_content(found: DataFrame) -> DataFrame:
    """Add ``kept``, the content without its spans, to a result of :func:`repeated_spans`."""
    start = F.struct(F.lit(0).alias("at"), F.lit(b"").alias("kept"))

    def step(a, s):
        return F.struct(s["high"].alias("at"), F.concat(a["kept"], F.substring("content", a["at"] + 1, s["low"] - a["at"])).alias("kept"))

    rest = F.aggregate("spans", start, step, lambda a: F.concat(a["kept"], F.substring("content", a["at"] + 1, F.octet_length("content"))))
    return found.withColumn("kept", rest)
