"""Stream jobs over small hand-built files: same answers as batch, across a restart."""

from __future__ import annotations

import os
import statistics
from collections import Counter

import pytest

from textstats.streaming import dedup, median, tables, words
from textstats.streaming.median import read_versions, run_file_running_median

SCHEMA = "line_no bigint, tweet_id bigint, user_id bigint, text string"

ROWS = [
    (1, 10, 1, "a b c"),
    (2, 11, 2, ""),
    (3, 12, 1, "a a"),
    (4, 10, 1, "a b c"),  # a redelivered copy of tweet 10
    (5, 13, 3, None),
    (6, 14, 2, "x y z w"),
    (7, 15, 1, "p q"),
    (8, 12, 1, "a a"),  # a redelivered copy of tweet 12
    (9, 16, 3, "  \t "),
    (10, 17, 2, "one two three four five"),
]


def _land(spark, folder, rows, name, mtime):
    df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    tmp = f"{folder}-{name}"
    df.write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    dest = os.path.join(folder, f"{name}.parquet")
    with open(os.path.join(tmp, part), "rb") as src, open(dest, "wb") as out:
        out.write(src.read())
    os.utime(dest, (mtime, mtime))


def _stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def _uniques(rows):
    return [(ln, uid, len(set((t or "").split()))) for ln, _, uid, t in rows if (t or "").split()]


@pytest.fixture
def landed(spark, scratch_dir):
    folder = f"{scratch_dir}/in"
    _land(spark, folder, ROWS[:4], "a", 1_000_000)
    return folder


def _second_half(spark, folder):
    _land(spark, folder, ROWS[4:7], "b", 1_000_010)
    _land(spark, folder, ROWS[7:], "c", 1_000_020)


def test_running_median_stream_restart(spark, landed, scratch_dir):
    sink, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    for step in range(2):
        if step == 1:
            _second_half(spark, landed)
        stream = median.unique_counts_stream(_stream(spark, landed))
        median.run_running_median(spark, stream, ["line_no"], "cnt", sink, ck)
    got = sorted(tuple(r) for r in read_versions(spark, sink, "line_no bigint, median double").collect())
    seen, expected = [], []
    for ln, _, c in _uniques(ROWS):
        seen.append(c)
        expected.append((ln, float(statistics.median(seen))))
    assert got == expected


def test_per_user_stream_and_dedup(spark, landed, scratch_dir):
    sink_m, ck_m = f"{scratch_dir}/m", f"{scratch_dir}/mck"
    sink_d, ck_d = f"{scratch_dir}/d", f"{scratch_dir}/dck"
    for step in range(2):
        if step == 1:
            _second_half(spark, landed)
        stream = median.unique_counts_stream(_stream(spark, landed), keep=["user_id"])
        median.run_running_median(spark, stream, ["line_no"], "cnt", sink_m, ck_m, by=["user_id"])
        words.run_append_stream(dedup.first_copies_stream(_stream(spark, landed)), sink_d, ck_d)
    got = sorted(tuple(r) for r in read_versions(spark, sink_m, "user_id bigint, line_no bigint, median double").collect())
    per_user: dict[int, list[int]] = {}
    expected = []
    for ln, uid, c in _uniques(ROWS):
        per_user.setdefault(uid, []).append(c)
        expected.append((uid, ln, float(statistics.median(per_user[uid]))))
    assert got == sorted(expected)
    kept = sorted(r["line_no"] for r in spark.read.parquet(sink_d).collect())
    assert kept == [1, 2, 3, 5, 6, 7, 9, 10]


def test_word_count_stream_upserts(spark, landed, scratch_dir):
    table, ck = f"{scratch_dir}/wc", f"{scratch_dir}/wck"
    for step in range(2):
        if step == 1:
            _second_half(spark, landed)
        words.run_upsert_stream(spark, words.word_counts_stream(_stream(spark, landed)), table, ["word"], ck)
    got = {r["word"]: r["cnt"] for r in words.read_upserted(spark, table, "word string, cnt bigint", ["word"]).collect()}
    assert got == dict(Counter(w for _, _, _, t in ROWS for w in (t or "").split()))
    # The table holds all counts, so executors keep no words between batches.
    assert os.path.exists(f"{ck}/commits") and not os.path.exists(f"{ck}/state")


def test_file_stream_running_median(spark, scratch_dir):
    folder = f"{scratch_dir}/files"
    os.makedirs(f"{folder}/d1")
    contents = [("d1/b.txt", b"a b\n\nc c d\n", 100), ("a.txt", b"x\ny y y z\n", 200), ("d1/c.txt", b"k l m n o\n", 300)]
    sink, ck = f"{scratch_dir}/fout", f"{scratch_dir}/fck"
    for i, (path, data, mtime) in enumerate(contents):
        with open(f"{folder}/{path}", "wb") as fh:
            fh.write(data)
        os.utime(f"{folder}/{path}", (mtime, mtime))
        if i != 1:
            run_file_running_median(spark, folder, sink, ck)
    got = sorted(tuple(r) for r in read_versions(spark, sink, "id bigint, path string, median double").collect())
    # Landing order is by file time: d1/b.txt, a.txt, d1/c.txt; blank lines keep their ids.
    counts = [(1, "d1/b.txt", 2), (3, "d1/b.txt", 2), (4, "a.txt", 1), (5, "a.txt", 2), (6, "d1/c.txt", 5)]
    seen, expected = [], []
    for i, p, c in counts:
        seen.append(c)
        expected.append((i, p, float(statistics.median(seen))))
    assert got == expected


def test_small_files_share_a_batch(spark, scratch_dir):
    folder, sink, ck = f"{scratch_dir}/many", f"{scratch_dir}/many-out", f"{scratch_dir}/many-ck"
    os.makedirs(folder)
    for i in range(12):
        with open(f"{folder}/{11 - i:02d}.txt", "w") as fh:
            fh.write(" ".join(f"w{n}" for n in range(i + 1)) + "\n")
        os.utime(f"{folder}/{11 - i:02d}.txt", (100 + i, 100 + i))
    run_file_running_median(spark, folder, sink, ck)
    assert len(tables.versions(spark, sink)) == 1
    got = sorted(tuple(r) for r in read_versions(spark, sink, "id bigint, path string, median double").collect())
    assert got == [(i + 1, f"{11 - i:02d}.txt", 1 + i / 2) for i in range(12)]
