"""Each operator against a brute-force version on small rows, odd ones included.

All texts, keys and passwords here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import json
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from textstats.llm import decontamination, license_scan, mixing, ngram_join, quality_rules, repeats, secret_scan, sharding, transforms, warc
from textstats.llm.quality_classifier import fit_quality_model, score_quality

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, copies string, rows int"


@pytest.fixture(scope="module")
def texts():
    """Near copies, exact copies, shared passages, very short, blank, null and one long text."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(60)]
    for i in range(25):
        copy = made[i].split(" ")
        copy[rng.randrange(len(copy))] = "changed"
        made.append(" ".join(copy))
    passage = " ".join(rng.choices(words, k=120))
    made += [f"{made[i]} {passage} {made[i + 1]}" for i in range(5)] + made[:5]
    return [*made, None, "", " \n\t", "one", "One", "one two", "z" * 3000, "la " * 900, " ".join(rng.choices(words, k=8000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "en", "fr"][i % 3], [None, "b", "a", "a"][i % 4], len(t or ""), "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_ngram_join_equals_all_pairs(docs, texts, words, percent):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    linked = [[a != b and bool(s) and 100 * len(s & o) >= percent * len(s | o) for b, o in enumerate(sets)] for a, s in enumerate(sets)]
    root, before = list(range(len(texts))), None
    while root != before:
        before = root
        root = [min([root[a], *(root[b] for b, link in enumerate(row) if link)]) for a, row in enumerate(linked)]
    links = [sum(row) for row in linked]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in ngram_join.ngram_jaccard_join(docs, words, percent).collect()}
    assert got == {i: (len(s), root[i], links[i]) for i, s in enumerate(sets)}


def test_tiles_find_the_same_links():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 50))).astype(np.uint64) for _ in range(40)]
    whole, side = ngram_join.overlap_links(sets, 50), np.arange(40) % 2
    want = [[a != b and 150 * len(np.intersect1d(s, t)) >= 50 * (len(s) + len(t)) for b, t in enumerate(sets)] for a, s in enumerate(sets)]
    assert (whole == np.array(want)).all()
    assert (ngram_join.overlap_links(sets, 50, side) == (whole & (side[:, None] != side[None, :]))).all()


@pytest.mark.parametrize(("length", "most_around_a_core"), [(50, 5_000), (50, 2), (130, 5_000)])
def test_repeated_spans_equal_a_search_for_every_string(docs, texts, monkeypatch, length, most_around_a_core):
    monkeypatch.setattr(repeats, "MOST_AROUND_A_CORE", most_around_a_core)
    data = [(t or "").encode() for t in texts]
    seen = defaultdict(int)
    for t in data:
        for i in range(len(t) - length + 1):
            seen[t[i : i + length]] += 1
    for r in repeats.kept_content(repeats.repeated_spans(docs, length)).collect():
        t, gone = data[r.doc_id], set()
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone.update(range(i, i + length))
        assert bytes(r.kept) == bytes(b for i, b in enumerate(t) if i not in gone)
        assert sum(s.high - s.low for s in r.spans) == len(gone)


_AROUND = st.tuples(st.text("ab", max_size=6).map(str.encode), st.integers(0, 1), st.text("ab", max_size=6).map(str.encode))


@settings(max_examples=300, deadline=None)
@given(st.lists(_AROUND, min_size=1, max_size=12), st.integers(1, 60))
def test_merged_transforms_find_every_repeated_string(places, shard):
    texts = [[*b, 1000 + c, *a] for b, c, a in places]
    strings = [tuple(t[i : i + 4]) for t in texts for i in range(len(t) - 3)]
    want = {(n, i) for n, t in enumerate(texts) for i in range(len(t) - 3) if strings.count(tuple(t[i : i + 4])) > 1}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(transforms, "SHARD_SYMBOLS", shard)
        found = transforms.repeated_starts([b for b, _, _ in places], np.array([c for _, c, _ in places]), [a for _, _, a in places], 4)
    assert {(n, i) for n, first, last in zip(*found, strict=True) for i in range(first, last + 1)} == want


def test_repeats_in_texts_without_an_id(spark):
    passage = " ".join(str(i * i) for i in range(100))
    df = spark.createDataFrame([(None, f"one {passage}"), (None, f"two {passage}"), (None, "x" * 399), (3, None)], "doc_id long, text string")
    got = sorted((bytes(r.kept) for r in repeats.kept_content(repeats.repeated_spans(df)).collect()), key=len)
    assert got == [b"", b"one", b"two", b"x" * 399]


@settings(max_examples=300, deadline=None)
@given(st.text("abc", min_size=1, max_size=9), st.text("abc", max_size=15))
def test_edit_distance_within_a_text(item, text):
    before = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        row = [i]
        for j, b in enumerate(text, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
        before = row
    assert decontamination.distance_within(item, text) == min(before)


@settings(max_examples=500, deadline=None)
@given(st.text("ab", min_size=4, max_size=16), st.text("ab", max_size=40), st.sampled_from([0, 10, 25]))
def test_piece_search_finds_what_a_full_comparison_finds(item, text, percent):
    nearest = decontamination.distance_within(item, text)
    found = decontamination.ItemFinder([(1, item)], percent).find(text)
    assert found == ({0: nearest} if nearest <= len(item) * percent // 100 else {})


def test_leaks_are_found_with_a_few_edits(spark):
    item = "Which of the invented rivers of the northern plain reaches the sea first, and by which of its arms?"
    changed = item.upper().replace("RIVERS", "RIVRES").replace(" ", "\n ")
    docs = spark.createDataFrame([(1, f"x {item} y"), (2, f"before {changed}"), (3, item[:60]), (4, None), (5, "")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, " ")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.distance) for r in decontamination.benchmark_leaks(docs, bench).collect()} == {(1, 7, 0), (2, 7, 2)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, bench).collect()} == {3, 4, 5}
    assert decontamination.benchmark_leaks(docs, bench.where("false")).count() == 0


def test_tail_of_the_binomial_and_cutoffs():
    assert quality_rules.tail_at_most(0, 10, 0.1) == pytest.approx(0.9**10)
    assert quality_rules.tail_at_most(2, 4, 0.5) == pytest.approx(11 / 16)
    assert quality_rules.certified_cutoff({0: 5000}, {300: 40}, 5000, 0.01, 0.01, 10) == 299
    assert quality_rules.certified_cutoff({0: 20}, {300: 40}, 20, 0.01, 0.01, 10) is None  # too few to promise anything


def test_quality_rules_keep_every_row(spark, docs, texts):
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_rules.quality_verdicts(docs, labels).collect()}
    for i, t in enumerate(texts):
        w, repeated = (t or "").split(), set()
        windows = defaultdict(list)
        for j in range(len(w) - 2):
            windows[tuple(w[j : j + 3])].append(j)
        for at in windows.values():
            repeated |= {j + k for j in at for k in range(3) if len(at) > 1}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(w), len(repeated))
        assert got[i].base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))


def test_shards_are_even_and_slots_gapless(docs, texts):
    rows = sharding.kd_shards(docs.where("n_chars < 1500"), shards=3).collect()
    size, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(rows) == sum(len(t or "") < 1500 for t in texts) and set(size) == {0, 1, 2}
    assert max(size.values()) - min(size.values()) < 2 * 1600
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mix_fills_up_to_the_limit(spark, docs):
    sizes = spark.createDataFrame([("a", 10), ("b", 90), (None, 100)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (8, 1, 1), 3).collect()}
    assert got == {"a": pytest.approx(30), "b": pytest.approx(85), None: pytest.approx(85)}
    rows = mixing.mix_sources(docs, (5, 2, 1)).collect()
    assert sorted(rows) == sorted(mixing.mix_sources(docs, (5, 2, 1)).collect())
    assert all(0 <= r.copies <= 3 for r in rows) and len(rows) == docs.count()
    assert mixing.mixed_documents(docs, (5, 2, 1)).columns == docs.columns


def test_archives_return_every_page(spark, scratch_dir):
    pages = [(1, "http://a.example/ x\r\ny", "same"), (5, None, "same"), (3, "u", None), (4, "u", ""), (2, "u", "é\r\n\r\nWARC/1.1\r\n" * 2000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifest = warc.write_warc(df, f"{scratch_dir}/archive", shard_bytes=10_000, roll_bytes=100)
    assert manifest.count() > 1
    got = {r.page_id: r for r in warc.read_warc(spark, f"{scratch_dir}/archive").collect()}
    latest = {1: 5, 3: 4}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (got[page].payload_bytes, got[page].refers_to) == (len(payload), latest.get(page))
        assert got[page].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[page].payload == (None if page in latest else payload)


def _der(tag: int, data: bytes) -> bytes:
    size = bytes([len(data)]) if len(data) < 128 else b"\x82" + len(data).to_bytes(2)
    return bytes([tag]) + size + data


def test_encoded_keys_are_confirmed_by_structure():
    number = _der(2, b"\x11" * 64)
    key = _der(0x30, _der(2, b"\0") + number * 8)  # laid out like an RSA key, of made-up numbers
    coded = base64.b64encode(key).decode()
    text = f"é see\n{coded[:64]}\n{coded[64:]}\nand so on"
    assert secret_scan.secret_spans(text) == [("der_key", 6, 6 + len(coded) + 1)]
    assert secret_scan.secret_spans(text.replace(coded[:8], "MIIBAAAA")) == []
    assert ("der_key", 0, len(key.hex())) in secret_scan.secret_spans(key.hex())
    head = base64.urlsafe_b64encode(json.dumps({"alg": "none"}).encode()).decode().rstrip("=")
    assert secret_scan.secret_spans(f"{head}.eyJ9.abc")[0][0] == "signed_token"
    assert secret_scan.secret_spans("password: token: abcdefgh PassWord='abc123'") == [("assign", 26, 42)]


def test_classifier_learns_and_scores_empty_texts(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["good", "fine", "text", "here"] if i % 2 else ["bad##", "junk%%", "text"], k=30)), i % 2) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = fit_quality_model(df.select("doc_id", "text"), df.where("doc_id < 300").select("doc_id", "label"))
    extra = spark.createDataFrame([(900, None), (901, "")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_quality(df.select("doc_id", "text").union(extra), model).collect()}
    assert all((got[i] > 0.5) == bool(i % 2) for i in range(300, 400))
    assert 0 <= got[900] == got[901] <= 1


def test_empty_tables_give_empty_results(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        ngram_join.one_of_each(nothing), repeats.repeated_spans(nothing), quality_rules.keep_good(nothing, labels),
        sharding.kd_shards(nothing, shards=4), mixing.mixed_documents(nothing, (1,)), secret_scan.scan_secrets(nothing),
    ):
        assert result.count() == 0


def test_patience_alignment_and_notices(spark):
    assert license_scan.aligned("a b c d e".split(), "a x c d".split()) == 3
    assert license_scan.aligned([], ["a"]) == 0
    assert license_scan.aligned("q b a c z".split(), "a b c".split()) == 2
    texts = ["x " * 50 + "Licensed under the\n# Apache  License, version 2.0. " + "the " * 50, "licensed", "under the MIT License, released", None, "",
             "Released under the MIT License. " * 3]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.license, r.coverage) for r in license_scan.license_notices(df).collect()}
    assert got == {(0, "Apache-2.0", 1.0), (5, "MIT", 1.0)}


def test_rows_without_an_id_are_kept(spark):
    text = "one two three four five six " * 20
    rows = [(None, text, None, "a", None), (None, None, "en", None, 3), (1, text, "en", "a", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert ngram_join.ngram_jaccard_join(docs).count() == sharding.kd_shards(docs, shards=2).count() == mixing.mix_sources(docs, (1,)).count() == 3


def test_pages_without_an_id_are_stored_whole(spark, scratch_dir):
    pages = spark.createDataFrame([(None, "u", "x"), (4, "u", "x"), (5, "u", "x")], "page_id long, url string, html string")
    warc.write_warc(pages, f"{scratch_dir}/no-id")
    got = {(r.page_id, r.record_type, r.refers_to) for r in warc.read_warc(spark, f"{scratch_dir}/no-id").collect()}
    assert got == {(None, "response", None), (4, "revisit", 5), (5, "response", None)}


def test_far_off_and_missing_ids_leave_shards_even(spark, scratch_dir):
    ids = [*range(-5, 295), 10**15, *[None] * 100]
    pages = [(page, "u", f"{n:05d}" * 20) for n, page in enumerate(ids)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifest = warc.write_warc(df, f"{scratch_dir}/even", shard_bytes=2_000).orderBy("shard").collect()
    assert [r.shard for r in manifest] == list(range(21))
    assert {r.records for r in manifest[:-1]} == {20}
    assert sorted(r.page_id or 0 for r in warc.read_warc(spark, f"{scratch_dir}/even").collect()) == sorted(i or 0 for i in ids)
    assert warc.write_warc(df.where("false"), f"{scratch_dir}/none").count() == 0 == warc.read_warc(spark, f"{scratch_dir}/none").count()


def test_versions_of_a_page_are_stored_each(spark, scratch_dir):
    pages = [(1, "u", "old"), (1, "u", "new"), (2, "u", "old"), (3, "u", "a"), (3, "u", "b"), (4, "u", "a"), (5, "u", "b")]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/versions")
    got = sorted((r.page_id, r.refers_to or 0, bytes(r.payload or b"").decode()) for r in warc.read_warc(spark, f"{scratch_dir}/versions").collect())
    assert got == [(1, 0, "new"), (1, 2, ""), (2, 0, "old"), (3, 4, ""), (3, 5, ""), (4, 0, "a"), (5, 0, "b")]


def test_mix_takes_documents_without_an_id(spark):
    rows = [(None if i % 3 else i, f"{i} " * (i % 7 + 1), "ab"[i % 2]) for i in range(120)] + [(7, "same id", "a"), (7, "same id", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    counted = mixing.mix_sources(docs, (5, 1)).collect()
    mixed = mixing.mixed_documents(docs, (5, 1)).collect()
    assert len(mixed) == sum(r.copies for r in counted)
    assert sum(len(r.text.split()) for r in mixed) == sum(r.size * r.copies for r in counted)
    assert len({r.copies for r in counted if r.doc_id is None}) > 1
    for source in "ab":
        words = sum(len(r.text.split()) for r in mixed if r.source == source)
        target = next(r.target for r in counted if r.source_size == sum(len(t.split()) for _, t, s in rows if s == source))
        assert abs(words - target) <= 7


def test_keys_are_found_in_common_layouts():
    number = _der(2, b"\x11" * 64)
    key = _der(0x30, _der(2, b"\0") + number * 8)  # laid out like an RSA key, of made-up numbers
    coded = base64.b64encode(key).decode()
    lines = [coded[i : i + 64] for i in range(0, len(coded), 64)]
    # Made up for the test: a service account's JSON file, JSON within JSON, and indented YAML.
    for before, end in (('{"private_key": "-----BEGIN PRIVATE KEY-----\\n', "\\n"), ("KEY-----\\\\n", "\\\\n"), ("KEY-----\\r\\n", "\\r\\n"), ("key: |\n    ", "\n    "), ("\t", " \r\n\t")):
        text = before + end.join(lines) + end + "-----END PRIVATE KEY-----"
        assert secret_scan.secret_spans(text) == [("der_key", len(before), len(before + end.join(lines)))]
    # A line that only looks like the start of a key does not hide the key below it.
    assert secret_scan.secret_spans("M" * 40 + "\n" + "\n".join(lines)) == [("der_key", 41, 41 + len("\n".join(lines)))]
    digits = _der(0x30, _der(2, b"\0") + _der(2, b"\x1b" * 64) * 8).hex().upper()
    assert ("der_key", 2, 2 + len(digits)) in secret_scan.secret_spans(f"0x{digits}")
    assert secret_scan.secret_spans(f"0x{digits[:-2]}") == []


@pytest.mark.parametrize("header", ['{"alg":"none"}', ' {"alg": "none"}', '{ "alg": "none"}', '{\n  "alg": "none"}', '\r\n{"typ":"JWT","alg":"none"}'])
def test_signed_tokens_are_known_by_their_header(header):
    token = base64.urlsafe_b64encode(header.encode()).decode().rstrip("=") + ".e30.c2ln"  # made up for the test
    for before in ("", "see \\n", "a-long-host-name.", '"'):
        assert secret_scan.secret_spans(before + token) == [("signed_token", len(before), len(before + token))]
    assert secret_scan.secret_spans("documentation.example.org") == []


def test_similar_licenses_are_told_apart(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    bsd = license_scan.NOTICES["BSD-2-Clause"][0], license_scan.NOTICES["BSD-3-Clause"][0]
    cases = [
        ("licensed under the GNU General Public License, version 2", "GPL-2.0"), ("licensed under the GNU Lesser General Public License, version 3", "LGPL-3.0"),
        ("licensed under the GNU Affero General Public License, version 3", "AGPL-3.0"), ("Licensed under the Apache License, Version 1.1", "Apache-1.1"),
        (gnu.format("General Public License", 3), "GPL-3.0"), (gnu.format("Lesser General Public License", "2.1"), "LGPL-2.1"), ("Licensed under CC BY 3.0", "CC-BY-3.0"),
        *((t.replace("{", "").replace("}", ""), n) for t, n in zip(bsd, ("BSD-2-Clause", "BSD-3-Clause"), strict=True)),
        *((f"see below\n{t.replace('{', '').replace('}', '')}\nthe end", n) for n, t in license_scan.full_texts().items()),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    got = sorted((r.doc_id, r.license) for r in license_scan.license_notices(df).collect())
    assert got == [(i, name) for i, (_, name) in enumerate(cases)]
