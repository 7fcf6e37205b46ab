"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from textstats.llm.spelling import letter_runs, spelling_variants


def _near(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _variants(words: list[str]) -> set[tuple]:
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= 5).items() if c >= 3}
    near = {w: [v for v in n if _near(w, v)] for w in n}
    form = {w: min(((-n[v], v) for v in near[w]), default=(0, None)) for w in n}
    form = {w: v if v and -c >= 2 * n[w] else None for w, (c, v) in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    chance = random.Random(3)
    stems = ["letter", "étude", "minimum", "aaaaa", "banana", "straße", "ÉCOLE", "tested"]
    words = []
    for _ in range(3000):
        word = list(chance.choice(stems))
        for _ in range(chance.choice([0, 0, 0, 1, 1, 2])):
            at = chance.randrange(len(word))
            word[at : at + chance.randint(0, 1)] = chance.choice(["", "a", "e", "t", "é"])
        words.append("".join(word))
    # A chain of forms, each twice as frequent as the one before.
    words += [w for i, w in enumerate(["chaan", "chaun", "choun", "shoun"]) for _ in range(3 << i)] + [None, "", "it"]
    found = spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n long"))
    assert {tuple(r) for r in found.collect()} == _variants(words)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "It's Ça-Ü and ABC1ß"), (2, None), (3, ""), (4, "12 !")], "doc_id long, text string")
    assert [r["word"] for r in letter_runs(docs).collect()] == ["it", "s", "Ça", "Ü", "and", "abc", "ß"]
    assert spelling_variants(letter_runs(docs.limit(0))).count() == 0
