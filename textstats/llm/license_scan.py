"""Find license notices in text and how much of each is there, by patience alignment."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textstats.llm.wordhash import slices

_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_TWO = _BSD + """: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the """
_BSD_END = """ IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""


def _gnu(name: str, version: str) -> tuple[str, ...]:
    """The short notice, the usual file header and the title of a GNU license."""
    return (
        f"licensed under the {{{name}}}, {{version {version}}}",
        f"under the terms of the {{{name}}} as published by the Free Software Foundation; either {{version {version}}} of the License, or (at your option) any later version",
        f"under the terms of the {{{name}}} as published by the Free Software Foundation, {{version {version}}}",
        f"{{{name} Version {version}}}",
    )


#: Common notices, as their licenses or their publishers word them. Words in braces must stand together, unchanged.
NOTICES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": _gnu("GNU Affero General Public License", "3"),
    "Apache-1.1": ("The {Apache Software License}, Version {1.1}", "Licensed under the {Apache License}, Version {1.1}"),
    "Apache-2.0": ("Licensed under the {Apache License}, Version {2.0}",),
    "BSD": (_BSD,),
    "BSD-2-Clause": (_BSD_TWO + "{distribution. THIS SOFTWARE}" + _BSD_END, "Licensed under the {BSD 2-Clause} License"),
    "BSD-3-Clause": (_BSD_TWO + """distribution. 3. {Neither the name} of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. THIS SOFTWARE""" + _BSD_END, "Licensed under the {BSD 3-Clause} License"),
    **{f"CC-{kind}-{version}": (f"Licensed under {{CC {kind} {version}}}",) for kind in ("BY", "BY-NC", "BY-SA", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("2.0", "2.5", "3.0", "4.0")},
    "CC0-1.0": ("Licensed under {CC0 1.0}", "{CC0 1.0 Universal}"),
    "GPL-2.0": _gnu("GNU General Public License", "2"),
    "GPL-3.0": _gnu("GNU General Public License", "3"),
    "ISC": ("Permission to use, copy, modify, {and/or distribute this software} for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies", "Permission to use, copy, modify, {and distribute this software} for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies", "Licensed under the {ISC License}"),
    "LGPL-2.0": _gnu("GNU Library General Public License", "2"),
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "3"),
    "MIT": ("Released under the {MIT} License",),
    "MIT-text": (_GRANT, _GRANT + """ (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""),
    "MPL-1.1": ("subject to the {Mozilla Public License} Version {1.1}",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",),
}


def full_texts() -> dict[str, str]:
    """The whole texts of longer licenses, with their titles in braces."""
    found = {}
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        found[path.stem] = re.sub(r"\A\s*(\S.*\n\s*\S.*)", r"{\1}", path.read_text("utf-8"))
    return found


_WORD = re.compile(r"\w+(?:[.-]\w+)*")


def aligned(text: list[str], template: list[str]) -> int:
    """Number of template words matched in order with equal words of the text."""
    return len(matched(text, template))


def matched(text: list[str], template: list[str]) -> dict[int, int]:
    """Places of template words, with those of the equal words of the text that they match in order.

    Equal words at both ends match first. Words that occur once on each side
    then anchor the rest: the longest run of them that is in order on both
    sides holds, and what lies between two anchors is aligned the same way.
    """
    pairs, work = {}, [(0, len(text), 0, len(template))]
    while work:
        a, b, c, d = work.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs[c] = a
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs[d] = b
        ours, theirs = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(template[c:d], c) if theirs[w] == 1}
        anchors = [(i, place[w]) for i, w in enumerate(text[a:b], a) if ours[w] == 1 and w in place]
        # Longest increasing run of template places: each pile keeps its lowest top.
        tops: list[int] = []
        piles: list[int] = []
        back: list[int] = []
        for n, (_, j) in enumerate(anchors):
            k = bisect_left(tops, j)
            back.append(piles[k - 1] if k else -1)
            tops[k : k + 1], piles[k : k + 1] = [j], [n]
        n, after = (piles[-1] if piles else -1), (b, d)
        if n < 0:
            continue
        while n >= 0:
            i, j = anchors[n]
            pairs[j] = i
            work.append((i + 1, after[0], j + 1, after[1]))
            after, n = (i, j), back[n]
        work.append((a, after[0], c, after[1]))
    return pairs


def _unbroken(pairs: dict[int, int], span: range) -> bool:
    """Whether all template words of ``span`` are matched, without other words between them."""
    first = pairs.get(span.start)
    return first is not None and all(pairs.get(j) == first + j - span.start for j in span)


class NoticeFinder:
    """Looks for templates of which a share of at least ``coverage`` is in a text."""

    def __init__(self, notices: Mapping[str, str | Sequence[str]], coverage: float):
        self.templates, self.coverage = [], coverage
        for name, texts in sorted(notices.items()):
            for text in [texts] if isinstance(texts, str) else texts:
                words: list[str] = []
                together: list[range] = []
                for n, part in enumerate(re.split("[{}]", text.lower())):
                    more = _WORD.findall(part)
                    if n % 2 and more:
                        together.append(range(len(words), len(words) + len(more)))
                    words += more
                if not words:
                    continue
                need = max(1, -int(-coverage * len(words) // 1))
                # A word in braces can't be missing, nor can so many others all be; the longest are the rarest.
                fixed = [i for span in together for i in span]
                places: dict[str, list[int]] = {}
                for i in sorted(fixed or range(len(words)), key=lambda i: -len(words[i]))[: 1 if fixed else len(words) - need + 1]:
                    places.setdefault(words[i], []).append(i)
                self.templates.append((name, words, together, places, need, Counter(words)))

    def find(self, text: str) -> list[tuple[str, float]]:
        """Name and highest coverage of each notice found; of notices in one place, the one with most words there."""
        lower, words, where, hits = text.lower(), None, {}, []
        for name, template, together, places, need, counts in self.templates:
            if len(lower) < 2 * need - 1 or not any(w in lower for w in places):
                continue
            if words is None:
                words = _WORD.findall(lower)
                for i, w in enumerate(words):
                    where.setdefault(w, []).append(i)
            if sum(min(n, len(where.get(w, ()))) for w, n in counts.items()) < need:
                continue
            slack = len(template) // 5 + 1
            starts = {i - j for w, at in places.items() for i in where.get(w, ()) for j in at}
            if together:
                around = next(span for span in together if any(j in span for at in places.values() for j in at))
                starts = {s for s in starts if s + around.start >= 0 and words[s + around.start : s + around.stop] == template[around.start : around.stop]}
            for s in sorted(starts):
                for spare in (0, slack):
                    first = max(0, s - spare)
                    pairs = matched(words[first : max(0, s + len(template) + spare)], template)
                    if len(pairs) >= self.coverage * len(template) and all(_unbroken(pairs, span) for span in together):
                        hits.append((len(pairs), len(pairs) / len(template), first + min(pairs.values()), first + max(pairs.values()), name))
                        break
        best: dict[str, float] = {}
        taken: list[tuple[int, int, str]] = []
        for _, share, start, end, name in sorted(hits, key=lambda h: (-h[0], -h[1], h[2:])):
            if all(end < a or b < start or name == other for a, b, other in taken):
                taken.append((start, end, name))
                # What lies within a longer notice of the same license doesn't count again.
                if not any(a <= start and end <= b and name == other for a, b, other in taken[:-1]):
                    best[name] = max(best.get(name, 0.0), share)
        return sorted(best.items())


def license_notices(docs: DataFrame, notices: Mapping[str, str | Sequence[str]] | None = None, coverage: float = 0.85) -> DataFrame:
    """License notices in documents: doc_id, license and coverage, one row for each pair.

    A notice is there if at least ``coverage`` of its words stand in order
    near the place where one of its rarer words is found. Letter case and
    punctuation don't matter, and a notice may be broken over lines or have a
    few words changed, but not those in braces, which tell similar licenses
    apart. Where several notices match one place, the one with most words
    there is reported. Without ``notices``, ``NOTICES`` and the full texts of
    common licenses are looked for. Null and empty texts, and notices without words, give
    no row; repeated documents are reported each.
    """
    if notices is None:
        whole = full_texts()
        notices = {name: (*NOTICES.get(name, ()), *([whole[name]] if name in whole else [])) for name in NOTICES.keys() | whole.keys()}
    finder = NoticeFinder(notices, coverage)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [(d, *hit) for d, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True) if t for hit in finder.find(t)]
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            kinds = (pa.int64(), pa.string(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "license", "coverage"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, "doc_id long, license string, coverage double")
