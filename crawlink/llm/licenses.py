"""Licence notices in whole texts, found with one suffix automaton over all notice templates.

The automaton accepts every run of words of every template. Reading a text through it gives, at
each word, the longest run ending there that occurs in some template. Long runs are chained: runs
that follow each other in the text and in the same template, with small gaps, cover a span of
that template, so a notice is found even where words were changed. Licences whose notices differ
in a word or a version are told apart by phrases that must stand unchanged. Fixed phrases are templates too;
each of their occurrences is reported through the automaton's suffix links.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crawlink.session import ship_by_value
from crawlink.sources.tables import read_table

ship_by_value(__name__)

# Phrases that name a licence wherever they stand.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Elements of Creative Commons licences as they are spelled in their names.
_NC, _SA, _ND = ("NonCommercial", "Non-Commercial"), ("ShareAlike", "Share Alike"), ("NoDerivatives", "NoDerivs", "No Derivative Works")
_CREATIVE_COMMONS = {"cc-by": (), "cc-by-nc": (_NC,), "cc-by-sa": (_SA,), "cc-by-nd": (_ND,), "cc-by-nc-sa": (_NC, _SA),
                     "cc-by-nc-nd": (_NC, _ND)}
_GNU = (("gpl-2", "", "2"), ("gpl-3", "", "3"), ("lgpl-2", "Library ", "2"), ("lgpl-2.1", "Lesser ", "2.1"),
        ("lgpl-3", "Lesser ", "3"), ("agpl-3", "Affero ", "3"))


def _family_notices() -> Iterator[tuple[str, ...]]:
    """Notices of licences that differ from each other in a word or a version only."""
    for label, elements in _CREATIVE_COMMONS.items():
        for spelled in product(*elements):
            for ending in ("4.0", "3.0", "2.5", "2.0", "1.0", "License"):
                name = " ".join(["Attribution", *spelled, ending])
                yield label, f"Creative Commons {name}", name
    for label, kind, version in _GNU:
        name = f"GNU {kind}General Public License"
        yield (label, f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software "
                      f"Foundation, either version {version} of the License", name, f"version {version}")
        yield label, f"licensed under the {name}, version {version}", name, f"version {version}"
        yield label, f"{name} v{version}", f"{name} v{version}"


# Usual notices, in words as they appear in files and pages, each followed by the phrases that tell
# it from notices like it.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction, including without limitation the rights to "
            "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software", "deal in the Software"),
    ("ncsa", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
             "documentation files, to deal with the Software without restriction, including without limitation the rights to "
             "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software", "deal with the Software"),
    ("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the "
                 "License. You may obtain a copy of the License at", "Apache License, Version 2.0"),
    ("apache-2", "Licensed under the Apache License 2.0", "Apache License 2.0"),
    ("mpl-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1; you may not use this file "
                "except in compliance with the License. You may obtain a copy of the License at", "Mozilla Public License Version 1.1"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
              "distributed with this file, You can obtain one at", "Mozilla Public License, v. 2.0"),
    ("epl-1", "made available under the terms of the Eclipse Public License v1.0", "Eclipse Public License v1.0"),
    ("epl-2", "made available under the terms of the Eclipse Public License 2.0", "Eclipse Public License 2.0"),
    ("epl-2", "made available under the terms of the Eclipse Public License v2.0", "Eclipse Public License v2.0"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies",
     "with or without fee is hereby granted, provided that"),
    ("0bsd", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted. The software is provided as is", "with or without fee is hereby granted. The software"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
     "waived all copyright and related or neighboring rights"),
    ("cc0", "CC0 1.0 Universal", "CC0 1.0 Universal"),
    ("unlicense", "This is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("boost-1", "Distributed under the Boost Software License, Version 1.0", "Boost Software License, Version 1.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    *_family_notices(),
)
LONG_MATCH = 4
MAX_GAP = 8
MIN_COVERAGE = 0.75

_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def text_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of ASCII letters, digits and characters beyond ASCII."""
    return text.encode("utf-8", "surrogatepass").translate(_TO_WORDS).split() if text else []


class NoticeAutomaton:
    """Generalised suffix automaton over the words of phrases and notices.

    Its size is proportional to the templates', which are a short list given by the caller; it is
    built once and sent to every task.
    """

    def __init__(self, phrases: Mapping[str, str], notices: Sequence[tuple[str, ...]]):
        self.templates = [(label, text_words(text)) for text, label in phrases.items()]
        self.phrases = len(self.templates)
        self.templates += [(label, text_words(text)) for label, text, *_ in notices]
        self.telling = [()] * self.phrases + [tuple(b" %b " % b" ".join(text_words(t)) for t in telling) for _, _, *telling in notices]
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.places: list[set[tuple[int, int]]] = [set()]
        for number, (_, words) in enumerate(self.templates):
            state = 0
            for at, word in enumerate(words):
                state = self._extend(state, word)
                self.places[state].add((number, at))
        order = sorted(range(len(self.next)), key=self.length.__getitem__)
        for state in reversed(order):
            if self.link[state] > 0:
                self.places[self.link[state]] |= self.places[state]
        # Phrases that end wherever a state is reached, the state's own and those of its suffixes.
        self.ended: list[tuple[tuple[int, int], ...]] = [()] * len(self.next)
        for state in order[1:]:
            own = tuple((n, len(w)) for n, (_, w) in enumerate(self.templates[: self.phrases])
                        if (n, len(w) - 1) in self.places[state] and self.length[self.link[state]] < len(w) <= self.length[state])
            self.ended[state] = own + self.ended[self.link[state]]

    def _state(self, length: int, moves: dict[bytes, int], link: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.places.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
        return new

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
        """Phrases as (start, end, phrase) and maximal long matches as (end, length, state)."""
        found, matches = [], []
        following, link, lengths, ended = self.next, self.link, self.length, self.ended
        start = following[0]
        state = length = 0
        for at, word in enumerate(words):
            if not length and word not in start:
                continue
            moved = following[state].get(word)
            if moved is None:
                if length >= LONG_MATCH:
                    matches.append((at - 1, length, state))
                while state and word not in following[state]:
                    state = link[state]
                length = lengths[state]
                moved = following[state].get(word)
                if moved is None:
                    continue
            state = moved
            length += 1
            for phrase, size in ended[state]:
                if size <= length:
                    found.append((at - size + 1, at + 1, phrase))
        if length >= LONG_MATCH:
            matches.append((len(words) - 1, length, state))
        return found, matches

    def told(self, template: int, words: list[bytes]) -> bool:
        """Whether ``words`` hold all phrases that tell the template from others like it."""
        text = b" %b " % b" ".join(words)
        return all(phrase in text for phrase in self.telling[template])

    def spans(self, matches: list[tuple[int, int, int]]) -> list[tuple[int, int, int, float]]:
        """Chained matches as (template, start, end, share of the template covered)."""
        chains: dict[int, list[list[int]]] = {}
        for end, length, state in matches:
            nearest: dict[int, int] = {}
            for template, at in self.places[state]:
                open_chain = chains.get(template)
                last = open_chain[-1][3] if open_chain else -1
                best = nearest.get(template)
                if best is None or (at <= last, at) < (best <= last, best):
                    nearest[template] = at
            for template, at in nearest.items():
                chain = chains.setdefault(template, [])
                if chain:
                    _, text_end, _, last = chain[-1]
                    begin = end - length + 1
                    # A match may start inside the one before it; only what is new counts.
                    fresh = min(length, end - text_end, at - last)
                    if at > last and 0 < fresh and begin - text_end - 1 <= MAX_GAP:
                        chain[-1][1], chain[-1][3] = end, at
                        chain[-1][2] += fresh
                        continue
                chain.append([end - length + 1, end, length, at])
        return [(t, start, end + 1, covered / len(self.templates[t][1]))
                for t, chain in chains.items() for start, end, covered, _ in chain]


_SCHEMA = """doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string,
    labels string, score double, spans array<struct<label: string, start: long, end: long, coverage: double>>"""


def license_scan(docs: DataFrame, phrases: Mapping[str, str] = PHRASES,
                 notices: Sequence[tuple[str, ...]] = NOTICES) -> DataFrame:
    """Licence phrases and notices in every text of ``docs`` (``doc_id, text``; others are ignored).

    One row per input row: ``n_words``; ``n_base``, the number of places where a phrase stands, with
    the smallest and largest start as ``first_word`` and ``last_word`` (null without any);
    ``base_labels`` of the phrases and ``labels`` of phrases and notices, sorted and joined by
    commas; ``score``, the largest share of a template that a span covers; and the ``spans`` that
    cover enough of a notice to count and hold the phrases that tell it from others. A null text is empty and has neither words nor labels.
    """
    automaton = NoticeAutomaton(phrases, notices)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = text_words(text.as_py())
                found, matches = automaton.scan(words)
                spans = automaton.spans(matches)
                base = {automaton.templates[p][0] for _, _, p in found}
                # A telling phrase at the end of a notice may follow a changed word.
                kept = [(automaton.templates[t][0], start, end, share) for t, start, end, share in spans
                        if share >= MIN_COVERAGE and automaton.told(t, words[start : end + MAX_GAP])]
                starts = [s for s, _, _ in found]
                score = 1.0 if found else min(1.0, max((s[3] for s in spans), default=0.0))
                rows.append((doc_id, len(words), len(found), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted(base)), ",".join(sorted(base | {s[0] for s in kept})), score,
                             [dict(zip(("label", "start", "end", "coverage"), s)) for s in kept]))
            span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("coverage", pa.float64())])
            kinds = [*[pa.int64()] * 5, pa.string(), pa.string(), pa.float64(), pa.list_(span)]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, kinds)], names=names)

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(scan, _SCHEMA)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document of ``documents``."""
    return license_scan(read_table(spark, folder, "documents"))
