"""Operators on whole texts against brute force, on small documents made for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_contaminated, drop_near_duplicates, mix
from crawlink.llm.decontamination import contamination
from crawlink.llm.fingerprints import edited_fingerprints
from crawlink.llm.licenses import PHRASES, license_scan
from crawlink.llm.mixing import mix_sources
from crawlink.llm.near_duplicates import near_duplicates
from crawlink.llm.token_counts import token_counts

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts():
    rng = random.Random(4)
    vocabulary = ["the", "of", "Été", "été", "a-b", "x9", *(f"w{i}" for i in range(300))]
    texts = [None, "", "  \n", "one", "One", "two words", "!?"]
    for _ in range(60):
        texts.append(" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(5, 120))))
    for base in range(10, 30):
        words = texts[base].split(" ")
        for _ in range(3):
            changed = list(words)
            changed[rng.randrange(len(changed))] = "new"
            texts.append(" ".join(changed))
    texts += [texts[12], texts[12].upper(), texts[40] + "\x0b", " ".join(["very"] * 50_000)]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts(), start=5))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 4}", "x", 1) for i, t in texts.items()]
    # Columns named like results must not disturb the operators.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard string, size int").repartition(3)


def _shingles_and_classes(texts):
    """Shingle set and smallest linked id of every text, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return sets, {i: find(i) for i in sets}


def test_near_duplicate_classes(docs, texts):
    sets, classes = _shingles_and_classes(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), classes[i], classes[i] == i) for i, s in sets.items()}


def test_links_at_the_threshold_survive_a_low_estimate(spark):
    # Made-up texts with 24 of 32 shingles in common, chosen because few of their minima agree.
    rows = []
    for n in (2890, 2917, 3421):
        words = [f"w{n}x{i}" for i in range(32)]
        rows += [(n, " ".join(words)), (n + 10_000, " ".join(words[:28] + [f"v{n}x{i}" for i in range(4)]))]
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i % 10_000 for i, _ in rows}


def test_texts_around_a_class_join_it_only_by_true_links(spark):
    # Made-up words. Copies of one text with one to 14 words changed or left out, many of them just short of
    # the threshold to most others; some belong to the class only through another copy.
    rng = random.Random(8)
    base = [f"w{i}" for i in range(90)]
    rows = []
    for doc_id in range(160):
        words = list(base)
        for _ in range(rng.choice([1, 2, 4, 5, 6, 8, 14])):
            at = rng.randrange(0, len(words), 3)
            words[at : at + 1] = rng.choice([[], ["and"], [f"n{rng.randrange(400)}"]])
        rows.append((doc_id, " ".join(words)))
    _, classes = _shingles_and_classes(dict(rows))
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == classes
    assert 10 < len(set(classes.values())) < 150


def test_near_duplicates_of_an_empty_table(docs):
    assert near_duplicates(docs.limit(0)).count() == 0


def test_contamination_marks_every_word_of_every_window(spark, docs, texts):
    items = [(3, texts[20]), (12, " ".join(texts[30].split(" ")[2:17])), (12, "two words"), (4, None), (5, "..."), (100, texts[20])]
    windows = {}
    for item, text in items:
        words = WORDS.findall((text or "").translate(LOWER))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(item)
    expected = {}
    for i, text in texts.items():
        words, hit, found = WORDS.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(words[k : k + size])]
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        expected[i] = (i, len(words), len(hit), len(found), digest, bool(hit))
    got = {r.doc_id: tuple(r) for r in contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == expected
    none = contamination(docs, spark.createDataFrame([], "item_id long, text string"))
    assert none.where("contaminated").count() == 0 and none.count() == len(texts)


def test_fingerprints_follow_the_edit(docs, texts):
    got = {r.doc_id: r for r in edited_fingerprints(docs).collect()}
    ids, gaps = sorted(texts), []
    for i, following in zip(ids, ids[1:] + ids[:1]):
        text, after = texts[i] or "", texts[following] or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = Counter(text.split()), Counter(edited.split())
        gaps.append(got[i].near_edited - (sum((a & b).values()) / sum((a | b).values()) if a or b else 1))
    assert abs(sum(gaps) / len(gaps)) < 0.05 and max(map(abs, gaps)) < 0.2
    assert (sum(g * g for g in gaps) / len(gaps)) ** 0.5 < 0.05
    same = {}
    for i, text in texts.items():
        assert same.setdefault(text or "", got[i].fingerprint) == got[i].fingerprint


def test_fingerprints_of_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d"), (2, "e f g h"), (2, "e f g h"), (9, "i j k l"), (None, "m n o p"), (None, None)]
    got = edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == [(0, 0), (0, 7), (1, 7), (2, 7), (2, 7), (9, 7)]
    first, again = (r for r in got if r.doc_id == 2)
    assert first.fingerprint == again.fingerprint and {first.near_next, again.near_next} >= {1.0}


def test_license_phrases_and_changed_notices(spark):
    notice = ("Permission is hereby granted, free of charge, to anybody obtaining a copy of this software and associated documentation "
              "files, to deal in the Software without restriction, including without limitation the rights to use, copy, modify, "
              "merge, publish, distribute, sublicense, and/or sell copies of the Software")
    texts = [None, "", "Released UNDER the MIT License. under the mit license", "cc by nc by nc cc by-NC 4.0", notice,
             "the license of the software", "apache license version 2 apache license version 3"]
    rows = license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for row, text in zip(rows, texts):
        words = WORDS.findall((text or "").translate(LOWER))
        places = [k for phrase in PHRASES for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(words), len(places), min(places, default=None), max(places, default=None))
    assert [r.labels for r in rows] == ["", "", "mit", "cc-by-nc", "mit", "", "apache-2"]
    assert rows[4].base_labels == "" and 0.75 <= rows[4].score < 1


def test_licenses_with_like_notices_are_told_apart(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public "
           "License as published by the Free Software Foundation; either version {} of the License, or any later version.")
    work = "This work is licensed under a Creative Commons {} License."
    cases = [
        ("cc-by", work.format("Attribution 4.0 International")), ("cc-by-sa", work.format("Attribution-ShareAlike 4.0 International")),
        ("cc-by-nc", work.format("Attribution-NonCommercial 4.0 International")),
        ("cc-by-nc-sa", work.format("Attribution-Noncommercial-Share Alike 3.0 United States")), ("cc-by-nd", work.format("Attribution-NoDerivs")),
        ("gpl-2", gnu.format("", 2)), ("gpl-3", gnu.format("", 3)), ("lgpl-2.1", gnu.format("Lesser ", 2.1)),
        ("agpl-3", gnu.format("Affero ", 3)), ("gpl-3", "This work is licensed under the GNU General Public License, version 3."),
        ("", gnu.format("", 9)), ("", work.format("Sampling Plus 1.0")),
        ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                  "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
        ("isc", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
                "provided that the above copyright notice and this permission notice appear in all copies."),
        ("cc0", "To the extent possible under law, A. Person has waived all copyright and related or neighboring rights to this work."),
    ]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    assert [r.labels for r in license_scan(docs).orderBy("doc_id").collect()] == [label for label, _ in cases]


def test_mix_reaches_targets_and_shards_are_disjoint(docs, texts):
    mix = mix_sources(docs, block_words=50, shard_words=500).cache()
    rows = mix.collect()
    placed = [r for r in rows if r.shard is not None]
    assert {r.doc_id for r in rows} == set(texts) and len({r.shard for r in placed}) > 3
    assert len({(r.doc_id, r.copy) for r in placed}) == len(placed) == len({(r.shard, r.place) for r in placed})
    for target, size in {(r.target, r.source_size) for r in rows}:
        own = [r for r in placed if (r.target, r.source_size) == (target, size)]
        largest = max(r.size for r in rows if (r.target, r.source_size) == (target, size))
        assert abs(sum(r.size for r in own) - target) <= largest / 2 + 1 and target <= 2 * size
    again = mix_sources(docs.repartition(5), block_words=50, shard_words=500)
    assert mix.exceptAll(again).count() == 0


def test_pipeline_stages_with_repeated_and_missing_ids(spark, scratch):
    def words(name, n=30):
        return " ".join(f"{name}{i}" for i in range(n))

    # Made-up rows: one document three times, an id with two texts, and documents without an id.
    rows = [(1, words("a"))] * 3 + [(2, words("b")), (2, words("c")), (3, words("a")), (None, words("a")),
                                    (None, words("d")), (None, words("d")), (None, words("e"))]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    spark.createDataFrame([(1, words("e", 12))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    single = drop_near_duplicates(spark, docs, scratch)
    assert sorted((r.doc_id or 0, r.text[0]) for r in single.collect()) in (
        [(0, "d"), (0, "e"), (1, "a"), (2, "b")], [(0, "d"), (0, "e"), (1, "a"), (2, "c")])
    clean = drop_contaminated(spark, single, scratch)
    assert sorted(r.doc_id or 0 for r in clean.collect()) == [0, 1, 2]
    mixed = mix(spark, docs, scratch).collect()
    assert len(mixed) == 15 and len({(r.shard, r.place) for r in mixed}) == 15  # 1.5 times the words
    assert {r.text[0] for r in mixed if r.doc_id is None} == {"a", "d", "e"}


def test_token_counts_equal_the_library_and_fill_the_cache(spark, docs, texts, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    more = docs.union(spark.createDataFrame([(900, "a <|endoftext|> b", None, "", 0)], docs.schema))
    got = {r.doc_id: r.n_tokens for r in token_counts(more, path, f"{scratch}/cache").collect()}
    plain = Tokenizer.from_file(path)
    assert got == {i: len(plain.encode(t or "", add_special_tokens=False)) for i, t in [*texts.items(), (900, "a <|endoftext|> b")]}
    stored = spark.read.parquet(f"{scratch}/cache").count()
    assert stored == len({t or "" for t in texts.values()}) + 1
    assert token_counts(more, path, f"{scratch}/cache").agg(F.sum("n_tokens")).first()[0] == sum(got.values())
    assert spark.read.parquet(f"{scratch}/cache").count() == stored


def test_texts_without_an_id_are_counted(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(None, "only here"), (None, "only here"), (1, "also there"), (None, "also there"), (2, "only here too")]
    got = token_counts(spark.createDataFrame(rows, "doc_id long, text string"), path, f"{scratch}/cache").collect()
    assert len(got) == 5 and all(r.n_tokens and r.over_limit is False for r in got)
    assert spark.read.parquet(f"{scratch}/cache").count() == 3
