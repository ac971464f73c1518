"""Exact duplicates, prefix tries and token alignment against brute force, on small made-up rows."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlink.llm.exact_duplicates import exact_duplicates, merge_counts, pack_filter, repeated_fingerprints, unpack_filter
from crawlink.llm.prefix_trie import prefix_trie
from crawlink.llm.token_alignment import hash_slots, perfect_hash, token_alignment


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_filters_of_one_range_merge_without_loss():
    rng = np.random.default_rng(2)
    for range_bits, number in ((0, 0), (3, 5)):
        parts, expected = [], Counter()
        for size in (1, 7, 900):
            prints = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64) >> np.uint64(range_bits) | np.uint64(
                number << (64 - range_bits) if range_bits else 0))
            prints = np.union1d(prints, parts[0][0]) if parts else prints
            counts = rng.integers(1, 4, len(prints))
            stored = unpack_filter(pack_filter(prints, counts, range_bits), number, range_bits)
            assert all(map(np.array_equal, stored, (prints, counts)))
            parts.append(stored)
            expected.update(dict(zip(prints.tolist(), counts.tolist())))
        merged = merge_counts(*(np.concatenate(column) for column in zip(*parts)))
        assert dict(zip(*(column.tolist() for column in merged))) == expected


def test_repeated_fingerprints_over_several_ranges(spark):
    rng = random.Random(1)
    values = [rng.randrange(-2**63, 2**63) for _ in range(300)]
    values += values[:40] + [values[0]] * 5
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint long").repartition(5)
    got = [r.fingerprint for r in repeated_fingerprints(rows, rows_per_range=50).collect()]
    assert sorted(got) == sorted(v for v, n in Counter(values).items() if n > 1)


def test_exact_duplicates_keep_the_last_row(spark):
    long = "é " * 200_000
    texts = [(1, "a"), (2, "a "), (3, "a"), (4, None), (5, ""), (6, long), (9, long), (7, "b"), (7, "b"), (7, "c"), (None, "a"), (None, "z"), (None, "z")]
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in texts], "doc_id long, text string, row string, digest string").repartition(4)
    got = exact_duplicates(docs).collect()
    groups = defaultdict(list)
    for i, text in texts:
        groups[_sha(text or "")].append(i)
    last = {digest: max((i for i in ids if i is not None), default=None) for digest, ids in groups.items()}
    assert Counter((r.doc_id, r.text_sha256, r.keep_id, r.group_size) for r in got) == Counter(
        (i, _sha(t or ""), last[_sha(t or "")], len(groups[_sha(t or "")])) for i, t in texts)
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter(dict.fromkeys(groups, 1))
    assert all(r.doc_id == r.keep_id for r in got if r.kept)
    assert exact_duplicates(docs.limit(0)).count() == 0


def _trie(conversations):
    """Every node from its definition; ``conversations`` maps ids to lists of (role, text)."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = set()
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves), saved, _sha(ends)))
    return rows


@pytest.mark.parametrize("parts", [1, 7])
def test_prefix_trie(spark, parts):
    # Made-up turns: few different ones, so that many openings are shared.
    rng = random.Random(parts)
    said = [("user", "hé"), ("user", ""), ("assistant", "hé"), ("system", "x" * 30)]
    conversations = {c: [rng.choice(said[: 1 + d % 4]) for d in range(rng.randrange(7))] for c in range(-3, 90)}
    conversations |= {c: conversations[5] for c in range(100, 130)} | {200: [said[0]] * 300}
    rows = [(c, d, *turn) for c, turns in conversations.items() for d, turn in enumerate(turns)]
    rows += [(300, None, None, None), (300, 0, "user", "hé"), (None, 1, "user", "lost")]
    conversations[300] = [("", ""), ("user", "hé")]
    rng.shuffle(rows)
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = [tuple(r) for r in prefix_trie(turns, ids).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert len(got) == len(set(got))
    assert set(got) == _trie(conversations)


def test_prefix_trie_of_nothing_and_of_one_turnless_conversation(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(none).count() == 0
    one = prefix_trie(none, spark.createDataFrame([(4,)], "conv_id long"))
    assert [tuple(r) for r in one.collect()] == [(4, 0, None, 1, 0, 1, 0, _sha("4"))]


def test_perfect_hash_uses_every_number_once():
    for n in (0, 1, 2, 5000):
        keys = np.unique(np.random.default_rng(n).integers(0, 2**40, n, dtype=np.uint64))
        assert sorted(hash_slots(perfect_hash(keys), keys)) == list(range(len(keys)))


def test_token_alignment(spark):
    import sentencepiece
    import tokenizers

    files = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(files, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = tokenizers.Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    characters = {i: c for c, i in a.get_vocab().items()}
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(c): c for c in own} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in own)}
    texts = [None, "", " ", "a", "The quick brown foxes.", "The quick", "tab\tand\n\nlines  ", "Übergrößen 漢字 \U0001f600", "<|endoftext|> <s>", "a▁b",
             "The quick brown foxes.", "x" * 3000, "many words " * 5000, "\n" * 1_200_000]
    cut = {}
    for i, text in enumerate(texts):
        whole = b" " + text.encode() if text else b""
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        sides = [[bytes(byte[c] for c in characters[t]) for t in ids[0]],
                 [bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode() for t in ids[1]]]
        if not text or any(b"".join(side) != whole for side in sides):
            cut[i] = ([], [], [])
            continue
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in sides]
        shared = sorted(set(ends[0]) & set(ends[1]))
        where = [{end: k for k, end in enumerate(e)} for e in ends]
        groups, done = [], (0, 0)
        for end in shared:
            upto = (where[0][end] + 1, where[1][end] + 1)
            groups.append((ids[0][done[0] : upto[0]], ids[1][done[1] : upto[1]]))
            done = upto
        cut[i] = (*ids, groups)
    counts = Counter((x[-1], y[-1]) for _, _, groups in cut.values() for x, y in groups)
    best = {t: max(n for (_, other), n in counts.items() if other == t) for _, t in counts}
    expected = {}
    for i, (ids_a, ids_b, groups) in cut.items():
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        expected[i] = (i, len(ids_a), len(ids_b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links),
                       sum(counts[x] for x in links), _sha(text) if text else "")
    assert expected[4][1] and not expected[9][1]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("a", F.lit("x"))
    assert {r.doc_id: tuple(r) for r in token_alignment(docs.repartition(3), *paths).collect()} == expected
    assert token_alignment(docs.limit(0), *paths).count() == 0
