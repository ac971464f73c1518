"""Mixes and benchmark overlap of rows that share an id or have none, and of long runs of blanks."""

import os
from collections import Counter

from crawlink.llm.decontamination import contamination
from crawlink.llm.mixing import document_mix
from crawlink.llm.token_counts import token_counts
from crawlink.session import fresh_path

PASSAGE = "one two three four five six seven eight nine ten eleven"


def test_every_row_is_in_the_report_of_a_mix(spark, scratch):
    rows = [(1, "", "a"), (1, "", "a"), (None, "", "a"), (None, None, "a"), (2, "some words here", "a"), (2, "some words here", None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    got = document_mix(spark, scratch).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter({(1, 0): 2, (None, 0): 2, (2, 3): 2})
    for r in got:
        assert r.taken == r.size * len([p for p in r.places.split(",") if p]) <= 2 * r.size


def test_a_document_without_an_id_is_not_clean_by_that(spark):
    docs = spark.createDataFrame([(None, PASSAGE), (None, "nothing of it"), (None, None), (3, f"x {PASSAGE}")], "doc_id long, text string")
    items = spark.createDataFrame([(7, PASSAGE)], "item_id long, text string")
    assert Counter((r.doc_id, r.n_words, r.n_hit) for r in contamination(docs, items).collect()) == Counter(
        [(None, 11, 11), (None, 3, 0), (None, 0, 0), (3, 12, 11)])


def test_long_runs_of_blanks_are_counted_and_then_known(spark):
    import tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    exact = tokenizers.Tokenizer.from_file(path)
    texts = [" " * 2_000_000, "\n" * 1_000_000 + "end", "a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cache = fresh_path(spark, "counts")
    for _ in range(2):
        got = {r.doc_id: r.n_tokens for r in token_counts(docs, path, cache).collect()}
        assert got == {i: len(exact.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}
        assert spark.read.parquet(cache).count() == 3
