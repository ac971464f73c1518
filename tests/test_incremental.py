"""Laws of the incremental jobs."""

import collections
import dataclasses
import json
import os

from pyspark.sql import functions as F

from crawlink.plans import decoded, incremental
from crawlink.session import fresh_path
from tests.golden import golden_inputs


def _multiset(df):
    return collections.Counter(
        (r.feed, r.shard, r.line_no, r.matched, r.key, json.dumps(json.loads(r.value), sort_keys=True))
        for r in df.collect())


def test_changes_rebuild_the_later_result(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    inputs = decoded.inputs(spark, folder)
    t1 = incremental.landing_cutoffs(inputs.document_lines, 2)[0]
    before = _multiset(incremental.records_with_documents_by(inputs, "phone", t1))
    after = _multiset(incremental.records_with_documents_by(inputs, "phone", None))
    changes = incremental.link_changes_between_cutoffs(spark, folder, "phone", t1, None).collect()
    added = collections.Counter()
    removed = collections.Counter()
    for r in changes:
        row = (r.feed, r.shard, r.line_no, r.matched, r.key, json.dumps(json.loads(r.value), sort_keys=True))
        (added if r.change == "added" else removed)[row] += 1
    assert added and removed
    assert before + added - removed == after
    assert not (added & removed)


def test_incremental_quarantine_equals_full_ingest(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    inputs = decoded.inputs(spark, folder)
    store = fresh_path(spark, "feed-store")
    for cutoff in incremental.landing_cutoffs(inputs.extraction_lines, 3):
        incremental.ingest_new_feed_files(inputs, store, cutoff)
    table, bad = incremental.stored_extractions(spark, store)
    rows = decoded.extraction_rows(inputs.extraction_lines, inputs.feed_specs, inputs.source_catalog)
    want_bad = rows.where("error is not null").select("feed", "shard", "line_no", "line", "error")
    assert sorted(map(tuple, bad.collect())) == sorted(map(tuple, want_bad.collect()))
    assert table.count() == decoded.valid(rows).count()
    # A repeated run with the same cutoff changes nothing.
    incremental.ingest_new_feed_files(inputs, store, incremental.landing_cutoffs(inputs.extraction_lines, 3)[-1])
    assert incremental.stored_extractions(spark, store)[0].count() == table.count()


def test_document_versions_do_not_depend_on_merge_order(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    inputs = decoded.inputs(spark, folder)
    docs = decoded.valid(decoded.document_rows(inputs.document_lines)).select(*incremental.DOCUMENT_TABLE_COLUMNS)
    cutoffs = incremental.landing_cutoffs(inputs.document_lines, 3)
    windows = list(zip([None, *cutoffs[:-1]], cutoffs))
    results = []
    for order in ([0, 1, 2], [2, 0, 1], [1, 2, 0, 1]):
        store = fresh_path(spark, "versions")
        for i in order:
            incremental.merge_dumps(incremental._window(docs, *windows[i]), store)
        results.append(sorted(map(tuple, incremental.stored_versions(spark, store).collect()), key=repr))
    once = fresh_path(spark, "versions")
    incremental.merge_dumps(docs, once)
    results.append(sorted(map(tuple, incremental.stored_versions(spark, once).collect()), key=repr))
    assert results[0] and all(r == results[0] for r in results)


def test_redelivered_shards_flag_changed_copies(spark):
    from crawlink.plans.document_reports import _redelivered

    # Made-up file copies: a.tsv delivered twice unchanged, b.tsv twice with one line changed,
    # c.tsv listed twice with the same landing time only.
    rows = [
        ("a.tsv", 1, "2025-01-01 00:00:00", "x"), ("a.tsv", 2, "2025-01-01 00:00:00", "y"),
        ("a.tsv", 1, "2025-01-02 00:00:00", "x"), ("a.tsv", 2, "2025-01-02 00:00:00", "y"),
        ("b.tsv", 1, "2025-01-01 00:00:00", "x"), ("b.tsv", 1, "2025-01-03 00:00:00", "z"),
        ("c.tsv", 1, "2025-01-01 00:00:00", "x"), ("c.tsv", 1, "2025-01-01 00:00:00", "x"),
    ]
    lines = spark.createDataFrame(rows, "shard string, line_no bigint, landed_at string, line string") \
        .selectExpr("shard", "line_no", "cast(landed_at as timestamp) as landed_at", "line")
    got = {r.shard: (r.copies, r.changed) for r in _redelivered(lines, "extraction_lines").collect()}
    assert got == {"a.tsv": (2, False), "b.tsv": (2, True)}


def test_many_feed_files_make_a_bounded_number_of_batches(spark, scratch):
    inputs = golden_inputs(spark)
    # Made-up feed: every line of the golden case in twelve files.
    names = F.explode(F.sequence(F.lit(1), F.lit(12)))
    lines = inputs.extraction_lines.withColumn("n", names).withColumn("shard", F.format_string("%s-%d", "shard", "n")).drop("n")
    feed = lines.first().feed
    incremental.run_link_in_batches(dataclasses.replace(inputs, extraction_lines=lines), feed, scratch, shards_per_batch=1)
    plan = spark.read.parquet(f"{scratch}/plans/*")
    assert plan.count() == 12 and plan.agg(F.max("batch")).first()[0] < incremental.MAX_BATCHES
    assert spark.read.parquet(f"{scratch}/records").groupBy("shard").count().select("count").distinct().count() == 1


def test_only_keys_whose_documents_changed_are_linked_again(spark):
    # Made-up documents: one stays, one comes twice, one changes its URL, one goes, one has no whole key.
    columns = "source_key string, crawl_key string, doc_id bigint, url string"
    before = [("1", "1", 1, "a"), ("1", "2", 2, None), ("1", "3", 3, "c"), ("1", "4", 4, "d"), ("1", None, 5, "e")]
    after = [("1", "1", 1, "a"), ("1", "2", 2, None), ("1", "2", 2, None), ("1", "3", 3, "x")]
    keys = incremental.keys_with_changes(spark.createDataFrame(before, columns), spark.createDataFrame(after, columns))
    assert sorted(r.crawl_key for r in keys.collect()) == ["2", "3", "4"]
