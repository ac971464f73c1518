"""Job-level behaviour on small inputs built here: failures, quarantine, sinks and plans."""

import collections
import glob
import os

import pytest
from pyspark.sql import functions as F

from crawlink.operators.decode import decode_document_pairs
from crawlink.plans import decoded
from crawlink.plans.link_job import LinkOptions, linked_rows, quarantine, run_link_job
from crawlink.session import fresh_path
from crawlink.sinks.records import read_records, sequence_file_header, write_text
from crawlink.sources.catalog import CatalogError, validate_catalog
from crawlink.sources.sequence import read_document_sequence, write_document_sequence
from crawlink.sources.tables import LinkInputs
from tests.golden import golden_inputs

# Malformed dump and feed lines, made up for the test.
BAD_DOCUMENTS = [
    "",
    "   ",
    "no-tab-here",
    "a\tb\tc",
    'https://example.com/x\t{"_source": {"sources_id": 1',
    'https://example.com/x\t{"other": 1}',
    'https://example.com/x\t{"_source": {"sources_id": 1, "id": 5}}',
    'https://example.com/x\t{"_source": {"sources_id": 1, "incoming_id": 5, "id": "77"}}',
    'https://example.com/x\t[1, 2]',
]
BAD_DOCUMENT_REASONS = ["bad_split", "bad_split", "bad_split", "bad_split", "bad_json", "missing_field",
                        "missing_field", "bad_id", "bad_json"]
BAD_EXTRACTIONS = ["", "alpha:10", "alpha:10\tx\ty", "alpha10\tx", "alpha:1:0\tx"]
BAD_EXTRACTION_REASONS = ["bad_split", "bad_split", "bad_split", "bad_key", "bad_key"]


def _with_bad_lines(spark):
    return golden_inputs(spark, BAD_DOCUMENTS, BAD_EXTRACTIONS)


def test_malformed_lines_are_quarantined_with_their_reason(spark):
    inputs = _with_bad_lines(spark)
    _, doc_rows, ext_rows = linked_rows(inputs, ["phone"], LinkOptions(hot=[]))
    bad = {(r.shard, r.line_no): r.error for r in quarantine(doc_rows, ext_rows).collect()}
    first_doc = 12  # the golden documents take lines 1 to 11
    first_ext = 12
    for i, reason in enumerate(BAD_DOCUMENT_REASONS):
        assert bad[("dumps/d1", first_doc + i)] == reason
    for i, reason in enumerate(BAD_EXTRACTION_REASONS):
        assert bad[("feeds/phone/p1", first_ext + i)] == reason
    assert len(bad) == len(BAD_DOCUMENT_REASONS) + len(BAD_EXTRACTION_REASONS)


def test_unknown_format_fails_before_any_work(spark):
    inputs = golden_inputs(spark)
    folder = fresh_path(spark, "bad-format")
    with pytest.raises(ValueError, match="unknown output format"):
        run_link_job(spark, inputs, folder, ["phone"], LinkOptions(output_format="newSequence"))
    assert not os.path.exists(folder.removeprefix("file:"))


def test_catalog_with_a_repeated_name_is_rejected(spark):
    catalog = spark.createDataFrame([(1, "alpha"), (2, "alpha")], "source_id bigint, source_name string")
    with pytest.raises(CatalogError, match="alpha"):
        validate_catalog(catalog)
    with pytest.raises(CatalogError, match="null"):
        validate_catalog(spark.createDataFrame([(1, None)], "source_id bigint, source_name string"))


def test_existing_folder_is_an_error(spark):
    records = spark.createDataFrame([("k", '{"a":1}')], "key string, value string")
    path = fresh_path(spark, "text")
    write_text(records, path)
    with pytest.raises(Exception):
        write_text(records, path)


def test_empty_branch_gets_no_folder(spark):
    inputs = golden_inputs(spark)
    only_misses = LinkInputs(inputs.document_lines.limit(0), inputs.extraction_lines,
                             inputs.source_catalog, inputs.feed_specs)
    folder = fresh_path(spark, "empty-branch")
    run = run_link_job(spark, only_misses, folder, ["phone"], LinkOptions(output_format="text"))
    assert run.counts["phone"] == {"matched": 0, "unmatched": 11}
    assert not os.path.exists(f"{folder.removeprefix('file:')}/matched")
    assert os.path.exists(f"{folder.removeprefix('file:')}/unmatched")


def test_compressed_sequence_file_states_record_compression(spark):
    run = run_link_job(spark, golden_inputs(spark), fresh_path(spark, "compressed"), ["phone"],
                       LinkOptions(output_format="sequence_compressed"))
    parts = glob.glob(f"{run.outputs['*']['matched'].removeprefix('file:')}/part-*")
    headers = [sequence_file_header(p) for p in parts]
    assert headers and all(h["compressed"] and not h["block_compressed"] for h in headers)
    assert all(h["key_class"] == h["value_class"] == "org.apache.hadoop.io.Text" for h in headers)
    assert all(h["codec"] == "org.apache.hadoop.io.compress.DefaultCodec" for h in headers)
    plain = run_link_job(spark, golden_inputs(spark), fresh_path(spark, "plain"), ["phone"],
                         LinkOptions(output_format="sequence"))
    a = sorted((r.key, r.value) for r in read_records(spark, run.outputs["*"]["matched"], "sequence").collect())
    b = sorted((r.key, r.value) for r in read_records(spark, plain.outputs["*"]["matched"], "sequence").collect())
    assert a == b


def test_debug_run_saves_eight_stages(spark):
    folder = fresh_path(spark, "debug")
    run = run_link_job(spark, golden_inputs(spark), folder, ["phone"], LinkOptions(output_format="text", debug=2))
    stages = dict((s, rows) for s, rows, _ in run.stages)
    assert list(stages) == ["document_raw", "document_decoded", "document_sorted", "extraction_raw",
                            "extraction_decoded", "extraction_sorted", "linked", "matched"]
    assert stages["linked"] == 13 and stages["matched"] == 8 and stages["extraction_raw"] == 11
    for s in stages:
        assert os.path.isdir(f"{run.outputs['*']['matched'].removeprefix('file:')}_debug/{s}")


def test_sequence_pairs_decode_like_lines(spark):
    inputs = golden_inputs(spark)
    lines = inputs.document_lines
    fields = F.split("line", "\t", -1)
    pairs = lines.select(F.get(fields, 0).alias("url"), F.get(fields, 1).alias("json"))
    path = fresh_path(spark, "pairs")
    write_document_sequence(pairs, path)
    got = decode_document_pairs(read_document_sequence(spark, path)).select(
        "source_key", "crawl_key", "doc_id", "url", "error").collect()
    want = decoded.document_rows(lines).select("source_key", "crawl_key", "doc_id", "url", "error").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_link_plan_stays_in_the_jvm(spark):
    inputs = golden_inputs(spark)
    linked, _, _ = linked_rows(inputs, ["phone"], LinkOptions(hot=[]))
    plan = linked._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "rangepartitioning" not in plan.lower()


def test_crawl_id_forms_of_every_kind(spark, scratch):
    from crawlink.plans.extraction_reports import crawl_id_forms

    # Made-up feed lines covering each written form of a crawl id.
    crawls = {"": "empty", "0": "zero", "00": "zero", "-0": "zero", "007": "padded", "+7": "padded",
              " 7": "padded", "-5": "padded", "42": "integer", "x1": "text", "1.0": "text",
              "99999999999999999999": "text"}
    inputs = golden_inputs(spark, extra_extractions=[f"alpha:{c}\tv" for c in crawls])
    folder = f"{scratch}/tables"
    inputs.document_lines.write.parquet(f"{folder}/document_lines.parquet")
    inputs.extraction_lines.write.parquet(f"{folder}/extraction_lines.parquet")
    inputs.source_catalog.write.parquet(f"{folder}/source_catalog.parquet")
    inputs.feed_specs.write.parquet(f"{folder}/feed_specs.parquet")
    got = {(r.form, r.lines) for r in crawl_id_forms(spark, folder).collect()}
    want = collections.Counter(crawls.values())
    # The golden lines add eleven more crawl ids: 10, 010, 11, 12, 13, 14, x15, 0, 16, 10, 10.
    want.update({"integer": 8, "padded": 1, "text": 1, "zero": 1})
    assert got == set(want.items())


def test_scale_settings_size_partitions():
    from crawlink.session import scale_settings

    settings = scale_settings(100 * 1024**4)
    assert int(settings["spark.sql.shuffle.partitions"]) == 409600
    assert scale_settings(1)["spark.sql.shuffle.partitions"] == "1"
