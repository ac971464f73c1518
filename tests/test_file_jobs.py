"""The link job on text files and SequenceFiles written here, against the job on tables."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crawlink.plans.file_jobs import link_sequence_documents, link_text_files
from crawlink.plans.link_job import LinkOptions, run_link_job
from crawlink.session import fresh_path
from crawlink.sinks.records import read_records, write_branches, write_tsv
from crawlink.sources.sequence import write_document_sequence
from tests.golden import golden_inputs

# A malformed dump line and a malformed feed line, made up for the test.
BAD = (["no-tab-here"], ["alpha10\tx"])


def _rows(records):
    return Counter((r.matched, r.key, r.value) for r in records.collect())


def _write(path, lines, end):
    os.makedirs(path)
    with open(f"{path}/part.txt", "w", encoding="utf-8", newline="") as file:
        file.write("".join(line + end for line in lines))
    return path


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_text_files_give_the_records_of_the_tables(spark, scratch, end):
    inputs = golden_inputs(spark, *BAD)
    documents = _write(f"{scratch}/dumps", [r.line for r in inputs.document_lines.collect()] * 2, end)
    feed = _write(f"{scratch}/feed", ["aux_1\t" + r.line for r in inputs.extraction_lines.collect()], end)
    matched, unmatched = f"{scratch}/out/matched", f"{scratch}/out/unmatched"
    run = link_text_files(spark, documents, feed, inputs.source_catalog, matched, unmatched, 1, LinkOptions("text", debug=1))
    # Every dump line stands in the file twice, and each counts.
    twice = inputs.document_lines.unionByName(inputs.document_lines.withColumn("shard", F.lit("again")))
    whole = run_link_job(spark, type(inputs)(twice, inputs.extraction_lines, inputs.source_catalog, inputs.feed_specs),
                         fresh_path(spark, "tables"), ["phone"])
    assert _rows(run.records(spark)) == _rows(whole.records(spark))
    for flag, path in ((True, matched), (False, unmatched)):
        wanted = [r.value for r in whole.records(spark).where(F.col("matched") == flag).collect()]
        assert sorted(r.value for r in read_records(spark, path, "text").collect()) == sorted(wanted)
    assert sorted(os.listdir(f"{scratch}/out")) == ["matched", "unmatched"]
    bad = {name: [r.error for r in spark.read.parquet(f"{run.folder}/quarantine/{name}").collect()] for name in ("documents", "extractions")}
    assert bad == {"documents": ["bad_split"] * 2, "extractions": ["bad_key"]}
    assert not run.stages and {stage: rows for stage, _, rows, _ in run.partitions}["linked"] == whole.records(spark).count()
    with pytest.raises(FileExistsError):
        link_text_files(spark, documents, feed, inputs.source_catalog, f"{scratch}/new", unmatched, 1)
    assert not os.path.exists(f"{scratch}/new")


def test_documents_from_a_sequence_file(spark):
    inputs = golden_inputs(spark)
    fields = F.split("line", "\t", -1)
    pairs = inputs.document_lines.select(F.get(fields, 0).alias("url"), F.get(fields, 1).alias("json"))
    broken = spark.createDataFrame([("https://example.com/", "{"), ("https://example.com/", "{}\t")], "url string, json string")
    path = fresh_path(spark, "pairs")
    write_document_sequence(pairs.union(broken), path)
    run = link_sequence_documents(spark, path, type(inputs)(None, inputs.extraction_lines, inputs.source_catalog, inputs.feed_specs), "phone")
    whole = run_link_job(spark, inputs, fresh_path(spark, "tables"), ["phone"])
    assert _rows(run.records(spark)) == _rows(whole.records(spark))
    assert {r.error for r in spark.read.parquet(f"{run.folder}/quarantine/documents").collect()} == {"bad_json", "missing_field"}


def test_a_stop_between_two_branches_leaves_neither(spark, scratch):
    good = spark.createDataFrame([("k", '{"a":1}')], "key string, value string")
    failing = good.select(F.raise_error(F.lit("stopped")).cast("string").alias("key"), "value")
    with pytest.raises(Exception, match="stopped"):
        write_branches(spark, {f"{scratch}/matched": good, f"{scratch}/unmatched": failing}, "tsv")
    assert not [name for name in os.listdir(scratch) if not name.startswith("_")]
    write_branches(spark, {f"{scratch}/matched": good, f"{scratch}/unmatched": good}, "tsv")
    assert read_records(spark, f"{scratch}/matched", "tsv").collect() == good.collect()


def test_a_key_that_breaks_its_line_is_an_error(spark, scratch):
    for n, key in enumerate(["a\tb", "a\nb", "a\r"]):
        with pytest.raises(Exception, match="cannot be written as a line"):
            write_tsv(spark.createDataFrame([(key, "{}")], "key string, value string"), f"{scratch}/{n}")


def test_partitions_are_those_of_the_run(spark):
    from crawlink.plans.link_job import written_partitions

    path = fresh_path(spark, "layout")
    spark.range(60).repartition(5, F.expr("id < 20")).write.parquet(path)
    assert written_partitions(spark.read.parquet(path)) in [(2, 60, 40), (1, 60, 60)]
    path = fresh_path(spark, "layout")
    spark.range(0, 70, 1, 7).where("id >= 10 AND id <> 15").write.parquet(path)
    assert written_partitions(spark.read.parquet(path).where("id >= 0")) == (6, 59, 10)
