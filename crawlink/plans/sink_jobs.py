"""Sink jobs: the matched phone records written in each format and read back, and the routed
write of both branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlink.operators.link import matched_rows
from crawlink.operators.shape import keyed_records
from crawlink.plans import decoded
from crawlink.plans.reference_sql import with_base
from crawlink.plans.link_job import BRANCHES, LinkOptions, linked_rows, run_link_job
from crawlink.session import fresh_path
from crawlink.sinks import records as sinks


def matched_records(spark: SparkSession, folder: str, feed: str = "phone") -> DataFrame:
    """``key, value`` of the matched records of one feed."""
    inputs = decoded.inputs(spark, folder)
    linked, _, _ = linked_rows(inputs, [feed])
    return keyed_records(matched_rows(linked), inputs.source_catalog).select("key", "value")


def _round_trip(spark: SparkSession, folder: str, output_format: str, name: str) -> DataFrame:
    path = fresh_path(spark, name)
    sinks.write_records(matched_records(spark, folder), path, output_format)
    return sinks.read_records(spark, path, output_format)


def write_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Matched phone records as a Text/Text SequenceFile, read back."""
    return _round_trip(spark, folder, sinks.SEQUENCE, "sequence")


def write_sequence_compressed(spark: SparkSession, folder: str) -> DataFrame:
    """Matched phone records as a record-compressed SequenceFile, read back."""
    return _round_trip(spark, folder, sinks.SEQUENCE_COMPRESSED, "sequence-compressed")


def write_text(spark: SparkSession, folder: str) -> DataFrame:
    """Matched phone records as JSON Lines, read back with the key taken from each record."""
    return _round_trip(spark, folder, sinks.TEXT, "text")


def write_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Matched phone records as key TAB JSON lines, read back split at the first tab."""
    return _round_trip(spark, folder, sinks.TSV, "tsv")


def write_routed(spark: SparkSession, folder: str, feed: str = "phone",
                 output_format: str = sinks.SEQUENCE) -> DataFrame:
    """Both branches of one feed written to their own folders: ``branch, records, written``."""
    sinks.check_format(output_format)
    inputs = decoded.inputs(spark, folder)
    run = run_link_job(spark, inputs, fresh_path(spark, f"routed-{feed}"), [feed],
                       LinkOptions(output_format=output_format))
    rows = [(name, run.counts[feed][name], name in run.outputs["*"]) for name, _ in BRANCHES]
    return spark.createDataFrame(rows, "branch string, records bigint, written boolean")


MATCHED_PHONE_RECORDS_SQL = with_base("SELECT key, value FROM records WHERE feed = 'phone' AND matched")
