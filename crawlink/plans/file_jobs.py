"""The link job on files as they are delivered: plain text files, or documents in a SequenceFile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlink.operators.decode import decode_document_pairs
from crawlink.plans.decoded import DOCUMENT_COLUMNS
from crawlink.plans.link_job import LinkOptions, LinkRun, run_link_job
from crawlink.session import fresh_path
from crawlink.sources.catalog import validate_catalog
from crawlink.sources.sequence import read_document_sequence
from crawlink.sources.tables import LinkInputs
from crawlink.sources.text import read_text_lines


def link_text_files(spark: SparkSession, documents: str, extractions: str, catalog: DataFrame, matched: str, unmatched: str,
                    shift: int = 0, options: LinkOptions = LinkOptions()) -> LinkRun:
    """Link the feed lines at ``extractions`` to the dump lines at ``documents``, both plain text, and
    write the records to the folders ``matched`` and ``unmatched``, which must not exist.

    ``shift`` leading tab fields of a feed line are dropped. Every line counts, also one that repeats. A
    branch without records gets no folder. Malformed lines are in the run's ``quarantine`` with their
    reason; the run's own tables go to a new folder under ``spark.checkpoint.dir``.
    """
    lines = read_text_lines(spark, extractions).withColumn("feed", F.lit("text"))
    specs = spark.createDataFrame([("text", "prefixed" if shift else "plain", shift)], "feed string, layout string, shift int")
    inputs = LinkInputs(read_text_lines(spark, documents), lines, validate_catalog(catalog), specs, current=True)
    return run_link_job(spark, inputs, fresh_path(spark, "link-text"), ["text"], options,
                        branch_paths={"matched": matched, "unmatched": unmatched})


def document_pair_rows(pairs: DataFrame) -> DataFrame:
    """Decoded documents from ``url, json`` pairs, with the columns of decoded dump lines. Equal pairs are
    separate documents, so each gets a number of its own."""
    numbered = pairs.select("url", "json", F.lit("pairs").alias("shard"), F.monotonically_increasing_id().alias("line_no"),
                            F.lit(None).cast("timestamp").alias("landed_at"), F.concat_ws("\t", "url", "json").alias("line"))
    rows = decode_document_pairs(numbered)
    return rows.withColumn("line", F.when(F.col("error").isNotNull(), F.col("line"))).select(*DOCUMENT_COLUMNS)


def link_sequence_documents(spark: SparkSession, documents: str, inputs: LinkInputs, feed: str,
                            options: LinkOptions = LinkOptions()) -> LinkRun:
    """The link job of one feed with its documents from the SequenceFile at ``documents``, which holds
    (URL, JSON) pairs. The dump lines of ``inputs`` are not read; the URL inside the JSON counts."""
    rows = document_pair_rows(read_document_sequence(spark, documents))
    return run_link_job(spark, inputs, fresh_path(spark, f"link-sequence-{feed}"), [feed], options, documents=rows)
