"""Crawl documents delivered as a SequenceFile of (URL, JSON) text pairs instead of text lines.

Spark has no DataFrame SequenceFile source, so the pairs are read through the RDD API as text
and turned into a DataFrame once. :func:`document_lines_from_pairs` then gives them the shape
of dump lines so that the same decoder applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlink.sinks.records import TEXT_CLASS


def read_document_sequence(spark: SparkSession, path: str) -> DataFrame:
    """``url, json`` pairs of a Text/Text SequenceFile folder."""
    rdd = spark.sparkContext.sequenceFile(path, TEXT_CLASS, TEXT_CLASS)
    return spark.createDataFrame(rdd, "url string, json string")


def write_document_sequence(pairs: DataFrame, path: str) -> None:
    """Write ``url, json`` pairs as a Text/Text SequenceFile folder (fails if it exists)."""
    pairs.select("url", "json").rdd.map(lambda r: (r[0], r[1])).saveAsSequenceFile(path)
