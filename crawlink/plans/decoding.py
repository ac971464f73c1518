"""Decode jobs and source lookups, as reports over one folder of inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlink.operators.resolve import source_id_text, with_source_name
from crawlink.plans import decoded
from crawlink.plans.reference_sql import with_base


def decode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every current dump line as ``shard, line_no, source_key, crawl_key, doc_id, url, error``."""
    return decoded.documents(spark, folder).select(
        "shard", "line_no", "source_key", "crawl_key", "doc_id", "url", "error")


def decode_extractions(spark: SparkSession, folder: str) -> DataFrame:
    """Every current line of the payload feeds as resolved key and payload, or an error."""
    return decoded.extractions(spark, folder).select(
        "feed", "shard", "line_no", "source_name", "source_key", "crawl_key", "payload", "error")


def resolve_source_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct source name of the feeds with its catalog id text, or the unknown-name text."""
    i = decoded.inputs(spark, folder)
    names = decoded.valid(decoded.extractions(spark, folder, checked=i)).select("source_name").distinct()
    return source_id_text(names, i.source_catalog).select("source_name", "source_id_text", "known")


def resolve_source_name(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct resolved source key with the source name it maps back to."""
    i = decoded.inputs(spark, folder)
    keys = decoded.valid(decoded.extractions(spark, folder, checked=i)).select("source_key").distinct()
    return with_source_name(keys, i.source_catalog).select("source_key", "source_name_out")


DECODE_DOCUMENTS_SQL = with_base(
    "SELECT shard, line_no, source_key, crawl_key, doc_id, url, error FROM docs")

DECODE_EXTRACTIONS_SQL = with_base(
    "SELECT feed, shard, line_no, source_name, source_key, crawl_key, payload, error FROM ext")

RESOLVE_SOURCE_ID_SQL = with_base("""
SELECT DISTINCT e.source_name,
       coalesce(c.source_id::VARCHAR, 'unknownsourcename_' || e.source_name) AS source_id_text,
       c.source_id IS NOT NULL AS known
FROM good_ext e LEFT JOIN source_catalog c ON e.source_name = c.source_name""")

RESOLVE_SOURCE_NAME_SQL = with_base("""
SELECT DISTINCT e.source_key,
       coalesce(c.source_name, 'unknownsourceid_' ||
                CASE WHEN e.source_key LIKE '"%' THEN json_extract_string(e.source_key, '$')
                     ELSE e.source_key END) AS source_name_out
FROM good_ext e LEFT JOIN source_catalog c ON e.source_key = c.source_id::VARCHAR""")
