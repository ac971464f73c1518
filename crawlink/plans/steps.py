"""The decode and shaping steps of the link job, each as a report over a folder of inputs, so
that every step can be inspected and checked on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlink.functions.records import json_object, record_members
from crawlink.operators.decode import kept_fields, split_extraction_columns
from crawlink.operators.resolve import with_source_name
from crawlink.operators.shape import keyed_records
from crawlink.plans import decoded
from crawlink.plans.link_job import linked_rows
from crawlink.plans.reference_sql import with_base
from crawlink.sources.catalog import feed_shifts, payload_feed_names
from crawlink.sources.lines import current_lines


def _split_lines(spark: SparkSession, folder: str) -> DataFrame:
    inputs = decoded.inputs(spark, folder)
    lines = current_lines(inputs.extraction_lines)
    specs = feed_shifts(inputs.feed_specs).where(F.col("shift").isNotNull()).select("feed", "shift")
    return split_extraction_columns(lines.join(specs, "feed"), F.col("shift"))


def shift_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Current payload-feed lines after dropping their layout's leading fields: the key text and
    the payload text, or ``bad_split`` when not exactly two fields remain."""
    kept = kept_fields(F.col("line"), F.col("shift"))
    split = _split_lines(spark, folder)
    ok = F.size(kept) == 2
    return split.select("feed", "shard", "line_no", F.when(ok, F.get(kept, 0)).alias("key_text"),
                        F.when(ok, F.get(kept, 1)).alias("payload_text"),
                        F.when(~ok, F.lit("bad_split")).alias("error"))


def split_link_key(spark: SparkSession, folder: str) -> DataFrame:
    """The key text of each well-split line cut at its colon into source name and crawl text,
    or ``bad_key`` without exactly one colon."""
    split = _split_lines(spark, folder).where(F.col("error").isNull() | (F.col("error") == "bad_key"))
    return split.select("feed", "shard", "line_no", "source_name", "crawl_text", "error")


def coerce_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded line's key halves as written and as link-key literals."""
    ext = decoded.valid(decoded.extractions(spark, folder))
    return ext.select("feed", "shard", "line_no", "source_name", "crawl_text", "source_key", "crawl_key")


def split_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded line's payload values, empty ones kept, and their number."""
    ext = decoded.valid(decoded.extractions(spark, folder))
    return ext.select("feed", "shard", "line_no", "payload", F.size("payload").cast("int").alias("values"))


def sparse_record(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed record fields of every linked row (source id and name, crawl id, document id,
    URL), empty ones left out, as JSON."""
    inputs = decoded.inputs(spark, folder)
    linked, _, _ = linked_rows(inputs, payload_feed_names(inputs.feed_specs))
    named = with_source_name(linked, inputs.source_catalog)
    return named.select("feed", "shard", "line_no", json_object(*record_members(
        F.col("source_key"), F.col("source_name_out"), F.col("crawl_key"), F.col("doc_id"), F.col("url"))).alias("value"))


def keyed_json(spark: SparkSession, folder: str) -> DataFrame:
    """``key, value`` output pairs of every linked row of the payload feeds, with their flag."""
    inputs = decoded.inputs(spark, folder)
    linked, _, _ = linked_rows(inputs, payload_feed_names(inputs.feed_specs))
    return keyed_records(linked, inputs.source_catalog).select("matched", "key", "value")


def extraction_decode_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed current lines of the payload feeds per feed and reason."""
    ext = decoded.extractions(spark, folder)
    return ext.where(F.col("error").isNotNull()).groupBy("feed", "error").agg(F.count(F.lit(1)).alias("lines"))


SHIFT_FIELDS_SQL = with_base("""
SELECT feed, shard, line_no,
       CASE WHEN len(kept) = 2 THEN kept[1] END AS key_text,
       CASE WHEN len(kept) = 2 THEN kept[2] END AS payload_text,
       CASE WHEN len(kept) <> 2 THEN 'bad_split' END AS error
FROM ext_split""")

SPLIT_LINK_KEY_SQL = with_base("""
SELECT feed, shard, line_no, source_name, crawl_text, error FROM ext_parts
WHERE error IS NULL OR error = 'bad_key'""")

COERCE_KEYS_SQL = with_base("""
SELECT feed, shard, line_no, source_name, crawl_text, source_key, crawl_key FROM good_ext""")

SPLIT_PAYLOAD_SQL = with_base("""
SELECT feed, shard, line_no, payload, CAST(len(payload) AS INTEGER) AS "values" FROM good_ext""")

SPARSE_RECORD_SQL = with_base("""
SELECT feed, shard, line_no, to_json(map_from_entries(list_filter(
    [('sourceId', CASE WHEN source_key <> '0' THEN source_key::JSON END),
     ('sourceName', to_json(source_name_out)),
     ('crawlId', CASE WHEN crawl_key NOT IN ('0', '""') THEN crawl_key::JSON END),
     ('adId', CASE WHEN doc_id <> 0 THEN to_json(doc_id) END),
     ('url', CASE WHEN url <> '' THEN to_json(url) END)],
    lambda e: e[2] IS NOT NULL))) AS value
FROM named""")

KEYED_JSON_SQL = with_base("SELECT matched, key, value FROM records")

EXTRACTION_DECODE_ERRORS_SQL = with_base("""
SELECT feed, error, count(*) AS lines FROM ext WHERE error IS NOT NULL GROUP BY ALL""")
