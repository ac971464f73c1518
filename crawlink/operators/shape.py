"""Shaping linked rows into URL-keyed JSON records, and the long form of the payload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlink.functions.records import PAYLOAD_FIELD_PREFIX, record_json, record_key
from crawlink.operators.link import is_matched
from crawlink.operators.resolve import with_source_name

RECORD_COLUMNS = ["feed", "shard", "line_no", "matched", "key", "value"]


def keyed_records(linked: DataFrame, catalog: DataFrame, prefix: str = PAYLOAD_FIELD_PREFIX) -> DataFrame:
    """``feed, shard, line_no, matched, key, value`` for each linked row."""
    named = with_source_name(linked, catalog)
    return named.select(
        "feed", "shard", "line_no",
        is_matched().alias("matched"),
        record_key(F.col("url")).alias("key"),
        record_json(F.col("source_key"), F.col("source_name_out"), F.col("crawl_key"),
                    F.col("doc_id"), F.col("url"), F.col("payload"), prefix).alias("value"),
    )


def widen_payload(extractions: DataFrame, prefix: str = PAYLOAD_FIELD_PREFIX) -> DataFrame:
    """One row per non-empty payload value: ``feed, shard, line_no, position, field, value``.
    Positions count every value from 1, empty ones included, so gaps keep later numbers."""
    exploded = extractions.select("feed", "shard", "line_no", F.posexplode("payload").alias("_pos", "value"))
    return exploded.where(F.col("value") != "").select(
        "feed", "shard", "line_no",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.concat(F.lit(prefix), (F.col("_pos") + 1).cast("string")).alias("field"),
        "value",
    )
