"""Decoded current rows of both inputs, shared by the link job and its reports.

Both decoders work on each file's current content. Error rows keep their raw line for the
quarantine; other rows drop it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlink.operators.decode import (
    decode_document_columns,
    decode_extraction_rows,
    decode_key_only_rows,
)
from crawlink.sources.catalog import catalog_lookup, feed_shifts, validate_catalog
from crawlink.sources.lines import current_lines, select_feeds
from crawlink.sources.tables import LinkInputs

DOCUMENT_COLUMNS = ["shard", "line_no", "landed_at", "lead_url", "source_key", "crawl_key",
                    "doc_id", "url", "crawled_at", "error", "line"]
EXTRACTION_COLUMNS = ["feed", "shard", "line_no", "landed_at", "source_name", "crawl_text",
                      "source_key", "crawl_key", "payload", "error", "line"]


def document_rows(document_lines: DataFrame, current: bool = False) -> DataFrame:
    """Decoded current dump lines (all of them, errors included). With ``current`` the lines
    are already each file's current content and are decoded as they are."""
    rows = document_lines if current else current_lines(document_lines)
    decoded = decode_document_columns(rows)
    decoded = decoded.withColumn("line", F.when(F.col("error").isNotNull(), F.col("line")))
    return decoded.select(*DOCUMENT_COLUMNS)


def extraction_rows(
    extraction_lines: DataFrame,
    feed_specs: DataFrame,
    catalog: DataFrame,
    feeds: Sequence[str] | None = None,
    key_only: bool = False,
    keep_line: bool = False,
    current: bool = False,
) -> DataFrame:
    """Decoded current lines of payload feeds (or of key-only feeds with ``key_only``). With
    ``current`` the lines are already each file's current content."""
    chosen = select_feeds(extraction_lines, feeds)
    rows = chosen if current else current_lines(chosen)
    lookup = catalog_lookup(catalog)
    if key_only:
        specs = feed_shifts(feed_specs).where(F.col("layout") == "key_only").select("feed")
        decoded = decode_key_only_rows(rows.join(specs, "feed", "left_semi"), lookup)
    else:
        decoded = decode_extraction_rows(rows, feed_shifts(feed_specs), lookup)
    if not keep_line:
        decoded = decoded.withColumn("line", F.when(F.col("error").isNotNull(), F.col("line")))
    return decoded.select(*EXTRACTION_COLUMNS)


def valid(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("error").isNull())


def inputs(spark: SparkSession, folder: str) -> LinkInputs:
    raw = LinkInputs.from_folder(spark, folder)
    return LinkInputs(raw.document_lines, raw.extraction_lines, validate_catalog(raw.source_catalog),
                      raw.feed_specs)


def documents(spark: SparkSession, folder: str, checked: LinkInputs | None = None) -> DataFrame:
    """Decoded current dump lines of a folder; ``checked`` reuses inputs already validated."""
    return document_rows((checked or inputs(spark, folder)).document_lines)


def extractions(spark: SparkSession, folder: str, feeds: Sequence[str] | None = None,
                checked: LinkInputs | None = None) -> DataFrame:
    """Decoded current payload-feed lines of a folder; ``checked`` reuses inputs already
    validated."""
    i = checked or inputs(spark, folder)
    return extraction_rows(i.extraction_lines, i.feed_specs, i.source_catalog, feeds)
