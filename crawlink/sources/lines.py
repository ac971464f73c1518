"""Current content of delivered files.

Files can be delivered again (a later ``landed_at``) and a listing can repeat (identical rows).
The current content of a file is the rows of its latest copy, each ``(shard, line_no)`` once.

Which copy is the latest, and whether it is listed more than once, comes from the narrow columns alone:
a small table with one row per file. Lines of files listed once are then picked without a shuffle;
only those of files listed more than once are compared with each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlink.session import shared_dir
from crawlink.sources.tables import read_table

# Files whose latest copies every task may hold in memory, at some 200 bytes each.
BROADCAST_FILES = 200_000


def latest_copies(lines: DataFrame) -> DataFrame:
    """One row per file: ``shard``, the ``landed_at`` of its latest copy, and whether that copy is
    ``repeated``, so some line number occurs twice. Each block of 64 line numbers is compared as the bits
    of one integer, which Spark aggregates by hash, without sorting the lines."""
    seen = F.bit_count(F.bit_or(F.expr("shiftleft(1L, cast(line_no & 63 AS int))")))
    blocks = lines.groupBy("shard", "landed_at", F.shiftright("line_no", 6).alias("block")).agg(
        (F.count(F.lit(1)) > F.coalesce(seen, F.lit(0))).alias("repeated"))
    copies = blocks.groupBy("shard", "landed_at").agg(F.max("repeated").alias("repeated"))
    return copies.groupBy("shard").agg(F.max(F.struct("landed_at", "repeated")).alias("last")).select("shard", "last.*")


def current_lines(lines: DataFrame) -> DataFrame:
    """Current content of every file: its latest copy, each line once, columns unchanged.

    Runs one small job over the narrow columns and keeps its table of copies in the shared folder, so
    that later reads of the lines don't repeat it. Lines are shuffled only for files listed more than
    once, or if there are too many files for every task to know their latest copies."""
    shared_dir(lines.sparkSession)
    copies = latest_copies(lines).checkpoint()
    found = copies.agg(F.count(F.lit(1)).alias("files"), F.min(F.when(F.col("repeated"), F.col("shard"))).alias("first"),
                       F.max(F.when(F.col("repeated"), F.col("shard"))).alias("last")).first()
    if found.files <= BROADCAST_FILES:
        copies = F.broadcast(copies)
    by = ["shard", "landed_at"]
    if found.first is None:
        return lines.join(copies, by, "left_semi").select(lines.columns)
    once = lines.join(copies.where(~F.col("repeated")), by, "left_semi")
    # The range lets the reader skip most other files.
    again = lines.where(F.col("shard").between(found.first, found.last)).join(copies.where("repeated"), by, "left_semi").distinct()
    return once.select(lines.columns).union(again.select(lines.columns))


def scan_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Current crawl dump lines: ``shard, line_no, landed_at, line`` exactly as stored."""
    lines = read_table(spark, folder, "document_lines")
    return current_lines(lines).select("shard", "line_no", "landed_at", "line")


def select_feeds(lines: DataFrame, feeds: Sequence[str] | None) -> DataFrame:
    if feeds is None:
        return lines
    return lines.where(F.col("feed").isin(list(feeds)))


def current_extraction_lines(lines: DataFrame, feeds: Sequence[str] | None = None) -> DataFrame:
    """Current extraction feed lines of the chosen feeds (all by default)."""
    chosen = select_feeds(lines, feeds)
    return current_lines(chosen).select("feed", "shard", "line_no", "landed_at", "line")


def scan_extraction_lines(spark: SparkSession, folder: str, feeds: Sequence[str] | None = None) -> DataFrame:
    """Current extraction feed lines: ``feed, shard, line_no, landed_at, line`` exactly as stored."""
    return current_extraction_lines(read_table(spark, folder, "extraction_lines"), feeds)


SCAN_DOCUMENT_LINES_SQL = """
SELECT DISTINCT d.shard, d.line_no, d.landed_at, d.line
FROM document_lines d
JOIN (SELECT shard, max(landed_at) AS landed_at FROM document_lines GROUP BY shard) m
  ON d.shard = m.shard AND d.landed_at = m.landed_at"""

SCAN_EXTRACTION_LINES_SQL = """
SELECT DISTINCT e.feed, e.shard, e.line_no, e.landed_at, e.line
FROM extraction_lines e
JOIN (SELECT shard, max(landed_at) AS landed_at FROM extraction_lines GROUP BY shard) m
  ON e.shard = m.shard AND e.landed_at = m.landed_at"""
