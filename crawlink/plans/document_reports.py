"""Reports over the crawl dumps: decode errors, URL disagreements, shared keys, document versions,
late arrivals, documents no feed refers to, and files delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlink.operators.link import KEYS
from crawlink.plans import decoded
from crawlink.plans.reference_sql import with_base
from crawlink.sources.tables import read_table

MICROS_PER_HOUR = 3_600_000_000


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return decoded.documents(spark, folder)


def document_decode_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed current dump lines per reason, and the shards holding them."""
    bad = _docs(spark, folder).where(F.col("error").isNotNull())
    return bad.groupBy("error").agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("shard").alias("shards"))


def url_key_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Dump lines whose leading URL differs from the URL inside their JSON."""
    docs = decoded.valid(_docs(spark, folder))
    return docs.where((F.col("url") != "") & (F.col("lead_url") != F.col("url"))).select(
        "shard", "line_no", "lead_url", "url")


def document_key_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Link keys held by two or more dump lines, which multiply linked rows."""
    docs = decoded.valid(_docs(spark, folder)).where(F.col("source_key").isNotNull() & F.col("crawl_key").isNotNull())
    per_key = docs.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("doc_id").alias("distinct_ids"),
        F.count_if(~F.coalesce(F.col("doc_id") != 0, F.lit(False))).alias("zero_or_null_ids"))
    return per_key.where(F.col("documents") >= 2)


def ingested_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Typed current document rows: ``shard, line_no, landed_at, source_key, crawl_key, doc_id,
    url, crawled_at``."""
    return decoded.valid(_docs(spark, folder)).select(
        "shard", "line_no", "landed_at", "source_key", "crawl_key", "doc_id", "url", "crawled_at")


def document_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Document ids found on several dump lines, with how their URL, crawl time and key vary."""
    docs = ingested_documents(spark, folder).where(F.coalesce(F.col("doc_id") != 0, F.lit(False)))
    per_id = docs.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("url").alias("distinct_urls"),
        F.min("crawled_at").alias("first_crawled"),
        F.max("crawled_at").alias("last_crawled"),
        F.count_distinct(F.struct(*KEYS)).alias("keys"))
    return per_id.where(F.col("versions") >= 2)


def late_documents(spark: SparkSession, folder: str, hours: float = 48) -> DataFrame:
    """Per source key: documents with a crawl time, those landing more than ``hours`` after it,
    and the largest lateness in hours."""
    docs = ingested_documents(spark, folder).where(F.col("crawled_at").isNotNull())
    lateness = (F.unix_micros("landed_at") - F.unix_micros("crawled_at")) / F.lit(float(MICROS_PER_HOUR))
    return docs.groupBy("source_key").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(lateness > F.lit(float(hours))).alias("late"),
        F.max(lateness).alias("max_lateness_hours"))


def orphan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded documents whose link key no extraction line of any payload feed holds."""
    checked = decoded.inputs(spark, folder)
    docs = decoded.valid(decoded.documents(spark, folder, checked))
    ext_keys = decoded.valid(decoded.extractions(spark, folder, checked=checked)).select(*KEYS).distinct()
    keyed = docs.where(F.col("source_key").isNotNull() & F.col("crawl_key").isNotNull())
    unkeyed = docs.where(F.col("source_key").isNull() | F.col("crawl_key").isNull())
    orphans = keyed.join(ext_keys, KEYS, "left_anti").unionByName(unkeyed)
    return orphans.select("shard", "line_no", "source_key", "crawl_key", "doc_id", "url")


def _redelivered(lines: DataFrame, table: str) -> DataFrame:
    copies = lines.select("shard", "landed_at").distinct()
    per_shard = copies.groupBy("shard").agg(
        F.count(F.lit(1)).alias("copies"), F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed")).where(F.col("copies") > 1)
    # A copy differs from another when some (line_no, line) is missing from it: the number of
    # copies holding each line is then below the shard's number of copies.
    chosen = per_shard.select("shard", "copies")
    holding = (lines.join(chosen, "shard", "inner")
               .select("shard", "copies", "landed_at", "line_no", "line").distinct()
               .groupBy("shard", "copies", "line_no", "line").agg(F.count(F.lit(1)).alias("held")))
    changed = holding.groupBy("shard").agg(F.max(F.col("held") < F.col("copies")).alias("changed"))
    return per_shard.join(changed, "shard", "left").select(
        F.lit(table).alias("table"), "shard", F.col("copies").cast("bigint"), "first_landed", "last_landed",
        F.coalesce("changed", F.lit(False)).alias("changed"))


def redelivered_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Files delivered more than once, and whether a later copy differs."""
    docs = read_table(spark, folder, "document_lines")
    ext = read_table(spark, folder, "extraction_lines")
    return _redelivered(docs, "document_lines").unionByName(_redelivered(ext, "extraction_lines"))


DOCUMENT_DECODE_ERRORS_SQL = with_base("""
SELECT error, count(*) AS lines, count(DISTINCT shard) AS shards FROM docs WHERE error IS NOT NULL GROUP BY error""")

URL_KEY_MISMATCH_SQL = with_base("""
SELECT shard, line_no, lead_url, url FROM docs
WHERE error IS NULL AND url IS NOT NULL AND url <> '' AND lead_url <> url""")

DOCUMENT_KEY_FANOUT_SQL = with_base("""
SELECT source_key, crawl_key, count(*) AS documents, count(DISTINCT doc_id) AS distinct_ids,
       count(*) FILTER (WHERE doc_id IS NULL OR doc_id = 0) AS zero_or_null_ids
FROM good_docs GROUP BY source_key, crawl_key HAVING count(*) >= 2""")

DOCUMENT_VERSIONS_SQL = with_base("""
SELECT doc_id, count(*) AS versions, count(DISTINCT url) AS distinct_urls,
       min(crawled_at) AS first_crawled, max(crawled_at) AS last_crawled,
       count(DISTINCT (source_key, crawl_key)) AS keys
FROM docs WHERE error IS NULL AND doc_id IS NOT NULL AND doc_id <> 0
GROUP BY doc_id HAVING count(*) >= 2""")

LATE_DOCUMENTS_SQL = with_base("""
SELECT source_key, count(*) AS documents,
       count(*) FILTER (WHERE h > 48) AS late, max(h) AS max_lateness_hours
FROM (SELECT source_key, (epoch_us(landed_at) - epoch_us(crawled_at)) / 3600000000.0 AS h
      FROM docs WHERE error IS NULL AND crawled_at IS NOT NULL)
GROUP BY source_key""")

ORPHAN_DOCUMENTS_SQL = with_base("""
SELECT d.shard, d.line_no, d.source_key, d.crawl_key, d.doc_id, d.url FROM docs d
WHERE d.error IS NULL AND (d.source_key IS NULL OR d.crawl_key IS NULL OR NOT EXISTS (
    SELECT 1 FROM good_ext e WHERE e.source_key = d.source_key AND e.crawl_key = d.crawl_key))""")

REDELIVERED_SHARDS_SQL = """
WITH raw AS (
    SELECT 'document_lines' AS tbl, shard, landed_at, line_no, line FROM document_lines
    UNION ALL
    SELECT 'extraction_lines', shard, landed_at, line_no, line FROM extraction_lines
), copies AS (
    SELECT tbl, shard, count(DISTINCT landed_at) AS copies, min(landed_at) AS first_landed,
           max(landed_at) AS last_landed
    FROM raw GROUP BY tbl, shard HAVING count(DISTINCT landed_at) > 1
), contents AS (
    SELECT DISTINCT tbl, shard, landed_at, list(DISTINCT (line_no, line) ORDER BY (line_no, line))
        OVER (PARTITION BY tbl, shard, landed_at) AS content
    FROM raw
)
SELECT c.tbl AS "table", c.shard, c.copies, c.first_landed, c.last_landed,
       (SELECT count(DISTINCT content) FROM contents x WHERE x.tbl = c.tbl AND x.shard = c.shard) > 1 AS changed
FROM copies c"""
