"""Link reports: the linked rows themselves, and counts over them.

The counting reports never materialise the fan-out. Per link key they aggregate each side
separately -- extraction lines per (feed, key), documents and documents with a usable id per key
-- and join the two small aggregates: a key with m lines and n documents, g of them with an id,
gives m x g matched rows and m x (n - g) unmatched rows, or m unmatched rows when n is 0. The
partial aggregation runs before the shuffle, so a hot key is one row per task, not millions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crawlink.functions.keys import is_integer_key
from crawlink.operators.link import KEYS, matched_rows as keep_matched, unmatched_rows as keep_unmatched
from crawlink.operators.resolve import with_source_name
from crawlink.plans import decoded
from crawlink.plans.link_job import linked_rows
from crawlink.plans.reference_sql import with_base
from crawlink.session import shared_dir
from crawlink.sources.catalog import payload_feed_names

LINK_COLUMNS = ["feed", "shard", "line_no", "source_key", "crawl_key", "payload", "doc_id", "url", "joined"]


def _linked(spark: SparkSession, folder: str, feeds: Sequence[str] | None = None) -> DataFrame:
    inputs = decoded.inputs(spark, folder)
    chosen = list(feeds) if feeds is not None else payload_feed_names(inputs.feed_specs)
    linked, _, _ = linked_rows(inputs, chosen)
    return linked.select(*LINK_COLUMNS)


def link_extractions(spark: SparkSession, folder: str) -> DataFrame:
    """Every decoded extraction line of the payload feeds left-joined to its documents."""
    return _linked(spark, folder)


def matched_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Linked rows whose document id is present and not 0."""
    return keep_matched(_linked(spark, folder))


def unmatched_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Linked rows that are join misses or joined documents with a null or 0 id."""
    return keep_unmatched(_linked(spark, folder))


def good_id() -> Column:
    return F.coalesce(F.col("doc_id") != 0, F.lit(False))


def document_key_counts(docs_ok: DataFrame) -> DataFrame:
    """Per link key: ``documents`` and ``good_documents`` (id present and not 0)."""
    return (docs_ok.where(F.col("source_key").isNotNull() & F.col("crawl_key").isNotNull())
            .groupBy(*KEYS)
            .agg(F.count(F.lit(1)).alias("documents"), F.count_if(good_id()).alias("good_documents")))


def key_link_profile(ext_ok: DataFrame, docs_ok: DataFrame) -> DataFrame:
    """Per (feed, key): ``lines``, ``documents``, ``good_documents``, and the ``matched`` and
    ``unmatched`` linked rows those give after fan-out."""
    lines = ext_ok.groupBy("feed", *KEYS).agg(F.count(F.lit(1)).alias("lines"))
    joined = lines.join(document_key_counts(docs_ok), KEYS, "left").fillna(0, ["documents", "good_documents"])
    return joined.select(
        "*",
        (F.col("lines") * F.col("good_documents")).alias("matched"),
        (F.col("lines") * (F.col("documents") - F.col("good_documents"))
         + F.when(F.col("documents") == 0, F.col("lines")).otherwise(0)).alias("unmatched"),
    )


def _profile(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    inputs = decoded.inputs(spark, folder)
    ext_ok = decoded.valid(decoded.extraction_rows(inputs.extraction_lines, inputs.feed_specs,
                                                   inputs.source_catalog))
    docs_ok = decoded.valid(decoded.document_rows(inputs.document_lines))
    return key_link_profile(ext_ok, docs_ok), inputs


def _payload_feeds(feed_specs: DataFrame) -> DataFrame:
    return feed_specs.where(F.col("shift").isNotNull()).select("feed").distinct()


def link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Matched and unmatched linked rows per payload feed, after fan-out; 0 when none."""
    profile, inputs = _profile(spark, folder)
    sums = profile.groupBy("feed").agg(F.sum("matched").alias("matched"), F.sum("unmatched").alias("unmatched"))
    return (_payload_feeds(inputs.feed_specs).join(sums, "feed", "left")
            .select("feed", F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
                    F.coalesce("unmatched", F.lit(0)).cast("bigint").alias("unmatched")))


def feed_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Per payload feed: decoded lines, lines with at least one document with an id, the rate."""
    profile, inputs = _profile(spark, folder)
    sums = profile.groupBy("feed").agg(
        F.sum("lines").alias("lines"),
        F.sum(F.when(F.col("good_documents") > 0, F.col("lines")).otherwise(0)).alias("matched_lines"))
    out = _payload_feeds(inputs.feed_specs).join(sums, "feed", "left").select(
        "feed", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("matched_lines", F.lit(0)).cast("bigint").alias("matched_lines"))
    return out.withColumn("rate", F.try_divide(F.col("matched_lines").cast("double"),
                                               F.nullif(F.col("lines"), F.lit(0)).cast("double")))


def per_source_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Matched and unmatched linked rows per feed and record source name."""
    profile, inputs = _profile(spark, folder)
    per_key = profile.groupBy("feed", "source_key").agg(F.sum("matched").alias("matched"),
                                                        F.sum("unmatched").alias("unmatched"))
    named = with_source_name(per_key, inputs.source_catalog, out="source_name")
    return named.groupBy("feed", "source_name").agg(F.sum("matched").cast("bigint").alias("matched"),
                                                    F.sum("unmatched").cast("bigint").alias("unmatched"))


def unmatched_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched linked rows per feed and first reason: unknown_source, id_null_or_zero,
    type_mismatch (a document has the same source and a crawl key differing only in JSON
    quoting), no_document."""
    inputs = decoded.inputs(spark, folder)
    ext_ok = decoded.valid(decoded.extraction_rows(inputs.extraction_lines, inputs.feed_specs,
                                                   inputs.source_catalog))
    docs_ok = decoded.valid(decoded.document_rows(inputs.document_lines))
    profile = key_link_profile(ext_ok, docs_ok)
    # A crawl key "as the other JSON type": 14 <-> "14". Documents are keyed by that form.
    unquoted = F.when(F.col("crawl_key").startswith('"'),
                      F.variant_get(F.try_parse_json("crawl_key"), "$", "string"))
    quoted = F.when(is_integer_key(F.col("crawl_key")), F.to_json(F.col("crawl_key").cast("variant")))
    doc_keys = document_key_counts(docs_ok).select(
        "source_key", F.coalesce(unquoted, quoted).alias("other_form")).where(F.col("other_form").isNotNull())
    doc_keys = doc_keys.select("source_key", F.col("other_form").alias("crawl_key"),
                               F.lit(True).alias("mismatch")).distinct()
    flagged = profile.join(doc_keys, KEYS, "left")
    unknown = ~is_integer_key(F.col("source_key"))
    falsy = F.col("lines") * (F.col("documents") - F.col("good_documents"))
    miss = F.when(F.col("documents") == 0, F.col("lines")).otherwise(F.lit(0).cast("bigint"))
    parts = flagged.select(
        "feed",
        F.explode(F.array(
            F.struct(F.lit("unknown_source").alias("reason"), F.when(unknown, falsy + miss).otherwise(0).alias("rows")),
            F.struct(F.lit("id_null_or_zero").alias("reason"), F.when(~unknown, falsy).otherwise(0).alias("rows")),
            F.struct(F.lit("type_mismatch").alias("reason"),
                     F.when(~unknown & F.coalesce("mismatch", F.lit(False)), miss).otherwise(0).alias("rows")),
            F.struct(F.lit("no_document").alias("reason"),
                     F.when(~unknown & ~F.coalesce("mismatch", F.lit(False)), miss).otherwise(0).alias("rows")),
        )).alias("r"))
    return (parts.groupBy("feed", F.col("r.reason").alias("reason"))
            .agg(F.sum("r.rows").cast("bigint").alias("rows")).where(F.col("rows") > 0))


def output_key_skew(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` output keys holding most records over all payload feeds, with their share.

    Per output key the record count is the sum, over the documents carrying that URL, of the
    lines on the document's link key, plus every missed line under the placeholder key; the
    fan-out is summed, never built."""
    inputs = decoded.inputs(spark, folder)
    ext_ok = decoded.valid(decoded.extraction_rows(inputs.extraction_lines, inputs.feed_specs,
                                                   inputs.source_catalog))
    docs_ok = decoded.valid(decoded.document_rows(inputs.document_lines))
    lines = ext_ok.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("lines"))
    docs = docs_ok.where(F.col("source_key").isNotNull() & F.col("crawl_key").isNotNull()).select(
        *KEYS, F.coalesce(F.nullif("url", F.lit("")), F.lit("noUrlAvailable")).alias("key"))
    hits = lines.join(docs, KEYS, "left")
    shared_dir(spark)
    # One row per output key, checkpointed so that the total and the ranking share one pass.
    per_key = hits.groupBy(F.coalesce("key", F.lit("noUrlAvailable")).alias("key")).agg(
        F.sum("lines").alias("rows")).checkpoint()
    total = per_key.agg(F.sum("rows").alias("total")).collect()[0]["total"] or 0
    top = per_key.orderBy(F.desc("rows"), "key").limit(k)
    # At most k rows remain, so numbering them in one window is a bounded step.
    w = Window.orderBy(F.desc("rows"), "key")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "key", F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") / F.lit(float(total) if total else None).cast("double")).alias("share"))


LINK_EXTRACTIONS_SQL = with_base("SELECT feed, shard, line_no, source_key, crawl_key, payload, doc_id, url, joined FROM linked")

MATCHED_ROWS_SQL = with_base(
    "SELECT feed, shard, line_no, source_key, crawl_key, payload, doc_id, url, joined FROM linked "
    "WHERE coalesce(doc_id <> 0, false)")

UNMATCHED_ROWS_SQL = with_base(
    "SELECT feed, shard, line_no, source_key, crawl_key, payload, doc_id, url, joined FROM linked "
    "WHERE NOT coalesce(doc_id <> 0, false)")

LINK_COUNTS_SQL = with_base("""
SELECT s.feed,
       count(r.matched) FILTER (WHERE r.matched) AS matched,
       count(r.matched) FILTER (WHERE NOT r.matched) AS unmatched
FROM feed_specs s LEFT JOIN records r ON r.feed = s.feed
WHERE s.shift IS NOT NULL
GROUP BY s.feed""")

FEED_YIELD_SQL = with_base("""
SELECT s.feed, coalesce(p.lines, 0) AS lines, coalesce(p.matched_lines, 0) AS matched_lines,
       CASE WHEN coalesce(p.lines, 0) = 0 THEN NULL ELSE p.matched_lines / p.lines END AS rate
FROM feed_specs s LEFT JOIN per_feed p ON s.feed = p.feed
WHERE s.shift IS NOT NULL""", ctes="""
keyed AS (
    SELECT DISTINCT source_key, crawl_key FROM good_docs WHERE coalesce(doc_id <> 0, false)
),
per_feed AS (
    SELECT e.feed, count(*) AS lines, count(k.source_key) AS matched_lines
    FROM good_ext e LEFT JOIN keyed k ON e.source_key = k.source_key AND e.crawl_key = k.crawl_key
    GROUP BY e.feed
)""")

PER_SOURCE_YIELD_SQL = with_base("""
SELECT feed, source_name_out AS source_name,
       count(*) FILTER (WHERE matched) AS matched, count(*) FILTER (WHERE NOT matched) AS unmatched
FROM records GROUP BY feed, source_name_out""")

UNMATCHED_REASONS_SQL = with_base("""
SELECT feed, reason, count(*) AS rows FROM reasons GROUP BY feed, reason""", ctes="""
other_forms AS (
    SELECT DISTINCT source_key,
        CASE WHEN crawl_key LIKE '"%' THEN json_extract_string(crawl_key, '$')
             WHEN regexp_full_match(crawl_key, '-?[0-9]+') THEN to_json(crawl_key)::VARCHAR END AS crawl_key
    FROM good_docs
),
reasons AS (
    SELECT l.feed,
        CASE WHEN NOT regexp_full_match(l.source_key, '-?[0-9]+') THEN 'unknown_source'
             WHEN l.joined THEN 'id_null_or_zero'
             WHEN EXISTS (SELECT 1 FROM other_forms o
                          WHERE o.source_key = l.source_key AND o.crawl_key = l.crawl_key) THEN 'type_mismatch'
             ELSE 'no_document' END AS reason
    FROM linked l
    WHERE NOT coalesce(l.doc_id <> 0, false)
)""")

OUTPUT_KEY_SKEW_SQL = with_base("""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, key) AS INTEGER) AS rank, key, rows,
       rows / (SELECT count(*) FROM records) AS share
FROM per_key
ORDER BY rows DESC, key
LIMIT 20""", ctes="""
per_key AS (SELECT key, count(*) AS rows FROM records GROUP BY key)""")
