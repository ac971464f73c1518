"""Reports over the decoded extraction feeds: key forms, unknown names, repeats, payload shape,
frequent values, heavy keys and the overlap of feeds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlink.functions.keys import INTEGER_TEXT
from crawlink.operators.link import KEYS
from crawlink.operators.ordering import key_positions
from crawlink.operators.resolve import folded_name, name_suggestions
from crawlink.operators.sampling import DEFAULT_SEED, filter_contains as keep_containing, sample_to_limit as hash_sample
from crawlink.operators.shape import widen_payload as long_payload
from crawlink.operators.skew import heavy_keys
from crawlink.operators.topk import top_k, top_k_per_group
from crawlink.plans import decoded
from crawlink.plans.reference_sql import with_base
from crawlink.sources.catalog import payload_feed_names
from crawlink.sources.lines import current_lines
from crawlink.session import shared_dir
from crawlink.sources.tables import read_table


def _valid_extractions(spark: SparkSession, folder: str, checked=None) -> DataFrame:
    return decoded.valid(decoded.extractions(spark, folder, checked=checked))


def crawl_id_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per feed and written form of the crawl id: empty, zero, padded, integer or text."""
    ext = _valid_extractions(spark, folder)
    t = F.col("crawl_text")
    value = F.when(t.rlike(INTEGER_TEXT), F.regexp_replace(t, r"^\s+|\s+$", "").try_cast("bigint"))
    plain = t.rlike(r"^[0-9]+$") & (t == value.cast("string"))
    form = (F.when(t == "", "empty").when(value == 0, "zero")
            .when(value.isNotNull() & ~plain, "padded")
            .when(value.isNotNull(), "integer").otherwise("text"))
    return ext.groupBy("feed", form.alias("form")).agg(F.count(F.lit(1)).alias("lines"))


def unknown_source_names(spark: SparkSession, folder: str) -> DataFrame:
    """Source names that are not catalog names, with their line counts and the one catalog name
    equal to them after trimming and case folding (null when there is none or several)."""
    inputs = decoded.inputs(spark, folder)
    ext = _valid_extractions(spark, folder, inputs)
    unknown = ext.where(F.col("source_key").startswith('"')).groupBy("source_name").agg(
        F.count(F.lit(1)).alias("lines"))
    suggested = name_suggestions(inputs.source_catalog)
    return unknown.join(suggested, folded_name(F.col("source_name")) == F.col("folded"), "left").select(
        "source_name", "lines", "suggestion")


def duplicate_extraction_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: current non-blank lines, distinct line texts and the repeats between them."""
    lines = current_lines(read_table(spark, folder, "extraction_lines"))
    kept = lines.where(~F.col("line").rlike(r"^\s*$"))
    per_text = kept.groupBy("feed", "line").agg(F.count(F.lit(1)).alias("n"))
    out = per_text.groupBy("feed").agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
    return out.select("feed", F.col("lines").cast("bigint"), F.col("distinct_lines").cast("bigint"),
                      (F.col("lines") - F.col("distinct_lines")).cast("bigint").alias("repeated"))


def payload_width_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per feed and payload width, and those holding an empty value."""
    ext = _valid_extractions(spark, folder)
    return ext.groupBy("feed", F.size("payload").cast("int").alias("width")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.array_contains("payload", "")).alias("lines_with_gap"))


def _value_lines(ext: DataFrame) -> DataFrame:
    """One row per line and distinct non-empty value it holds."""
    values = ext.select("feed", "shard", "line_no", *KEYS,
                        F.explode(F.array_distinct("payload")).alias("value"))
    return values.where(F.col("value") != "")


def top_payload_values(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` values held by most lines in each payload feed, ties by value."""
    counts = _value_lines(_valid_extractions(spark, folder)).groupBy("feed", "value").agg(F.count(F.lit(1)).alias("lines"))
    ranked = top_k_per_group(counts, "feed", [F.desc("lines"), F.col("value")], k)
    return ranked.select("feed", "rank", "value", "lines")


def hot_link_keys(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` link keys with most decoded lines over all payload feeds, with their share."""
    ext = _valid_extractions(spark, folder)
    # One row per key, checkpointed so that the total and the ranking share one decode.
    shared_dir(spark)
    counts = ext.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    total = counts.agg(F.sum("rows")).collect()[0][0] or 0
    ranked = top_k(counts, [F.desc("rows"), F.col("source_key"), F.col("crawl_key")], k)
    return ranked.select("rank", *KEYS, "rows",
                         (F.col("rows") / F.lit(float(total) if total else None).cast("double")).alias("share"))


def approx_hot_keys(spark: SparkSession, folder: str, s: float = 0.01) -> DataFrame:
    """Keys with at least a share ``s`` of the decoded lines, by a bounded-memory sketch."""
    found = heavy_keys(_valid_extractions(spark, folder).select(*KEYS), KEYS, s,
                       capacity=max(2000, math.ceil(2 / s)))
    return found.select(*KEYS, F.col("approx_rows").cast("bigint"))


# Relative standard deviation of the distinct-count sketch: a 5% bound is five deviations.
DISTINCT_RSD = 0.01
# Groups estimated at or below this are recounted exactly, so true counts up to 100 are exact.
EXACT_BELOW = 400


def approx_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-empty values per feed and source key, exact for small groups."""
    shared_dir(spark)
    # Distinct values per line group, checkpointed: the estimate and the exact recount read it.
    values = _value_lines(_valid_extractions(spark, folder)).select("feed", "source_key", "value").checkpoint()
    approx = values.groupBy("feed", "source_key").agg(
        F.approx_count_distinct("value", DISTINCT_RSD).alias("approx_values"))
    small = approx.where(F.col("approx_values") <= EXACT_BELOW).select("feed", "source_key")
    exact = (values.join(small, ["feed", "source_key"], "left_semi").distinct()
             .groupBy("feed", "source_key").agg(F.count(F.lit(1)).alias("exact_values")))
    return approx.join(exact, ["feed", "source_key"], "left").select(
        "feed", "source_key", F.coalesce("exact_values", "approx_values").cast("bigint").alias("approx_values"))


# Accuracy of the quantile sketch: rank error at most 1 / accuracy of the keys.
QUANTILE_ACCURACY = 1000


def approx_key_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per payload feed: distinct keys, and p50, p90, p99 and max of lines per key."""
    counts = _valid_extractions(spark, folder).groupBy("feed", *KEYS).agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = counts.groupBy("feed").agg(F.count(F.lit(1)).alias("keys"), q.alias("q"), F.max("n").alias("max"))
    return out.select("feed", F.col("keys").cast("bigint"), F.col("q")[0].cast("bigint").alias("p50"),
                      F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"),
                      F.col("max").cast("bigint"))


def cross_feed_key_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For every pair of payload feeds: distinct keys of each and distinct keys in both."""
    inputs = decoded.inputs(spark, folder)
    feeds = payload_feed_names(inputs.feed_specs)
    keys = _valid_extractions(spark, folder, inputs).select("feed", *KEYS).distinct()
    per_feed = keys.groupBy("feed").agg(F.count(F.lit(1)).alias("n"))
    a = keys.select(F.col("feed").alias("feed_a"), *KEYS)
    b = keys.select(F.col("feed").alias("feed_b"), *KEYS)
    shared = a.join(b, KEYS).where(F.col("feed_a") < F.col("feed_b")).groupBy("feed_a", "feed_b").agg(
        F.count(F.lit(1)).alias("shared"))
    pairs = spark.createDataFrame([(x, y) for x in feeds for y in feeds if x < y], "feed_a string, feed_b string")
    na = per_feed.select(F.col("feed").alias("feed_a"), F.col("n").alias("keys_a"))
    nb = per_feed.select(F.col("feed").alias("feed_b"), F.col("n").alias("keys_b"))
    return (pairs.join(na, "feed_a", "left").join(nb, "feed_b", "left").join(shared, ["feed_a", "feed_b"], "left")
            .select("feed_a", "feed_b", F.coalesce("keys_a", F.lit(0)).cast("bigint").alias("keys_a"),
                    F.coalesce("keys_b", F.lit(0)).cast("bigint").alias("keys_b"),
                    F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared")))


def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded lines numbered in link-key order: integers before text, numbers numerically."""
    ext = _valid_extractions(spark, folder).select("feed", "shard", "line_no", *KEYS)
    return key_positions(ext).select("position", "feed", "shard", "line_no", *KEYS)


def widen_payload(spark: SparkSession, folder: str) -> DataFrame:
    """One row per non-empty payload value with its numbered output field."""
    return long_payload(_valid_extractions(spark, folder))


def sample_to_limit(spark: SparkSession, folder: str, table: str = "extraction_lines",
                    limit: int | None = 1000, seed: int = DEFAULT_SEED) -> DataFrame:
    """A repeatable hash sample of about ``limit`` current lines of a line table."""
    if table not in ("document_lines", "extraction_lines"):
        raise ValueError(f"not a line table: {table}")
    lines = current_lines(read_table(spark, folder, table))
    return hash_sample(lines, limit, seed).select("shard", "line_no", "line")


def filter_contains(spark: SparkSession, folder: str, text: str = "(628) 555-0142") -> DataFrame:
    """Current extraction lines of all feeds whose raw text contains ``text``."""
    lines = current_lines(read_table(spark, folder, "extraction_lines"))
    return keep_containing(lines, text).select("feed", "shard", "line_no", "line")


CRAWL_ID_FORMS_SQL = with_base("""
SELECT feed,
    CASE WHEN crawl_text = '' THEN 'empty'
         WHEN v = 0 THEN 'zero'
         WHEN v IS NOT NULL AND NOT (regexp_full_match(crawl_text, '[0-9]+') AND crawl_text = v::VARCHAR) THEN 'padded'
         WHEN v IS NOT NULL THEN 'integer'
         ELSE 'text' END AS form,
    count(*) AS lines
FROM (SELECT *, CASE WHEN regexp_full_match(crawl_text, '\\s*[+-]?[0-9]+\\s*')
                     THEN try_cast(regexp_replace(crawl_text, '^\\s+|\\s+$', '', 'g') AS BIGINT) END AS v
      FROM good_ext)
GROUP BY ALL""")

UNKNOWN_SOURCE_NAMES_SQL = with_base("""
SELECT u.source_name, u.lines,
       (SELECT CASE WHEN count(*) = 1 THEN min(c.source_name) END FROM source_catalog c
        WHERE lower(trim(c.source_name)) = lower(trim(u.source_name))) AS suggestion
FROM (SELECT source_name, count(*) AS lines FROM good_ext
      WHERE source_name NOT IN (SELECT source_name FROM source_catalog) GROUP BY source_name) u""")

DUPLICATE_EXTRACTION_LINES_SQL = with_base("""
SELECT feed, count(*) AS lines, count(DISTINCT line) AS distinct_lines,
       count(*) - count(DISTINCT line) AS repeated
FROM cur_ext WHERE NOT regexp_full_match(line, '\\s*') GROUP BY feed""")

PAYLOAD_WIDTH_PROFILE_SQL = with_base("""
SELECT feed, CAST(len(payload) AS INTEGER) AS width, count(*) AS lines,
       count(*) FILTER (WHERE list_contains(payload, '')) AS lines_with_gap
FROM good_ext GROUP BY ALL""")

TOP_PAYLOAD_VALUES_SQL = with_base("""
SELECT feed, CAST(rank AS INTEGER) AS rank, value, lines FROM (
    SELECT feed, value, lines, row_number() OVER (PARTITION BY feed ORDER BY lines DESC, value) AS rank
    FROM (SELECT feed, value, count(*) AS lines
          FROM (SELECT DISTINCT feed, shard, line_no, unnest(payload) AS value FROM good_ext)
          WHERE value <> '' GROUP BY feed, value))
WHERE rank <= 20""")

HOT_LINK_KEYS_SQL = with_base("""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, source_key, crawl_key) AS INTEGER) AS rank,
       source_key, crawl_key, rows, rows / (SELECT count(*) FROM good_ext) AS share
FROM (SELECT source_key, crawl_key, count(*) AS rows FROM good_ext GROUP BY ALL)
ORDER BY rows DESC, source_key, crawl_key LIMIT 20""")

CROSS_FEED_KEY_OVERLAP_SQL = with_base("""
SELECT a.feed AS feed_a, b.feed AS feed_b,
       (SELECT count(*) FROM k WHERE k.feed = a.feed) AS keys_a,
       (SELECT count(*) FROM k WHERE k.feed = b.feed) AS keys_b,
       (SELECT count(*) FROM k x JOIN k y ON x.source_key = y.source_key AND x.crawl_key = y.crawl_key
        WHERE x.feed = a.feed AND y.feed = b.feed) AS shared
FROM feed_specs a JOIN feed_specs b ON a.feed < b.feed
WHERE a.shift IS NOT NULL AND b.shift IS NOT NULL""", ctes="""
k AS (SELECT DISTINCT feed, source_key, crawl_key FROM good_ext)""")

SORT_BY_KEY_SQL = with_base("""
SELECT row_number() OVER (ORDER BY
        CASE WHEN regexp_full_match(source_key, '-?[0-9]+') THEN 1 ELSE 2 END,
        CASE WHEN regexp_full_match(source_key, '-?[0-9]+') THEN source_key::HUGEINT END,
        CASE WHEN NOT regexp_full_match(source_key, '-?[0-9]+') THEN json_extract_string(source_key, '$') END,
        CASE WHEN regexp_full_match(crawl_key, '-?[0-9]+') THEN 1 ELSE 2 END,
        CASE WHEN regexp_full_match(crawl_key, '-?[0-9]+') THEN crawl_key::HUGEINT END,
        CASE WHEN NOT regexp_full_match(crawl_key, '-?[0-9]+') THEN json_extract_string(crawl_key, '$') END,
        shard, line_no) AS position,
       feed, shard, line_no, source_key, crawl_key
FROM good_ext""")

WIDEN_PAYLOAD_SQL = with_base("""
SELECT feed, shard, line_no, CAST(pos AS INTEGER) AS position, 'stanfordExtraction' || pos::VARCHAR AS field, value
FROM (SELECT feed, shard, line_no, unnest(payload) AS value, generate_subscripts(payload, 1) AS pos FROM good_ext)
WHERE value <> ''""")

FILTER_CONTAINS_SQL = with_base("""
SELECT feed, shard, line_no, line FROM cur_ext WHERE contains(line, '(628) 555-0142')""")

SAMPLE_TO_LIMIT_SQL = with_base("""
SELECT shard, line_no, line FROM cur_ext
WHERE ('0x' || left(md5('1234:' || line), 8))::UBIGINT
      < least(1.0, 1000 / (SELECT count(*) FROM cur_ext)) * 4294967296""")
