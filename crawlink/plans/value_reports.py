"""Reports over the values of matched documents: per-feed counts per document, one merged record
per document, an index of values to documents, and clusters of documents sharing a value.

All of them start from per-key aggregates of the extraction side -- line counts or distinct
values per (feed, key) -- joined to the matched document rows, so the fan-out of hot keys is
never materialised row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlink.functions.records import record_key
from crawlink.operators.components import link_components
from crawlink.operators.link import KEYS
from crawlink.plans import decoded
from crawlink.plans.reference_sql import with_base
from crawlink.session import shared_dir
from crawlink.sources.catalog import payload_feed_names


def _sides(spark: SparkSession, folder: str, feeds: Sequence[str] | None = None):
    inputs = decoded.inputs(spark, folder)
    ext = decoded.valid(decoded.extraction_rows(inputs.extraction_lines, inputs.feed_specs,
                                                inputs.source_catalog, feeds))
    docs = decoded.valid(decoded.document_rows(inputs.document_lines))
    good = docs.where(F.coalesce(F.col("doc_id") != 0, F.lit(False))
                      & F.col("source_key").isNotNull() & F.col("crawl_key").isNotNull())
    return inputs, ext, good


def _key_values(ext: DataFrame) -> DataFrame:
    """Distinct ``feed, source_key, crawl_key, value`` of non-empty payload values."""
    values = ext.select("feed", *KEYS, F.explode("payload").alias("value")).where(F.col("value") != "")
    return values.distinct()


def document_feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Matched rows per document id and payload feed, one column per feed, 0 when none."""
    inputs, ext, good = _sides(spark, folder)
    feeds = payload_feed_names(inputs.feed_specs)
    lines = ext.groupBy("feed", *KEYS).agg(F.count(F.lit(1)).alias("lines"))
    hits = good.select(*KEYS, "doc_id").join(lines, KEYS)
    table = hits.groupBy("doc_id").pivot("feed", feeds).agg(F.sum("lines"))
    return table.select("doc_id", *[F.coalesce(F.col(f), F.lit(0)).cast("bigint").alias(f) for f in feeds])


def merged_document_record(spark: SparkSession, folder: str) -> DataFrame:
    """One URL-keyed record per matched (document id, URL) with its distinct values per feed.

    Lines first collapse to distinct values of a key, so a hot key meets its documents with each value
    once. Values carry their feed in front, before a tab, which no value holds: all those of a record then
    make one set. A line with only empty values leaves a null, which keeps its documents in the output.
    Grouping by ``(doc_id, url)`` treats a null URL as a value of its own."""
    inputs, ext, good = _sides(spark, folder)
    value = F.when(F.col("value") != "", F.concat("feed", F.lit("\t"), "value"))
    values = ext.select("feed", *KEYS, F.explode("payload").alias("value")).select(*KEYS, value.alias("value")).distinct()
    found = good.select(*KEYS, "doc_id", "url").distinct().join(values, KEYS)
    sets = found.groupBy("doc_id", "url").agg(F.sort_array(F.collect_set("value")).alias("values"))

    def values_of(feed: str) -> Column:
        """Null if the record has none, which leaves the field out of the JSON."""
        def held(v: Column) -> Column:
            return v.startswith(f"{feed}\t")

        texts = F.transform(F.filter("values", held), lambda v: F.substring(v, len(feed) + 2, 2**31 - 1))
        return F.when(F.exists("values", held), texts).alias(feed)

    record = F.struct(F.col("doc_id").alias("adId"), F.nullif("url", F.lit("")).alias("url"),
                      *[values_of(feed) for feed in sorted(payload_feed_names(inputs.feed_specs))])
    return sets.select("doc_id", record_key(F.col("url")).alias("key"), F.to_json(record, {"ignoreNullFields": "true"}).alias("value"))


INDEXED_FEEDS = ("phone", "email", "rate")


def extraction_value_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and distinct value: the lines holding it and the matched documents it is on."""
    _, ext, good = _sides(spark, folder, INDEXED_FEEDS)
    per_line = ext.select("feed", "shard", "line_no", *KEYS,
                          F.explode(F.array_distinct("payload")).alias("value")).where(F.col("value") != "")
    lines = per_line.groupBy("feed", "value").agg(F.count(F.lit(1)).alias("lines"))
    docs = (per_line.select("feed", *KEYS, "value").distinct().join(good.select(*KEYS, "doc_id"), KEYS)
            .groupBy("feed", "value").agg(F.count_distinct("doc_id").alias("documents")))
    return lines.join(docs, ["feed", "value"], "left").select(
        "feed", "value", "lines", F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"))


CLUSTER_FEEDS = ("phone", "email")


def shared_value_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Matched documents grouped into components connected by a shared phone number or e-mail
    address: ``doc_id, cluster_id`` (smallest id in the component), ``size``.

    The documents of a link key hold the same values, so each is tied to the first document of its key, and
    that one to the first document of each value. No document is paired with every value or every other
    document, and all links are between plain ids."""
    _, ext, good = _sides(spark, folder, CLUSTER_FEEDS)
    shared_dir(spark)
    documents = good.select(*KEYS, "doc_id").distinct().checkpoint()
    firsts = documents.groupBy(*KEYS).agg(F.min("doc_id").alias("first"))
    held = _key_values(ext).join(firsts, KEYS).checkpoint()
    of_keys = documents.join(held.select(*KEYS, "first").distinct(), KEYS).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    value = ["feed", "value"]
    holders = held.select(*value, "first").distinct()
    of_values = holders.join(holders.groupBy(*value).agg(F.min("first").alias("b")), value).select(F.col("first").alias("a"), "b")
    labels = link_components(of_keys.union(of_values).distinct().checkpoint()).select(
        F.col("node").alias("doc_id"), F.col("component").alias("cluster_id")).checkpoint()
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "cluster_id").select("doc_id", "cluster_id", "size")


DOCUMENT_FEED_PROFILE_SQL = with_base("""
SELECT doc_id,
       count(*) FILTER (WHERE feed = 'flag') AS flag,
       count(*) FILTER (WHERE feed = 'service') AS service,
       count(*) FILTER (WHERE feed = 'phone') AS phone,
       count(*) FILTER (WHERE feed = 'rate') AS rate,
       count(*) FILTER (WHERE feed = 'email') AS email
FROM linked WHERE coalesce(doc_id <> 0, false) GROUP BY doc_id""")

MERGED_DOCUMENT_RECORD_SQL = with_base("""
SELECT p.doc_id, coalesce(nullif(p.url, ''), 'noUrlAvailable') AS key,
       to_json(map_from_entries(list_filter(
           [('adId', to_json(p.doc_id)), ('url', CASE WHEN p.url <> '' THEN to_json(p.url) END)]
           || coalesce(f.fields, []), lambda e: e[2] IS NOT NULL))) AS value
FROM (SELECT DISTINCT doc_id, url FROM m) p
LEFT JOIN (SELECT doc_id, url, list((feed, to_json(vals)) ORDER BY feed) AS fields
           FROM (SELECT doc_id, url, feed, list(DISTINCT value ORDER BY value) AS vals
                 FROM (SELECT doc_id, url, feed, unnest(payload) AS value FROM m) WHERE value <> ''
                 GROUP BY ALL)
           GROUP BY ALL) f
  ON p.doc_id = f.doc_id AND p.url IS NOT DISTINCT FROM f.url""", ctes="""
m AS (SELECT * FROM linked WHERE coalesce(doc_id <> 0, false))""")

EXTRACTION_VALUE_INDEX_SQL = with_base("""
SELECT feed, value, count(DISTINCT (shard, line_no)) AS lines,
       count(DISTINCT doc_id) FILTER (WHERE coalesce(doc_id <> 0, false)) AS documents
FROM (SELECT feed, shard, line_no, doc_id, unnest(payload) AS value FROM linked
      WHERE feed IN ('phone', 'email', 'rate'))
WHERE value <> '' GROUP BY feed, value""")
