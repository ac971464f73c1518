"""Questions around a link run: how it splits heavy keys, what it would yield, what it misses and why,
and what one more dump file changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlink.functions.keys import key_text
from crawlink.functions.sampling import hash_below, hash_limit
from crawlink.operators.decode import split_extraction_rows
from crawlink.operators.link import KEYS, hot_key_loads, is_matched, link_extractions, plan_hot_keys
from crawlink.operators.resolve import folded_name, name_suggestions
from crawlink.operators.sampling import DEFAULT_SEED
from crawlink.operators.shape import RECORD_COLUMNS, keyed_records
from crawlink.plans import decoded
from crawlink.plans.incremental import record_changes
from crawlink.plans.reference_sql import with_base
from crawlink.session import fresh_path, shared_dir
from crawlink.sources.catalog import feed_shifts
from crawlink.sources.lines import current_lines
from crawlink.sources.tables import LinkInputs

JOIN_PARTITIONS = 50
SAMPLED_LINES = 10_000
# Folders that an index spreads the link keys over; a lookup reads those of its keys only.
INDEX_BUCKETS = 256

_LINE_COLUMNS = ["feed", "shard", "line_no", *KEYS, "payload"]
_PAGE_COLUMNS = ["shard", "line_no", *KEYS, "doc_id", "url"]


def _valid_lines(inputs: LinkInputs, key_only: bool = False) -> DataFrame:
    return decoded.valid(decoded.extraction_rows(inputs.extraction_lines, inputs.feed_specs, inputs.source_catalog, key_only=key_only))


def _valid_documents(inputs: LinkInputs) -> DataFrame:
    return decoded.valid(decoded.document_rows(inputs.document_lines))


def hot_key_salting_plan(spark: SparkSession, folder: str, partitions: int = JOIN_PARTITIONS) -> DataFrame:
    """The link keys with more linked rows than an average join partition, and the number of buckets that
    the link job, run with ``partitions``, splits each into."""
    inputs = decoded.inputs(spark, folder)
    loads = hot_key_loads(_valid_lines(inputs).select(*KEYS), _valid_documents(inputs).select(*KEYS), partitions)
    return loads.where("above_load").select(*KEYS, "lines", "documents", "linked_rows", "buckets")


def missing_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Link keys that lines of any feed refer to and no decoded dump line holds: how many lines, from how
    many feeds, and since when. Lines are counted per key and feed before they meet the documents."""
    inputs = decoded.inputs(spark, folder)
    lines = _valid_lines(inputs).unionByName(_valid_lines(inputs, key_only=True))
    per_feed = lines.groupBy(*KEYS, "feed").agg(F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("landed"))
    keys = per_feed.groupBy(*KEYS).agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("feeds"), F.min("landed").alias("first_landed"))
    return keys.join(_valid_documents(inputs).select(*KEYS).distinct(), KEYS, "left_anti")


def estimated_feed_yield(spark: SparkSession, folder: str, lines: int = SAMPLED_LINES, seed: int = DEFAULT_SEED) -> DataFrame:
    """Match rate of each payload feed, from about ``lines`` of its lines linked to all documents.

    A line is drawn by a hash of its place, so lines with a common key or text are drawn one by one and
    the sample is the same on any partitioning. Feeds with no more lines are taken whole. Other lines are
    only split, to count the valid ones; their keys are not decoded."""
    inputs = decoded.inputs(spark, folder)
    shared_dir(spark)
    current = current_lines(inputs.extraction_lines)
    sizes = decoded.valid(split_extraction_rows(current, feed_shifts(inputs.feed_specs))).groupBy("feed").agg(F.count(F.lit(1)).alias("n"))
    limits = sizes.select("feed", hash_limit(F.lit(lines) / F.col("n")).alias("limit")).checkpoint()
    # At most some ``lines`` valid rows per feed.
    drawn = current.join(F.broadcast(limits), "feed").where(hash_below(F.concat_ws(":", "shard", "line_no"), seed, F.col("limit"))).drop("limit")
    sample = decoded.valid(decoded.extraction_rows(drawn, inputs.feed_specs, inputs.source_catalog, current=True)).select("feed", *KEYS).checkpoint()
    wanted = sample.select(*KEYS).distinct()
    found = _valid_documents(inputs).where(is_matched()).select(*KEYS).join(F.broadcast(wanted), KEYS, "left_semi").distinct()
    counts = sample.join(found.withColumn("found", F.lit(1)), KEYS, "left").groupBy("feed").agg(
        F.count(F.lit(1)).alias("sampled_lines"), F.count("found").alias("matched_lines"))
    feeds = inputs.feed_specs.where("shift IS NOT NULL").select("feed").distinct()
    return feeds.join(counts, "feed", "left").fillna(0, ["sampled_lines", "matched_lines"]).withColumn(
        "rate", F.try_divide(F.col("matched_lines").cast("double"), F.col("sampled_lines")))


def dump_file_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """What each dump file adds to the yield: its usable documents, the feed lines that they match, and
    those lines that no other file matches. Both sides are counted per key before they meet."""
    inputs = decoded.inputs(spark, folder)
    shared_dir(spark)
    keyed = F.col("source_key").isNotNull() & F.col("crawl_key").isNotNull()
    usable = _valid_documents(inputs).where(is_matched()).groupBy("shard", *KEYS).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    files = usable.where(keyed).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("files"))
    lines = _valid_lines(inputs).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("lines"))
    matched = usable.join(lines.join(files, KEYS), KEYS).groupBy("shard").agg(
        F.sum("lines").alias("matched_lines"), F.sum(F.when(F.col("files") == 1, F.col("lines"))).alias("sole_lines"))
    documents = usable.groupBy("shard").agg(F.sum("n").alias("documents"))
    return (inputs.document_lines.select("shard").distinct().join(documents, "shard", "left").join(matched, "shard", "left")
            .fillna(0, ["documents", "matched_lines", "sole_lines"]).select("shard", "documents", "matched_lines", "sole_lines"))


def recover_unmatched_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched feed lines that meet a document once their key is repaired, one row per pair.

    An unknown source name is read as the one catalog name that equals it without regard to case and
    surrounding white space, and an id kept as text counts as the text it holds. ``repair`` says what
    it took: ``name``, ``type`` or ``both``."""
    inputs = decoded.inputs(spark, folder)
    shared_dir(spark)
    documents = _valid_documents(inputs).where(is_matched()).select(*_PAGE_COLUMNS).checkpoint()
    missed = _valid_lines(inputs).join(documents.select(*KEYS).distinct(), KEYS, "left_anti")
    named = missed.join(name_suggestions(inputs.source_catalog), folded_name(F.col("source_name")) == F.col("folded"), "left")
    known = ~F.col("source_key").startswith('"')
    named = named.withColumn("known", known).withColumn("id", F.when(known, F.col("source_key")).otherwise(F.col("suggested_id")))
    lines = named.where("id IS NOT NULL").select(
        "feed", "shard", "line_no", "payload", "known", "id", F.col("crawl_key").alias("crawl"),
        F.col("id").alias("source_key"), key_text(F.col("crawl_key")).alias("crawl_key")).checkpoint()
    pages = documents.select("shard", "line_no", "doc_id", "url", F.col("source_key").alias("page_source"),
                             F.col("crawl_key").alias("page_crawl"), *(key_text(F.col(k)).alias(k) for k in KEYS))
    pairs = link_extractions(lines, pages, plan_hot_keys(lines, pages), document_columns=["doc_id", "url", "page_source", "page_crawl"])
    same = (F.col("id") == F.col("page_source")) & (F.col("crawl") == F.col("page_crawl"))
    return pairs.where("joined").select(
        "feed", "shard", "line_no", F.col("page_source").alias("source_key"), F.col("page_crawl").alias("crawl_key"),
        "payload", "doc_id", "url", F.when(F.col("known"), "type").when(same, "name").otherwise("both").alias("repair"))


def _bucket() -> Column:
    return F.pmod(F.xxhash64(*KEYS), F.lit(INDEX_BUCKETS)).cast("int")


def write_key_index(rows: DataFrame, path: str) -> None:
    """Store rows by link key, so that those of some keys can be found without reading all."""
    rows.withColumn("bucket", _bucket()).repartition("bucket", F.pmod(F.xxhash64("shard", "line_no"), F.lit(8))).write.partitionBy("bucket").parquet(path)


def read_key_index(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """The indexed rows of ``keys``; only the folders that hold some of them are read."""
    buckets = [r.bucket for r in keys.select(_bucket().alias("bucket")).distinct().collect()]
    return spark.read.parquet(path).where(F.col("bucket").isin(buckets)).join(keys, KEYS, "left_semi").drop("bucket")


def relinked_records(inputs: LinkInputs, lines_index: str, documents_index: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """How the linked records change when the documents ``before`` of a dump file give way to those
    ``after``: ``change`` and the record's columns, one row per copy. The indexes hold all feed lines, and
    all documents in force before. Only lines and documents on the file's keys are read and linked."""
    spark = before.sparkSession
    keyed = "source_key IS NOT NULL AND crawl_key IS NOT NULL"
    keys = before.select(*KEYS).union(after.select(*KEYS)).where(keyed).distinct().checkpoint()
    lines = read_key_index(spark, lines_index, keys).checkpoint()
    then = read_key_index(spark, documents_index, keys).checkpoint()
    now = then.join(before.select("shard").distinct(), "shard", "left_anti").unionByName(after.where(keyed)).checkpoint()
    records = [keyed_records(link_extractions(lines, docs, plan_hot_keys(lines, docs)), inputs.source_catalog).select(*RECORD_COLUMNS)
               for docs in (then, now)]
    return record_changes(*records)


def relink_after_dump(spark: SparkSession, folder: str, shard: str | None = None, landed_at: str | None = None) -> DataFrame:
    """Linked records of all payload feeds that appear (``added``) or disappear (``removed``) when the copy
    of dump file ``shard`` that landed at ``landed_at`` takes effect. By default that is the first copy of
    the file that was last to arrive."""
    inputs = decoded.inputs(spark, folder)
    shared_dir(spark)
    dumps = inputs.document_lines
    if shard is None:
        arrivals = dumps.groupBy("shard").agg(F.min("landed_at").alias("first"))
        newest = arrivals.agg(F.max(F.struct("first", "shard")).alias("newest")).select("newest.shard").first()
        shard = newest.shard
    copies = dumps.where(F.col("shard") == F.lit(shard))
    landed = F.lit(landed_at).cast("timestamp") if landed_at else F.lit(copies.agg(F.min("landed_at")).first()[0])
    lines_index, documents_index = fresh_path(spark, "line-index"), fresh_path(spark, "document-index")
    write_key_index(_valid_lines(inputs).select(*_LINE_COLUMNS), lines_index)
    in_force = decoded.valid(decoded.document_rows(dumps.where(F.col("landed_at") < landed)))
    write_key_index(in_force.select(*_PAGE_COLUMNS), documents_index)
    before = decoded.valid(decoded.document_rows(copies.where(F.col("landed_at") < landed))).select(*_PAGE_COLUMNS)
    after = decoded.valid(decoded.document_rows(copies.where(F.col("landed_at") == landed))).select(*_PAGE_COLUMNS)
    return relinked_records(inputs, lines_index, documents_index, before.checkpoint(), after.checkpoint())


HOT_KEY_LOADS_SQL = with_base("""
SELECT source_key, crawl_key, lines, documents, linked_rows FROM loads
WHERE linked_rows > greatest(1, (SELECT sum(linked_rows) FROM loads) / 50.0)""", ctes="""
loads AS (
    SELECT e.source_key, e.crawl_key, e.lines, coalesce(d.documents, 0) AS documents,
           e.lines * greatest(1, coalesce(d.documents, 0)) AS linked_rows
    FROM (SELECT source_key, crawl_key, count(*) AS lines FROM good_ext GROUP BY ALL) e
    LEFT JOIN (SELECT source_key, crawl_key, count(*) AS documents FROM good_docs GROUP BY ALL) d USING (source_key, crawl_key)
)""")

DUMP_FILE_CONTRIBUTION_SQL = with_base("""
SELECT s.shard, (SELECT count(*) FROM docs u WHERE u.shard = s.shard AND u.error IS NULL AND u.doc_id <> 0) AS documents,
       count(*) FILTER (WHERE p.n IS NOT NULL) AS matched_lines, count(*) FILTER (WHERE p.n = 1) AS sole_lines
FROM (SELECT DISTINCT shard FROM document_lines) s LEFT JOIN per_line p ON p.shard = s.shard GROUP BY s.shard""", ctes="""
per_line AS (
    SELECT *, count(*) OVER (PARTITION BY line_shard, line_no) AS n FROM (
        SELECT DISTINCT e.shard AS line_shard, e.line_no, d.shard
        FROM good_ext e JOIN good_docs d ON e.source_key = d.source_key AND e.crawl_key = d.crawl_key AND d.doc_id <> 0)
)""")

RECOVER_UNMATCHED_LINES_SQL = with_base(r"""
SELECT l.feed, l.shard, l.line_no, d.source_key, d.crawl_key, l.payload, d.doc_id, d.url,
       CASE WHEN l.known THEN 'type' WHEN l.id = d.source_key AND l.crawl_key = d.crawl_key THEN 'name' ELSE 'both' END AS repair
FROM repaired l JOIN good_docs d ON d.doc_id <> 0
 AND l.id = CASE WHEN d.source_key LIKE '"%' THEN json_extract_string(d.source_key, '$') ELSE d.source_key END
 AND CASE WHEN l.crawl_key LIKE '"%' THEN json_extract_string(l.crawl_key, '$') ELSE l.crawl_key END
   = CASE WHEN d.crawl_key LIKE '"%' THEN json_extract_string(d.crawl_key, '$') ELSE d.crawl_key END""", ctes=r"""
repaired AS (
    SELECT e.*, k.source_id IS NOT NULL AS known, coalesce(k.source_id, s.source_id)::VARCHAR AS id
    FROM good_ext e LEFT JOIN source_catalog k ON k.source_name = e.source_name
    LEFT JOIN (SELECT lower(trim(source_name)) AS folded, min(source_id) AS source_id FROM source_catalog
               GROUP BY 1 HAVING count(*) = 1) s ON s.folded = lower(trim(e.source_name))
    WHERE coalesce(k.source_id, s.source_id) IS NOT NULL AND NOT EXISTS (
        FROM good_docs d WHERE d.source_key = e.source_key AND d.crawl_key = e.crawl_key AND d.doc_id <> 0)
)""")
