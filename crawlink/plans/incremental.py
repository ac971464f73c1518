"""Incremental jobs: typed tables kept up to date as dump and feed files land.

Stores are Parquet folders partitioned by ``shard`` (one input file) and written with dynamic
partition overwrite. Writing the rows of a shard replaces that shard's earlier rows, so a batch
that runs twice -- after a stop, a lost executor or a retry -- replaces its own output instead
of doubling it, and each run writes only the shards it touches. Progress (landing cutoffs,
finished shards) is kept in small files written under fresh names and renamed into place,
recorded only after the data they describe is committed.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlink.operators.link import KEYS, link_extractions, plan_hot_keys
from crawlink.operators.shape import RECORD_COLUMNS, keyed_records
from crawlink.plans import decoded
from crawlink.plans.reference_sql import with_base
from crawlink.session import fresh_child, fresh_path, list_names, path_exists, read_small_file, shared_dir, write_small_file
from crawlink.sources.lines import current_lines, select_feeds
from crawlink.sources.tables import LinkInputs

DOCUMENT_TABLE_COLUMNS = ["shard", "line_no", "landed_at", "source_key", "crawl_key", "doc_id", "url", "crawled_at"]
EXTRACTION_TABLE_COLUMNS = ["feed", "shard", "line_no", "landed_at", "source_name", "source_key", "crawl_key", "payload"]
DOCUMENT_VERSION_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("source_key", T.StringType()),
    T.StructField("crawl_key", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("crawled_at", T.TimestampType()), T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampType()), T.StructField("shard", T.StringType()),
])


def _overwrite_shards(df: DataFrame, path: str, partitions: Sequence[str] = ("shard",)) -> None:
    """Replace the partitions that ``df`` has rows of, each written by one task or a few."""
    (df.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


# ---------------------------------------------------------------------------------------------
# Full ingests


def ingest_documents_to(inputs: LinkInputs, table: str, quarantine_path: str) -> None:
    """Write the typed current documents to ``table`` and malformed lines to ``quarantine_path``."""
    rows = decoded.document_rows(inputs.document_lines)
    decoded.valid(rows).select(*DOCUMENT_TABLE_COLUMNS).write.mode("errorifexists").parquet(table)
    (rows.where(F.col("error").isNotNull()).select("shard", "line_no", "line", "error")
     .write.mode("errorifexists").parquet(quarantine_path))


def ingest_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all crawl dumps into a typed document table beside a quarantine of malformed
    lines; returns the typed table."""
    base = fresh_path(spark, "documents")
    ingest_documents_to(decoded.inputs(spark, folder), f"{base}/table", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/table").select(*DOCUMENT_TABLE_COLUMNS)


def ingest_extractions_to(inputs: LinkInputs, table: str, quarantine_path: str) -> None:
    """Write the typed current extraction lines of all payload feeds to ``table`` (partitioned
    by feed) and malformed lines to ``quarantine_path``."""
    rows = decoded.extraction_rows(inputs.extraction_lines, inputs.feed_specs, inputs.source_catalog)
    (decoded.valid(rows).select(*EXTRACTION_TABLE_COLUMNS)
     .write.mode("errorifexists").partitionBy("feed").parquet(table))
    (rows.where(F.col("error").isNotNull()).select("feed", "shard", "line_no", "line", "error")
     .write.mode("errorifexists").partitionBy("feed").parquet(quarantine_path))


def ingest_extractions(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all payload feeds into one typed extraction table partitioned by feed, beside a
    quarantine; returns the typed table."""
    base = fresh_path(spark, "extractions")
    ingest_extractions_to(decoded.inputs(spark, folder), f"{base}/table", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/table").select(*EXTRACTION_TABLE_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Runs over landing cutoffs


class CutoffLog:
    """The landing cutoffs of finished runs, one small file per run: ``run-<n>.json``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _runs(self) -> list[int]:
        names = list_names(self.spark, self.folder)
        return sorted(int(n[4:-5]) for n in names if n.startswith("run-") and n.endswith(".json"))

    def last(self) -> str | None:
        runs = self._runs()
        if not runs:
            return None
        return json.loads(read_small_file(self.spark, f"{self.folder}/run-{runs[-1]:08d}.json"))["cutoff"]

    def record(self, cutoff: str) -> None:
        runs = self._runs()
        n = runs[-1] + 1 if runs else 1
        write_small_file(self.spark, f"{self.folder}/run-{n:08d}.json", json.dumps({"cutoff": cutoff}))


def _window(lines: DataFrame, after: str | None, upto: str | None) -> DataFrame:
    rows = lines
    if after is not None:
        rows = rows.where(F.col("landed_at") > F.lit(after).cast("timestamp"))
    if upto is not None:
        rows = rows.where(F.col("landed_at") <= F.lit(upto).cast("timestamp"))
    return rows


STORE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("source_name", T.StringType()), T.StructField("source_key", T.StringType()),
    T.StructField("crawl_key", T.StringType()), T.StructField("payload", T.ArrayType(T.StringType())),
    T.StructField("line", T.StringType()), T.StructField("error", T.StringType()),
    T.StructField("feed", T.StringType()), T.StructField("shard", T.StringType()),
])


def ingest_new_feed_files(inputs: LinkInputs, store: str, cutoff: str, record_cutoff: bool = True) -> None:
    """Add the feed file copies landed after the last recorded cutoff and up to ``cutoff`` to
    the store under ``store``: ``lines`` holds every decoded line of each shard's current copy,
    good and malformed together, partitioned by feed and shard; ``runs`` holds the cutoffs.

    Good and malformed lines share one partition per shard, so writing a newer copy replaces
    both the typed rows and the quarantine of that shard at once. A copy older than the stored
    one is skipped; an identical listing changes nothing. The cutoff is recorded after the
    write commits, so a run stopped halfway is redone in full by the next run;
    ``record_cutoff=False`` is such a run, stopped just before recording."""
    spark = inputs.extraction_lines.sparkSession
    log = CutoffLog(spark, f"{store}/runs")
    batch = _window(inputs.extraction_lines, log.last(), cutoff)
    lines_path = f"{store}/lines"
    if path_exists(spark, lines_path):
        stored = spark.read.schema(STORE_SCHEMA).parquet(lines_path).groupBy("shard").agg(
            F.max("landed_at").alias("_stored"))
        batch = batch.join(stored, "shard", "left").where(
            F.col("_stored").isNull() | (F.col("landed_at") >= F.col("_stored"))).drop("_stored")
    rows = decoded.extraction_rows(batch, inputs.feed_specs, inputs.source_catalog)
    _overwrite_shards(rows.select(*STORE_SCHEMA.names), lines_path, ("feed", "shard"))
    if record_cutoff:
        log.record(cutoff)


def stored_extractions(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """``(typed table, quarantine)`` of a feed store."""
    lines = spark.read.schema(STORE_SCHEMA).parquet(f"{store}/lines")
    table = lines.where(F.col("error").isNull()).select(*EXTRACTION_TABLE_COLUMNS)
    bad = lines.where(F.col("error").isNotNull()).select("feed", "shard", "line_no", "line", "error")
    return table, bad


def landing_cutoffs(lines: DataFrame, runs: int) -> list[str]:
    """``runs`` increasing landing cutoffs that split the landings into about equal parts; the
    last is the latest landing."""
    qs = [i / runs for i in range(1, runs)]
    stats = lines.agg(F.percentile_approx(F.unix_micros("landed_at"), qs, 10000).alias("q"),
                      F.max(F.unix_micros("landed_at")).alias("last")).collect()[0]
    micros = sorted(set([*(stats.q or []), stats["last"]]))
    return [_micros_text(m) for m in micros]


def _micros_text(micros: int) -> str:
    import datetime

    t = datetime.datetime(1970, 1, 1) + datetime.timedelta(microseconds=int(micros))
    return t.strftime("%Y-%m-%d %H:%M:%S.%f+00:00")


def ingest_new_files(spark: SparkSession, folder: str, runs: int = 4) -> DataFrame:
    """Ingest the feeds in ``runs`` runs of growing landing cutoffs (the second run is stopped
    after its writes and before its cutoff is recorded, then repeated); returns the final typed
    table, which equals a single full ingest."""
    inputs = decoded.inputs(spark, folder)
    store = fresh_path(spark, "feed-store")
    cutoffs = landing_cutoffs(inputs.extraction_lines, runs)
    for i, cutoff in enumerate(cutoffs):
        if i == 1:
            ingest_new_feed_files(inputs, store, cutoff, record_cutoff=False)
        ingest_new_feed_files(inputs, store, cutoff)
    return stored_extractions(spark, store)[0]


# ---------------------------------------------------------------------------------------------
# One current version per document


def _version_order():
    return F.struct(F.col("crawled_at").isNotNull(), "crawled_at", "landed_at", "shard", "line_no")


def current_versions(rows: DataFrame) -> DataFrame:
    """One row per document id: the version with the latest crawl time (null lowest), then the
    latest landing, the greatest shard and the greatest line number. Taking a maximum makes the
    result independent of how rows were grouped or ordered before."""
    best = rows.groupBy("doc_id").agg(F.max_by(F.struct(*DOCUMENT_VERSION_SCHEMA.names), _version_order()).alias("v"))
    return best.select("v.*")


def merge_dumps(documents: DataFrame, store: str) -> None:
    """Merge newly landed dump rows (decoded rows of some shards' current copies, with or
    without an id) into the store: each shard's rows replace its earlier rows unless the store
    holds a later copy of it. Rows without a usable id are kept too, so that a new copy always
    rewrites its shard's partition; they are left out when versions are read."""
    spark = documents.sparkSession
    rows = documents
    if path_exists(spark, store):
        stored = spark.read.schema(DOCUMENT_VERSION_SCHEMA).parquet(store).groupBy("shard").agg(
            F.max("landed_at").alias("_stored"))
        rows = rows.join(stored, "shard", "left").where(
            F.col("_stored").isNull() | (F.col("landed_at") >= F.col("_stored"))).drop("_stored")
    _overwrite_shards(rows.select(*DOCUMENT_VERSION_SCHEMA.names), store)


def stored_versions(spark: SparkSession, store: str) -> DataFrame:
    table = spark.read.schema(DOCUMENT_VERSION_SCHEMA).parquet(store).where(
        F.coalesce(F.col("doc_id") != 0, F.lit(False)))
    return current_versions(table).select("doc_id", "source_key", "crawl_key", "url", "crawled_at", "shard", "line_no")


def upsert_documents(spark: SparkSession, folder: str, batches: int = 3) -> DataFrame:
    """Merge the dumps into a stored table in ``batches`` landing batches, newest first, merging
    one batch twice; returns one current version per document id."""
    inputs = decoded.inputs(spark, folder)
    docs = decoded.valid(decoded.document_rows(inputs.document_lines)).select(*DOCUMENT_TABLE_COLUMNS)
    store = fresh_path(spark, "document-versions")
    cutoffs = landing_cutoffs(inputs.document_lines, batches)
    bounds = list(zip([None, *cutoffs[:-1]], cutoffs))
    for after, upto in reversed(bounds):
        merge_dumps(_window(docs, after, upto), store)
    merge_dumps(_window(docs, *bounds[0]), store)
    return stored_versions(spark, store)


# ---------------------------------------------------------------------------------------------
# Link job in shard batches, resumable


SHARD_SCHEMA = T.StructType([T.StructField("shard", T.StringType())])


class ShardLedger:
    """Shards whose records are committed: a Parquet folder that each finished batch appends
    its shard names to. An append commits whole or not at all, after the batch's records."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def finished(self) -> DataFrame | None:
        if not path_exists(self.spark, self.folder):
            return None
        return self.spark.read.schema(SHARD_SCHEMA).parquet(self.folder)

    def record(self, shards: DataFrame) -> None:
        shards.select("shard").write.mode("append").parquet(self.folder)


class Stopped(RuntimeError):
    """The run was stopped on request after a number of batches."""


# Batches of one run at most. Each reads all documents, so with a fixed number of files per batch the
# work would grow with the square of the input.
MAX_BATCHES = 8


def run_link_in_batches(inputs: LinkInputs, feed: str, out: str, shards_per_batch: int = 8,
                        stop_after: int | None = None) -> None:
    """Link one feed batch by batch of whole shards (about ``shards_per_batch``, more if that took over
    :data:`MAX_BATCHES` batches) into ``out/records`` (partitioned by feed and
    shard), recording each finished batch's shards in ``out/finished``. A restart skips finished
    shards; a batch that ran without being recorded is redone and replaces its own rows.

    The unfinished shards are assigned to batches by a hash of their name and written to
    ``out/plans`` once per run, so every batch of the run sees the same assignment; only the
    number of batches reaches the driver."""
    spark = inputs.extraction_lines.sparkSession
    ledger = ShardLedger(spark, f"{out}/finished")
    lines = select_feeds(inputs.extraction_lines, [feed])
    remaining = lines.select("shard").distinct()
    done = ledger.finished()
    if done is not None:
        remaining = remaining.join(done, "shard", "left_anti")
    count = remaining.count()
    if count == 0:
        return
    batches = min(math.ceil(count / shards_per_batch), MAX_BATCHES)
    plan_path = fresh_child(f"{out}/plans", "run")
    remaining.withColumn("batch", F.pmod(F.xxhash64("shard"), F.lit(batches))).write.parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    docs = decoded.valid(decoded.document_rows(inputs.document_lines)).select(
        "shard", "line_no", "source_key", "crawl_key", "doc_id", "url").persist()
    lines = current_lines(lines)

    def decoded_lines(shards: DataFrame) -> DataFrame:
        chosen = lines.join(shards, "shard", "left_semi")
        rows = decoded.extraction_rows(chosen, inputs.feed_specs, inputs.source_catalog, [feed], current=True)
        return decoded.valid(rows).select("feed", "shard", "line_no", "source_key", "crawl_key", "payload")

    try:
        # One split of heavy keys serves all batches: it decides how rows are dealt out, not what they are.
        hot = plan_hot_keys(decoded_lines(plan.select("shard")), docs)
        for number in range(batches):
            if stop_after is not None and number >= stop_after:
                raise Stopped(f"stopped after {stop_after} batches")
            shards = plan.where(F.col("batch") == number).select("shard")
            linked = link_extractions(decoded_lines(shards), docs, hot)
            records = keyed_records(linked, inputs.source_catalog)
            _overwrite_shards(records.select("line_no", "matched", "key", "value", "feed", "shard"),
                              f"{out}/records", ("feed", "shard"))
            ledger.record(shards)
    finally:
        docs.unpersist()


RESUMED_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()), T.StructField("matched", T.BooleanType()),
    T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("feed", T.StringType()), T.StructField("shard", T.StringType()),
])


def resume_link_after_stop(spark: SparkSession, folder: str, feed: str = "phone") -> DataFrame:
    """The link job for one feed, stopped after its first batch and restarted twice (the last
    restart finds nothing left); returns the final records."""
    inputs = decoded.inputs(spark, folder)
    out = fresh_path(spark, f"resumable-{feed}")
    try:
        run_link_in_batches(inputs, feed, out, stop_after=1)
    except Stopped:
        pass
    run_link_in_batches(inputs, feed, out)
    run_link_in_batches(inputs, feed, out)
    return spark.read.schema(RESUMED_SCHEMA).parquet(f"{out}/records").select(*RECORD_COLUMNS)


# ---------------------------------------------------------------------------------------------
# What changes when later dumps replace earlier ones


def documents_landed_by(document_lines: DataFrame, cutoff: str | None) -> DataFrame:
    """Dump lines as they stood at ``cutoff``: per shard its latest copy landed by then."""
    return _window(document_lines, None, cutoff)


def records_with_documents_by(inputs: LinkInputs, feed: str, cutoff: str | None) -> DataFrame:
    docs = decoded.valid(decoded.document_rows(documents_landed_by(inputs.document_lines, cutoff)))
    ext = decoded.valid(decoded.extraction_rows(inputs.extraction_lines, inputs.feed_specs,
                                                inputs.source_catalog, [feed]))
    ext = ext.select("feed", "shard", "line_no", "source_key", "crawl_key", "payload")
    docs = docs.select("shard", "line_no", "source_key", "crawl_key", "doc_id", "url")
    linked = link_extractions(ext, docs, plan_hot_keys(ext, docs))
    return keyed_records(linked, inputs.source_catalog)


def keys_with_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The link keys whose documents (id and URL, with repeats) are not the same in both sets."""
    columns = [*KEYS, "doc_id", "url"]
    signed = before.select(*columns, F.lit(-1).alias("n")).unionByName(after.select(*columns, F.lit(1).alias("n")))
    keyed = signed.where(F.col("source_key").isNotNull() & F.col("crawl_key").isNotNull())
    return keyed.groupBy(*columns).agg(F.sum("n").alias("n")).where("n <> 0").select(*KEYS).distinct()


def link_changes_between_cutoffs(spark: SparkSession, folder: str, feed: str = "phone",
                                 t1: str | None = None, t2: str | None = None) -> DataFrame:
    """Linked records that appear (``added``) or disappear (``removed``) when the dumps landed
    by ``t2`` replace those landed by ``t1``, as a multiset difference. ``t1`` defaults to the
    median dump landing time, ``t2`` to no cutoff.

    The records of a line depend on the documents on its key alone, so lines are linked, to the documents of
    either time, on the keys whose documents changed. Both sides are decoded once."""
    inputs = decoded.inputs(spark, folder)
    shared_dir(spark)
    if t1 is None:
        t1 = landing_cutoffs(inputs.document_lines, 2)[0]
    before, after = (
        decoded.valid(decoded.document_rows(documents_landed_by(inputs.document_lines, cutoff)))
        .select("shard", "line_no", *KEYS, "doc_id", "url").checkpoint() for cutoff in (t1, t2))
    keys = keys_with_changes(before, after).checkpoint()
    ext = decoded.valid(decoded.extraction_rows(inputs.extraction_lines, inputs.feed_specs, inputs.source_catalog, [feed]))
    lines = ext.select("feed", "shard", "line_no", *KEYS, "payload").join(keys, KEYS, "left_semi").checkpoint()

    def records(documents: DataFrame) -> DataFrame:
        changed = documents.join(keys, KEYS, "left_semi")
        return keyed_records(link_extractions(lines, changed, plan_hot_keys(lines, changed)), inputs.source_catalog)

    return record_changes(records(before), records(after))


def record_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The multiset difference of two sets of records: ``change`` (``added`` or ``removed``) and the
    record's columns, one row per copy."""
    signed = before.select(*RECORD_COLUMNS, F.lit(-1).alias("_n")).unionByName(after.select(*RECORD_COLUMNS, F.lit(1).alias("_n")))
    # One signed count per distinct record: copies in the later result minus those in the earlier.
    delta = signed.groupBy(*RECORD_COLUMNS).agg(F.sum("_n").alias("_delta"))
    changed = delta.where(F.col("_delta") != 0).select(
        F.when(F.col("_delta") > 0, "added").otherwise("removed").alias("change"), *RECORD_COLUMNS,
        F.explode(F.array_repeat(F.lit(1), F.abs("_delta").cast("int"))).alias("_copy"))
    return changed.drop("_copy")


UPSERT_DOCUMENTS_SQL = with_base("""
SELECT doc_id, source_key, crawl_key, url, crawled_at, shard, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id
        ORDER BY crawled_at IS NOT NULL DESC, crawled_at DESC, landed_at DESC, shard DESC, line_no DESC) AS r
    FROM docs WHERE error IS NULL AND doc_id IS NOT NULL AND doc_id <> 0)
WHERE r = 1""")

INGEST_DOCUMENTS_SQL = with_base("""
SELECT shard, line_no, landed_at, source_key, crawl_key, doc_id, url, crawled_at FROM docs WHERE error IS NULL""")

INGEST_EXTRACTIONS_SQL = with_base("""
SELECT feed, shard, line_no, landed_at, source_name, source_key, crawl_key, payload FROM good_ext""")

RESUME_LINK_AFTER_STOP_SQL = with_base(
    "SELECT feed, shard, line_no, matched, key, value FROM records WHERE feed = 'phone'")
