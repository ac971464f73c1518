"""The link job: link extraction feeds to the crawl dumps and write URL-keyed JSON records.

Plan, per run:

1. Reject an unknown output format before any work.
2. Current lines of both inputs; optionally a repeatable hash sample of each (diagnostic runs)
   and a substring filter on the feed lines (traced runs).
3. Decode both sides once and write the decoded rows into the run folder; every later step
   reads them. Malformed lines go to a quarantine with their reason (dump lines apart, feed
   lines per feed).
4. Count the linked rows of every key and split the keys that would overload a join partition
   (see ``operators.link``).
5. Left outer join, then shape each row into ``(key, value)`` with its ``matched`` flag.
6. Write all records once, as a Parquet table partitioned by feed and match, into the run
   folder. The table cuts the lineage: counting and the two routed writes read it back by
   partition instead of recomputing the join, and a lost executor costs no recomputation.
7. Count records per feed and branch from the table, then write each non-empty branch in the
   chosen format. Both are written under names of their own and moved into place when both are
   complete, so a stopped run leaves nothing that looks finished. An empty branch gets no folder.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlink.functions.records import PAYLOAD_FIELD_PREFIX
from crawlink.operators.link import HotKey, link_extractions, matched_rows, plan_hot_keys
from crawlink.operators.ordering import sort_by_key
from crawlink.operators.sampling import DEFAULT_SEED, filter_contains, sample_to_limit
from crawlink.operators.shape import RECORD_COLUMNS, keyed_records
from crawlink.plans import decoded
from crawlink.plans.reference_sql import hash_sample_filter, with_base
from crawlink.session import fresh_path, path_exists, shared_dir
from crawlink.sinks.records import SEQUENCE, check_format, write_branches
from crawlink.sources.catalog import key_only_feed_names, payload_feed_names
from crawlink.sources.lines import current_lines, select_feeds
from crawlink.sources.tables import LinkInputs

log = logging.getLogger(__name__)

RECORD_SCHEMA = T.StructType([
    T.StructField("shard", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("matched", T.BooleanType()),
])
QUARANTINE_COLUMNS = ["feed", "shard", "line_no", "line", "error"]
BRANCHES = (("matched", True), ("unmatched", False))


@dataclass
class LinkRun:
    """What a run wrote and counted."""

    folder: str
    records_table: str
    outputs: dict[str, dict[str, str]] = field(default_factory=dict)
    counts: dict[str, dict[str, int]] = field(default_factory=dict)
    stages: list[tuple[str, int, int]] = field(default_factory=list)
    partitions: list[tuple[str, int, int, int]] = field(default_factory=list)

    def records(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(RECORD_SCHEMA).parquet(self.records_table).select(*RECORD_COLUMNS)


@dataclass(frozen=True)
class LinkOptions:
    output_format: str = SEQUENCE
    limit: int | None = None
    seed: int = DEFAULT_SEED
    contains: str | None = None
    hot: Sequence[HotKey] | None = None
    prefix: str = PAYLOAD_FIELD_PREFIX
    debug: int = 0
    partitions: int | None = None
    sample_method: str = "hash"


def _chosen_lines(inputs: LinkInputs, feeds: Sequence[str], options: LinkOptions):
    """Document and extraction lines for the run, and whether they are already current."""
    docs, ext = inputs.document_lines, select_feeds(inputs.extraction_lines, feeds)
    if not options.limit and options.contains is None:
        return docs, ext, inputs.current
    if not inputs.current:
        docs, ext = current_lines(docs), current_lines(ext)
    if options.limit:
        docs = sample_to_limit(docs, options.limit, options.seed, options.sample_method)
        ext = sample_to_limit(ext, options.limit, options.seed, options.sample_method)
    ext = filter_contains(ext, options.contains)
    return docs, ext, True


def linked_rows(inputs: LinkInputs, feeds: Sequence[str], options: LinkOptions = LinkOptions(),
                key_only: bool = False):
    """``(linked, document_rows, extraction_rows)`` for the chosen feeds. ``linked`` has the
    extraction columns plus ``doc_id, url, joined``; the row tables include error rows."""
    docs_lines, ext_lines, current = _chosen_lines(inputs, feeds, options)
    doc_rows = decoded.document_rows(docs_lines, current=current)
    ext_rows = decoded.extraction_rows(ext_lines, inputs.feed_specs, inputs.source_catalog, feeds,
                                       key_only=key_only, current=current)
    good_ext = decoded.valid(ext_rows).select("feed", "shard", "line_no", "source_key", "crawl_key", "payload")
    good_docs = decoded.valid(doc_rows).select("shard", "line_no", "source_key", "crawl_key", "doc_id", "url")
    hot = options.hot
    if hot is None:
        # The histogram of keys and the join both read the decoded rows; checkpointing the
        # narrow decoded rows to the shared folder spares a second read and decode of the raw
        # lines (dump lines carry whole page texts).
        shared_dir(good_ext.sparkSession)
        good_ext, good_docs = good_ext.checkpoint(), good_docs.checkpoint()
        hot = plan_hot_keys(good_ext, good_docs, options.partitions)
    linked = link_extractions(good_ext, good_docs, hot, partitions=options.partitions)
    return linked, doc_rows, ext_rows


def quarantine(doc_rows: DataFrame, ext_rows: DataFrame) -> DataFrame:
    """Malformed lines of both inputs, each current line once, with their reason."""
    docs = doc_rows.where(F.col("error").isNotNull()).select(F.lit(None).cast("string").alias("feed"),
                                                              "shard", "line_no", "line", "error")
    ext = ext_rows.where(F.col("error").isNotNull()).select(*QUARANTINE_COLUMNS)
    return docs.unionByName(ext)


def write_quarantine(doc_rows: DataFrame, ext_rows: DataFrame, path: str) -> None:
    """Malformed dump lines to ``path/documents`` and malformed feed lines to
    ``path/extractions``, partitioned by feed, each current line once with its reason."""
    bad_docs = doc_rows.where(F.col("error").isNotNull()).select("shard", "line_no", "line", "error")
    bad_ext = ext_rows.where(F.col("error").isNotNull()).select(*QUARANTINE_COLUMNS)
    bad_docs.write.mode("errorifexists").parquet(f"{path}/documents")
    bad_ext.write.mode("errorifexists").partitionBy("feed").parquet(f"{path}/extractions")


def _snapshot(df: DataFrame, path: str) -> tuple[int, int]:
    obs = Observation()
    start = time.monotonic()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").json(path)
    return int(obs.get["rows"]), int((time.monotonic() - start) * 1000)


def _debug_stages(inputs: LinkInputs, feeds: Sequence[str], options: LinkOptions, folder: str,
                  linked: DataFrame, doc_rows: DataFrame, ext_rows: DataFrame) -> list[tuple[str, int, int]]:
    docs_lines, ext_lines, current = _chosen_lines(inputs, feeds, options)
    if not current:
        docs_lines, ext_lines = current_lines(docs_lines), current_lines(ext_lines)
    doc_ok = decoded.valid(doc_rows)
    ext_ok = decoded.valid(ext_rows)
    doc_ok = doc_ok.select("shard", "line_no", "source_key", "crawl_key", "doc_id", "url")
    ext_ok = ext_ok.select("feed", "shard", "line_no", "source_key", "crawl_key", "payload")
    stages = [
        ("document_raw", docs_lines.select("shard", "line_no", "line")),
        ("document_decoded", doc_ok),
        ("document_sorted", sort_by_key(doc_ok)),
        ("extraction_raw", ext_lines.select("feed", "shard", "line_no", "line")),
        ("extraction_decoded", ext_ok),
        ("extraction_sorted", sort_by_key(ext_ok)),
        ("linked", linked),
        ("matched", matched_rows(linked)),
    ]
    out = []
    for name, df in stages:
        rows, elapsed = _snapshot(df, f"{folder}/{name}")
        out.append((name, rows, elapsed))
    return out


def written_partitions(table: DataFrame) -> tuple[int, int, int]:
    """Partitions that a stored stage was written from, its rows, and the rows of the largest one. The
    files are numbered by the partition that wrote them; one without rows leaves no file."""
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
    per = table.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    return tuple(int(n or 0) for n in per.agg(F.count(F.lit(1)), F.sum("n"), F.max("n")).first())


def run_link_job(
    spark: SparkSession,
    inputs: LinkInputs,
    folder: str,
    feeds: Sequence[str],
    options: LinkOptions = LinkOptions(),
    key_only: bool = False,
    per_feed_outputs: bool = False,
    documents: DataFrame | None = None,
    branch_paths: dict[str, str] | None = None,
) -> LinkRun:
    """Link ``feeds`` to the dumps and write everything under ``folder`` (which must not exist):
    ``decoded`` (both inputs decoded once), ``quarantine`` (dump lines, and feed lines per
    feed), ``records`` (all rows), and
    ``matched`` / ``unmatched`` in the chosen format (under ``<feed>/`` with
    ``per_feed_outputs``, or at the paths that ``branch_paths`` names for them). ``documents`` are
    decoded rows (see :func:`crawlink.plans.decoded.document_rows`) to use in place of dump lines.

    With ``debug`` 1 or more the run reports the partitions of each stage that it stores; with 2 it
    also saves a snapshot of every stage.

    The decoded tables are written first and read by every later step -- the quarantine, the
    histogram of keys and the join -- so the raw lines are read and decoded once, and a lost
    executor costs no re-decode."""
    check_format(options.output_format)
    for path in (branch_paths or {}).values():
        if path_exists(spark, path):
            raise FileExistsError(path)
    feeds = list(feeds)
    run = LinkRun(folder=folder, records_table=f"{folder}/records")
    docs_lines, ext_lines, current = _chosen_lines(inputs, feeds, options)
    doc_rows = decoded.document_rows(docs_lines, current=current) if documents is None else documents
    ext_rows = decoded.extraction_rows(ext_lines, inputs.feed_specs, inputs.source_catalog, feeds,
                                       key_only=key_only, current=current)
    doc_rows.write.mode("errorifexists").parquet(f"{folder}/decoded/documents")
    ext_rows.write.mode("errorifexists").parquet(f"{folder}/decoded/extractions")
    doc_rows = spark.read.parquet(f"{folder}/decoded/documents")
    ext_rows = spark.read.parquet(f"{folder}/decoded/extractions")
    write_quarantine(doc_rows, ext_rows, f"{folder}/quarantine")
    good_ext = decoded.valid(ext_rows).select("feed", "shard", "line_no", "source_key", "crawl_key", "payload")
    good_docs = decoded.valid(doc_rows).select("shard", "line_no", "source_key", "crawl_key", "doc_id", "url")
    hot = options.hot if options.hot is not None else plan_hot_keys(good_ext, good_docs, options.partitions)
    linked = link_extractions(good_ext, good_docs, hot, partitions=options.partitions)
    records = keyed_records(linked, inputs.source_catalog, options.prefix)
    (records.select("shard", "line_no", "key", "value", "feed", "matched")
     .write.mode("errorifexists").partitionBy("feed", "matched").parquet(run.records_table))
    table = run.records(spark)
    counted = {(r.feed, r.matched): r["count"] for r in table.groupBy("feed", "matched").count().collect()}
    for feed in feeds:
        run.counts[feed] = {name: int(counted.get((feed, flag), 0)) for name, flag in BRANCHES}
        log.info("feed %s: %d matched, %d unmatched records", feed,
                 run.counts[feed]["matched"], run.counts[feed]["unmatched"])
    branches = {}
    for feed in feeds if per_feed_outputs else [None]:
        base = f"{folder}/{feed}" if feed else folder
        run.outputs[feed or "*"] = {}
        for name, flag in BRANCHES:
            branch = table.where(F.col("matched") == F.lit(flag))
            n = sum(c[name] for f, c in run.counts.items() if feed is None or f == feed)
            if feed is not None:
                branch = branch.where(F.col("feed") == F.lit(feed))
            if n == 0:
                log.info("%s: no %s records, no folder written", feed or "all feeds", name)
                continue
            path = (branch_paths or {}).get(name, f"{base}/{name}")
            branches[path] = branch
            run.outputs[feed or "*"][name] = path
    write_branches(spark, branches, options.output_format)
    if options.debug >= 1:
        stored = spark.read.schema(RECORD_SCHEMA).parquet(run.records_table)
        run.partitions = [(name, *written_partitions(rows)) for name, rows in (
            ("document_decoded", decoded.valid(doc_rows)), ("extraction_decoded", decoded.valid(ext_rows)),
            ("linked", stored), ("matched", stored.where("matched")))]
    if options.debug >= 2:
        debug_folder = f"{run.outputs.get('*', {}).get('matched', folder + '/matched')}_debug"
        run.stages = _debug_stages(inputs, feeds, options, debug_folder, linked, doc_rows, ext_rows)
    return run


def _one_feed_run(spark: SparkSession, folder: str, feed: str, options: LinkOptions) -> LinkRun:
    inputs = decoded.inputs(spark, folder)
    return run_link_job(spark, inputs, fresh_path(spark, f"link-{feed}"), [feed], options)


def link_feed_to_documents(spark: SparkSession, folder: str, feed: str = "phone",
                           output_format: str = SEQUENCE) -> DataFrame:
    """Run the whole job for one feed into a fresh folder under the shared folder; returns the
    written records ``feed, shard, line_no, matched, key, value``."""
    return _one_feed_run(spark, folder, feed, LinkOptions(output_format=output_format)).records(spark)


def link_all_feeds(spark: SparkSession, folder: str, output_format: str = SEQUENCE) -> DataFrame:
    """The job for every payload feed at once: documents decoded once and shared, one matched and
    one unmatched folder per feed, one quarantine and counts per feed."""
    inputs = decoded.inputs(spark, folder)
    feeds = payload_feed_names(inputs.feed_specs)
    run = run_link_job(spark, inputs, fresh_path(spark, "link-all"), feeds,
                       LinkOptions(output_format=output_format), per_feed_outputs=True)
    return run.records(spark)


def link_keyonly_feeds(spark: SparkSession, folder: str, output_format: str = SEQUENCE) -> DataFrame:
    """The job for the key-only feeds: records with source, crawl, document id and URL but no
    payload fields. Lines that are not a bare key are quarantined."""
    inputs = decoded.inputs(spark, folder)
    feeds = key_only_feed_names(inputs.feed_specs)
    run = run_link_job(spark, inputs, fresh_path(spark, "link-keyonly"), feeds,
                       LinkOptions(output_format=output_format), key_only=True, per_feed_outputs=True)
    return run.records(spark)


def diagnostic_limited_run(spark: SparkSession, folder: str, limit: int | None = 1000,
                           seed: int = DEFAULT_SEED, feed: str = "phone",
                           output_format: str = SEQUENCE) -> DataFrame:
    """The job on a repeatable hash sample of about ``limit`` current lines of each input."""
    options = LinkOptions(output_format=output_format, limit=limit, seed=seed)
    return _one_feed_run(spark, folder, feed, options).records(spark)


def traced_value_run(spark: SparkSession, folder: str, text: str = "(628) 555-0142",
                     feed: str = "phone", limit: int | None = None, seed: int = DEFAULT_SEED,
                     output_format: str = SEQUENCE) -> DataFrame:
    """The job on the feed lines containing ``text`` (after sampling when a limit is given)."""
    options = LinkOptions(output_format=output_format, limit=limit, seed=seed, contains=text)
    return _one_feed_run(spark, folder, feed, options).records(spark)


def debug_snapshot_run(spark: SparkSession, folder: str, feed: str = "phone",
                       output_format: str = SEQUENCE) -> DataFrame:
    """The job with each of its eight stages saved under ``<matched folder>_debug/<stage>``;
    returns ``stage, rows, elapsed_ms``."""
    run = _one_feed_run(spark, folder, feed, LinkOptions(output_format=output_format, debug=2))
    return spark.createDataFrame(run.stages, "stage string, rows bigint, elapsed_ms bigint")


RECORDS_SELECT = "SELECT feed, shard, line_no, matched, key, value FROM records WHERE feed = 'phone'"

LINK_FEED_TO_DOCUMENTS_SQL = with_base(RECORDS_SELECT)

LINK_ALL_FEEDS_SQL = with_base("SELECT feed, shard, line_no, matched, key, value FROM records")

DIAGNOSTIC_LIMITED_RUN_SQL = with_base(
    RECORDS_SELECT,
    doc_filter=hash_sample_filter("all_docs", 1000, DEFAULT_SEED),
    ext_filter=hash_sample_filter("all_ext", 1000, DEFAULT_SEED, "feed = 'phone'"))

TRACED_VALUE_RUN_SQL = with_base(RECORDS_SELECT, ext_filter="contains(line, '(628) 555-0142')")

# Key-only feeds: one field with exactly one colon; the record has no payload fields.
LINK_KEYONLY_FEEDS_SQL = with_base("""
SELECT feed, shard, line_no, matched, key, value FROM ko_records""", ctes=r"""
ko_lines AS (
    SELECT c.feed, c.shard, c.line_no, c.line FROM all_ext c JOIN feed_specs s ON c.feed = s.feed
    WHERE s.layout = 'key_only'
      AND NOT contains(c.line, chr(9)) AND len(string_split(c.line, ':')) = 2
),
ko AS (
    SELECT k.feed, k.shard, k.line_no,
        coalesce(c.source_id::VARCHAR, to_json('unknownsourcename_' || string_split(k.line, ':')[1])::VARCHAR) AS source_key,
        coalesce(CASE WHEN regexp_full_match(string_split(k.line, ':')[2], '\s*[+-]?[0-9]+\s*')
                      THEN try_cast(regexp_replace(string_split(k.line, ':')[2], '^\s+|\s+$', '', 'g') AS BIGINT)::VARCHAR END,
                 to_json(string_split(k.line, ':')[2])::VARCHAR) AS crawl_key
    FROM ko_lines k LEFT JOIN source_catalog c ON string_split(k.line, ':')[1] = c.source_name
),
ko_linked AS (
    SELECT o.*, d.doc_id, d.url,
        coalesce(c.source_name, 'unknownsourceid_' ||
                 CASE WHEN o.source_key LIKE '"%' THEN json_extract_string(o.source_key, '$') ELSE o.source_key END) AS source_name_out
    FROM ko o
    LEFT JOIN good_docs d ON o.source_key = d.source_key AND o.crawl_key = d.crawl_key
    LEFT JOIN source_catalog c ON o.source_key = c.source_id::VARCHAR
),
ko_records AS (
    SELECT feed, shard, line_no, coalesce(doc_id <> 0, false) AS matched,
        coalesce(nullif(url, ''), 'noUrlAvailable') AS key,
        to_json(map_from_entries(list_filter(
            [('sourceId', CASE WHEN source_key <> '0' THEN source_key::JSON END),
             ('sourceName', to_json(source_name_out)),
             ('crawlId', CASE WHEN crawl_key NOT IN ('0', '""') THEN crawl_key::JSON END),
             ('adId', CASE WHEN doc_id <> 0 THEN to_json(doc_id) END),
             ('url', CASE WHEN url <> '' THEN to_json(url) END)],
            lambda e: e[2] IS NOT NULL))) AS value
    FROM ko_linked
)""")
