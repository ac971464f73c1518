"""The link: a left outer equi-join of extraction rows to document rows on (source, crawl).

Nothing is deduplicated: m extraction rows and n documents on a key give m x n rows, and an
extraction row without a document gives one row with null document columns. A joined document
whose id is null or 0 still counts as joined; :func:`matched_rows` and :func:`unmatched_rows`
split the result on the id, not on the join.

Skew. A single key can hold a large share of the linked rows: one listing page repeated on many feed
lines, many dump lines on one key, or both, which multiply. A histogram of both sides gives the linked
rows of every key. A key above the average load of a join partition is split into as many buckets as
it holds such loads: its larger side is dealt out by a hash of the row's ``(shard, line_no)`` --
deterministic, so a re-run task rebuilds the same buckets -- and the other side's rows on that key are
copied to each bucket, or dealt out too where the larger side has fewer rows than buckets. Other keys
keep bucket 0 and are not copied.

Where documents are dealt out, a copied feed line meets no document in the buckets that hold none of
the key's documents; those empty matches are dropped, which is exact because the key has documents, so
every line matches in some bucket. Fewer keys than partitions can be above the average of either
side, so the list is bounded; it is collected once and embedded in the plan as a literal, and both
sides of the join always agree on it.

Size. The histogram also gives the number of linked rows. Where the session's shuffle partitions would get
more than :data:`PARTITION_ROWS` of them each, the join runs in more partitions, so that the memory of a
task does not grow with the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlink.session import shared_dir

KEYS = ["source_key", "crawl_key"]
DOCUMENT_COLUMNS = ["doc_id", "url"]

# Linked rows per join partition at most; sorting them with their records takes some hundred megabytes.
PARTITION_ROWS = 500_000

LINES = "lines"
DOCUMENTS = "documents"


@dataclass(frozen=True)
class HotKey:
    """A link key split into ``buckets``: its ``side`` (``lines`` or ``documents``) into
    ``buckets / others`` parts, the other side into ``others``."""

    source_key: str
    crawl_key: str
    buckets: int
    side: str = LINES
    others: int = 1


class HotKeys(list):
    """The :class:`HotKey` entries of a link, and the ``partitions`` it needs if those that the session
    shuffles to are too few."""

    partitions: int | None = None


def key_loads(extractions: DataFrame, documents: DataFrame) -> DataFrame:
    """The histogram of both sides: ``source_key, crawl_key, lines, documents, linked_rows``, stored."""
    shared_dir(extractions.sparkSession)
    keyed = F.col("source_key").isNotNull() & F.col("crawl_key").isNotNull()
    lines, docs = (rows.where(keyed).groupBy(*KEYS).agg(F.count(F.lit(1)).alias(name))
                   for rows, name in ((extractions, "lines"), (documents, "documents")))
    return lines.join(docs, KEYS, "full").fillna(0, ["lines", "documents"]).withColumn(
        "linked_rows", F.col("lines") * F.greatest("documents", F.lit(1))).checkpoint()


def hot_key_loads(extractions: DataFrame, documents: DataFrame, partitions: int) -> DataFrame:
    """The keys that the link splits when it runs with ``partitions``: ``source_key, crawl_key, lines,
    documents, linked_rows, above_load, buckets, side, others``.

    ``above_load`` marks keys with more linked rows than the average partition. The others are heavy
    in documents that no or few lines refer to."""
    return _hot(key_loads(extractions, documents), partitions)


def _hot(loads: DataFrame, partitions: int) -> DataFrame:
    total = loads.agg(F.sum("linked_rows").alias("linked"), F.sum("documents").alias("documents")).first()
    linked_load, document_load = (max(1.0, (n or 0) / partitions) for n in total)
    above = F.col("linked_rows") > linked_load
    shares = F.when(above, F.col("linked_rows") / linked_load).otherwise(F.col("documents") / document_load)
    larger = F.when(above, F.greatest("lines", "documents")).otherwise(F.col("documents"))
    parts = F.least(F.ceil("shares"), larger)
    return (loads.where(above | (F.col("documents") > document_load))
            .withColumn("above_load", above).withColumn("shares", shares)
            .withColumn("side", F.when(above & (F.col("lines") >= F.col("documents")), LINES).otherwise(DOCUMENTS))
            .withColumn("others", F.ceil(F.col("shares") / parts)).withColumn("buckets", parts * F.col("others")).drop("shares"))


def plan_hot_keys(extractions: DataFrame, documents: DataFrame, partitions: int | None = None) -> list[HotKey]:
    """The split of every key that :func:`hot_key_loads` finds, for ``partitions``. By default these are as
    many as the session shuffles to, or more if each would get over :data:`PARTITION_ROWS` linked rows."""
    loads, needed = key_loads(extractions, documents), None
    if partitions is None:
        partitions = int(extractions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        linked = loads.agg(F.sum("linked_rows")).first()[0] or 0
        if linked > partitions * PARTITION_ROWS:
            partitions = needed = -(-linked // PARTITION_ROWS)
    rows = _hot(loads, partitions).where("buckets > 1").collect()
    hot = HotKeys(sorted((HotKey(r.source_key, r.crawl_key, r.buckets, r.side, r.others) for r in rows),
                         key=lambda h: (h.source_key, h.crawl_key)))
    hot.partitions = needed
    return hot


def _hot_table(spark: SparkSession, hot: Sequence[HotKey]) -> DataFrame:
    """Per hot key: parts that lines and documents are dealt to."""
    parts = [(h.buckets // h.others, h.others) if h.side == LINES else (h.others, h.buckets // h.others) for h in hot]
    rows = [{"source_key": h.source_key, "crawl_key": h.crawl_key, "line_parts": p[0], "document_parts": p[1]} for h, p in zip(hot, parts)]
    # An Arrow table needs no Python workers to be read.
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _keep_keys_with_documents(documents: DataFrame, hot: Sequence[HotKey]) -> list[HotKey]:
    """Drop entries that deal out documents of a key that has none, so that copying its lines could
    never lose their unmatched row. One small job over at most ``len(hot)`` keys."""
    dealt = [h for h in hot if h.side == DOCUMENTS or h.others > 1]
    if not dealt:
        return list(hot)
    wanted = F.broadcast(_hot_table(documents.sparkSession, dealt).select(*KEYS))
    present = {(r.source_key, r.crawl_key) for r in documents.join(wanted, KEYS, "left_semi")
               .select(*KEYS).distinct().collect()}
    return [h for h in hot if h not in dealt or (h.source_key, h.crawl_key) in present]


def bucketed(extractions: DataFrame, documents: DataFrame, hot: Sequence[HotKey]) -> tuple[DataFrame, DataFrame]:
    """Add ``_bucket`` to both sides and ``_documents_dealt`` to the extraction side."""
    if not hot:
        zero = F.lit(0).cast("long")
        return (extractions.withColumn("_bucket", zero).withColumn("_documents_dealt", F.lit(False)),
                documents.withColumn("_bucket", zero))
    table = F.broadcast(_hot_table(extractions.sparkSession, hot))
    cold = F.array(F.lit(0).cast("long"))

    def part(parts: str) -> F.Column:
        return F.pmod(F.xxhash64("shard", "line_no"), F.col(parts))

    # Bucket = part of the lines x number of document parts + part of the documents.
    of_line = F.transform(F.expr("sequence(0L, document_parts - 1)"), lambda d: part("line_parts") * F.col("document_parts") + d)
    of_document = F.transform(F.expr("sequence(0L, line_parts - 1)"), lambda i: i * F.col("document_parts") + part("document_parts"))
    ext = extractions.join(table, KEYS, "left").withColumn("_bucket", F.explode(F.coalesce(of_line, cold)))
    ext = ext.withColumn("_documents_dealt", F.coalesce(F.col("document_parts") > 1, F.lit(False)))
    docs = documents.join(table, KEYS, "left").withColumn("_bucket", F.explode(F.coalesce(of_document, cold)))
    return ext.drop("line_parts", "document_parts"), docs.drop("line_parts", "document_parts")


def link_extractions(
    extractions: DataFrame,
    documents: DataFrame,
    hot: Sequence[HotKey] | None = None,
    partitions: int | None = None,
    document_columns: Sequence[str] = DOCUMENT_COLUMNS,
) -> DataFrame:
    """Left outer join on ``(source_key, crawl_key)``, compared as text.

    ``extractions`` are decoded extraction rows without error; ``documents`` are decoded
    document rows without error (``shard, line_no, source_key, crawl_key, doc_id, url``). Adds
    ``document_columns`` and ``joined`` to every extraction column; a null key half matches nothing. ``hot``
    is the split of :func:`plan_hot_keys`; with none the join is a plain shuffle join.
    ``partitions`` fixes the number of join partitions; by default adaptive execution sizes them, unless the
    plan found that it takes more.
    """
    partitions = partitions or getattr(hot, "partitions", None)
    docs = documents.where(F.col("source_key").isNotNull() & F.col("crawl_key").isNotNull()).select(
        "shard", "line_no", *KEYS, *document_columns)
    ext, docs = bucketed(extractions, docs, _keep_keys_with_documents(docs, hot or []))
    by = [*KEYS, "_bucket"]
    if partitions:
        ext, docs = ext.repartition(partitions, *by), docs.repartition(partitions, *by)
    linked = ext.join(docs.select(*by, *document_columns, F.lit(True).alias("joined")), by, "left")
    # A line copied to every bucket with documents of its key matches in some bucket; its empty
    # matches in the other buckets are not rows of the result.
    linked = linked.where(~(F.col("_documents_dealt") & F.col("joined").isNull())).drop("_bucket", "_documents_dealt")
    return linked.withColumn("joined", F.coalesce(F.col("joined"), F.lit(False)))


def is_matched():
    """A linked row is matched when its document id is present and not 0."""
    return F.coalesce(F.col("doc_id") != 0, F.lit(False))


def matched_rows(linked: DataFrame) -> DataFrame:
    return linked.where(is_matched())


def unmatched_rows(linked: DataFrame) -> DataFrame:
    return linked.where(~is_matched())
