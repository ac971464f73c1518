"""Linked records kept current as dump files and feed files land, without a full rerun.

The store holds three Parquet folders, each partitioned by input file (``shard``) and written
with dynamic partition overwrite:

* ``documents`` -- decoded current rows of every dump file,
* ``lines``     -- decoded current rows of every feed file (malformed ones with their reason),
* ``records``   -- the URL-keyed records of every feed file, partitioned by feed, match and
  file, so matched and unmatched records sit in separate folders (``matched=true`` and
  ``matched=false``) that consumers read directly.

Every write of a shard also writes one marker row for it, so a new copy always replaces the
shard's partition even when the copy yields no rows of some kind; markers carry the copy's
``landed_at`` and are left out when the store is read.

Applying a batch of landed lines:

1. Keep, per shard, only copies at least as new as the stored one.
2. If feed files are stored, find the link keys whose documents change: keys of the replaced and of the new dump rows.
   They are saved under the batch id before anything is written, so a retried batch relinks
   the same keys even if its first attempt already replaced the documents.
3. Replace the dump shards and the feed shards of the batch.
4. Relink whole feed shards: those that landed now, and those holding a changed key. Their
   record partitions are replaced, so a record first written as unmatched disappears once its
   document lands.

Work per batch grows with the batch and with the feed shards its documents touch, not with the
whole store; the relink reads only documents on the keys of the relinked lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlink.operators.link import KEYS, link_extractions, plan_hot_keys
from crawlink.operators.shape import RECORD_COLUMNS, keyed_records
from crawlink.plans import decoded
from crawlink.session import fresh_path, is_written, path_exists, shared_dir
from crawlink.sources.lines import current_lines
from crawlink.sources.tables import LinkInputs

DOCUMENTS_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("source_key", T.StringType()), T.StructField("crawl_key", T.StringType()),
    T.StructField("doc_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("crawled_at", T.TimestampType()), T.StructField("error", T.StringType()),
    T.StructField("marker", T.BooleanType()), T.StructField("shard", T.StringType()),
])
LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("source_name", T.StringType()), T.StructField("source_key", T.StringType()),
    T.StructField("crawl_key", T.StringType()), T.StructField("payload", T.ArrayType(T.StringType())),
    T.StructField("line", T.StringType()), T.StructField("error", T.StringType()),
    T.StructField("marker", T.BooleanType()), T.StructField("feed", T.StringType()),
    T.StructField("shard", T.StringType()),
])
RECORDS_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
    T.StructField("marker", T.BooleanType()), T.StructField("feed", T.StringType()),
    T.StructField("matched", T.BooleanType()), T.StructField("shard", T.StringType()),
])
RECORD_PARTITIONS = ["feed", "matched", "shard"]
KEY_SCHEMA = T.StructType([T.StructField("source_key", T.StringType()), T.StructField("crawl_key", T.StringType())])



# Files or days per batch that are turned into partition filters; beyond it a join is used.
MAX_PRUNING_VALUES = 10_000


def restrict_partitions(table: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Rows of a table partitioned on ``column`` whose value is in ``values``. When the values
    are few (a batch's files or days) they become a partition filter, so only their folders are
    read; otherwise a semi join does the same without pruning."""
    found = values.select(column).distinct().limit(MAX_PRUNING_VALUES + 1).collect()
    if len(found) <= MAX_PRUNING_VALUES:
        return table.where(F.col(column).isin([r[0] for r in found]))
    return table.join(values.select(column).distinct(), column, "left_semi")


def _with_markers(rows: DataFrame, schema: T.StructType, partition: list[str], lines: DataFrame | None = None) -> DataFrame:
    """Data rows plus one marker row per shard carrying the copy's landing time. ``lines`` are those that the
    rows were decoded from; with them, the markers don't take decoding them again."""
    data = rows.withColumn("marker", F.lit(False))
    markers = (rows if lines is None else lines).groupBy(*partition).agg(F.max("landed_at").alias("landed_at")).withColumn("marker", F.lit(True))
    cols = [F.col(f.name) if f.name in markers.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    return data.select(*schema.names).unionByName(markers.select(*cols))


def _overwrite(df: DataFrame, path: str, partition: list[str]) -> None:
    """Replace the partitions that ``df`` has rows of. Rows of a partition meet in one task first (in a few
    where they are many), or every task would write a file into every partition."""
    (df.hint("rebalance", *partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition).parquet(path))


class LinkedRecordStore:
    """Documents, feed lines and records under one root folder; see the module notes."""

    def __init__(self, spark: SparkSession, root: str, inputs: LinkInputs):
        self.spark, self.root, self.inputs = spark, root.rstrip("/"), inputs

    # -- reading --------------------------------------------------------------------------

    def _read(self, name: str, schema: T.StructType) -> DataFrame | None:
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.schema(schema).parquet(path)

    def documents(self) -> DataFrame | None:
        table = self._read("documents", DOCUMENTS_SCHEMA)
        return None if table is None else table.where(~F.col("marker"))

    def lines(self) -> DataFrame | None:
        table = self._read("lines", LINES_SCHEMA)
        return None if table is None else table.where(~F.col("marker"))

    def records(self) -> DataFrame:
        table = self._read("records", RECORDS_SCHEMA)
        if table is None:
            return self.spark.createDataFrame([], RECORDS_SCHEMA).select(*RECORD_COLUMNS)
        return table.where(~F.col("marker")).select(*RECORD_COLUMNS)

    def _stored_copies(self, name: str, schema: T.StructType, batch: DataFrame) -> DataFrame | None:
        table = self._read(name, schema)
        if table is None:
            return None
        table = restrict_partitions(table, "shard", batch)
        return table.where(F.col("marker")).groupBy("shard").agg(F.max("landed_at").alias("_stored"))

    def _newer(self, batch: DataFrame, name: str, schema: T.StructType) -> DataFrame:
        stored = self._stored_copies(name, schema, batch)
        if stored is None:
            return batch
        return batch.join(stored, "shard", "left").where(
            F.col("_stored").isNull() | (F.col("landed_at") >= F.col("_stored"))).drop("_stored")

    # -- applying a batch -----------------------------------------------------------------

    def apply(self, batch_id: int, document_lines: DataFrame | None, extraction_lines: DataFrame | None) -> None:
        """Apply the dump lines and feed lines that landed in one batch (either may be None)."""
        inputs = self.inputs
        changed_path = f"{self.root}/changed-keys/batch={batch_id}"
        new_docs = None
        if document_lines is not None:
            batch = self._newer(document_lines, "documents", DOCUMENTS_SCHEMA)
            current = current_lines(batch)
            new_docs = decoded.document_rows(current, current=True).select(*[c for c in DOCUMENTS_SCHEMA.names if c != "marker"])
            # Before any feed file is stored, no record can change with its document.
            if path_exists(self.spark, f"{self.root}/lines") and not is_written(self.spark, changed_path):
                keys = new_docs.where(F.col("error").isNull()).select(*KEYS)
                stored = self.documents()
                if stored is not None:
                    replaced = restrict_partitions(stored, "shard", document_lines)
                    replaced = replaced.join(current.select("shard").distinct(), "shard", "left_semi")
                    keys = keys.unionByName(replaced.where(F.col("error").isNull()).select(*KEYS))
                keys.where(F.col("source_key").isNotNull() & F.col("crawl_key").isNotNull()).distinct() \
                    .write.mode("overwrite").parquet(changed_path)
            _overwrite(_with_markers(new_docs, DOCUMENTS_SCHEMA, ["shard"], current), f"{self.root}/documents", ["shard"])
        landed_shards = None
        if extraction_lines is not None:
            batch = self._newer(extraction_lines, "lines", LINES_SCHEMA)
            payload_feeds = inputs.feed_specs.where(F.col("shift").isNotNull()).select("feed")
            current = current_lines(batch).join(payload_feeds, "feed", "left_semi")
            rows = decoded.extraction_rows(current, inputs.feed_specs, inputs.source_catalog, current=True)
            rows = rows.select(*[c for c in LINES_SCHEMA.names if c != "marker"])
            _overwrite(_with_markers(rows, LINES_SCHEMA, ["feed", "shard"], current), f"{self.root}/lines", ["feed", "shard"])
            # Taken from the input batch: the filtered batch lists store files the write replaced.
            landed_shards = extraction_lines.select("shard").distinct()
        self._relink(landed_shards, changed_path if document_lines is not None else None)

    def _relink(self, landed_shards: DataFrame | None, changed_path: str | None) -> None:
        lines = self.lines()
        if lines is None:
            return
        targets = landed_shards
        if changed_path is not None and path_exists(self.spark, changed_path):
            changed = self.spark.read.schema(KEY_SCHEMA).parquet(changed_path)
            touched = lines.join(changed, KEYS, "left_semi").select("shard").distinct()
            targets = touched if targets is None else targets.unionByName(touched).distinct()
        if targets is None:
            return
        chosen = restrict_partitions(lines, "shard", targets)
        good = chosen.where(F.col("error").isNull()).select("feed", "shard", "line_no", *KEYS, "payload")
        docs = self.documents()
        if docs is None:
            docs = self.spark.createDataFrame([], DOCUMENTS_SCHEMA)
        docs = docs.where(F.col("error").isNull()).join(good.select(*KEYS).distinct(), KEYS, "left_semi")
        # Stored, since the plan of heavy keys and the join both read them.
        shared_dir(self.spark)
        docs = docs.select("shard", "line_no", *KEYS, "doc_id", "url").checkpoint()
        linked = link_extractions(good, docs, plan_hot_keys(good, docs))
        records = keyed_records(linked, self.inputs.source_catalog)
        # Markers for both branches of every relinked shard, so a branch whose records vanish
        # is emptied too.
        data = records.select("line_no", "key", "value", F.lit(False).alias("marker"), "feed", "matched", "shard")
        markers = (chosen.select("feed", "shard").distinct()
                   .withColumn("matched", F.explode(F.array(F.lit(True), F.lit(False))))
                   .select(F.lit(None).cast("bigint").alias("line_no"), F.lit(None).cast("string").alias("key"),
                           F.lit(None).cast("string").alias("value"), F.lit(True).alias("marker"),
                           "feed", "matched", "shard"))
        _overwrite(data.unionByName(markers), f"{self.root}/records", RECORD_PARTITIONS)


def upsert_linked_records(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Keep the records of all payload feeds current while dumps and feed files land in
    ``batches`` landing windows; returns the final records, equal to one full run."""
    from crawlink.plans.incremental import landing_cutoffs

    inputs = decoded.inputs(spark, folder)
    store = LinkedRecordStore(spark, fresh_path(spark, "linked-records"), inputs)
    landed = inputs.document_lines.select("landed_at").unionByName(inputs.extraction_lines.select("landed_at"))
    cutoffs = landing_cutoffs(landed, batches)
    for i, (after, upto) in enumerate(zip([None, *cutoffs[:-1]], cutoffs)):
        store.apply(i, landed_between(inputs.document_lines, after, upto),
                    landed_between(inputs.extraction_lines, after, upto))
    return store.records()


def landed_between(lines: DataFrame, after: str | None, upto: str | None) -> DataFrame:
    rows = lines
    if after is not None:
        rows = rows.where(F.col("landed_at") > F.lit(after).cast("timestamp"))
    if upto is not None:
        rows = rows.where(F.col("landed_at") <= F.lit(upto).cast("timestamp"))
    return rows
