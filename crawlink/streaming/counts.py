"""Streaming counts: lines per feed and landing hour, documents per source and crawl day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crawlink.operators.decode import utc_date
from crawlink.plans import decoded
from crawlink.plans.record_store import DOCUMENTS_SCHEMA, _overwrite, _with_markers, restrict_partitions
from crawlink.session import is_written, path_exists

# Partitions of the arrival counts' state, a few thousand small entries. Every task reports on the state
# of all partitions, so what reaches the driver grows with their square in each micro-batch.
STATE_PARTITIONS = 8

ARRIVAL_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("lines", T.LongType()), T.StructField("shards", T.LongType()),
])


def feed_arrival_counts(feed_stream: DataFrame) -> DataFrame:
    """Streaming aggregate: delivered lines and distinct shards per feed and hour of landing.

    No watermark: every row counts, however late. The state is one entry per feed and hour,
    holding the set of shards delivered in that hour."""
    counts = feed_stream.groupBy("feed", F.window("landed_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("lines"), F.collect_set("shard").alias("shard_set"))
    return counts.select("feed", F.col("w.start").alias("window_start"), "lines",
                         F.size("shard_set").cast("bigint").alias("shards"))


def start_feed_arrival_counts(feed_stream: DataFrame, result: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Keep the full count table at ``result``, rewritten after every micro-batch.

    A new stream keeps its state in at most :data:`STATE_PARTITIONS` partitions, whatever the session
    shuffles to; a restarted one keeps those of its checkpoint."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    writer = (feed_arrival_counts(feed_stream).writeStream.outputMode("complete")
              .foreachBatch(write).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # A stream copies the session's settings when it starts.
    settings, name = feed_stream.sparkSession.conf, "spark.sql.shuffle.partitions"
    partitions = settings.get(name)
    settings.set(name, str(min(int(partitions), STATE_PARTITIONS)))
    try:
        return writer.start()
    finally:
        settings.set(name, partitions)


DAY_COUNT_SCHEMA = T.StructType([
    T.StructField("source_key", T.StringType()), T.StructField("documents", T.LongType()),
    T.StructField("marker", T.BooleanType()), T.StructField("day", T.DateType()),
])
BY_DAY_SCHEMA = T.StructType([
    T.StructField("source_key", T.StringType()), T.StructField("doc_id", T.LongType()),
    T.StructField("marker", T.BooleanType()), T.StructField("day", T.DateType()),
    T.StructField("shard", T.StringType()),
])
SHARD_DAYS_SCHEMA = T.StructType([T.StructField("shard", T.StringType()), T.StructField("day", T.DateType())])


class CrawlDayCounts:
    """Distinct documents per source and crawl day over the current copies of landed dumps.

    Three stores under one root, all written with dynamic partition overwrite:

    * ``documents`` -- decoded rows of each dump file's current copy, partitioned by file;
    * ``by_day``    -- ``source_key, doc_id`` of those rows, partitioned by crawl day and file;
    * ``counts``    -- the result, partitioned by day.

    A micro-batch keeps only copies at least as new as the stored ones, notes the (file, day)
    pairs of the replaced and the new rows under its batch id (before anything changes, so a
    retry sees the same pairs), replaces the files in ``documents`` and their day partitions in
    ``by_day`` -- a marker row per pair empties a day the new copy no longer covers -- and then
    recounts only the noted days. Lookups filter on the partition columns, so they read only the
    batch's files and days, not the whole store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _read(self, name: str, schema: T.StructType) -> DataFrame | None:
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.schema(schema).parquet(path)

    def apply(self, batch_id: int, dump_lines: DataFrame) -> None:
        stored = self._read("documents", DOCUMENTS_SCHEMA)
        batch = dump_lines
        if stored is not None:
            stored = restrict_partitions(stored, "shard", dump_lines)
            copies = stored.where(F.col("marker")).groupBy("shard").agg(F.max("landed_at").alias("_stored"))
            batch = batch.join(copies, "shard", "left").where(
                F.col("_stored").isNull() | (F.col("landed_at") >= F.col("_stored"))).drop("_stored")
        rows = decoded.document_rows(batch).select(*[c for c in DOCUMENTS_SCHEMA.names if c != "marker"])
        pairs_path = f"{self.root}/pairs/batch={batch_id}"
        if not is_written(self.spark, pairs_path):
            pairs = rows.select("shard", utc_date(F.col("crawled_at")).alias("day"))
            if stored is not None:
                old = stored.where(~F.col("marker")).join(rows.select("shard").distinct(), "shard", "left_semi")
                pairs = pairs.unionByName(old.select("shard", utc_date(F.col("crawled_at")).alias("day")))
            pairs.where(F.col("day").isNotNull()).distinct().write.mode("overwrite").parquet(pairs_path)
        pairs = self.spark.read.schema(SHARD_DAYS_SCHEMA).parquet(pairs_path)
        _overwrite(_with_markers(rows, DOCUMENTS_SCHEMA, ["shard"]), f"{self.root}/documents", ["shard"])
        # Read back from the store: the batch was compared with files that the write has just replaced.
        written = restrict_partitions(self._read("documents", DOCUMENTS_SCHEMA), "shard", pairs).where(~F.col("marker"))
        dated = written.where(F.col("error").isNull() & F.col("crawled_at").isNotNull())
        data = dated.select("source_key", "doc_id", F.lit(False).alias("marker"),
                            utc_date(F.col("crawled_at")).alias("day"), "shard")
        markers = pairs.select(F.lit(None).cast("string").alias("source_key"), F.lit(None).cast("bigint").alias("doc_id"),
                               F.lit(True).alias("marker"), "day", "shard")
        _overwrite(data.unionByName(markers), f"{self.root}/by_day", ["day", "shard"])
        current = restrict_partitions(self._read("by_day", BY_DAY_SCHEMA), "day", pairs).where(~F.col("marker"))
        counts = current.groupBy("source_key", "day").agg(
            F.count_distinct(F.when(F.col("doc_id") != 0, F.col("doc_id"))).alias("documents"))
        # One marker per recounted day, so a day left without documents is emptied as well.
        day_markers = pairs.select("day").distinct().select(
            F.lit(None).cast("string").alias("source_key"), F.lit(None).cast("bigint").alias("documents"),
            F.lit(True).alias("marker"), "day")
        out = counts.select("source_key", "documents", F.lit(False).alias("marker"), "day").unionByName(day_markers)
        _overwrite(out, f"{self.root}/counts", ["day"])

    def counts(self) -> DataFrame:
        table = self._read("counts", DAY_COUNT_SCHEMA)
        if table is None:
            return self.spark.createDataFrame([], DAY_COUNT_SCHEMA).select("source_key", "day", "documents")
        return table.where(~F.col("marker")).select("source_key", "day", "documents")


def start_crawl_day_counts(spark: SparkSession, dump_stream: DataFrame, root: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    counter = CrawlDayCounts(spark, root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        counter.apply(batch_id, batch)

    writer = dump_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
