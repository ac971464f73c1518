"""Streaming link jobs. Each micro-batch is applied to a :class:`LinkedRecordStore`, whose
shard-partition overwrites make a re-run batch replace its own rows, so together with the
query checkpoint the output is exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crawlink.plans.record_store import LinkedRecordStore
from crawlink.sources.tables import LinkInputs


def start_link_feed(spark: SparkSession, inputs: LinkInputs, feed_stream: DataFrame, feed: str,
                    root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Link feed files of one feed as they land against all current dump lines of ``inputs``
    (held static and applied once before the stream starts). Records, the quarantine and the
    decoded lines are kept in the store under ``root``."""
    store = LinkedRecordStore(spark, root, inputs)
    store.apply(0, inputs.document_lines, None)

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch_id + 1, None, batch)

    # Chosen in the stream itself, where the reader can skip the files of other feeds.
    chosen = feed_stream.where(F.col("feed") == F.lit(feed))
    writer = chosen.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_link_both_sides(spark: SparkSession, inputs: LinkInputs, dump_stream: DataFrame,
                          feed_stream: DataFrame, feed: str | None, root: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Link two landing streams, dumps and feed files, in one query. A line whose document lands
    later is relinked then, and its unmatched record is replaced."""
    store = LinkedRecordStore(spark, root, inputs)
    dumps = dump_stream.select(F.lit("dump").alias("kind"), F.lit(None).cast("string").alias("feed"),
                               "shard", "line_no", "landed_at", "line")
    feeds = feed_stream.select(F.lit("feed").alias("kind"), "feed", "shard", "line_no", "landed_at", "line")
    if feed is not None:
        feeds = feeds.where(F.col("feed") == F.lit(feed))
    both = dumps.unionByName(feeds)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            kinds = {r.kind for r in batch.select("kind").distinct().collect()}
            docs = batch.where(F.col("kind") == "dump").drop("kind", "feed") if "dump" in kinds else None
            lines = batch.where(F.col("kind") == "feed").drop("kind") if "feed" in kinds else None
            store.apply(batch_id + 1, docs, lines)
        finally:
            batch.unpersist()

    writer = both.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
