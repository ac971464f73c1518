"""Stores after a stop in the middle of a write, and crawl days in any time zone."""

import datetime
import json
import os
import pathlib

from pyspark.sql import functions as F

from crawlink.plans.record_store import LinkedRecordStore, _overwrite
from crawlink.streaming.counts import STATE_PARTITIONS, CrawlDayCounts, start_feed_arrival_counts
from crawlink.streaming.landing import EXTRACTION_LINE_SCHEMA, landing_stream
from tests.golden import golden_inputs


def _dump(spark, times):
    lines = ["https://example.com/\t" + json.dumps({"_source": {"sources_id": 1, "incoming_id": i, "id": i + 1, "url": "u", "crawled_at": t}})
             for i, t in enumerate(times)]
    return spark.createDataFrame([("dumps/x", i + 1, datetime.datetime(2025, 1, 9), line) for i, line in enumerate(lines)],
                                 "shard string, line_no bigint, landed_at timestamp, line string")


def test_crawl_days_are_utc_and_survive_a_half_written_folder(spark, scratch):
    dump = _dump(spark, ["2025-01-01T00:30:00", "2025-01-01T23:30:00Z", "2025-01-02T01:00:00+02:00", "2025-01-02T12:00:00"])
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            counter = CrawlDayCounts(spark, f"{scratch}/{zone}")
            # What a stopped write leaves behind: a folder without a success mark.
            os.makedirs(f"{scratch}/{zone}/pairs/batch=0")
            counter.apply(0, dump)
            got = {(str(r.day), r.documents) for r in counter.counts().collect()}
            assert got == {("2025-01-01", 3), ("2025-01-02", 1)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_batch_is_redone_after_a_half_written_list_of_keys(spark, scratch):
    inputs = golden_inputs(spark)
    results = []
    for name in ("whole", "stopped"):
        store = LinkedRecordStore(spark, f"{scratch}/{name}", inputs)
        store.apply(0, None, inputs.extraction_lines)
        if name == "stopped":
            os.makedirs(f"{scratch}/{name}/changed-keys/batch=1")
        store.apply(1, inputs.document_lines, None)
        results.append(sorted(map(tuple, store.records().collect())))
    assert results[0] == results[1] and any(row[3] for row in results[0])


def test_a_file_delivered_again_in_a_later_batch_replaces_its_documents(spark, scratch):
    counter = CrawlDayCounts(spark, scratch)
    counter.apply(0, _dump(spark, ["2025-01-01", "2025-01-01", "2025-01-02"]))
    again = _dump(spark, ["2025-01-01", "2025-01-03"]).withColumn("landed_at", F.col("landed_at") + F.expr("INTERVAL 1 DAY"))
    counter.apply(1, again)
    assert {(str(r.day), r.documents) for r in counter.counts().collect()} == {("2025-01-01", 1), ("2025-01-03", 1)}


def test_a_store_keeps_one_file_per_delivered_file(spark, scratch):
    rows = spark.range(0, 400, 1, 8).selectExpr("id % 4 AS shard", "id")
    _overwrite(rows, f"{scratch}/store", ["shard"])
    assert sorted(len(list(pathlib.Path(scratch, "store", f"shard={i}").glob("*.parquet"))) for i in range(4)) == [1] * 4


def test_arrival_counts_keep_their_state_in_few_partitions(spark, scratch):
    # Made-up feed line.
    line = "SELECT 'f' AS shard, 1L AS line_no, 'phone' AS feed, timestamp_seconds(7200) AS landed_at, 'site:2\\t555' AS line"
    spark.sql(line).write.parquet(f"{scratch}/landing")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        stream = landing_stream(spark, f"{scratch}/landing", EXTRACTION_LINE_SCHEMA)
        start_feed_arrival_counts(stream, f"{scratch}/result", f"{scratch}/checkpoint").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([p for p in pathlib.Path(scratch, "checkpoint", "state", "0").iterdir() if p.name.isdigit()]) == STATE_PARTITIONS
    assert [(r.feed, r.lines, r.shards) for r in spark.read.parquet(f"{scratch}/result").collect()] == [("phone", 1, 1)]
