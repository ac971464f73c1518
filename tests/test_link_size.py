"""The partitions that a large link is given."""

from pyspark.sql import functions as F

from crawlink.operators import link


def test_a_large_link_runs_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(link, "PARTITION_ROWS", 10, raising=False)
    lines = spark.range(200).select(F.lit("s").alias("shard"), F.col("id").alias("line_no"), F.lit("1").alias("source_key"),
                                    F.col("id").cast("string").alias("crawl_key"))
    documents = lines.withColumn("doc_id", F.col("line_no")).withColumn("url", F.lit("u"))
    linked = link.link_extractions(lines, documents, link.plan_hot_keys(lines, documents))
    assert linked.count() == 200
    assert linked.rdd.getNumPartitions() == 20
