"""Ordering by link key the way mixed integer and text keys compare: integers numerically and
before any text, text by Unicode code point (binary UTF-8 order is code point order)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crawlink.functions.keys import is_integer_key, key_text
from crawlink.session import fresh_path, shared_dir


def key_order(key: str) -> list[Column]:
    k = F.col(key)
    integer = is_integer_key(k)
    return [
        F.when(k.isNull(), 0).when(integer, 1).otherwise(2),
        F.when(integer, k.try_cast("decimal(38,0)")),
        F.when(~integer, key_text(k)),
    ]


def sort_by_key(rows: DataFrame) -> DataFrame:
    """Rows ordered by source key, crawl key, shard and line number, ascending."""
    return rows.orderBy(*key_order("source_key"), *key_order("crawl_key"), "shard", "line_no")


def with_row_key(rows: DataFrame, key: str) -> DataFrame:
    """Add ``key``, a number that is unique and never null. The rows are stored with it in the
    shared folder, so every later read sees the same numbers."""
    path = fresh_path(rows.sparkSession, "keyed-rows")
    rows.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def with_position(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``position`` (from 1) in the total order ``order``; rows equal in it get any order.

    The rows are range-partitioned and sorted, and each row keeps its partition's number and its
    place in that partition as columns of a checkpoint, so later steps may merge or move
    partitions freely. A partition's offset is the row count of those before it: one row per
    partition, a bound that makes the broadcast safe.
    """
    shared_dir(rows.sparkSession)
    ranged = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_part"),
                F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_row"))
        .checkpoint()
    )
    sizes = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    return ranged.join(F.broadcast(offsets), "_part").select(
        (F.col("_before") + F.col("_row") + 1).alias("position"), *rows.columns)


def key_positions(rows: DataFrame) -> DataFrame:
    """Rows with ``position`` in key order: source key, crawl key, shard, line number."""
    order = [*key_order("source_key"), *key_order("crawl_key"), F.col("shard"), F.col("line_no")]
    return with_position(rows, order)
