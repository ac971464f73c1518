"""Lookup tables: the source catalog and the feed layouts.

The catalog maps source ids (used inside the crawl JSON) one to one to source names (used in
extraction keys). The catalog must be one to one, which
:func:`validate_catalog` checks before any job uses it. Spark broadcasts it while it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlink.sources.tables import read_table


class CatalogError(ValueError):
    """The source catalog is not one to one."""


def _first_problem(catalog: DataFrame, column: str) -> str | None:
    nulls = catalog.where(F.col(column).isNull()).limit(1).count()
    if nulls:
        return f"{column} is null in at least one row"
    repeated = (catalog.groupBy(column).count().where(F.col("count") > 1)
                .orderBy(column).limit(1).collect())
    if repeated:
        return f"{column} {repeated[0][column]!r} occurs {repeated[0]['count']} times"
    return None


def validate_catalog(catalog: DataFrame) -> DataFrame:
    """Return ``source_id, source_name`` as stored, or raise :class:`CatalogError` naming the
    first null or repeated value. Names are case-sensitive and untrimmed.

    One aggregate checks size, nulls and repeats; only a failing catalog runs the queries that
    name the offending value."""
    catalog = catalog.select(F.col("source_id").cast("bigint"), F.col("source_name"))
    stats = catalog.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("source_id").alias("ids"), F.count_distinct("source_id").alias("distinct_ids"),
        F.count("source_name").alias("names"), F.count_distinct("source_name").alias("distinct_names"),
    ).collect()[0]
    clean = stats.rows == stats.ids == stats.distinct_ids == stats.names == stats.distinct_names
    if not clean:
        for column in ("source_id", "source_name"):
            problem = _first_problem(catalog, column)
            if problem:
                raise CatalogError(f"source catalog is not one to one: {problem}")
    return catalog


def validate_source_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The checked source catalog of a folder of inputs."""
    return validate_catalog(read_table(spark, folder, "source_catalog"))


def catalog_lookup(catalog: DataFrame) -> DataFrame:
    """The catalog as a lookup: ``source_name, source_id_text``, ids as digits."""
    table = catalog.select("source_name", F.col("source_id").cast("string").alias("source_id_text"))
    return table


def feed_shifts(feed_specs: DataFrame) -> DataFrame:
    """``feed, layout, shift`` of the feed layouts."""
    specs = feed_specs.select("feed", "layout", F.col("shift").cast("int").alias("shift"))
    return specs


# Order of per-feed columns and outputs: the payload feeds as they are usually listed, then any
# other feed by name.
FEED_ORDER = ("flag", "service", "phone", "rate", "email", "movement", "grouping")


def _feed_names(specs: DataFrame) -> list[str]:
    rows = specs.select("feed").distinct().collect()
    names = {r.feed for r in rows}
    return sorted(names, key=lambda f: (FEED_ORDER.index(f) if f in FEED_ORDER else len(FEED_ORDER), f))


def payload_feed_names(feed_specs: DataFrame) -> list[str]:
    """Names of the feeds that carry a payload (a shift is set), in :data:`FEED_ORDER`. The
    layout table is a small dimension, so its names are read on the driver to name per-feed
    outputs and columns."""
    return _feed_names(feed_specs.where(F.col("shift").isNotNull()))


def key_only_feed_names(feed_specs: DataFrame) -> list[str]:
    """Names of the key-only feeds, in :data:`FEED_ORDER`."""
    return _feed_names(feed_specs.where(F.col("layout") == "key_only"))


VALIDATE_SOURCE_CATALOG_SQL = "SELECT CAST(source_id AS BIGINT) AS source_id, source_name FROM source_catalog"
