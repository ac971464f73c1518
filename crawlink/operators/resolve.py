"""Source resolution in both directions, as broadcast joins against the checked catalog.

Name to id: an exactly equal catalog name gives the id as digits; any other name ``x`` gives the
text ``unknownsourcename_x`` (case, spaces and accents count). Id to name: a digits key gives the
catalog name of that id; any other key gives ``unknownsourceid_`` followed by the key's value, so
an unknown name ``x`` comes back as ``unknownsourceid_unknownsourcename_x``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlink.functions.keys import key_text

UNKNOWN_NAME_PREFIX = "unknownsourcename_"
UNKNOWN_ID_PREFIX = "unknownsourceid_"


def source_id_text(df: DataFrame, catalog: DataFrame, name: str = "source_name") -> DataFrame:
    """Add ``source_id_text`` and ``known`` for the source name column."""
    lookup = (
        catalog.select(F.col("source_name").alias("_name"), F.col("source_id").cast("string").alias("_id")))
    joined = df.join(lookup, F.col(name) == F.col("_name"), "left")
    return joined.select(
        *df.columns,
        F.coalesce(F.col("_id"), F.concat(F.lit(UNKNOWN_NAME_PREFIX), F.col(name))).alias("source_id_text"),
        F.col("_id").isNotNull().alias("known"),
    )


def folded_name(name: Column) -> Column:
    """A source name without the white space around it and in lower case."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def name_suggestions(catalog: DataFrame) -> DataFrame:
    """``folded, suggestion, suggested_id`` for each folded name that just one catalog name has."""
    return catalog.groupBy(folded_name(F.col("source_name")).alias("folded")).agg(
        F.count(F.lit(1)).alias("names"), F.min("source_name").alias("suggestion"),
        F.min(F.col("source_id").cast("string")).alias("suggested_id")).where("names = 1").drop("names")


def name_lookup(catalog: DataFrame) -> DataFrame:
    """Broadcast ``_id_text, _catalog_name`` for resolving keys back to names."""
    return (
        catalog.select(F.col("source_id").cast("string").alias("_id_text"),
                       F.col("source_name").alias("_catalog_name")))


def unknown_source_name(source_key: Column) -> Column:
    return F.concat(F.lit(UNKNOWN_ID_PREFIX), key_text(source_key))


def with_source_name(df: DataFrame, catalog: DataFrame, key: str = "source_key",
                     out: str = "source_name_out") -> DataFrame:
    """Add the resolved source name of a source key literal."""
    joined = df.join(name_lookup(catalog), F.col(key) == F.col("_id_text"), "left")
    return joined.select(
        *df.columns,
        F.coalesce(F.col("_catalog_name"), unknown_source_name(F.col(key))).alias(out),
    )
