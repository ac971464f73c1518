"""The four input tables of a link job, read from one folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class LinkInputs:
    """Raw inputs: crawl dump lines, extraction feed lines, the source catalog and feed layouts.
    ``current`` lines are taken as they are; others may hold several copies of a file."""

    document_lines: DataFrame
    extraction_lines: DataFrame
    source_catalog: DataFrame
    feed_specs: DataFrame
    current: bool = False

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "LinkInputs":
        return cls(
            document_lines=read_table(spark, folder, "document_lines"),
            extraction_lines=read_table(spark, folder, "extraction_lines"),
            source_catalog=read_table(spark, folder, "source_catalog"),
            feed_specs=read_table(spark, folder, "feed_specs"),
        )
