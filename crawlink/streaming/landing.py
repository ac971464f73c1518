"""Streams of landed files.

Dump and feed files land in a folder as Parquet files of line rows. A file stream source picks
them up oldest first (by modification time), a bounded size per micro-batch, and the query's
checkpoint remembers which files it has processed, so a restarted query neither skips nor
repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crawlink.session import TARGET_PARTITION_BYTES

DOCUMENT_LINE_SCHEMA = T.StructType([
    T.StructField("shard", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampType()), T.StructField("line", T.StringType()),
])
EXTRACTION_LINE_SCHEMA = T.StructType([
    T.StructField("shard", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("feed", T.StringType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])


def landing_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the Parquet files landing in ``folder``, oldest files first.

    A micro-batch takes up to :data:`TARGET_PARTITION_BYTES` of files, so that many small files don't
    make many small batches, or ``files_per_trigger`` files if given."""
    limit = ("maxBytesPerTrigger", TARGET_PARTITION_BYTES) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return (spark.readStream.schema(schema)
            .option(*limit)
            .option("latestFirst", "false")
            .parquet(folder))
