"""Lines of plain text files, for inputs that are not kept in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``shard, line_no, landed_at, line`` of the files at ``path`` (a file, folder or pattern).

    A line ends at LF, CR or CR LF. ``shard`` is the file and ``line_no`` a number that no other line has,
    which tells equal lines apart but does not count them; a retried task gives the same ones.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("shard"), F.monotonically_increasing_id().alias("line_no"),
        F.lit(None).cast("timestamp").alias("landed_at"), F.col("value").alias("line"))
