"""Which labelled documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents a model is fitted on at most; fewer are used only if there are no more.
TRAINING_ROWS = 20_000


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all ids that is kept for testing, by a checksum of the id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, text, label`` of at most ``rows`` labelled documents that are not held out.

    Rows without an id or label are skipped. The choice follows a hash of the id, so it is the same
    on every run and has the shares of both labels.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out())
    chosen = usable.orderBy(F.xxhash64("doc_id"), "label").limit(rows)
    # At most ``rows`` pairs of numbers, so every task can have them all.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
