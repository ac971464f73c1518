"""From raw documents to a training mix: reject toxic and poor texts, keep one document of each
near-duplicate class, drop documents that repeat benchmark passages, and mix the sources.

Each stage reads what the one before it wrote. All but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlink.llm.decontamination import contamination
from crawlink.llm.mixing import mix_sources
from crawlink.llm.near_duplicates import near_duplicates
from crawlink.llm.quality import quality_model, quality_score
from crawlink.llm.toxicity import toxicity_score, toxicity_weights
from crawlink.operators.ordering import with_row_key
from crawlink.session import fresh_path
from crawlink.sources.tables import read_table

TOXIC_FROM = 0.5
GOOD_FROM = 0.3


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents scored below 0.5 by a toxicity model learned from the folder's ``labels``."""
    weights = toxicity_weights(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity_score(weights)("text") < TOXIC_FROM)


def reject_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents scored at least 0.3 by a quality model learned from the folder's ``labels``."""
    model = quality_model(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_score(model)("text") >= GOOD_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate class.

    Rows that share an id are one document, of which one row stays. Rows without an id are
    documents of their own and come after all others.
    """
    rows = with_row_key(docs, "_row")
    own = F.when(F.col("doc_id").isNull(), F.col("_row")).alias("own")
    documents = rows.groupBy("doc_id", own).agg(F.min(F.struct(F.xxhash64("text").alias("text"), "_row")).alias("first"))
    classes = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), "component_id")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("least")
    kept = documents.select("doc_id", "first._row").join(classes, "_row").groupBy("component_id").agg(least).select("least._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no window of the folder's ``benchmark``."""
    rows = with_row_key(docs, "_row")
    found = contamination(rows.select(F.col("_row").alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    repeats = found.where("contaminated").select(F.col("doc_id").alias("_row"))
    return rows.join(repeats, "_row", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row per copy of a document in the mix, with its ``copy`` number, ``shard`` and
    ``place`` in the shard. Input columns of these names are replaced."""
    rows = with_row_key(docs.drop("copy", "shard", "place"), "_row")
    # A document without an id is drawn by its text.
    drawn = rows.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")))
    places = mix_sources(drawn, row_key="_row").where("shard IS NOT NULL").select("_row", "copy", "shard", "place")
    return rows.join(places, "_row").drop("_row")


STAGES = [
    ("toxicity", reject_toxic),
    ("quality classifier", reject_poor),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each result is written to the shared folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
