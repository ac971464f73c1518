"""Token counts of whole texts, with a cache of counts by content.

A text is known by the SHA-256 of its content and a tokenizer by that of its file. Counts already
stored for both are joined; each remaining text is encoded once however often it occurs, and its
count is appended to the cache for later runs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlink.llm.encoders import json_encoder, model_encoder
from crawlink.session import path_exists, shared_dir, ship_by_value
from crawlink.sources.tables import read_table

ship_by_value(__name__)

TOKEN_LIMIT = 512
_CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def _encoder(definition: bytes, kind: str) -> Callable[[str], list[int]]:
    return model_encoder(definition) if kind == ".model" else json_encoder(definition)


def token_counts(docs: DataFrame, tokenizer: str, cache: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs`` (``doc_id, text``).

    ``tokenizer`` is the path of a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file on the
    machine that starts the job; its content goes to the tasks. ``cache`` is a folder on shared
    storage, made on first use. Null texts count as empty; ids need not be unique and may be null.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    with open(tokenizer, "rb") as file:
        definition = file.read()
    kind = os.path.splitext(tokenizer)[1]
    version = hashlib.sha256(definition).hexdigest()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digests = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                           F.unhex(F.sha2("text", 256)).alias("digest")).checkpoint()

    misses = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    if path_exists(spark, cache):
        stored = spark.read.schema(_CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        misses = misses.join(stored, "digest", "left_anti")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = _encoder(definition, kind)
        for batch in batches:
            numbers = [len(encode_text(text.as_py())) for text in batch.column("text")]
            yield pa.record_batch({"tokenizer": pa.array([version] * len(numbers), pa.string()),
                                   "digest": batch.column("digest"), "n_tokens": pa.array(numbers, pa.int64())})

    # One row per new text; an id shared by several texts is told apart by the digest.
    own = F.unhex(F.sha2("text", 256))
    new = texts.join(misses, "doc_id").where(own == F.col("digest")).select("digest", "text")
    # Texts that occur only without an id are found by their content.
    unnamed = texts.where("doc_id IS NULL").select(own.alias("digest"), "text").join(
        misses.where("doc_id IS NULL"), "digest", "left_semi").dropDuplicates(["digest"])
    new.union(unnamed).mapInArrow(encode, _CACHE_SCHEMA).write.mode("append").parquet(cache)

    counts = spark.read.schema(_CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    counts = counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return digests.join(counts, "digest", "left").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE token counts of every document of ``documents``. Counts are kept in ``token-counts``
    under ``spark.checkpoint.dir``, so texts counted by an earlier run are not encoded again."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    kept = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return token_counts(read_table(spark, folder, "documents"), tokenizer, f"{kept.rstrip('/')}/token-counts")
