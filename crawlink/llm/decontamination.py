"""Benchmark decontamination: find the words of documents that repeat benchmark passages.

A benchmark item is cut into windows of ten words. A document repeats a window only if it holds
every shingle of it in place, so it is enough to look for one shingle per window: the rarest in
the corpus. Shingle counts over all documents give the order; each window joins on its rarest
shingle, the window must fit into the document at that position, and its words must equal the
document's words there.

The windows are the query set. They are joined in blocks of bounded size, each small enough to
send to every task, so the documents' words are never shuffled. Everything runs as Spark
expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crawlink.session import shared_dir
from crawlink.sources.tables import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Windows sent to every task at once: some 300 bytes each, about 15 MB together.
BLOCK_WINDOWS = 50_000

_BETWEEN = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: str) -> Column:
    """Lower-cased (A-Z) runs of ASCII letters, digits and characters beyond ASCII."""
    t = F.coalesce(F.col(text), F.lit(""))
    # lower() is quicker and equal on texts of ASCII characters only.
    lowered = F.when(F.octet_length(t) == F.length(t), F.lower(t)).otherwise(F.translate(t, _UPPER, _UPPER.lower()))
    return F.split(F.btrim(lowered, F.lit(_BETWEEN)), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _with_words(df: DataFrame, key: str) -> DataFrame:
    """``key, words, n_words``; a text without words has an empty list."""
    cut = df.select(key, words("text").alias("words"))
    return cut.select(key, F.expr("CASE WHEN words[0] = '' THEN slice(words, 1, 0) ELSE words END").alias("words"))


def _shingle(size: int) -> Column:
    """Hash of the ``size`` words at ``pos``; beyond the end, of those that are left."""
    return F.expr("xxhash64(" + ", ".join(["word", *(f"get(words, pos + {i})" for i in range(1, size))]) + ")")


def _positions(df: DataFrame, key: str, size: int) -> DataFrame:
    exploded = df.select(key, "words", F.posexplode("words").alias("pos", "word"))
    return exploded.select(key, "words", "pos", _shingle(size).alias("shingle"))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id, window`` with every ten-word window of the items, each once per item."""
    items = _with_words(benchmark, "item_id").where("size(words) > 0")
    starts = F.explode(F.expr(f"sequence(0, greatest(0, size(words) - {WINDOW_WORDS}))"))
    return items.select("item_id", "words", starts.alias("start")).select(
        "item_id", F.expr(f"slice(words, start + 1, {WINDOW_WORDS})").alias("window")).distinct()


def _hits(docs: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """``doc_id, start, end, item_id`` for every place of every window. ``windows`` is one block."""
    inner = windows.select("item_id", "window", F.posexplode("window").alias("pos", "word")).withColumn("words", F.col("window"))
    shingles = inner.where(f"pos <= size(window) - {size}").select(
        "item_id", "window", F.col("pos").alias("offset"), _shingle(size).alias("shingle")).checkpoint()
    wanted = F.broadcast(shingles.select("shingle").distinct())
    counts = _positions(docs, "doc_id", size).select("shingle").join(wanted, "shingle").groupBy("shingle").agg(
        F.count("*").alias("n"))
    rarity = Window.partitionBy("item_id", "window").orderBy(F.coalesce("n", F.lit(0)), "shingle", "offset")
    rarest = shingles.join(counts, "shingle").withColumn("rank", F.row_number().over(rarity)).where("rank = 1")
    rarest = rarest.groupBy("shingle", "offset", "window").agg(F.collect_set("item_id").alias("items")).checkpoint()
    places = _positions(docs, "doc_id", size).join(F.broadcast(rarest), "shingle")
    fits = places.where("pos >= offset AND pos - offset + size(window) <= size(words)")
    exact = fits.where("slice(words, pos - offset + 1, size(window)) = window")
    return exact.select("doc_id", F.expr("pos - offset").alias("start"),
                        F.expr("pos - offset + size(window)").alias("end"), "items")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, start, end, items`` for every occurrence of a benchmark window in ``docs``: its
    words from ``start`` up to ``end`` (from 0) and the ids of the items that hold the window."""
    shared_dir(docs.sparkSession)
    windows = benchmark_windows(benchmark).withColumn(
        "size", F.when(F.size("window") >= SHINGLE_WORDS, SHINGLE_WORDS).otherwise(1)).checkpoint()
    sizes = windows.groupBy("size").count().collect()
    texts = _with_words(docs, "doc_id")
    blocks = []
    for size, n in sorted(sizes):
        parts = -(-n // BLOCK_WINDOWS)
        block = F.pmod(F.xxhash64("window"), F.lit(parts))
        blocks += [_hits(texts, windows.where((F.col("size") == size) & (block == i)).drop("size"), size)
                   for i in range(parts)]
    if not blocks:
        empty = docs.select("doc_id", F.lit(0).alias("start"), F.lit(0).alias("end"))
        return empty.crossJoin(benchmark.select(F.array("item_id").alias("items")).limit(0)).limit(0)
    return reduce(DataFrame.union, blocks)


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document repeats ``benchmark`` (``item_id, text``).

    Returns one row per row of ``docs`` (``doc_id, text``; other columns are ignored): ``n_words``,
    ``n_hit`` (words inside any occurrence of a window), ``n_items`` (items with an occurring
    window), ``items_sha256`` (of their ids sorted as text and joined by commas) and
    ``contaminated``. An item of fewer than ten words is one window. Null texts and items have no
    words; an item without an id counts for hits but not among the items. Rows sharing a
    ``doc_id`` are reported together; one without it is known by its text.
    """
    content = F.concat(F.lit("text "), F.md5(F.coalesce("text", F.lit(""))))
    named = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("string"), content).alias("key"))
    docs = named.select(F.col("key").alias("doc_id"), "text")
    hits = benchmark_hits(docs, benchmark)
    by_start = Window.partitionBy("doc_id").orderBy("start", "end")
    covered = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    spans = hits.groupBy("doc_id", "start", "end").agg(F.flatten(F.collect_set("items")).alias("items"))
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce("covered", F.lit(0))))
    found = (
        spans.withColumn("covered", covered).withColumn("new", new)
        .groupBy("doc_id").agg(F.sum("new").alias("n_hit"),
                               F.array_sort(F.array_distinct(F.flatten(F.collect_set("items"))).cast("array<string>")).alias("items"))
    )
    found = found.withColumnRenamed("doc_id", "key")
    sized = _with_words(named.withColumn("both", F.struct("doc_id", "key")), "both").select(
        "both.*", F.size("words").cast("long").alias("n_words"))
    none = F.expr("CAST(array() AS array<string>)")
    return (
        sized.join(found, "key", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items"))
        .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of every document of ``documents`` with the items of ``benchmark``."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
