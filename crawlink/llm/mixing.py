"""Mix sources of documents to target weights, as shuffled shards.

The documents of a source are lined up in a random but repeatable order, and the line is cut into
blocks of equal length in words. The mix takes a source's line from its start until the target is
reached, going round once more if the target is larger than the source, so a source's share is
exact to about half a document. A splitting tree deals the blocks out to shards: at each node the
left half's blocks of every source are one multivariate hypergeometric draw from those left, seeded
by the node, so each task can walk from the root to its shards on its own and all agree. Every
shard thus gets its own permuted blocks in natural proportions, and is shuffled by itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crawlink.operators.ordering import with_position
from crawlink.session import shared_dir, ship_by_value
from crawlink.sources.tables import read_table

ship_by_value(__name__)

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 100_000
SHARD_WORDS = 10_000_000
# Documents lined up by one window; a source has as many such pieces as it needs.
PIECE_ROWS = 1_000


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float = TOTAL_SHARE) -> DataFrame:
    """``source, source_size, number, target`` for ``sizes`` (``source, source_size``).

    Sources are numbered from 1 in code point order, null last, and weighted by ``weights`` over
    and over. They share ``total_share`` of all words by weight; no target exceeds twice its
    source, and what is cut off is shared again by weight.
    """
    order = [F.col("source").isNull(), F.col("source")]
    cycle = F.lit([float(w) for w in weights])
    weighted = with_position(sizes, order).withColumnRenamed("position", "number").withColumn(
        "weight", cycle[F.pmod(F.col("number") - 1, F.lit(len(weights)))]).checkpoint()
    most = F.col("source_size") * MOST_REPEATS
    total = (weighted.agg(F.sum("source_size")).first()[0] or 0) * total_share
    level, before = 0.0, -1.0
    while level != before:
        full = F.col("weight") * F.lit(level) >= most
        capped, free = weighted.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, (total - (capped or 0)) / free if free else level
    target = F.least(most.cast("double"), F.col("weight") * F.lit(level))
    return weighted.select("source", "source_size", "number", target.alias("target"))


def _shard_blocks(quotas: dict[int, int], shards: int, seed: int):
    """Function giving the (source number, block) pairs of a shard."""
    numbers = sorted(quotas)
    total = np.array([quotas[n] for n in numbers], dtype=np.int64)

    def permuted(source: int, places: np.ndarray) -> np.ndarray:
        n = quotas[source]
        rng = np.random.default_rng([seed, source])
        step = int(rng.integers(1, n + 1))
        while math.gcd(step, n) > 1:
            step += 1
        return (places * (step % n) + int(rng.integers(0, n))) % n

    def blocks(shard: int) -> Iterator[tuple[int, int]]:
        low, high, first, left = 0, shards, np.zeros_like(total), total
        while high - low > 1:
            middle = (low + high) // 2
            drawn = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
                left, int(left.sum()) * (middle - low) // (high - low), method="marginals")
            if shard < middle:
                high, left = middle, drawn
            else:
                low, first, left = middle, first + drawn, left - drawn
        for source, start, count in zip(numbers, first.tolist(), left.tolist()):
            for block in permuted(source, np.arange(start, start + count)).tolist() if count else ():
                yield source, block

    return blocks


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE, seed: int = 17,
                block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, row_key: str | None = None) -> DataFrame:
    """Plan of a mix of ``docs`` (``doc_id, text, source``; other columns are ignored).

    One row per document and copy taken, and one row for a document that is not taken:
    ``doc_id, size, source_size, target, start, copy, shard, place``. ``size`` counts the words
    between ASCII white space (null text: 0); ``start`` is the document's place in its source's
    line, which tells repeated rows apart; ``shard`` and ``place`` say where the copy goes and are
    null if none is taken. A document is taken at most twice. A document without words is not taken. The same
    rows and seed give the same mix on any cluster. One number per source is sent to every task.
    ``row_key`` names a column, unique per row, that is returned too; it is made if ``docs`` has none.
    """
    keys = [row_key] if row_key else []
    spark = docs.sparkSession
    shared_dir(spark)
    text = F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    size = F.when(text == "", 0).otherwise(F.size(F.split(text, r"[\x20\x09-\x0D]+"))).cast("long")
    numbers = [F.monotonically_increasing_id().alias(k) if k not in docs.columns else F.col(k) for k in keys]
    sized = docs.select(*numbers, "doc_id", "source", size.alias("size"),
                        F.xxhash64(F.lit(seed), "doc_id").alias("draw")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(sources.select("source", "source_size"), weights, total_share).join(
        sources.select(F.col("source").alias("same"), "rows"), F.col("source").eqNullSafe(F.col("same"))).drop("same").checkpoint()

    known = sized.join(targets, sized.source.eqNullSafe(targets.source)).drop("source")
    pieces = F.expr(f"floor((draw / 18446744073709551616D + 0.5D) * ceil(rows / {PIECE_ROWS}D))")
    lined = known.withColumn("piece", pieces)
    before = F.sum("words").over(Window.partitionBy("number").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1))
    offsets = lined.groupBy("number", "piece").agg(F.sum("size").alias("words")).select(
        "number", "piece", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.sum("size").over(Window.partitionBy("number", "piece").orderBy("draw", "doc_id", "size", *keys).rowsBetween(
        Window.unboundedPreceding, -1))
    placed = lined.withColumn("within", F.coalesce(within, F.lit(0))).join(offsets, ["number", "piece"]).withColumn(
        "start", F.col("before") + F.col("within"))
    # A copy is taken if its middle lies before the target.
    taken = F.expr(f"""filter(sequence(0, {MOST_REPEATS - 1}),
        c -> size > 0 AND c * source_size + start + size / 2D <= target)""")
    copies = placed.select(
        *keys, "doc_id", "size", "source_size", "target", "start", "number", F.explode_outer(taken).alias("copy"))
    copies = copies.withColumn("block", F.expr(f"(copy * source_size + start) div {block_words}"))

    quotas = {r.number: r.n for r in targets.where("target > 0").select(
        "number", F.ceil(F.col("target") / block_words).alias("n")).collect()}
    shards = max(1, math.ceil(sum(quotas.values()) * block_words / shard_words))
    blocks_of = _shard_blocks(quotas, shards, seed)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"].tolist():
                yield pd.DataFrame([(n, b, shard) for n, b in blocks_of(shard)], columns=["number", "block", "shard"])

    dealt = spark.range(shards).mapInPandas(deal, "number long, block long, shard long")
    mixed = copies.join(dealt, ["number", "block"], "left")
    shuffled = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed), "doc_id", "copy", "start"), "doc_id", "copy", *keys)
    placed = mixed.where("shard IS NOT NULL").withColumn("place", F.row_number().over(shuffled).cast("long"))
    columns = [*keys, "doc_id", "size", "source_size", "target", "start", "copy", "shard", "place"]
    rest = mixed.where("shard IS NULL").withColumn("place", F.lit(None).cast("long"))
    return placed.select(columns).union(rest.select(columns))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document of ``documents`` a mix to the default weights takes, and where its
    copies go: ``places`` lists them as ``shard:place``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    place = F.when(F.col("shard").isNotNull(), F.concat_ws(":", "shard", "place"))
    return mix_sources(docs, row_key="row").groupBy("row", "doc_id", "size", "source_size", "target").agg(
        (F.count("shard") * F.col("size")).alias("taken"),
        F.array_join(F.sort_array(F.collect_list(place)), ",").alias("places")).drop("row")
