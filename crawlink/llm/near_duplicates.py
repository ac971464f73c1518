"""Near-duplicate documents: classes of texts linked by word-shingle similarity.

Every text gets the minima of many hash functions over its distinct 5-word shingles. Bands of
minima bring similar texts into common buckets; of each minimum four low bits are kept and
packed, and the number of equal groups of bits, corrected for those that agree by chance, estimates the
similarity of two texts from a few long integers. Pairs that could reach the threshold are then
confirmed on their full shingle sets.

Equal shingle sets are collapsed first. Every text is compared with one leader, the smallest text of
all its buckets, then in each bucket that still holds several classes with one text drawn at random.
Texts that are in one class by then need no further comparison.

What is left are mostly texts that resemble a large class without belonging to it. Comparing all of
them with all its members would grow with the square of the class. Each is described instead by its
changes: the shingles that it has and a common centre has not, or the other way round. Two texts
differ in as many shingles as their changes differ in, so linked texts share a known number of
changes, at least one unless both are linked to the centre. Texts therefore meet by their rarest
changes only, as many as a link cannot do without, and where these stand bounds what a pair can share.
This step is exact: it loses no link between texts of one bucket.

Two texts exactly at the threshold share no bucket with a chance of about 2 in 100,000, and are ruled
out by the estimate with one of about 1 in 80 million; both fall quickly above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlink.llm.words import BETWEEN_SPACES, shingle_sets, text_groups, word_hashes
from crawlink.operators.components import link_components
from crawlink.session import fresh_path, shared_dir, ship_by_value
from crawlink.sources.tables import read_table

ship_by_value(__name__)

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS = 40
BAND_MINIMA = 5
MINIMA = BANDS * BAND_MINIMA
# Estimates this far below the threshold (six standard errors) rule a pair out.
ESTIMATE_SLACK = 0.19
# Turns in which the open texts of a bucket are compared with one drawn text before all pairs are.
CENTRE_TURNS = 1

# Counters for how common changes are. Changes that share one only look more common than they are.
CHANGE_COUNTERS = 1 << 17

# Linked sets differ in at most _APART / _WHOLE of the sum of their sizes.
_APART, _WHOLE = 100 - SIMILARITY_PERCENT, 100 + SIMILARITY_PERCENT
_CHANGES_AT_ONCE = 1 << 19

_KEPT_BITS = 4
_PER_LONG = 64 // _KEPT_BITS
_LONGS = -(-MINIMA // _PER_LONG)
_rng = np.random.default_rng(5)
_TIMES = _rng.integers(0, 2**32, MINIMA, dtype=np.uint32) | np.uint32(1)
_FLIP = _rng.integers(0, 2**32, MINIMA, dtype=np.uint32)


def _minima(shingles: np.ndarray) -> np.ndarray:
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(MINIMA, 2**32 - 1, np.uint32)
    for at in range(0, len(low), 1024):
        hashed = low[at : at + 1024][None, :] ^ _FLIP[:, None]
        hashed *= _TIMES[:, None]
        np.minimum(out, hashed.min(axis=1), out=out)
    return out


def _pack(minima: np.ndarray) -> np.ndarray:
    """Low bits of each minimum, packed into long integers."""
    bits = np.zeros((len(minima), _LONGS * _PER_LONG), dtype=np.uint64)
    bits[:, :MINIMA] = (minima >> np.uint32(7)) & np.uint32(2**_KEPT_BITS - 1)
    shifts = (np.arange(_PER_LONG) * _KEPT_BITS).astype(np.uint64)
    return (bits.reshape(len(minima), _LONGS, _PER_LONG) << shifts).sum(axis=2, dtype=np.uint64)


def _band_keys(minima: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(minima), BANDS), dtype=np.uint64)
    for i in range(BAND_MINIMA):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + minima[:, i::BAND_MINIMA].astype(np.uint64) + np.uint64(1)
    return keys


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(values).view(np.int64).ravel())


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in text_groups(batch.column("text")):
            sizes, digests, minima = [], [], []
            for shingles in shingle_sets(*word_hashes(batch.column("text")[group], BETWEEN_SPACES), SHINGLE_WORDS):
                sizes.append(len(shingles))
                digests.append((shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(shingles * shingles | np.uint64(1))
                                if len(shingles) else np.uint64(0)))
                minima.append(_minima(shingles))
            minima = np.array(minima, dtype=np.uint32)
            digests = np.array(digests, dtype=np.uint64).view(np.int64)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id")[group], "n_shingles": pa.array(sizes, pa.int64()),
                "set_a": pa.array(digests[:, 0]), "set_b": pa.array(digests[:, 1]),
                "bands": _lists(_band_keys(minima)), "bits": _lists(_pack(minima)),
            })


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets: dict[int, np.ndarray] = {}
        for side in ("a", "b"):
            ids = batch.column(side).to_pylist()
            new = {k: i for i, k in enumerate(ids) if k not in sets}
            texts = batch.column(f"text_{side}").take(pa.array(list(new.values()), pa.int64()))
            sets.update(zip(new, shingle_sets(*word_hashes(texts, BETWEEN_SPACES), SHINGLE_WORDS)))
        keep = []
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            both = np.sort(np.concatenate((sets[a], sets[b])))
            common = int((both[1:] == both[:-1]).sum())
            keep.append(100 * common >= SIMILARITY_PERCENT * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's changes against its centre, and whether the two are linked."""
    centres: dict[int, np.ndarray] = {}
    for batch in batches:
        ids = batch.column("centre").to_pylist()
        new = {k: i for i, k in enumerate(ids) if k not in centres}
        texts = batch.column("centre_text").take(pa.array(list(new.values()), pa.int64()))
        found = dict(zip(new, shingle_sets(*word_hashes(texts, BETWEEN_SPACES), SHINGLE_WORDS)))
        centres = {k: found[k] if k in found else centres[k] for k in set(ids)}
        start, held, sizes, linked = 0, [], [], []
        for i, shingles in enumerate(shingle_sets(*word_hashes(batch.column("text"), BETWEEN_SPACES), SHINGLE_WORDS)):
            centre = centres[ids[i]]
            held.append(np.setxor1d(shingles, centre, assume_unique=True))
            sizes.append((len(shingles), len(centre)))
            linked.append(_WHOLE * len(held[-1]) <= _APART * (len(shingles) + len(centre)))
            if i + 1 == len(ids) or sum(map(len, held)) > _CHANGES_AT_ONCE:
                offsets = np.concatenate(([0], np.cumsum([len(h) for h in held]))).astype(np.int32)
                n, n_centre = np.array(sizes, np.int64).T
                yield pa.record_batch({
                    **{k: batch.column(k)[start : i + 1] for k in ("doc_id", "component", "centre")},
                    "n": pa.array(n), "n_centre": pa.array(n_centre), "linked": pa.array(linked, pa.bool_()),
                    "changes": pa.ListArray.from_arrays(offsets, np.concatenate(held).view(np.int64)),
                })
                start, held, sizes, linked = i + 1, [], [], []


def _rare_changes(counts: np.ndarray):
    """A function that gives the rarest changes of each text, one row each with its place ``at`` in the
    order of rarity. Those with ``first`` suffice to meet every linked text with no fewer changes, all
    of them to meet those with no more."""
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, changes, at, first = [], [], [], []
            columns = (batch.column(k).to_pylist() for k in ("n", "n_centre", "linked"))
            for i, (n, n_centre, linked) in enumerate(zip(*columns)):
                own = batch.column("changes")[i].values.to_numpy()
                apart = _APART * (n + n * 100 // SIMILARITY_PERCENT)  # times _WHOLE, from any linked text
                # Twice the shared changes, times _WHOLE: the partner of a text linked to the centre is not.
                shared = _WHOLE * len(own) - _APART * (n - n_centre if linked else n + n_centre)
                spare = len(own) - max(1, -(-shared // (2 * _WHOLE)))
                few, many = (min(spare, apart // (parts * _WHOLE)) + 1 for parts in (2, 1))
                if many < 1:
                    continue
                order = np.lexsort((own, counts[own % CHANGE_COUNTERS]))[:many]
                rows.append(np.full(len(order), i))
                changes.append(own[order])
                at.append(np.arange(1, len(order) + 1))
                first.append(at[-1] <= few)
            if rows:
                kept = batch.select(["doc_id", "component", "centre", "n", "linked"]).take(pa.array(np.concatenate(rows)))
                lengths = pa.array(np.diff(batch.column("changes").offsets.to_numpy())[np.concatenate(rows)].astype(np.int64))
                yield pa.record_batch([*kept.columns, lengths, *(pa.array(np.concatenate(x)) for x in (changes, at, first))],
                                      names=[*kept.schema.names, "n_changes", "change", "at", "first"])
    return rarest


def _estimate(bits_a: str, bits_b: str) -> Column:
    """Similarity from packed low bits, of which unlike minima still share one in 16."""
    unlike = [f"bit_count(({x} | shiftrightunsigned({x}, 1) | shiftrightunsigned({x}, 2) | shiftrightunsigned({x}, 3))"
              " & 1229782938247303441L)" for x in (f"({bits_a}[{i}] ^ {bits_b}[{i}])" for i in range(_LONGS))]
    return F.expr(f"1 - ({' + '.join(unlike)}) / {MINIMA * (1 - 2**-_KEPT_BITS)}D")


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    a, b = (texts.select(F.col("doc_id").alias(s), F.col("text").alias(f"text_{s}")) for s in ("a", "b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        _confirmed, "a long, b long").checkpoint()


def _tree_roots(links: DataFrame) -> DataFrame:
    """``node, component`` for links that give each ``b`` at most one ``a``, which is smaller. Every
    turn halves the distances to the roots; roots themselves are left out."""
    up = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    moved = True
    while moved:
        above = up.select(F.col("node").alias("component"), F.col("component").alias("above"))
        stepped = up.join(above, "component", "left").select(
            "node", F.coalesce("above", "component").alias("component"), F.col("above").isNotNull().alias("moved")).checkpoint()
        moved = not stepped.where("moved").isEmpty()
        up = stepped.drop("moved")
    return up


def _open_rows(crowded: DataFrame, joined: DataFrame, turn: int = 0) -> DataFrame:
    """``band, key, doc_id, component, centre`` of the buckets that hold more than one class so far;
    ``centre`` is the id and component of a text drawn from the bucket."""
    labelled = crowded.join(joined, F.col("doc_id") == F.col("node"), "left").select(
        "band", "key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    draw = F.struct(F.xxhash64("doc_id", "band", "key", F.lit(turn)).alias("draw"), "doc_id", "component")
    split = labelled.groupBy("band", "key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.min(draw).alias("centre"))
    return labelled.join(split.where("low < high").drop("low", "high"), ["band", "key"])


def _with_centres(rows: DataFrame) -> DataFrame:
    """``doc_id, component, centre``: for every bucket the first text of the largest class that its
    texts meet in any of their buckets, so that a text has few centres."""
    bucket = ["band", "key"]
    sizes = rows.select("doc_id", "component").distinct().groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    largest = F.max("pick").alias("pick")
    met = rows.join(sizes, "component").withColumn("pick", F.struct("size", "component"))
    for group in (bucket, ["doc_id"], bucket):
        met = rows.join(met.groupBy(*group).agg(largest), group)
    return met.select("doc_id", "component", F.col("pick.component").alias("centre")).distinct()


def _links_by_changes(rows: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links of texts to their centres, and the pairs ``a, b`` of different classes that share as many
    changes as a link needs."""
    centres = texts.select(F.col("doc_id").alias("centre"), F.col("text").alias("centre_text"))
    changed = _with_centres(rows).join(texts.select("doc_id", "text"), "doc_id").join(centres, "centre").select(
        "doc_id", "component", "centre", "text", "centre_text").mapInArrow(
        _changes, "doc_id long, component long, centre long, n long, n_centre long, linked boolean, changes array<long>").checkpoint()
    slot = F.pmod("change", F.lit(CHANGE_COUNTERS)).alias("slot")
    tally = changed.select(F.explode("changes").alias("change")).groupBy(slot).agg(F.count(F.lit(1)).alias("n")).toArrow()
    counts = np.zeros(CHANGE_COUNTERS, np.int64)
    counts[tally["slot"].to_numpy()] = tally["n"].to_numpy()
    rare = changed.mapInArrow(_rare_changes(counts), "doc_id long, component long, centre long, n long, linked boolean,"
                              " n_changes long, change long, at long, first boolean").checkpoint()
    a, b = (rare.select("centre", "change", *(F.col(c).alias(f"{c}_{s}") for c in rare.columns if c not in ("centre", "change")))
            for s in ("a", "b"))
    could_link = F.expr(f"""component_a <> component_b AND NOT (linked_a AND linked_b)
        AND (n_changes_b, doc_id_b) < (n_changes_a, doc_id_a)
        AND 100 * least(n_a, n_b) >= {SIMILARITY_PERCENT} * greatest(n_a, n_b)
        AND {_WHOLE} * (n_changes_a + n_changes_b - 2 * (1 + least(n_changes_a - at_a, n_changes_b - at_b))) <= {_APART} * (n_a + n_b)""")
    pairs = a.join(b.where("first_b"), ["centre", "change"]).where(could_link).select(
        F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct()
    return changed.where("linked AND doc_id <> centre").select(F.col("centre").alias("a"), F.col("doc_id").alias("b")), pairs


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Class of every row of ``docs`` (integer ``doc_id`` and ``text``; other columns are ignored).

    Returns ``doc_id, n_shingles, component_id, kept``: the number of distinct shingles, the
    smallest id among the texts linked to this one directly or through others, and whether the row
    has that id. Words are lower-cased (A-Z) and cut at ASCII white space. A text with fewer than
    five words is one shingle. Null and empty texts have none and are linked with nothing. Rows
    that share an id are one document with the same class on each row; a row without id is kept
    and has no class.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    stored = fresh_path(spark, "signatures")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, bits array<long>",
    ).write.parquet(stored)
    signed = spark.read.parquet(stored)
    same = ["n_shingles", "set_a", "set_b"]
    classes = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node"))

    nodes = signed.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    members = nodes.select("doc_id", F.posexplode("bands").alias("band", "key"))
    buckets = members.groupBy("band", "key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    crowded = members.join(buckets.where("first < last"), ["band", "key"]).drop("last").checkpoint()
    involved = crowded.select("doc_id").distinct()
    stored = fresh_path(spark, "texts")
    signed.select("doc_id", "n_shingles", "bits").join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]).join(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id",
    ).dropDuplicates(["doc_id"]).write.parquet(stored)
    texts = spark.read.parquet(stored)
    bits = texts.drop("text")

    # The smaller set can hold no more than all of the intersection.
    could_link = F.expr(f"100 * least(n_a, n_b) >= {SIMILARITY_PERCENT} * greatest(n_a, n_b)") & (
        _estimate("bits_a", "bits_b") >= SIMILARITY_PERCENT / 100 - ESTIMATE_SLACK)
    a, b = (bits.select(F.col("doc_id").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("bits").alias(f"bits_{s}"))
            for s in ("a", "b"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        return _links(pairs.join(a, "a").join(b, "b").where(could_link).select("a", "b"), texts)

    leaders = crowded.groupBy("doc_id").agg(F.min("first").alias("leader")).where("leader <> doc_id")
    joined = _tree_roots(confirmed(leaders.select(F.col("leader").alias("a"), F.col("doc_id").alias("b"))))
    for turn in range(CENTRE_TURNS):
        tried = _open_rows(crowded, joined, turn).where("component <> centre.component").select(
            F.least("doc_id", "centre.doc_id").alias("a"), F.greatest("doc_id", "centre.doc_id").alias("b"))
        joined = link_components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).union(
            confirmed(tried.distinct()))).checkpoint()

    to_centres, pairs = _links_by_changes(_open_rows(crowded, joined).drop("centre").checkpoint(), texts)
    links = to_centres.union(confirmed(pairs))
    if not links.isEmpty():
        joined = link_components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links)).checkpoint()

    return (
        signed.select("doc_id", *same).join(classes, same, "left")
        .join(joined.withColumnRenamed("component", "least"), "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("least", "node", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document of the ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
