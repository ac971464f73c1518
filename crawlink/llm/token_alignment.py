"""Which tokens of two tokenizers stand for the same places, and how firmly ids belong together.

Both tokenizers encode every text once; the ids are stored. Where a token of each ends at the same byte,
the two are linked, and such places cut the text into groups that both encode on their own. A first pass
over the ids counts the links of each pair of ids. The distinct pairs get a minimal perfect hash, so
the counts of the whole corpus fit a dense vector without gaps: every task fills one, and the vectors
are added in a tree. A second pass aligns the documents again and looks up the count of each link.

Of two tokens that end at one byte, one is the end of the other. A token has no more ends than bytes,
so the distinct pairs are at most the bytes of both vocabularies, some hundred thousand however large
the corpus is. Their hash and vectors can therefore go to every task.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlink.llm.encoders import byte_of_character, json_encoder, model_encoder
from crawlink.llm.words import mix, text_groups
from crawlink.session import fresh_path, ship_by_value
from crawlink.sources.tables import read_table

ship_by_value(__name__)

# Vectors added by one task of the tree.
FAN_IN = 16
_PAIR_ROWS = 1 << 20
# Bytes of stored ids aligned at a time.
_RUN_BYTES = 1 << 20


def _json_bytes(definition: bytes) -> list[bytes]:
    """Bytes of every id of a byte-level vocabulary."""
    parts, byte = json.loads(definition), byte_of_character()
    special = {t["id"]: t["content"].encode() for t in parts["added_tokens"]}
    vocabulary = {i: bytes(byte[c] for c in token) for token, i in parts["model"]["vocab"].items() if i not in special}
    vocabulary |= special
    return [vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)]


def _model_bytes(definition: bytes) -> list[bytes]:
    """Bytes of every id of a sentencepiece vocabulary; U+2581 stands for a space."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=definition)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


def perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """A function from distinct ``keys`` (unsigned 64-bit) to the numbers below ``len(keys)``, each used once.

    On each level the keys are thrown into as many places; one alone in its place gets the next number
    there, the others go on to the next level.
    """
    levels, used = [], 0
    while len(keys):
        place = _places(keys, len(levels), len(keys))
        alone = np.bincount(place, minlength=len(keys)) == 1
        levels.append(np.where(alone, used + np.cumsum(alone) - 1, -1))
        used += int(alone.sum())
        keys = keys[~alone[place]]
    return levels


def _places(keys: np.ndarray, level: int, places: int) -> np.ndarray:
    return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(places)).astype(np.int64)


def hash_slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The number of each key. A key that was not among those hashed gets any number or -1."""
    slots, left = np.full(len(keys), -1), np.arange(len(keys))
    for level, numbers in enumerate(levels):
        slots[left] = numbers[_places(keys[left], level, len(numbers))]
        left = left[slots[left] < 0]
    return slots


class _Aligned:
    """Links of a run of documents, from their ids under both tokenizers."""

    def __init__(self, a: pa.Array, b: pa.Array, sizes_a: np.ndarray, sizes_b: np.ndarray):
        self.a, self.bounds_a = _joined(a, _id_type(len(sizes_a)))
        self.b, self.bounds_b = _joined(b, _id_type(len(sizes_b)))
        ends_a, ends_b = np.cumsum(sizes_a[self.a]), np.cumsum(sizes_b[self.b])
        # A document has the same bytes under both, so ends of all documents can be compared at once.
        at = np.searchsorted(ends_b, ends_a)
        shared = ends_b[np.minimum(at, len(ends_b) - 1)] == ends_a if len(ends_b) else np.zeros(0, bool)
        self.last_a, self.last_b = np.flatnonzero(shared), at[shared]
        self.pairs = (self.a[self.last_a].astype(np.uint64) << np.uint64(32)) | self.b[self.last_b].astype(np.uint64)
        self.bounds = np.searchsorted(self.last_a, self.bounds_a)


def _id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 2**16 else "<u4"


def _joined(ids: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.append(0, np.cumsum(np.asarray(pc.binary_length(ids)), dtype=np.int64)) // np.dtype(kind).itemsize
    return np.frombuffer(b"".join(ids.to_pylist()), kind).astype(np.int64), bounds


def _summed(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(np.concatenate(pairs), return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, at, np.concatenate(counts))
    return distinct, total


def _group_texts(found: _Aligned, written: list[bytes], vocabulary_a: int) -> Iterator[bytes]:
    """Each document as ``a1,a2|b1;a3|b2``. ``written`` holds every id of both vocabularies with the
    mark that follows it inside a group, then all of them with the one that follows the last."""
    half = len(written) // 2
    groups_before_a = np.searchsorted(found.last_a, np.arange(len(found.a)))
    groups_before_b = np.searchsorted(found.last_b, np.arange(len(found.b)))
    code = np.empty(len(found.a) + len(found.b), np.int64)
    last_a, last_b = np.zeros(len(found.a), np.int64), np.zeros(len(found.b), np.int64)
    last_a[found.last_a] = last_b[found.last_b] = half
    code[np.arange(len(found.a)) + np.append(0, found.last_b + 1)[groups_before_a]] = found.a + last_a
    code[np.arange(len(found.b)) + (found.last_a + 1)[groups_before_b]] = found.b + vocabulary_a + last_b
    bounds = (found.bounds_a + found.bounds_b).tolist()
    for at, end in zip(bounds, bounds[1:]):
        yield b"".join([written[c] for c in code[at:end].tolist()])[:-1]


def token_alignment(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """How two tokenizers cut each text of ``docs`` (``doc_id, text``; other columns are ignored).

    A is the byte-level ``.json`` file ``byte_tokenizer``, which encodes a space and the text; B is the
    sentencepiece ``.model`` file ``piece_tokenizer``, which adds that space itself. Both are read on the
    machine that starts the job. Special tokens written in a text are plain text.

    Returns one row per input row: ``doc_id``; tokens ``n_a`` and ``n_b``; ``n_groups``; ``n_links``;
    ``n_best``, links whose corpus-wide count is the highest of their B id; ``count_sum``, the sum of the
    links' counts; ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2``. Texts that are null,
    empty, or that a tokenizer does not give back byte for byte have no tokens: zeros and ''.
    """
    spark = docs.sparkSession
    definitions = []
    for path in (byte_tokenizer, piece_tokenizer):
        with open(path, "rb") as file:
            definitions.append(file.read())
    bytes_a, bytes_b = _json_bytes(definitions[0]), _model_bytes(definitions[1])
    sizes_a, sizes_b = (np.array([len(token) for token in tokens]) for tokens in (bytes_a, bytes_b))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_a, encode_b = json_encoder(definitions[0], special_as_text=True), model_encoder(definitions[1])
        for batch in batches:
            for run in text_groups(batch.column("text")):
                a, b = [], []
                for text in batch.column("text")[run].to_pylist():
                    ids_a, ids_b, whole = [], [], b""
                    if text:
                        ids_a, ids_b, whole = encode_a(" " + text), encode_b(text), b" " + text.encode()
                    alike = whole == b"".join([bytes_a[i] for i in ids_a]) == b"".join([bytes_b[i] for i in ids_b])
                    a.append(np.array(ids_a if alike else [], _id_type(len(bytes_a))).tobytes())
                    b.append(np.array(ids_b if alike else [], _id_type(len(bytes_b))).tobytes())
                yield pa.record_batch({"doc_id": batch.column("doc_id")[run], "a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})

    stored = fresh_path(spark, "token-ids")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, a binary, b binary").write.parquet(stored)
    encoded = spark.read.parquet(stored)

    def aligned_runs(batch: pa.RecordBatch) -> Iterator[tuple[slice, _Aligned]]:
        for run in text_groups(batch.column("a"), _RUN_BYTES):
            yield run, _Aligned(batch.column("a")[run], batch.column("b")[run], sizes_a, sizes_b)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for batch in batches:
            for _, found in aligned_runs(batch):
                pairs.append(found.pairs)
                counts.append(np.ones(len(found.pairs), np.int64))
                if sum(map(len, pairs)) > _PAIR_ROWS + 2 * len(pairs[0]):
                    pairs, counts = ([x] for x in _summed(pairs, counts))
        distinct, total = _summed(pairs, counts)
        yield pa.record_batch({"pair": distinct.view(np.int64), "links": total})

    counted = fresh_path(spark, "pair-counts")
    encoded.select("a", "b").mapInArrow(count, "pair long, links long").write.parquet(counted)
    in_tasks = spark.read.parquet(counted)
    keys = np.array([r.pair for r in in_tasks.select("pair").distinct().collect()], np.int64).view(np.uint64)
    levels = perfect_hash(keys)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(keys), np.int64)
        for batch in batches:
            np.add.at(vector, hash_slots(levels, np.asarray(batch.column("pair")).view(np.uint64)), np.asarray(batch.column("links")))
        yield pa.record_batch({"vector": [vector.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(keys), np.int64)
        for batch in batches:
            for other in batch.column("vector"):
                vector += np.frombuffer(other.as_buffer(), np.int64)
        yield pa.record_batch({"vector": [vector.tobytes()]})

    parts = in_tasks.rdd.getNumPartitions()
    tree = in_tasks.mapInArrow(vectors, "vector binary")
    while parts > 1:
        parts = -(-parts // FAN_IN)
        tree = tree.repartition(parts).mapInArrow(add, "vector binary")
    total = sum((np.frombuffer(row.vector, np.int64) for row in tree.collect()), np.zeros(len(keys), np.int64))
    by_slot = np.empty(len(keys), np.uint64)
    by_slot[hash_slots(levels, keys)] = keys
    partner = (by_slot & np.uint64(2**32 - 1)).astype(np.int64)
    highest = np.zeros(len(bytes_b), np.int64)
    np.maximum.at(highest, partner, total)
    shared = spark.sparkContext.broadcast((levels, by_slot, total, total == highest[partner]))
    plain = [[str(i).encode() for i in range(len(tokens))] for tokens in (bytes_a, bytes_b)]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, by_slot, total, best = shared.value
        written = [i + b"," for ids in plain for i in ids] + [i + b"|" for i in plain[0]] + [i + b";" for i in plain[1]]
        for batch in batches:
            for run, found in aligned_runs(batch):
                slots = hash_slots(levels, found.pairs)
                if (by_slot[slots] != found.pairs).any():
                    raise ValueError("a pair of tokens was not counted")
                links = np.diff(found.bounds)
                sums = (np.append(0, np.cumsum(column[slots]))[found.bounds] for column in (best, total))
                n_best, count_sum = map(np.diff, sums)
                digests = [hashlib.sha256(text).hexdigest() if text else "" for text in _group_texts(found, written, len(plain[0]))]
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id")[run], "n_a": np.diff(found.bounds_a), "n_b": np.diff(found.bounds_b),
                    "n_groups": links, "n_links": links, "n_best": n_best, "count_sum": count_sum,
                    "groups_sha256": pa.array(digests, pa.string())})

    return encoded.mapInArrow(look_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                       "count_sum long, groups_sha256 string")


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of a byte-level and a sentencepiece tokenizer on every text of ``documents``."""
    files = os.environ["TOKENIZER_DIR"]
    return token_alignment(read_table(spark, folder, "documents"), os.path.join(files, "byte_bpe_50k.json"),
                           os.path.join(files, "piece_bpe_32k.model"))
