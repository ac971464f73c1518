"""Exact duplicates: which texts repeat, byte for byte, and which row of each group stays.

Every part of the table gets counting quotient filters over 64-bit fingerprints of its texts. A
filter covers one range of fingerprints. It keeps the leading bits of each (the quotient) by
position, the other bits (the remainder) in sorted runs, and a counter for those that repeat.
Nothing is lost by that, so the filters of one range merge exactly, as sorted lists, whatever their
sizes. Only texts whose fingerprint counts more than one are read again and compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlink.operators.ordering import with_row_key
from crawlink.session import fresh_path, ship_by_value
from crawlink.sources.tables import read_table

ship_by_value(__name__)

# Rows per range of fingerprints: what one task merges, some 16 bytes each.
RANGE_ROWS = 1 << 20

_FILTER_SCHEMA = "range long, quotient_bits int, occupied binary, run_ends binary, remainders binary, repeated binary, counters binary"
_ARROW_FILTER = pa.schema([("range", pa.int64()), ("quotient_bits", pa.int32())] + [
    (name, pa.binary()) for name in ("occupied", "run_ends", "remainders", "repeated", "counters")])


def _bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _flags(bits: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool)


def pack_filter(prints: np.ndarray, counts: np.ndarray, range_bits: int) -> dict:
    """A filter of sorted distinct fingerprints (unsigned 64-bit) that share their first
    ``range_bits`` bits, and of how often each occurs."""
    quotient_bits = len(prints).bit_length()
    rest = 64 - range_bits - quotient_bits
    quotients = (prints << np.uint64(range_bits)) >> np.uint64(64 - quotient_bits)
    occupied = np.zeros(1 << quotient_bits, dtype=bool)
    occupied[quotients] = True
    remainders = (prints & np.uint64((1 << rest) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)
    return {
        "quotient_bits": quotient_bits, "occupied": _bits(occupied),
        "run_ends": _bits(np.append(quotients[1:] != quotients[:-1], True)),
        "remainders": remainders[:, : -(-rest // 8)].tobytes(),
        "repeated": _bits(counts > 1), "counters": counts[counts > 1].astype("<i8").tobytes(),
    }


def unpack_filter(packed: dict, range_number: int, range_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints and counts that :func:`pack_filter` was given."""
    quotient_bits = packed["quotient_bits"]
    rest = 64 - range_bits - quotient_bits
    stored = np.frombuffer(packed["remainders"], np.uint8).reshape(-1, -(-rest // 8))
    remainders = np.zeros((len(stored), 8), dtype=np.uint8)
    remainders[:, : stored.shape[1]] = stored
    ends = _flags(packed["run_ends"], len(stored))
    runs = np.cumsum(ends) - ends
    quotients = np.flatnonzero(_flags(packed["occupied"], 1 << quotient_bits))[runs].astype(np.uint64)
    counts = np.ones(len(stored), dtype=np.int64)
    counts[_flags(packed["repeated"], len(stored))] = np.frombuffer(packed["counters"], "<i8")
    top = np.uint64(range_number << (64 - range_bits) if range_bits else 0)
    return top | (quotients << np.uint64(rest)) | remainders.view("<u8").ravel(), counts


def merge_counts(prints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct fingerprints with the sums of their counts."""
    order = np.argsort(prints, kind="stable")
    prints, counts = prints[order], counts[order]
    first = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])) if len(prints) else np.empty(0, np.int64)
    return prints[first], np.add.reduceat(counts, first) if len(first) else counts


def repeated_fingerprints(rows: DataFrame, rows_per_range: int = RANGE_ROWS) -> DataFrame:
    """``fingerprint`` of every value that ``rows.fingerprint`` (a long) holds more than once."""
    range_bits = (rows.count() // rows_per_range).bit_length()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.asarray(batch.column(0)).view(np.uint64) for batch in batches]
        if not sum(map(len, found)):
            return
        prints, counts = np.unique(np.concatenate(found), return_counts=True)
        ranges = prints >> np.uint64(64 - range_bits) if range_bits else np.zeros(len(prints), np.uint64)
        starts = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1]))
        for at, end in zip(starts, np.append(starts[1:], len(prints))):
            packed = pack_filter(prints[at:end], counts[at:end], range_bits)
            yield pa.RecordBatch.from_pylist([{"range": int(ranges[at])} | packed], _ARROW_FILTER)

    def merge(key: tuple, filters: pa.Table) -> pa.Table:
        parts = [unpack_filter(row, key[0].as_py(), range_bits) for row in filters.to_pylist()]
        prints, counts = merge_counts(*(np.concatenate(column) for column in zip(*parts)))
        return pa.table({"fingerprint": prints[counts > 1].view(np.int64)})

    filters = rows.select("fingerprint").mapInArrow(build, _FILTER_SCHEMA)
    return filters.groupBy("range").applyInArrow(merge, "fingerprint long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """The group of equal texts of every row of ``docs`` (``doc_id, text``; other columns are ignored).

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input row. Of equal texts
    the row with the largest ``doc_id`` stays and ``keep_id`` is its id. Exactly one row of a group has
    ``kept``, also when rows share an id. Rows without an id come before all others, so one of them
    stays only if the group has no id at all; ``keep_id`` is null then. A null text counts as empty.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_row_key(texts.select("doc_id", F.xxhash64("text").alias("fingerprint"),
                                     F.unhex(F.sha2("text", 256)).alias("digest")), "row")
    # Stored, so that its size is known before the texts are read again.
    stored = fresh_path(spark, "repeated-fingerprints")
    repeated_fingerprints(rows).write.parquet(stored)
    suspects = texts.select("text").join(spark.read.parquet(stored), F.xxhash64("text") == F.col("fingerprint"), "left_semi")
    # Grouping by the text itself compares all bytes; equal texts of one task travel once.
    equal = suspects.groupBy("text").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1").select(
        F.unhex(F.sha2("text", 256)).alias("digest"), "group_size")
    last = F.max(F.struct("doc_id", "row")).alias("last")
    groups = rows.join(equal, "digest").groupBy("digest", "group_size").agg(last)
    return rows.join(groups, "digest", "left").select(
        "doc_id", F.when(F.col("last").isNull(), F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("last.row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among the texts of the ``documents`` table."""
    return exact_duplicates(read_table(spark, folder, "documents"))
