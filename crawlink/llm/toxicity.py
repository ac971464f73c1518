"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

A text is the set of its words, neighbouring word pairs and pairs with one word between, hashed to
2**20 numbers. The weights are learned with FTRL-proximal: every coordinate has its own learning
rate, and the L1 term keeps those at zero that never gather enough evidence. What remains is a
small table that goes to every task with the scoring function.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlink.llm.training import TRAINING_ROWS, held_out, training_texts
from crawlink.llm.words import LETTERS_AND_DIGITS, mix, text_groups, word_hashes
from crawlink.session import ship_by_value
from crawlink.sources.tables import read_table

ship_by_value(__name__)

HASH_BITS = 20
EPOCHS = 5
ALPHA, BETA, L1, L2 = 1.0, 1.0, 6.0, 0.0


def _features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Distinct feature numbers of each text."""
    hashes, bounds = word_hashes(texts, LETTERS_AND_DIGITS)
    single = (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int32)

    def pairs(gap: int) -> np.ndarray:
        first, second = hashes[: max(0, len(hashes) - gap)], hashes[gap:]
        return (mix(first * np.uint64(3) + second + np.uint64(gap)) >> np.uint64(64 - HASH_BITS)).astype(np.int32)

    next_word, skip_word = pairs(1), pairs(2)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        found = np.sort(np.concatenate((single[a:b], next_word[a : max(a, b - 1)], skip_word[a : max(a, b - 2)])))
        yield found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) else found


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in text_groups(batch.column("text")):
            rows = [f.tobytes() for f in _features(batch.column("text")[group])]
            yield pa.record_batch({"doc_id": batch.column("doc_id")[group], "label": batch.column("label")[group],
                                   "features": pa.array(rows, pa.binary())})


def fit_ftrl(examples: list[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights for each feature number; the last one is the bias, which has no L1 term."""
    size = 1 << HASH_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(i: np.ndarray) -> np.ndarray:
        l1 = np.where(i == size, 0.0, L1)
        return np.where(np.abs(z[i]) <= l1, 0.0, (np.sign(z[i]) * l1 - z[i]) / ((BETA + np.sqrt(n[i])) / ALPHA + L2))

    for _ in range(epochs):
        for features, label in examples:
            i = np.append(features, size)
            w = weights(i)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            rate = (np.sqrt(n[i] + error * error) - np.sqrt(n[i])) / ALPHA
            z[i] += error - rate * w
            n[i] += error * error
    return weights(np.arange(size + 1))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in batches:
        for features, label in zip(batch.column("features").to_pylist(), batch.column("label").to_pylist()):
            examples.append((np.frombuffer(features, np.int32), label))
    if examples:
        weights = fit_ftrl(examples)
        used = np.flatnonzero(weights)
        yield pa.record_batch({"feature": pa.array(used, pa.int64()), "weight": pa.array(weights[used])})


def toxicity_weights(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> dict[int, float]:
    """Non-zero weights learned from at most ``rows`` labelled documents, in one task."""
    featured = training_texts(docs, labels, "toxic", rows).mapInArrow(
        _feature_rows, "doc_id long, label int, features binary")
    ordered = featured.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "label", "features")
    learned = ordered.select("label", "features").mapInArrow(_train, "feature long, weight double")
    return {r.feature: r.weight for r in learned.collect()}


def toxicity_score(weights: dict[int, float]) -> Callable[[str], Column]:
    """Column function from a text to its score from 0 to 1, higher for toxic texts.

    A null or empty text gets the score of a text without features. Without weights (no labelled
    rows) every score is 0.
    """
    used = np.array(sorted(weights), dtype=np.int64)
    values = np.array([weights[k] for k in used.tolist()], dtype=np.float32)
    known = bool(weights)

    def score(texts: pa.Array) -> pa.Array:
        table = np.zeros((1 << HASH_BITS) + 1, dtype=np.float32)
        table[used] = values
        out = []
        for group in text_groups(texts):
            out += [float(table[f].sum()) + float(table[-1]) for f in _features(texts[group])]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(out, dtype=float), -30, 30))) if known else np.zeros(len(out)))

    return F.arrow_udf(score, "double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document of ``documents``, learned from ``labels``.

    Returns ``doc_id, held_out, score, predicted``; a score of 0.5 or more predicts a toxic text.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    weights = toxicity_weights(docs, read_table(spark, folder, "labels"))
    return docs.withColumn("score", toxicity_score(weights)("text")).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
