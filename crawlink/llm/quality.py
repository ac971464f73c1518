"""Text quality by a generalised additive model with pairwise interactions.

Each text is described by a few measures of its form: length, shares of character kinds, repeated
words and phrases. Every measure is cut into bins. Boosting visits the measures in turn and fits a
tree of three leaves to what is still unexplained; a tree on one measure only moves the entries of
that measure's lookup table, so the sum of all trees is one table per measure. Then the pairs of
measures that explain most of the rest get tables of their own. Scoring is a lookup and an
addition per table, and each table can be read as the effect of its measure.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlink.llm.training import TRAINING_ROWS, held_out, training_texts
from crawlink.llm.words import LETTERS_AND_DIGITS, shingle_sets, text_groups, word_hashes
from crawlink.session import ship_by_value
from crawlink.sources.tables import read_table

ship_by_value(__name__)

BINS = 32
PAIR_BINS = 8
PAIRS = 5
ROUNDS = 150
PAIR_ROUNDS = 50
LEARNING_RATE = 0.1
KINDS = ("upper", "lower", "digit", "space", "line end", "sentence mark", "exclamation", "bar", "symbol", "beyond ASCII")
MEASURES = ("log words", "letters per word", "distinct words", "distinct phrases", *KINDS)


def _kinds() -> np.ndarray:
    kind = np.full(256, 8, dtype=np.int64)
    for b in range(128):
        c = chr(b)
        kind[b] = (0 if c.isupper() else 1 if c.islower() else 2 if c.isdigit() else 4 if c == "\n" else 3 if c.isspace()
                   else 5 if c in ".,;:?'\"()-" else 6 if c == "!" else 7 if c == "|" else 8)
    kind[128:] = 9
    return kind


_KIND = _kinds()


def measures(texts: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` per text; a null or empty text has zeros."""
    hashes, bounds = word_hashes(texts, LETTERS_AND_DIGITS)
    counts = np.diff(bounds)
    distinct = np.array([len(s) for s in shingle_sets(hashes, bounds, 1)])
    phrases = np.array([len(s) for s in shingle_sets(hashes, bounds, 3)])
    encoded = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = encoded.buffers()
    ends = np.frombuffer(offsets, np.int64)[encoded.offset : encoded.offset + len(encoded) + 1]
    sizes = np.diff(ends)
    shares = np.zeros((len(texts), len(KINDS)))
    if ends[-1] > ends[0]:
        kinds = _KIND[np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]]
        owner = np.repeat(np.arange(len(texts)) * len(KINDS), sizes)
        shares = np.bincount(owner + kinds, minlength=shares.size).reshape(shares.shape) / np.maximum(sizes, 1)[:, None]
    letters = sizes * (shares[:, 0] + shares[:, 1] + shares[:, 9])
    words = np.maximum(counts, 1)
    return np.column_stack((np.log1p(counts), letters / words, distinct / words, phrases / np.maximum(counts - 2, 1), shares))


def _leaves(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Values of a three-leaf tree over the bins of one measure, and how much it explains."""
    def gain(g, h):
        return g * g / (h + 1.0)

    def best_cut(a: int, b: int) -> tuple[float, int]:
        g, h = np.cumsum(gradient[a:b]), np.cumsum(weight[a:b])
        if b - a < 2:
            return 0.0, b
        gains = gain(g[:-1], h[:-1]) + gain(g[-1] - g[:-1], h[-1] - h[:-1]) - gain(g[-1], h[-1])
        i = int(np.argmax(gains))
        return float(gains[i]), a + i + 1

    n = len(gradient)
    first, cut = best_cut(0, n)
    second, cut2 = max(best_cut(0, cut), best_cut(cut, n))
    edges = sorted({0, cut, cut2, n})
    values = np.zeros(n)
    for a, b in zip(edges[:-1], edges[1:]):
        values[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + 1.0)
    return values, first + second


@dataclass
class AdditiveModel:
    """Lookup tables over binned measures, and over pairs of coarsely binned ones."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def scores(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for i, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, i], side="right")]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[i], x[:, i], side="right"),
                           np.searchsorted(self.coarse[j], x[:, j], side="right")]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _pair_leaves(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Four-leaf tree over a grid: one cut across the rows, then one in each half."""
    best, values = -1.0, np.zeros_like(g)
    for cut in range(1, len(g)):
        halves, total = np.zeros_like(g), 0.0
        for rows in (slice(0, cut), slice(cut, None)):
            leaf, gained = _leaves(g[rows].sum(axis=0), h[rows].sum(axis=0))
            halves[rows], total = leaf, total + gained
        if total > best:
            best, values = total, halves
    return values, best


def fit_additive_model(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fit the tables to measures ``x`` and labels ``y`` (0 or 1)."""
    def cuts(n: int) -> list[np.ndarray]:
        return [np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) for c in x.T]

    edges, coarse = cuts(BINS), cuts(PAIR_BINS)
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], coarse, {})
    bins = [np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T)]
    total = np.full(len(y), model.base)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for b, table in zip(bins, model.tables):
            g, h = residual()
            step = LEARNING_RATE * _leaves(np.bincount(b, g, len(table)), np.bincount(b, h, len(table)))[0]
            table += step
            total += step[b]

    rough = [np.searchsorted(e, c, side="right") for e, c in zip(coarse, x.T)]

    def grid(i: int, j: int) -> tuple[np.ndarray, float]:
        shape = (len(coarse[i]) + 1, len(coarse[j]) + 1)
        g, h = residual()
        cell = rough[i] * shape[1] + rough[j]
        return _pair_leaves(*(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (g, h)))

    ranked = sorted(combinations(range(x.shape[1]), 2), key=lambda p: -grid(*p)[1])
    for _ in range(PAIR_ROUNDS):
        for i, j in ranked[:PAIRS]:
            step = LEARNING_RATE * grid(i, j)[0]
            model.pairs[i, j] = model.pairs.get((i, j), 0) + step
            total += step[rough[i], rough[j]]
    return model


def _measure_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in text_groups(batch.column("text")):
            rows = [r.tobytes() for r in measures(batch.column("text")[group])]
            yield pa.record_batch({"doc_id": batch.column("doc_id")[group], "label": batch.column("label")[group],
                                   "measures": pa.array(rows, pa.binary())})


def quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel | None:
    """Model fitted on at most ``rows`` labelled documents (about 100 bytes each are collected);
    None if there is no labelled document."""
    measured = training_texts(docs, labels, "quality", rows).mapInArrow(
        _measure_rows, "doc_id long, label int, measures binary").collect()
    if not measured:
        return None
    measured.sort(key=lambda r: (r.doc_id, r.label, r.measures))
    x = np.frombuffer(b"".join(r.measures for r in measured)).reshape(len(measured), -1)
    return fit_additive_model(x, np.array([r.label for r in measured], dtype=float))


def quality_score(model: AdditiveModel | None) -> Callable[[str], Column]:
    """Column function from a text to its score from 0 to 1, higher for good texts.

    A null text scores as an empty one. Without a model every score is 1, so that nothing is
    rejected for want of labels.
    """
    def score(texts: pa.Array) -> pa.Array:
        if model is None or not len(texts):
            return pa.array(np.ones(len(texts)))
        return pa.array(np.concatenate([model.scores(measures(texts[g])) for g in text_groups(texts)]))

    return F.arrow_udf(score, "double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document of ``documents``, learned from ``labels``.

    Returns ``doc_id, held_out, score, predicted``. Losing a good text costs more than keeping a
    poor one, so a score of 0.3 or more already predicts a good text.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality_model(docs, read_table(spark, folder, "labels"))
    return docs.withColumn("score", quality_score(model)("text")).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
