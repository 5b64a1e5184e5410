"""Text quality by a linear classifier on naive Bayes features.

A text is the set of its character trigrams and of its immediate word
repetitions. Each indicator is scaled by the log ratio of its frequency in good
and in bad texts; on these a linear hinge-loss model is fitted by dual
coordinate descent. A logistic curve fitted to held-back margins turns a margin
into the probability of label 1.

The model is learned from at most ``max_rows`` labelled documents, chosen by a
hash of their id; scoring covers every whole text.

Defined results: null and empty texts are scored by the model's bias alone;
repeated labels of a document count as the highest; without labels of both kinds
every score is the share of label 1, or 0.5 without labels; repeated rows each
return a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.llm.perplexity_rules import SYMBOLS, trigrams
from barforge.llm.words import Chunk, distinct, word_chunks

FEATURES = SYMBOLS**3 + 2
DOUBLED, TRIPLED = SYMBOLS**3, SYMBOLS**3 + 1
MAX_ROWS = 10_000
THRESHOLD = 0.3


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the documents of one fold of ``folds``, which no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def row_features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of all rows after one another, and where each row's begin."""
    rows = np.repeat(np.arange(len(chunk)), np.diff(chunk.offsets))
    keys = [rows * FEATURES + trigrams(chunk.data, chunk.offsets)]
    word_rows, words = chunk.row_of_word(), chunk.hashes
    double = np.flatnonzero((words[1:] == words[:-1]) & (word_rows[1:] == word_rows[:-1]))
    triple = double[:-1][np.diff(double) == 1]
    triple = triple[word_rows[triple] == word_rows[np.minimum(triple + 2, len(words) - 1)]]
    keys += [word_rows[double] * FEATURES + DOUBLED, word_rows[triple] * FEATURES + TRIPLED]
    found = distinct(np.concatenate(keys))
    return found % FEATURES, np.searchsorted(found, np.arange(len(chunk) + 1) * FEATURES)


@dataclass
class Classifier:
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margins(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.diff(np.append(0.0, np.cumsum(self.weights[features], dtype=np.float64))[bounds])
        return sums / np.sqrt(np.maximum(np.diff(bounds), 1)) + self.bias

    def scores(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(features, bounds) + self.shift, -500, 500)))


def log_count_ratio(texts: list[np.ndarray], good: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    counts = [np.bincount(np.concatenate([t for t, g in zip(texts, good) if g == side] or [np.zeros(0, int)]),
                          minlength=FEATURES) + smoothing for side in (True, False)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def fit_margins(texts: list[np.ndarray], good: np.ndarray, penalty: float = 1.0,
                rounds: int = 12) -> tuple[np.ndarray, float]:
    """Weights of the plain indicators and the bias: hinge loss, dual coordinate descent."""
    ratio = log_count_ratio(texts, good)
    rows = [ratio[t] / np.sqrt(max(len(t), 1)) for t in texts]
    squares = [float(r @ r) + 1.0 for r in rows]
    signs = np.where(good, 1.0, -1.0)
    duals, weights, bias = np.zeros(len(texts)), np.zeros(FEATURES), 0.0
    order = np.random.default_rng(7)
    for _ in range(rounds):
        for i in order.permutation(len(texts)):
            slack = 1 - signs[i] * (weights[texts[i]] @ rows[i] + bias)
            new = min(max(duals[i] + slack / squares[i], 0.0), penalty)
            if new != duals[i]:
                step = (new - duals[i]) * signs[i]
                weights[texts[i]] += step * rows[i]
                bias += step
                duals[i] = new
    return weights * ratio, bias


def fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through margins, by Newton steps on smoothed targets."""
    up, down = good.sum(), (~good).sum()
    target = np.where(good, (up + 1) / (up + 2), 1 / (down + 2))
    x, theta = np.c_[margins, np.ones(len(margins))], np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (target - p))
        theta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(theta[0]), 0.0), float(theta[1])


def fit(texts: list[np.ndarray], labels: np.ndarray) -> Classifier:
    good = labels == 1
    if good.all() or not good.any():
        share = (good.mean() * len(good) + 0.5) / (len(good) + 1) if len(good) else 0.5
        return Classifier(np.zeros(FEATURES, np.float32), 0.0, 1.0, float(np.log(share / (1 - share))))
    fold, margins = np.arange(len(texts)) % 2, np.zeros(len(texts))
    for k in (0, 1):
        rest = np.flatnonzero(fold != k)
        weights, bias = fit_margins([texts[i] for i in rest], good[rest])
        for i in np.flatnonzero(fold == k):
            margins[i] = weights[texts[i]].sum() / np.sqrt(max(len(texts[i]), 1)) + bias
    weights, bias = fit_margins(texts, good)
    return Classifier(weights.astype(np.float32), bias, *fit_curve(margins, good))


def learn(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> Classifier:
    """Fit on the labelled documents outside the held-out fold; ``labels`` has ``doc_id`` and ``quality``."""
    chosen = (labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id")
              .agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for chunk in word_chunks(batch.column(1)):
                features, bounds = row_features(chunk)
                found += [features[a:b].astype(np.int32).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["quality", "features"])

    sample = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .orderBy(F.xxhash64("doc_id"), F.xxhash64("text")).limit(max_rows)
              .select(F.col("quality").cast("int").alias("quality"), "text")
              .mapInArrow(read, "quality int, features binary").toArrow())
    texts = [np.frombuffer(f, np.int32) for f in sample["features"].to_pylist()]
    return fit(texts, sample["quality"].to_numpy())


def score_quality(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS,
                  threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(learn(documents, labels, max_rows))
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = [model.scores(*row_features(chunk)) for chunk in word_chunks(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                ["doc_id", "score"])

    return (documents.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
