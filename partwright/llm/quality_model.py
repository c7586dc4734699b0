"""Quality scores by a generalised additive model with pairwise interactions.

Each feature, and each of a few pairs of features, has a lookup table over its
bins. Boosting visits the tables in turn and adds a shallow tree's step
function to each. A score is the sum of one entry per table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partwright.llm.boosting import BINS, bin_edges, log_odds, sigmoid
from partwright.llm.labelled import TRAINING_ROWS, training_documents
from partwright.llm.surface import surface_features
from partwright.llm.words import SPACED, find_words, text_slices

CYCLES = 150
RATE = 0.15
RIDGE = 2.0
PAIRS = 6
COARSE = 4  # bins of a feature that share an entry of a pair's table


class AdditiveModel(NamedTuple):
    """``tables[j]`` belongs to feature j, ``pair_tables[(i, j)]`` to a pair."""

    start: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pair_tables: dict[tuple[int, int], np.ndarray]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The chance of label 1 of each row."""
        bins = _bins(self.edges, features)
        total = self.start + sum(table[bins[:, j]] for j, table in enumerate(self.tables))
        for (i, j), table in self.pair_tables.items():
            total = total + table[_cell(bins, i, j)]
        return sigmoid(total)


def _bins(edges: list[np.ndarray], features: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, features[:, j]) for j, e in enumerate(edges)], 1)


def _cell(bins: np.ndarray, i: int, j: int) -> np.ndarray:
    return bins[:, i] // COARSE * (BINS // COARSE) + bins[:, j] // COARSE


def _steps(slope: np.ndarray, bend: np.ndarray) -> np.ndarray:
    """The step function of a tree with up to four leaves over ordered bins."""
    cuts = [0, len(slope)]
    s, b = np.append(0, slope.cumsum()), np.append(0, bend.cumsum())
    for _ in range(3):
        best, at = 1e-9, None
        for a, z in zip(cuts, cuts[1:]):
            middle = np.arange(a + 1, z)
            left, right = s[middle] - s[a], s[z] - s[middle]
            gain = left**2 / (b[middle] - b[a] + RIDGE) + right**2 / (b[z] - b[middle] + RIDGE) - (s[z] - s[a]) ** 2 / (b[z] - b[a] + RIDGE)
            if len(gain) and gain.max() > best:
                best, at = gain.max(), int(middle[gain.argmax()])
        if at is None:
            break
        cuts = sorted([*cuts, at])
    sizes = np.diff(cuts)
    return np.repeat((s[cuts[1:]] - s[cuts[:-1]]) / (b[cuts[1:]] - b[cuts[:-1]] + RIDGE), sizes)


def fit_additive(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Feature tables first, then tables of the pairs that explain most of the rest."""
    n, width = features.shape
    edges = [bin_edges(features[:, j]) for j in range(width)]
    start, tables = log_odds(labels), np.zeros((width, BINS))
    if not 0 < labels.sum() < n:
        return AdditiveModel(start, edges, tables, {})
    bins, total = _bins(edges, features), np.full(n, start)
    for _ in range(CYCLES):
        for j in range(width):
            p = sigmoid(total)
            step = RATE * _steps(np.bincount(bins[:, j], labels - p, BINS), np.bincount(bins[:, j], p * (1 - p), BINS))
            tables[j] += step
            total += step[bins[:, j]]
    size = (BINS // COARSE) ** 2

    def newton(i: int, j: int) -> tuple[float, np.ndarray, np.ndarray]:
        p, cell = sigmoid(total), _cell(bins, i, j)
        slope, bend = np.bincount(cell, labels - p, size), np.bincount(cell, p * (1 - p), size) + RIDGE
        return float((slope**2 / bend).sum()), slope / bend, cell

    chosen = sorted(combinations(range(width), 2), key=lambda pair: -newton(*pair)[0])[:PAIRS]
    pair_tables = {pair: np.zeros(size) for pair in chosen}
    for _ in range(CYCLES // 5):
        for pair in chosen:
            _, step, cell = newton(*pair)
            pair_tables[pair] += RATE * step
            total += RATE * step[cell]
    return AdditiveModel(start, edges, tables, pair_tables)


def _features(column: pa.Array) -> np.ndarray:
    parts = [surface_features(texts, find_words(texts, SPACED)) for texts in text_slices(column)]
    return np.concatenate(parts)


def train_quality_model(docs: DataFrame, labels: DataFrame, learnable: Column, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """A model of ``labels.quality`` from about ``rows`` labelled documents."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch({"label": batch["label"], "features": pa.array(list(_features(batch["text"])), pa.list_(pa.float64()))})

    sample = training_documents(docs, labels, "quality", learnable, rows).mapInArrow(measure, "label int, features array<double>")
    found = sample.toArrow().sort_by("label")
    if not found.num_rows:
        return fit_additive(np.zeros((0, len(_features(pa.array([""]))[0]))), np.zeros(0))
    features = np.array(found["features"].to_pylist())
    order = np.lexsort([*features.T, found["label"].to_numpy()])
    return fit_additive(features[order], found["label"].to_numpy()[order].astype(float))


def quality_scores(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id, score`` of each row's whole text; null counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(model.scores(_features(batch["text"])))})

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(score, "doc_id long, score double")
