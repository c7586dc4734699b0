"""Boosted decision trees and calibration for bounded training samples."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BINS = 32


class Tree(NamedTuple):
    """A complete binary tree: node i has the children 2i + 1 (<=) and 2i + 2 (>)."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray


def bin_edges(column: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Up to ``bins - 1`` increasing values that cut a feature into even bins."""
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(column) else np.zeros(1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def fit_trees(
    features: np.ndarray, labels: np.ndarray, rounds: int = 60, depth: int = 3, rate: float = 0.2, ridge: float = 2.0
) -> list[Tree]:
    """Trees whose summed values are the log odds of label 1."""
    n, width = features.shape
    edges = [bin_edges(features[:, j]) for j in range(width)]
    binned = np.stack([np.searchsorted(e, features[:, j]) for j, e in enumerate(edges)], 1) if n else np.zeros((0, width), int)
    start = log_odds(labels)
    trees = [Tree(np.zeros(0, int), np.zeros(0), np.array([start]))]
    total, inner = np.full(n, start), 2**depth - 1
    for _ in range(rounds if 0 < labels.sum() < n else 0):
        p = sigmoid(total)
        slope, bend = labels - p, p * (1 - p)
        feature, threshold, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(n, int)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            best, cut = np.full(count, 1e-6), np.full(count, -1)
            for j in range(width):
                cell = (node - first) * BINS + binned[:, j]
                s = np.bincount(cell, slope, count * BINS).reshape(count, BINS).cumsum(1)
                b = np.bincount(cell, bend, count * BINS).reshape(count, BINS).cumsum(1)
                rest, left = s[:, -1:] - s, s**2 / (b + ridge)
                gain = left + rest**2 / (b[:, -1:] - b + ridge) - s[:, -1:] ** 2 / (b[:, -1:] + ridge)
                at = gain[:, : len(edges[j])].argmax(1)
                value = gain[np.arange(count), at]
                better = value > best
                best[better], cut[better] = value[better], at[better]
                feature[first : first + count][better] = j
                threshold[first : first + count][better] = edges[j][at[better]]
            known = cut[node - first]
            right = (known >= 0) & (binned[np.arange(n), feature[node]] > known)
            node = 2 * node + 1 + right
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
        total += value[leaf]
        trees.append(Tree(feature, threshold, value))
    return trees


def tree_scores(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """The log odds of each row."""
    total, rows = np.zeros(len(features)), np.arange(len(features))
    for tree in trees:
        node = np.zeros(len(features), int)
        while len(tree.feature) and len(node) and node[0] < len(tree.feature):
            node = 2 * node + 1 + (features[rows, tree.feature[node]] > tree.threshold[node])
        total += tree.value[node - len(tree.feature)]
    return total


class Calibration(NamedTuple):
    """Probabilities at increasing scores, joined by straight lines."""

    scores: np.ndarray
    chances: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.chances)


def isotonic(scores: np.ndarray, labels: np.ndarray) -> Calibration:
    """The increasing fit of labels to scores, by pooling adjacent violators."""
    order = np.argsort(scores, kind="stable")
    blocks: list[tuple[float, float, float]] = [(-30.0, 0.0, 1.0)]  # score sum, label sum, rows
    for score, label in [*zip(scores[order].tolist(), labels[order].tolist()), (30.0, 1.0)]:
        block = (score, float(label), 1.0)
        while blocks and blocks[-1][1] * block[2] >= block[1] * blocks[-1][2]:
            block = tuple(a + b for a, b in zip(blocks.pop(), block))
        blocks.append(block)
    total, hits, rows = np.array(blocks).T
    return Calibration(total / rows, hits / rows)
