"""Toxicity scores by boosted trees over lexicon densities and surface features.

The lexicon is learned: word stems, in any language, that toxic training
documents hold far more often than others. Digits that stand for letters are
read as those letters, so disguised words still match.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partwright.llm.boosting import Calibration, Tree, fit_trees, isotonic, tree_scores
from partwright.llm.labelled import TRAINING_ROWS, training_documents
from partwright.llm.surface import surface_features
from partwright.llm.words import Texts, Words, alphabet, find_words, text_slices

#: Bytes of a stem: the start of a word, or a whole word if it is shorter.
STEM_BYTES = (4, 5, 6, 8)
#: A lexicon stem stands in this share of toxic training documents at least,
#: and this many times more often in them than in others.
MIN_SUPPORT = 0.01
MIN_RATIO = 15
#: Words between an address and a lexicon word that still count as directed.
REACH = 5

#: Second-person pronouns in English, German, French, Spanish, Italian and Portuguese.
ADDRESSES = "you your yours yourself du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos tú ti tus usted ustedes você voi"
#: Digits and signs that stand for letters.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

_WORDS = alphabet(" \t\n\v\f\r.,;:!?\"'()-")
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[ord("A") : ord("Z") + 1] += np.uint64(32)
_PLAIN = _FOLD.copy()
for _sign, _letter in DISGUISES.items():
    _FOLD[ord(_sign)] = ord(_letter)


class ToxicityModel(NamedTuple):
    lexicon: np.ndarray
    trees: list[Tree]
    calibration: Calibration


def _stems(texts: Texts, words: Words) -> np.ndarray:
    """One column per stem size: the folded first bytes of each word as a number."""
    code, columns = np.zeros(len(words.starts), np.uint64), []
    last = max(len(texts.data) - 1, 0)
    for k in range(max(STEM_BYTES)):
        at = words.starts + k
        byte = np.where(at < words.ends, _FOLD[texts.data[np.minimum(at, last)]], np.uint64(0))
        code = code | (byte << np.uint64(8 * k))
        if k + 1 in STEM_BYTES:
            columns.append(code)
    return np.stack(columns, 1)


def _addresses() -> np.ndarray:
    data = np.frombuffer(ADDRESSES.encode(), np.uint8)
    return np.unique(find_words(Texts(0, data, np.array([0, len(data)])), _WORDS).hashes)


def _features(column: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    parts, addresses = [], _addresses()
    for texts in text_slices(column):
        words = find_words(texts, _WORDS)
        hit = np.isin(_stems(texts, words), lexicon).any(1)
        addressed = np.flatnonzero(np.isin(words.hashes, addresses))
        hits = np.flatnonzero(hit)
        n, least = np.diff(words.first), np.maximum(np.diff(words.first), 1)
        disguised = np.append(0, np.cumsum((_FOLD != _PLAIN)[texts.data]))
        within = np.diff(np.searchsorted(hits, words.first))
        row = np.searchsorted(words.first, hits, "right") - 1
        near = np.zeros(len(hits), bool)
        for way in (addressed[np.maximum(np.searchsorted(addressed, hits) - 1, 0)], addressed[np.minimum(np.searchsorted(addressed, hits), len(addressed) - 1)]) if len(addressed) else ():
            near |= (abs(way - hits) <= REACH) & (way >= words.first[row]) & (way < words.first[row + 1])
        hidden = disguised[words.ends[hits]] > disguised[words.starts[hits]]
        own = np.stack([
            within, within / least, np.bincount(row, near, len(n)) / np.maximum(within, 1), np.bincount(row, hidden, len(n)),
            np.diff(disguised[texts.bounds]) / least, np.log1p(n),
        ], 1)
        parts.append(np.concatenate([own, surface_features(texts, words)], 1))
    return np.concatenate(parts)


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents of each fold a stem stands."""
    for batch in batches:
        group = batch["label"].to_numpy() * 2 + batch["fold"].to_numpy()
        for texts in text_slices(batch["text"]):
            words = find_words(texts, _WORDS)
            stems = _stems(texts, words)
            for g in range(4):
                rows = np.flatnonzero(group[texts.first_row : texts.first_row + len(texts.bounds) - 1] == g)
                found = [np.unique(stems[words.first[i] : words.first[i + 1]]) for i in rows]
                if found:
                    stem, n = np.unique(np.concatenate(found), return_counts=True)
                    yield pa.record_batch({"stem": pa.array(stem.view(np.int64)), "kind": pa.array(np.full(len(stem), g, np.int32)), "n": pa.array(n)})


def _lexicon(counts: list, totals: np.ndarray, folds: tuple[int, ...]) -> np.ndarray:
    """The stems typical of toxic documents in the given folds."""
    toxic, clean = sum(totals[2 + f] for f in folds), sum(totals[f] for f in folds)
    found = []
    for row in counts:
        t, c = sum(row[3 + f] for f in folds), sum(row[1 + f] for f in folds)
        if t >= max(2, MIN_SUPPORT * toxic) and (t / toxic) > MIN_RATIO * (c + 0.1) / max(clean, 1):
            found.append(row[0])
    return np.array(found, np.int64).view(np.uint64)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, learnable: Column, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model of ``labels.toxic`` from about ``rows`` labelled documents.

    Trees learn from documents whose lexicon comes from the other fold, and the
    calibration from trees of the other fold, so neither trusts what it has seen.
    """
    sample = training_documents(docs, labels, "toxic", learnable, rows)
    totals = np.zeros(4)
    for row in sample.groupBy((F.col("label") * 2 + F.col("fold")).alias("kind")).count().collect():
        totals[row["kind"]] = row["count"]
    kinds = [F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in range(4)]
    counts = sample.mapInArrow(_stem_counts, "stem long, kind int, n long").groupBy("stem").agg(*kinds)
    support = F.greatest(F.lit(2), F.lit(MIN_SUPPORT / 2 * float(totals[2:].sum())))
    shares = (F.col("n2") + F.col("n3")) * (float(totals[:2].sum()) + 1) > (F.col("n0") + F.col("n1")) * (MIN_RATIO / 2 * float(totals[2:].sum()))
    # Few stems have this support: under 2 / MIN_SUPPORT times those of a usual toxic document.
    counts = counts.where((F.col("n2") + F.col("n3") >= support) & shares).orderBy("stem").collect()
    folds = [_lexicon(counts, totals, (f,)) for f in (0, 1)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                fold = batch["fold"].to_numpy()
                both = [_features(batch["text"], folds[1 - f]) for f in (0, 1)]
                features = np.where(fold[:, None] == 0, both[0], both[1])
                yield pa.record_batch({"label": batch["label"], "fold": batch["fold"], "features": pa.array(list(features), pa.list_(pa.float64()))})

    found = sample.mapInArrow(measure, "label int, fold int, features array<double>").toArrow()
    width = len(_features(pa.array([""]), folds[0])[0])
    features = np.array(found["features"].to_pylist()).reshape(-1, width)
    label, fold = found["label"].to_numpy().astype(float), found["fold"].to_numpy()
    order = np.lexsort([*features.T, fold, label])
    features, label, fold = features[order], label[order], fold[order]
    unseen = np.zeros(len(label))
    for f in (0, 1):
        unseen[fold == f] = tree_scores(fit_trees(features[fold != f], label[fold != f]), features[fold == f])
    return ToxicityModel(_lexicon(counts, totals, (0, 1)), fit_trees(features, label), isotonic(unseen, label))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` of each row's whole text; null counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.calibration(tree_scores(model.trees, _features(batch["text"], model.lexicon)))
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(scores)})

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(score, "doc_id long, score double")
