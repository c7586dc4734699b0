"""Surface features of texts: shares of characters and words, without a lexicon."""

from __future__ import annotations

import numpy as np

from partwright.llm.words import Texts, Words

_CLASSES = {
    "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": "0123456789",
    "stops": ".,;:",
    "shouts": "!?",
    "symbols": "#*$%&|<>=_~^{}[]\\/@+",
    "quotes": "\"'()-",
    "lines": "\n",
}
SURFACE_FEATURES = (*_CLASSES, "word_length", "log_words", "distinct_words", "repeated_neighbours", "repeated_pairs", "top_word")


def surface_features(texts: Texts, words: Words) -> np.ndarray:
    """One row of ``SURFACE_FEATURES`` per text; a text without words has zeros."""
    rows = len(texts.bounds) - 1
    count = np.diff(words.first)
    least = np.maximum(count, 1)
    out = np.zeros((rows, len(SURFACE_FEATURES)))
    for j, characters in enumerate(_CLASSES.values()):
        inside = np.zeros(256, bool)
        inside[[ord(c) for c in characters]] = True
        found = np.flatnonzero(inside[texts.data])
        out[:, j] = np.diff(np.searchsorted(found, texts.bounds)) / least
    j = len(_CLASSES)
    letters = np.append(0, np.cumsum(words.ends - words.starts))
    out[:, j] = np.diff(letters[words.first]) / least
    out[:, j + 1] = np.log1p(count)
    for i, (a, b) in enumerate(zip(words.first.tolist(), words.first[1:].tolist())):
        if b > a:
            own = words.hashes[a:b]
            _, times = np.unique(own, return_counts=True)
            pairs = own[1:] * np.uint64(3) + own[:-1]
            out[i, j + 2 :] = (
                len(times) / (b - a), (own[1:] == own[:-1]).sum() / (b - a),
                1 - len(np.unique(pairs)) / max(len(pairs), 1), times.max() / (b - a),
            )
    return out
