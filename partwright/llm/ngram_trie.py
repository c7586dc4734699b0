"""A trie of word n-grams in compact levels.

Level k holds the n-grams of k words, words being numbers, in order. A node's
children are a run of the next level: the runs' starts increase, so they are
kept as an Elias-Fano sequence. An entry has its last word, a quantised
probability of that word after the others, and a quantised backoff weight.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

ORDER = 3
STEPS_PER_DIGIT = 1000
DISCOUNT = 0.5


class EliasFano(NamedTuple):
    """A non-decreasing sequence: low bits as they are, high bits in unary."""

    shift: int
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n, top = len(values), int(values[-1]) if len(values) else 0
        shift = min(max((top // max(n, 1)).bit_length() - 1, 0), 16)
        bits = np.zeros(((top >> shift) + n + 64) // 64 * 64, np.uint8)
        bits[(values >> shift) + np.arange(n)] = 1
        ones = np.append(0, bits.reshape(-1, 64).sum(1).cumsum())[:-1]
        low = (values & ((1 << shift) - 1)).astype(np.uint16 if shift > 8 else np.uint8)
        return cls(shift, low, np.packbits(bits).reshape(-1, 8), ones.astype(np.uint32))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        block = np.searchsorted(self.ones_before, at, "right") - 1
        ones = np.cumsum(np.unpackbits(self.high[block], axis=1), axis=1, dtype=np.uint8)
        place = (ones <= (at - self.ones_before[block])[:, None]).sum(axis=1)
        return ((block * 64 + place - at) << self.shift) | self.low[at]


class Level(NamedTuple):
    words: np.ndarray
    chances: np.ndarray
    backoffs: np.ndarray
    children: EliasFano


def _packed(log10: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(log10 * STEPS_PER_DIGIT), -32768, 32767).astype(np.int16)


def build_trie(chances: np.ndarray, counts: np.ndarray, grams: dict[int, tuple[np.ndarray, np.ndarray]]) -> list[Level]:
    """Levels from each word's chance and count and the longer n-grams' counts.

    ``grams[k]`` has the n-grams of k words as numbers in base ``len(counts)``.
    An n-gram's chance is its share of its context's count, less a discount. The
    context's other words share the rest in proportion to their chance after the
    shorter context; the backoff weight is the factor for that.
    """
    base, levels = max(len(counts), 1), []
    codes, totals, logs = [np.arange(len(counts))], [counts.astype(float)], [np.log10(np.maximum(chances, 1e-30))]
    for size in range(2, ORDER + 1):
        code, times = grams.get(size, (np.empty(0, np.int64), np.empty(0, np.int64)))
        parent = _place(codes[-1], code // base)
        known = parent >= 0
        code, times, parent = code[known], times[known].astype(float), parent[known]
        order = np.argsort(code)
        code, times, parent = code[order], times[order], parent[order]
        width = len(codes[-1])
        chance = (times - DISCOUNT) / np.maximum(totals[-1], 1)[parent]
        shorter = _shorter(codes, logs, levels, code, base, size)
        rest = 1 - np.bincount(parent, chance, width)
        others = np.maximum(1 - np.bincount(parent, shorter, width), 1e-6)
        backoff = np.log10(np.maximum(rest, 1e-6) / others)
        starts = np.append(0, np.bincount(parent, minlength=width).cumsum())
        levels.append(Level((codes[-1] % base).astype(np.uint32), _packed(logs[-1]), _packed(backoff), EliasFano.of(starts)))
        codes.append(code)
        totals.append(times)
        logs.append(np.log10(chance))
    none = np.zeros(len(codes[-1]))
    levels.append(Level((codes[-1] % base).astype(np.uint32), _packed(logs[-1]), _packed(none), EliasFano.of(np.zeros(len(none) + 1, np.int64))))
    return levels


def _place(codes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted code is among the sorted ``codes``, or -1."""
    if not len(codes):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
    return np.where(codes[at] == wanted, at, -1)


def _shorter(codes, logs, levels, code: np.ndarray, base: int, size: int) -> np.ndarray:
    """Chance of each n-gram's last word after its context without the first word."""
    found = logs[0][code % base] if len(code) else np.empty(0)
    for k in range(2, size):
        gram = code % base**k
        at, context = _place(codes[k - 1], gram), _place(codes[k - 2], gram // base)
        weight = levels[k - 2].backoffs[np.maximum(context, 0)] / STEPS_PER_DIGIT if len(code) else found
        found = np.where(at >= 0, logs[k - 1][np.maximum(at, 0)] if len(logs[k - 1]) else found, found + np.where(context >= 0, weight, 0))
    return 10.0**found


def _child(level: Level, below: Level, node: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The child of each node with a word, or -1: a search within the node's run."""
    low, end = level.children[node], level.children[node + 1]
    high = end
    for _ in range(int((end - low).max(initial=0)).bit_length()):
        middle = np.minimum((low + high) >> 1, len(below.words) - 1)
        before = (low < high) & (below.words[middle] < word)
        low, high = np.where(before, middle + 1, low), np.where(before, high, np.minimum(middle, high))
    hit = low < end
    hit[hit] = below.words[low[hit]] == word[hit]
    return np.where(hit, low, -1)


def context_scores(levels: list[Level], words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word: log10 of its context's part, and whether it needs its own chance too.

    ``words`` has a number per word, -1 for words outside the trie; ``first``
    is true where a text begins. A word found after its context has its whole
    chance there. Otherwise the contexts' backoff weights are returned, and the
    word's own chance is to be added.
    """
    total, alone = np.zeros(len(words)), np.ones(len(words), bool)
    node = words.astype(np.int64)
    for size in range(2, len(levels) + 1):
        level, below = levels[size - 2], levels[size - 1]
        # The context of a word is the node of the n-gram that ends before it.
        context = np.append(-1, node[:-1]) if len(node) else node
        context[first] = -1
        at = np.flatnonzero(context >= 0)
        node = np.full(len(words), -1)
        known = at[words[at] >= 0]
        node[known] = _child(level, below, context[known], words[known])
        found = node >= 0
        total[at] += level.backoffs[context[at]] / STEPS_PER_DIGIT
        total[found] = below.chances[node[found]] / STEPS_PER_DIGIT
        alone &= ~found
    return total, alone
