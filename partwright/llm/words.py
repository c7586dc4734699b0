"""Words of UTF-8 text columns as numpy arrays, without a Python string per word.

Arrow batches hold a column's texts as one byte buffer with offsets. A word is
a maximal run of a text's bytes that belong to an alphabet, and is represented
by a 64-bit polynomial hash over those bytes, with A-Z folded to a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_RADIX = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


class Texts(NamedTuple):
    """Some consecutive rows of a text column: row i is ``data[bounds[i]:bounds[i + 1]]``."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Byte range and hash of each word; row i has words ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column in runs of whole rows of about ``limit`` bytes; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield Texts(row, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row])
        row = stop


def alphabet(separators: str | None = None) -> np.ndarray:
    """A value per byte, 0 for bytes outside words.

    With ``separators``, every other byte belongs to words; without, words are
    ASCII letters and digits and all bytes of non-ASCII characters.
    """
    inside = np.zeros(256, bool)
    if separators is None:
        inside[128:] = True
        for a, b in ("09", "AZ", "az"):
            inside[ord(a) : ord(b) + 1] = True
    else:
        inside[:] = True
        inside[[ord(c) for c in separators]] = False
    table = mixed(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    table[~inside] = 0
    return table


SPACED = alphabet(" \t\n\v\f\r")
ALPHANUMERIC = alphabet()

_powers = np.ones(1, np.uint64)


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 4096), _RADIX, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers


def run_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the values from each start to the next; zeros at a run's end don't count."""
    place = np.arange(starts[0], len(values)) - np.repeat(starts, np.diff(starts, append=len(values)))
    values = values[starts[0] :] * _powers_to(int(place.max()) + 1)[place]
    return mixed(np.add.reduceat(values, starts - starts[0]))


def window_hashes(hashes: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each window ``hashes[first:end]``, from differences of running sums."""
    sums = np.append(np.uint64(0), np.cumsum(hashes * _powers_to(len(hashes))[: len(hashes)], dtype=np.uint64))
    back = np.full(len(hashes) + 1, pow(int(_RADIX), -1, 1 << 64), np.uint64)
    back[0] = 1
    return mixed((sums[end] - sums[first]) * np.multiply.accumulate(back)[first] + (end - first).astype(np.uint64))


def letters(data: np.ndarray) -> np.ndarray:
    """A value per byte, 0 outside the letters A-Z, a-z and U+00C0 to U+00FF.

    The latter are the characters with first byte 0xC3, which have two bytes.
    """
    values = ALPHANUMERIC[data]
    values[(data >= ord("0")) & (data <= ord("9"))] = 0
    latin = data == 0xC3
    latin[1:] |= latin[:-1]
    values[(data >= 0x80) & ~latin] = 0
    return values


def find_words(texts: Texts, table: np.ndarray) -> Words:
    """All words of the rows, in order."""
    return runs_of(texts, table[texts.data])


def runs_of(texts: Texts, values: np.ndarray) -> Words:
    """All runs of nonzero values within the rows, in order."""
    n = len(values)
    inside = values != 0
    edge = np.zeros(n + 1, bool)
    edge[texts.bounds] = True
    opens, closes = edge[:-1].copy(), edge[1:].copy()
    opens[1:] |= ~inside[:-1]
    closes[:-1] |= ~inside[1:]
    starts = np.flatnonzero(inside & opens)
    ends = np.flatnonzero(inside & closes) + 1
    first = np.searchsorted(starts, texts.bounds)
    if not len(starts):
        return Words(starts, ends, np.empty(0, np.uint64), first)
    return Words(starts, ends, run_hashes(values, starts), first)
