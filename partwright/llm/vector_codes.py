"""Vectors compressed to one small codebook index per part.

Components become integers, so every sum is exact and results don't depend on
how rows are spread. Distances come from value dictionaries: for each distinct
integer of a dimension, its squared differences to all codebook entries are
tabulated once, and a part's distances are gathered from there and added.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwright.session import stored

#: Components are rounded down to this fraction of 1.
SCALE = 4096
#: Larger components would let squared distances overflow; they raise an error.
LARGEST_COMPONENT = 1 << 15


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` with integer components.

    Rows whose vector is null, empty, or holds null or non-finite components are
    dropped.
    """
    valid = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")
    return vectors.where((F.size("embedding") > 0) & valid).select("vec_id", "label", scaled)


def vector_codes(vectors: DataFrame, parts: int = 8, entries: int = 16, passes: int = 6) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` for each valid vector, and the codebooks.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored. ``code`` holds the index of the nearest entry for each of the equal,
    consecutive parts, and ``error`` the squared distances to them. Codebooks have
    the shape (parts, entries, components of a part). They start as the vectors
    with the smallest ids; each pass moves an entry to the mean of its parts,
    rounded down. Among equally near entries the first counts. Repeated rows count
    again. With fewer vectors than entries there are fewer entries; an empty table
    gives no rows and empty codebooks.
    """
    rows = stored(integer_vectors(vectors), "integer-vectors")
    first = [r.vector for r in rows.orderBy("vec_id", "vector").limit(entries).collect()]
    if not first:
        return rows.selectExpr("vec_id", "label", "array(0) AS code", "0L AS error"), np.empty((parts, 0, 0), np.int64)
    if len({len(v) for v in first}) > 1 or len(first[0]) % parts:
        raise ValueError(f"vectors need one length that {parts} parts divide")
    books = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(passes):
        sums = rows.select("vector").mapInArrow(_part_sums(books), "part int, entry int, place int, total long, n long")
        totals = sums.groupBy("part", "entry", "place").agg(F.sum(F.col("total").cast("decimal(28,0)")), F.sum("n"))
        books = books.copy()
        for part, entry, place, total, n in totals.collect():  # as many as the codebooks have components
            books[part, entry, place] = int(total) // n
    kinds = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, label {rows.schema['label'].dataType.simpleString()}"
    return rows.mapInArrow(_assigned(books), f"{kinds}, code array<int>, error long"), books


def nearest_entries(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry and squared distance to it, per vector and part."""
    parts, entries, width = books.shape
    dimension = np.arange(parts * width)
    lowest = int(vectors.min())
    span = int(vectors.max()) - lowest + 1
    keys, codes = np.unique((vectors - lowest) + dimension * span, return_inverse=True)
    codes = codes.reshape(vectors.shape)
    entry_values = books.transpose(0, 2, 1).reshape(parts * width, entries)
    table = (keys % span + lowest)[:, None] - entry_values[keys // span]
    table *= table
    nearest = np.empty((len(vectors), parts), np.int64)
    distance = np.empty((len(vectors), parts), np.int64)
    for part in range(parts):
        sums = np.zeros((len(vectors), entries), np.int64)
        for d in range(part * width, (part + 1) * width):
            sums += table[codes[:, d]]
        nearest[:, part] = sums.argmin(1)
        distance[:, part] = sums.min(1)
    return nearest, distance


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    lengths = np.diff(column.offsets)
    if (lengths != dimensions).any():
        raise ValueError(f"a vector has not {dimensions} components like the first ones")
    vectors = column.flatten().to_numpy().reshape(-1, dimensions)
    if max(vectors.max(), -vectors.min()) > LARGEST_COMPONENT * SCALE:
        raise ValueError(f"a vector component is beyond {LARGEST_COMPONENT}")
    return vectors


def _part_sums(books: np.ndarray) -> Callable:
    """Per codebook component, sum and number of the parts nearest to its entry."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = books.shape
        totals, counts = np.zeros_like(books), np.zeros((parts, entries), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column(0), parts * width)
            nearest, _ = nearest_entries(vectors, books)
            for part in range(parts):
                np.add.at(totals[part], nearest[:, part], vectors[:, part * width : (part + 1) * width])
                counts[part] += np.bincount(nearest[:, part], minlength=entries)
        part, entry = np.nonzero(counts)
        columns = [np.repeat(part, width), np.repeat(entry, width), np.tile(np.arange(width), len(part))]
        columns = [pa.array(c, pa.int32()) for c in columns]
        columns += [pa.array(totals[part, entry].ravel()), pa.array(np.repeat(counts[part, entry], width))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "place", "total", "n"])

    return summed


def _assigned(books: np.ndarray) -> Callable:
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, _, width = books.shape
        for batch in batches:
            if not batch.num_rows:
                continue
            nearest, distance = nearest_entries(_matrix(batch.column(2), parts * width), books)
            offsets = np.arange(len(nearest) + 1, dtype=np.int32) * parts
            codes = pa.ListArray.from_arrays(offsets, pa.array(nearest.ravel(), pa.int32()))
            columns = [batch.column(0), batch.column(1), codes, pa.array(distance.sum(1))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    return coded
