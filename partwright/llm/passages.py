"""Passages that repeat across documents, found by content-defined chunks.

A gear hash rolls over each text's bytes and cuts where its low bits are zero.
A cut depends on the bytes just before it, so equal passages are cut alike
wherever they stand. Chunks are compared in windows that span a passage's
least number of words, so that each match is a whole passage of one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partwright.llm.columns import without_spans
from partwright.llm.words import SPACED, alphabet, find_words, mixed, run_hashes, text_slices, window_hashes

#: The gear hash covers this many bytes, which is also the least chunk size.
GEAR_BYTES = 16
#: One in 16 positions is a possible cut.
CUT_MASK = 15
#: Chunks are cut at this size where the text has no cut of its own.
MAX_CHUNK = 1024
#: Shorter repeats stay: common phrases are no copied passages.
MIN_WORDS = 25

_BYTES = alphabet("")
_GEAR = mixed(_BYTES).astype(np.uint32)


def _cuts(data: np.ndarray) -> np.ndarray:
    """Positions after which the gear hash of the last bytes allows a cut."""
    rolled = _GEAR[data]
    reach = 1
    while reach < GEAR_BYTES:
        rolled[reach:] += rolled[:-reach] << np.uint32(reach)
        reach *= 2
    return np.flatnonzero((rolled >> np.uint32(GEAR_BYTES - 4)) & np.uint32(CUT_MASK) == 0) + 1


def _chunk_starts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all chunks, and each row's number of chunks."""
    cuts = _cuts(data)
    edges = np.searchsorted(cuts, bounds).tolist()
    cuts, starts, counts = cuts.tolist(), [], []
    for row, (start, stop) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
        before = len(starts)
        if stop > start:
            starts.append(start)
        for cut in [*cuts[edges[row] : edges[row + 1]], stop]:
            while cut - start > MAX_CHUNK:
                start += MAX_CHUNK
                starts.append(start)
            if cut - start >= GEAR_BYTES and cut < stop:
                start = cut
                starts.append(start)
        counts.append(len(starts) - before)
    return np.array(starts, np.int64), np.array(counts, np.int64)


def _windows(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """From each chunk on, the fewest chunks in which ``min_words`` words begin: digest, characters and words."""
    for batch in batches:
        for texts in text_slices(batch["text"]):
            starts, counts = _chunk_starts(texts.data, texts.bounds)
            if not len(starts):
                continue
            row = np.repeat(np.arange(len(counts)), counts)
            found = find_words(texts, SPACED)
            words = np.searchsorted(found.starts, np.append(starts, len(texts.data)))
            ends = np.searchsorted(words, words[:-1] + min_words)
            first = np.flatnonzero(ends <= np.cumsum(counts)[row])
            ends, row = ends[first], row[first]
            digests = window_hashes(run_hashes(_BYTES[texts.data], starts), first, ends)
            characters = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))
            stops = np.minimum(np.append(starts, len(texts.data))[ends], texts.bounds[row + 1])
            zero, word_zero = characters[texts.bounds[row]], found.first[row]
            yield pa.record_batch({
                "doc_id": batch["doc_id"].take(pa.array(row + texts.first_row)),
                "digest": pa.array(digests.view(np.int64)),
                "start": pa.array((characters[starts[first]] - zero).astype(np.int32)),
                "end": pa.array((characters[stops] - zero).astype(np.int32)),
                "first_word": pa.array((words[first] - word_zero).astype(np.int32)),
                "last_word": pa.array((words[ends] - word_zero).astype(np.int32)),
            })


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, start, end, n_words, first_doc_id, removed`` of each repeated passage.

    ``start`` and ``end`` are characters of the text, end exclusive. A passage
    is made of stretches of at least ``min_words`` words in a row (the last one
    perhaps in part) that one other document holds as well, A-Z read as a-z.
    Where that is an earlier document, ``removed`` is true and ``first_doc_id``
    is the smallest id that holds such a stretch. Elsewhere the passage stays; it
    may begin or end inside one that is removed. Repeats within one document
    don't count. Documents without such a passage, null and empty ones included,
    have no row, and neither have rows without an id.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("string").alias("text"))
    kinds = "doc_id long, digest long, start int, end int, first_word int, last_word int"
    # Cut twice, for the counts and for the join: that takes less than to keep all windows.
    windows = docs.mapInArrow(lambda batches: _windows(batches, min_words), kinds)
    seen = windows.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))
    repeated = windows.join(seen.where("first_doc_id < last_doc_id").drop("last_doc_id"), "digest")
    repeated = repeated.withColumn("removed", F.col("doc_id") > F.col("first_doc_id"))

    # Windows that overlap or touch form one passage.
    order = Window.partitionBy("doc_id", "removed").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    repeated = repeated.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(False)).cast("int"))
    repeated = repeated.withColumn("passage", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return repeated.groupBy("doc_id", "removed", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max("last_word") - F.min("first_word")).alias("n_words"),
        F.min("first_doc_id").alias("first_doc_id"),
    ).select("doc_id", "start", "end", "n_words", "first_doc_id", "removed")


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with each repeated passage kept only in its first document.

    Columns and all other rows stay as they are. Rows that share an id share
    the passages that are cut.
    """
    cuts = repeated_passages(docs, min_words).where("removed").groupBy(F.col("doc_id").alias("cut_id")).agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cut"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    rows = rows.join(cuts, F.col("row.doc_id") == F.col("cut_id"), "left")
    text = F.col("row.text")
    text = F.when(F.col("cut").isNull(), text).otherwise(without_spans(text, F.col("cut")))
    return rows.select(*((text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns))
