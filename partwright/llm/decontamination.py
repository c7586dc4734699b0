"""Benchmark decontamination with a generalised suffix automaton.

The automaton accepts every run of words of the benchmark items. Documents
stream through it word by word; the automaton tracks the longest run that ends
at each word, so every benchmark window inside a document is found in one pass.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwright.llm.words import ALPHANUMERIC, find_words, text_slices

WINDOW = 10
#: Item words that one automaton holds. A larger benchmark is split into as
#: many blocks as it needs, and each block is matched with all documents.
BLOCK_WORDS = 250_000

_MATCHES = "n_words long, hits array<struct<start: long, end: long>>, items array<string>"


class Automaton:
    """Suffix automaton over word numbers, with the items of each full window.

    ``vocabulary`` and ``pairs`` hold the sorted hashes of the items' words and
    of their neighbouring word pairs: a document run outside them can't match.
    """

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int):
        self.window = window
        items = [(name, words) for name, words in items if len(words)]
        self.shortest = min((min(len(w), window) for _, w in items), default=window)
        self.vocabulary = np.unique(np.concatenate([w for _, w in items] or [np.empty(0, np.uint64)]))
        self.next: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        runs = [(name, np.searchsorted(self.vocabulary, words).tolist()) for name, words in items]
        self.pairs = np.array(sorted({self.pair(a, b) for _, r in runs for a, b in zip(r, r[1:])}), np.int64)
        for _, run in runs:
            last = 0
            for word in run:
                last = self._extend(last, word)
        #: state -> {window length: items}; a window's state holds it as a suffix.
        self.found: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))
        for name, run in runs:
            size = min(len(run), window)
            state = length = 0
            for at, word in enumerate(run):
                state, length = self.step(state, length, word)
                if at + 1 >= size:
                    self.found[self._suffix(state, size)][size].add(name)
        self.found = {state: dict(sizes) for state, sizes in self.found.items()}

    def pair(self, a, b):
        return a * (len(self.vocabulary) + 1) + b

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            exact = self.length[target] == self.length[last] + 1
            self.link[new] = target if exact else self._split(last, word, target)
        return new

    def _split(self, last: int, word: int, target: int) -> int:
        """A copy of ``target`` for its suffixes that continue ``last`` alone."""
        copy = self._state(self.length[last] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while last >= 0 and self.next[last].get(word) == target:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _state(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """State and length of the longest match after one more word."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        target = self.next[state].get(word)
        return (0, 0) if target is None else (target, length + 1)

    def _suffix(self, state: int, size: int) -> int:
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def matches(self, run: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """(start, end, items) of each window in a run of word numbers."""
        state = length = 0
        for end, word in enumerate(run, 1):
            state, length = self.step(state, length, word)
            at = state
            while at > 0:
                for size, items in self.found.get(at, {}).items():
                    if size <= length:
                        yield end - size, end, items
                at = self.link[at]

    def scan(self, hashes: np.ndarray) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged word ranges of one document inside windows, and their items."""
        if not len(self.vocabulary) or not len(hashes):
            return [], set()
        numbers = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[numbers] == hashes
        joined = known[:-1] & known[1:]
        if len(self.pairs):
            left = np.flatnonzero(joined)
            pairs = self.pair(numbers[left], numbers[left + 1])
            at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            joined[left[self.pairs[at] != pairs]] = False
        else:
            joined[:] = False
        breaks = np.flatnonzero(~joined) + 1
        starts, ends = np.append(0, breaks), np.append(breaks, len(hashes))
        long = (ends - starts >= self.shortest) & known[starts]
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for start, end in zip(starts[long].tolist(), ends[long].tolist()):
            for a, b, names in self.matches(numbers[start:end].tolist()):
                items |= names
                a, b = a + start, b + start
                while spans and spans[-1][1] >= a:
                    a = min(a, spans.pop()[0])
                spans.append((a, b))
        return spans, items


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_slices(batch["text"]):
            words = find_words(texts, ALPHANUMERIC)
            runs = [words.hashes[a:b].tobytes() for a, b in zip(words.first, words.first[1:])]
            names = batch["item"].slice(texts.first_row, len(runs))
            yield pa.record_batch({"item": names, "words": pa.array(runs, pa.binary())})


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str, np.ndarray]]]:
    """The items' words, fetched block by block; a block is at least one item."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    block: list[tuple[str, np.ndarray]] = []
    held = 0
    for row in items.mapInArrow(_item_words, "item string, words binary").toLocalIterator():
        words = np.frombuffer(row["words"], np.uint64)
        if block and held + len(words) > block_words:
            yield block
            block, held = [], 0
        block.append((row["item"] or "", words))
        held += len(words)
    yield block


def _united(spans: list[tuple[int, int]], more: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Two lists of word ranges as one sorted list without overlaps."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans + more):
        if out and out[-1][1] >= a:
            a, b = out[-1][0], max(out.pop()[1], b)
        out.append((a, b))
    return out


def _matched(docs: DataFrame, automaton: Automaton, cleaned: bool) -> DataFrame:
    """``docs`` with their matches; word ranges in a column ``earlier`` join the hits."""
    fields = docs.schema.fieldNames()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                words = find_words(texts, ALPHANUMERIC)
                counts = np.diff(words.first)
                found = [automaton.scan(words.hashes[a:b]) for a, b in zip(words.first, words.first[1:])]
                rows = batch.slice(texts.first_row, len(found))
                if "earlier" in fields:
                    earlier = ([(s["start"], s["end"]) for s in spans] for spans in rows["earlier"].to_pylist())
                    found = [(_united(spans, more) if more else spans, items) for (spans, items), more in zip(found, earlier)]
                columns = {name: rows[name] for name in fields}
                if cleaned:
                    columns["text"] = _without(rows["text"], texts, words, [spans for spans, _ in found])
                yield pa.record_batch(columns | {
                    "n_words": pa.array(counts, pa.int64()),
                    "hits": pa.array([[{"start": a, "end": b} for a, b in spans] for spans, _ in found],
                                     pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
                    "items": pa.array([sorted(items) for _, items in found], pa.list_(pa.string())),
                })

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(scan, f"{kinds}, {_MATCHES}")


def _without(column: pa.Array, texts, words, spans: list[list[tuple[int, int]]]) -> pa.Array:
    """The texts without the bytes from each span's first word to its last."""
    if not any(spans):
        return column
    out = column.to_pylist()
    for row, cut in enumerate(spans):
        if cut:
            at, kept = int(texts.bounds[row]), []
            for a, b in cut:
                kept.append(texts.data[at : words.starts[words.first[row] + a]].tobytes())
                at = int(words.ends[words.first[row] + b - 1])
            kept.append(texts.data[at : texts.bounds[row + 1]].tobytes())
            out[row] = b"".join(kept).decode("utf-8")
    return pa.array(out, column.type)


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Per document: ``doc_id, n_words, hits, items``.

    ``hits`` are the merged word ranges inside any benchmark window of
    ``window`` words, and ``items`` the ids of the items with such a window. An
    item with fewer words counts as one window; one without words matches
    nothing. Null and empty texts have no words and no hits. Repeated rows give
    repeated results. Other columns of either table are ignored.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    blocks = [
        _matched(docs, Automaton(block, window), False).select(
            "doc_id", F.xxhash64("text").alias("text_key"), "n_words", "hits", "items"
        )
        for block in _blocks(benchmark, block_words)
    ]
    if len(blocks) == 1:
        return blocks[0].drop("text_key")
    key = ["doc_id", "text_key"]
    same = lambda other: F.col("l.doc_id").eqNullSafe(other["doc_id"]) & F.col("l.text_key").eqNullSafe(other["text_key"])
    result = blocks[0]
    for block in blocks[1:]:
        found = block.where(F.size("items") > 0).dropDuplicates(key).select(
            *key, F.col("hits").alias("more_hits"), F.col("items").alias("more_items"))
        result = result.alias("l").join(found, same(found), "left").select(
            "l.doc_id", "l.text_key", "n_words",
            F.when(F.col("more_hits").isNull(), F.col("hits")).otherwise(_merged("hits", "more_hits")).alias("hits"),
            F.array_union("items", F.coalesce("more_items", F.array().cast("array<string>"))).alias("items"))
    return result.drop("text_key")


def _merged(a: str, b: str) -> F.Column:
    """Two lists of word ranges as one sorted list without overlaps."""
    empty = F.array().cast("array<struct<start: long, end: long>>")

    def add(done, span):
        last = F.element_at(done, -1)
        apart = (F.size(done) == 0) | (F.try_element_at(done, F.lit(-1))["end"] < span["start"])
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(apart, F.concat(done, F.array(span))).otherwise(
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))

    return F.aggregate(F.array_sort(F.concat(a, b)), empty, add)


def decontaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_coverage: float = 0.5,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``docs`` without benchmark passages; columns stay as they are.

    Every passage inside a benchmark window is cut from its text. A document
    of whose words more than ``max_coverage`` lie in such passages goes.
    Documents without a hit, empty and null ones included, stay unchanged.
    """
    fields = docs.schema.fieldNames()
    plain = docs.select(F.struct(*(F.col(f"`{f}`") for f in fields)).alias("row"), F.col("text").cast("string").alias("text"))
    blocks = _blocks(benchmark, block_words)
    block = next(blocks)
    # All blocks are matched with the whole text; only the last one cuts it.
    while following := next(blocks, None):
        plain = _matched(plain, Automaton(block, window), False).select("row", "text", F.col("hits").alias("earlier"))
        block = following
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    plain = _matched(plain, Automaton(block, window), True).where(hit <= max_coverage * F.col("n_words"))
    return plain.select(*(F.col("text") if f == "text" else F.col("row")[f].alias(f) for f in fields))
