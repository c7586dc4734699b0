"""Token sequences of fixed length, packed shortest-pack-first.

Packing works on the histogram of piece lengths, so its cost depends on the
sequence length and not on the number of documents. Pieces then find their
place by their length and their rank among the pieces of that length.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from partwright.session import stored

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: Pieces of one length that are ranked in one task; more are ranked in parts.
RANKED_ROWS = 200_000
#: Distinct words a task remembers the token ids of before it starts afresh.
WORD_CACHE = 1_000_000
#: Marks after a word of letters that are tokens of their own.
_STOPS = (".", ",")


def _knows_words_only(spec: dict) -> bool:
    """Whether a tokenizer reads lower-case words one by one and drops the spaces between them."""
    steps = [json.dumps(spec.get(part)) for part in ("normalizer", "pre_tokenizer")]
    return bool(spec["model"].get("end_of_word_suffix")) and "Lowercase" in steps[0] and "Removed" in steps[1]


class WordTokens:
    """Token ids of texts, looked up by word.

    Where the tokenizer never joins characters across spaces and ignores case, a
    text's ids are those of its words in turn, and a repeated word is encoded
    once. With any other tokenizer, whole texts are encoded.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        self.by_word = _knows_words_only(spec)
        if self.by_word:
            # Words of a-z need no normalisation, which takes longer than their encoding.
            self.plain = Tokenizer.from_str(json.dumps(spec | {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}}))
            vocabulary, suffix = self.tokenizer.get_vocab(), spec["model"]["end_of_word_suffix"]
            self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
            self.closes[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _encoded(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _encoded_letters(self, words: list[str], tokenizer: Tokenizer) -> list[bytes]:
        """Ids of words of letters, many in one text: each ends with a closing token."""
        out: list[bytes] = []
        for i in range(0, len(words), 500):
            some = words[i : i + 500]
            ids = np.array(tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            cuts = [0, *(4 * np.flatnonzero(self.closes[ids]) + 4).tolist()]
            data = ids.tobytes()
            whole = len(cuts) == len(some) + 1 and cuts[-1] == len(data)
            out += [data[a:b] for a, b in zip(cuts, cuts[1:])] if whole else self._encoded(some)
        return out

    def _learn(self, words: list[str]) -> None:
        known, parts = self.known, self.parts
        whole, split = [], []
        for word in words:
            (split if word[-1:] in _STOPS and word[:-1].isalpha() else whole).append(word)
        stems = [word[:-1] for word in split]
        new = {*whole, *stems, *_STOPS}.difference(parts)
        letters = [word for word in new if word.isalpha()]
        plain = [word for word in letters if word.isascii() and word.islower()]
        accented, others = list(set(letters).difference(plain)), list(new.difference(letters))
        parts.update(zip(plain, self._encoded_letters(plain, self.plain)))
        parts.update(zip(accented, self._encoded_letters(accented, self.tokenizer)))
        parts.update(zip(others, self._encoded(others)))
        known.update(zip(whole, map(parts.__getitem__, whole)))
        for word, stem in zip(split, stems):
            known[word] = parts[stem] + parts[word[-1]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        if not self.by_word:
            return self._encoded(texts)
        if len(self.known) > WORD_CACHE:
            self.known, self.parts = {}, {}
        # Special tokens are the only text whose case matters.
        split = [(text.lower() if text.isascii() and "<|" not in text else text).replace("\n", " ").split(" ") for text in texts]
        self._learn(list(set().union(*split).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def token_pieces(docs: DataFrame, tokenizer_path: str | None = None, with_ids: bool = False) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens`` of each document's pieces.

    A document is its text's tokens and an end token, cut after every
    ``SEQUENCE_TOKENS``. ``with_ids`` adds the tokens as ``ids``. The tokenizer
    defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    step = 4 * SEQUENCE_TOKENS

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(tokenizer_json)
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                some = batch.slice(first, 200)
                data = [ids + end for ids in tokens.encode([t or "" for t in some["text"].to_pylist()])]
                rows = [(i, at, ids[at : at + step]) for i, ids in enumerate(data) for at in range(0, len(ids), step)]
                row, at, cut = zip(*rows)
                lengths = np.array([len(c) // 4 for c in cut])
                columns = {
                    "doc_id": some["doc_id"].take(pa.array(row, pa.int64())),
                    "start": pa.array(np.array(at) // 4, pa.int64()),
                    "length": pa.array(lengths, pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(c) for c in cut], pa.int64()),
                    "doc_tokens": pa.array([len(data[i]) // 4 for i in row], pa.int64()),
                }
                if with_ids:
                    bounds = pa.array(np.append(0, lengths.cumsum()), pa.int32())
                    columns["ids"] = pa.ListArray.from_arrays(bounds, pa.array(np.frombuffer(b"".join(cut), "<i4")))
                yield pa.record_batch(columns)

    kinds = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(pieces, kinds)


def packing_patterns(histogram: dict[int, int], room: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in a sequence, sequences) that hold all lengths of the histogram.

    The longest lengths come first, and each goes to the sequences with the
    most room left. Sequences with the same contents are counted together.
    """
    open_packs: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            most = max((r for r, packs in open_packs.items() if packs), default=0)
            pattern, count = open_packs[most].pop() if most >= length else ((), left)
            used = min(count, left)
            if count > used:
                open_packs[most].append((pattern, count - used))
            free = (most if pattern else room) - length
            open_packs[free].append(((*pattern, length), used))
            left -= used
    return [pack for free in sorted(open_packs) for pack in open_packs[free]]


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Per length: (first rank, first sequence, offset) of each run of its pieces."""
    runs, ranks, sequence = defaultdict(list), defaultdict(int), 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            runs[length].append((ranks[length], sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    return list(runs.items())


def packed(docs: DataFrame, tokenizer_path: str | None = None, with_ids: bool = False) -> DataFrame:
    """The pieces of all documents with their ``sequence_id`` and ``offset`` there.

    Every token lies in exactly one piece, and a sequence holds at most
    ``SEQUENCE_TOKENS``. Null and empty texts are one end token. Repeated rows
    are packed as often as they occur; an empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, with_ids), "pieces")
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = "length long, runs array<struct<rank: long, sequence: long, offset: long>>"
    places = docs.sparkSession.createDataFrame(_places(packing_patterns(histogram)), runs)

    counts = [(n, -(-k // RANKED_ROWS)) for n, k in histogram.items()]
    parts = docs.sparkSession.createDataFrame(counts, "length long, parts long")
    pieces = pieces.join(F.broadcast(parts), "length").withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), "parts"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = before.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    pieces = pieces.withColumn("place", F.row_number().over(order) - 1).join(before, ["length", "part"])
    pieces = pieces.withColumn("rank", F.col("before") + F.col("place")).join(F.broadcast(places), "length")
    run = F.element_at(F.filter("runs", lambda r: r["rank"] <= F.col("rank")), -1)
    return pieces.withColumn("run", run).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("run.sequence") + F.col("rank") - F.col("run.rank")).alias("sequence_id"),
        F.col("run.offset").alias("offset"), *["ids"] * with_ids,
    )
