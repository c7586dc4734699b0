import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from partwright.llm import jobs, packing


def tokens(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def check(rows, texts):
    """Every piece holds its document's tokens, and sequences have no gaps or overlaps."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in texts.items():
        ids, at = tokens(text), 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            cut = np.array(ids[r.start : r.start + r.length], "<u4").tobytes()
            assert r.start == at and r.ids_crc32 == zlib.crc32(cut) and r.doc_tokens == len(ids)
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    return sum(r.length for r in rows) / (2048 * len(sequences))


def test_documents_are_packed_densely(spark, corpus_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()}
    assert check(jobs.packed_documents(spark, corpus_dir).collect(), texts) > 0.97


def test_unusual_words_and_split_ranks(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_ROWS", 7)
    texts = ["Don't STOP'S, me.", "\u0130stanbul \u03a3\u03a3 \u03a3. e\u0301 \u0301x", "a\u00a0b\u2003c\x1cd", "12,5 ... ,", "<|endoftext|> x", "<|ENDOFTEXT|> X",
             "\u4f60\u597d\u3002 \U0001f600\U0001f600", None, "", "word " * 5000, "x" * 20_000, "A.B, c.,., \tq\r\n\n z"] + ["same text"] * 40
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.packed(docs, with_ids=True).collect()
    check(rows, dict(enumerate(texts)))
    assert all(r.ids == tokens(texts[r.doc_id])[r.start : r.start + r.length] for r in rows)


def test_a_tokenizer_that_heeds_case_and_spaces_gives_its_own_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        found = packing.WordTokens(file.read()).encode(["Hello hello  world", ""])
    tokenizer = Tokenizer.from_file(path)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [tokenizer.encode("Hello hello  world").ids, []]


def test_odd_rows(spark, odd_docs):
    rows = packing.packed(odd_docs).collect()
    assert Counter(r.doc_id for r in rows if r.start == 0) == Counter(r.doc_id for r in odd_docs.collect())
    assert packing.packed(odd_docs.limit(0)).count() == 0


def test_patterns_hold_the_whole_histogram():
    rng = random.Random(1)
    histogram = {rng.randrange(1, 2049): rng.randrange(1, 10**9) for _ in range(300)}
    found = Counter()
    for pattern, count in packing.packing_patterns(histogram):
        assert sum(pattern) <= 2048
        for length in pattern:
            found[length] += count
    assert found == histogram
