import random

from partwright.llm import jobs, passages


def prose(rng, n):
    return " ".join("".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_planted_passages_are_found_and_clean_documents_left(spark):
    """Made-up texts; every passage stands in two or three documents at shifted places."""
    rng = random.Random(3)
    texts = {i: [prose(rng, 150)] for i in range(400)}
    planted = {}
    for k in range(100):
        passage = prose(rng, 60)
        for i in rng.sample(range(250), 2 + k % 2):
            texts[i].append(passage)
            planted.setdefault(i, []).append(passage)
    texts = {i: (" " + prose(rng, i % 5 + 1) + " ").join(rng.sample(t, len(t))) for i, t in texts.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = passages.repeated_passages(docs).collect()
    assert {r.doc_id for r in rows} == set(planted)
    for i, own in planted.items():
        for passage in own:
            at = texts[i].index(passage)
            cover = max(min(r.end, at + len(passage)) - max(r.start, at) for r in rows if r.doc_id == i)
            assert cover > 0.5 * len(passage)
    clean = {r.doc_id: r.text for r in passages.without_repeats(docs).collect()}
    assert all(clean[i] == texts[i] for i in texts if i not in planted)
    removed = sum(len(texts[i]) - len(clean[i]) for i in texts)
    assert removed == sum(r.end - r.start for r in rows if r.removed) > 0


def test_passages_count_although_an_earlier_document_holds_their_middle(spark):
    """Made-up texts; of a shared passage, an earlier document holds the middle third."""
    rng, texts = random.Random(8), []
    for k in range(0, 90, 3):
        words = prose(rng, 60).split()
        for i, part in enumerate((words[20:40], words, words)):
            texts.append((k + i, f"{prose(rng, 50)} {' '.join(part)} {prose(rng, 50)}"))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = passages.repeated_passages(docs).collect()
    assert {(r.doc_id, r.removed) for r in rows} == {(i, i % 3 == 2) for i, _ in texts if i % 3}
    assert len(rows) == 60  # each passage is one row
    clean = {r.doc_id: r.text for r in passages.without_repeats(docs).collect()}
    assert all((clean[i] == text) == (i % 3 < 2) for i, text in texts)


def test_short_overlaps_with_several_documents_are_no_passage(spark):
    """Made-up texts; a passage put together from pieces of 22 words, each from another document."""
    rng, texts = random.Random(5), {}
    for k in range(0, 150, 5):
        words = prose(rng, 56).split()
        for i, at in enumerate((0, 11, 22, 34)):
            texts[k + i] = f"{prose(rng, 40)} {' '.join(words[at : at + 22])} {prose(rng, 40)}"
        texts[k + 4] = f"{prose(rng, 40)} {' '.join(words)} {prose(rng, 40)}"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert passages.repeated_passages(docs).count() == 0


def test_every_removed_word_stands_in_a_long_run_of_one_earlier_document(spark):
    """Made-up texts of pieces that several of them share, checked word by word."""
    rng = random.Random(6)
    pieces = [prose(rng, n).split() for n in (12, 18, 30, 45, 60) for _ in range(12)]
    texts = {i: sum((rng.choice(pieces) if rng.random() < 0.7 else prose(rng, 20).split() for _ in range(6)), []) for i in range(60)}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    held = {i: {tuple(w[k : k + 24]) for k in range(len(w) - 23)} for i, w in texts.items()}
    rows = [r for r in passages.repeated_passages(docs).collect() if r.removed]
    assert len(rows) > 20
    for r in rows:
        text = " ".join(texts[r.doc_id])
        first = len(text[: r.start].split())
        whole = texts[r.doc_id][first : len(text[: r.end].split()) - 1]
        runs = [any(tuple(whole[k : k + 24]) in held[j] for j in range(r.doc_id)) for k in range(len(whole) - 23)]
        assert runs and all(any(runs[max(0, k - 23) : k + 1]) for k in range(len(whole)))
        assert any(tuple(whole[k : k + 24]) in held[r.first_doc_id] for k in range(len(runs)))


def test_repeats_of_the_tables_stand_in_both_documents(spark, corpus_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()}
    rows = jobs.document_repeated_passages(spark, corpus_dir).collect()
    assert rows
    for r in rows:
        words = texts[r.doc_id][r.start : r.end].split()
        assert len(words) >= 25 and r.removed == (r.first_doc_id < r.doc_id)
        if r.removed:
            assert any(" ".join(words[2:8]).lower() in " ".join(t.split()).lower() for i, t in texts.items() if i < r.doc_id)


def test_odd_rows(spark, odd_docs):
    assert {r.doc_id for r in passages.repeated_passages(odd_docs).collect()} <= {3, 8}
    left = passages.without_repeats(odd_docs)
    assert left.columns == odd_docs.columns and left.exceptAll(odd_docs).count() == 0 and left.count() == odd_docs.count()
    assert passages.without_repeats(odd_docs.limit(0)).count() == 0
