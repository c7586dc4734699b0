import hashlib
import re

from partwright.llm import decontamination, jobs
from partwright.sources.tables import read_table

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")


def words(text):
    fold = {c: c + 32 for c in range(65, 91)}
    return WORD.findall((text or "").translate(fold))


def expected(texts, items, window=10):
    found = []
    for text in texts:
        doc, hit, names = words(text), set(), set()
        for name, item in items:
            run = words(item)
            size = min(window, len(run))
            windows = {tuple(run[i : i + size]) for i in range(len(run) - size + 1)} if size else set()
            for i in range(len(doc) - size + 1):
                if tuple(doc[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    names.add(str(name))
        found.append((len(doc), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()))
    return found


def test_matches_brute_force_on_the_tables(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    items = [tuple(r) for r in read_table(spark, corpus_dir, "benchmark").select("item_id", "text").collect()]
    want = {d.doc_id: w for d, w in zip(docs, expected([d.text for d in docs], items))}
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in jobs.benchmark_overlap(spark, corpus_dir).collect()}
    assert got == want
    assert any(w[1] for w in want.values())


def test_short_items_overlaps_and_blocks(spark):
    texts = ["a b c d a b c d e", "x A,b! c y", "c d", None, "", "b c b c b", "q a b c d e f q b c d"]
    items = [(1, "a b c"), (2, "b c d e f g"), (3, "d"), (4, ""), (5, None), (6, "b c b"), (10, "c d")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = expected(texts, items, 4)
    for block_words in (1000, 5, 1):
        rows = decontamination.benchmark_matches(docs, bench, 4, block_words).collect()
        got = {r.doc_id: (r.n_words, sum(h.end - h.start for h in r.hits), sorted(r["items"])) for r in rows}
        for i, (n, hit, names, digest) in enumerate(want):
            assert got[i][:2] == (n, hit), (block_words, texts[i])
            assert hashlib.sha256(",".join(got[i][2]).encode()).hexdigest() == digest


def test_odd_rows_and_cleaning(spark, odd_docs):
    bench = spark.createDataFrame([(1, "word3 and plain3 word4 and plain4 word5 and plain5 word6"), (2, None)], "item_id long, text string")
    assert decontamination.benchmark_matches(odd_docs, bench).count() == odd_docs.count()
    clean = decontamination.decontaminated(odd_docs, bench)
    assert clean.columns == odd_docs.columns and clean.count() == odd_docs.count()
    text = clean.where("doc_id = 3").first().text
    assert "plain2 " in text and "word6" not in text and text.endswith("word59 and plain3")
    nothing = decontamination.decontaminated(odd_docs, bench.limit(0))
    assert nothing.exceptAll(odd_docs).count() == 0 and nothing.count() == odd_docs.count()
    assert decontamination.decontaminated(odd_docs.limit(0), bench).count() == 0


def test_mostly_copied_documents_go(spark):
    item = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, item + " end"), (2, "own " * 50 + item)], "doc_id long, text string")
    left = decontamination.decontaminated(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [(r.doc_id, r.text.strip()) for r in left.collect()] == [(2, ("own " * 50).strip())]


def test_cleaning_does_not_depend_on_the_blocks(spark):
    run = [f"w{i}" for i in range(24)]
    one, two = " ".join(run[:14]), " ".join(run[9:])
    other = " ".join(f"v{i}" for i in range(30))
    own = " ".join(f"own{i}" for i in range(40))
    docs = spark.createDataFrame([
        (1, f"{own} {' '.join(run)} end"),  # two items' windows overlap
        (2, f"{' '.join(run)} {own[:len(own) // 2]} {other}"),  # each item alone covers less than half
        (3, own), (4, None),
    ], "doc_id long, text string")
    bench = spark.createDataFrame([(1, one), (2, two), (3, other)], "item_id long, text string")
    for block_words in (1000, 20, 1):
        left = {r.doc_id: r.text for r in decontamination.decontaminated(docs, bench, block_words=block_words).collect()}
        assert left == {1: f"{own}  end", 3: own, 4: None}, block_words
