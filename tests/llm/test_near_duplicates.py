import random
import re
from collections import defaultdict

from partwright.llm import jobs, near_duplicates
from partwright.llm.components import connected_components


def expected(texts):
    """Shingle count and component of each id, by comparing all sets that share a shingle."""
    fold = {c: c + 32 for c in range(65, 91)}
    sets, posted = {}, defaultdict(list)
    for i, text in texts.items():
        w = re.findall("[^\\x20\\x09-\\x0D]+", (text or "").translate(fold))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        for s in sets[i]:
            posted[s].append(i)
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in sets.items():
        for j in {j for x in s for j in posted[x] if j > i}:
            if find(i) != find(j) and 100 * len(s & sets[j]) >= 75 * len(s | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in texts}


def groups(frame):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in frame.collect()}


def test_matches_brute_force_on_the_tables(spark, corpus_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()}
    assert groups(jobs.document_near_duplicates(spark, corpus_dir)) == expected(texts)


def test_chains_long_lists_and_copies(spark, monkeypatch):
    """Made-up versions, each a few edits from an earlier one, so that groups are chains."""
    monkeypatch.setattr(near_duplicates, "LIST_ROWS", 20)
    rng, texts = random.Random(4), {}
    for family in range(3):
        versions = [[f"f{family}w{rng.randrange(500)}" for _ in range(90)]]
        for i in range(70):
            words = list(rng.choice(versions[-6:]))
            for _ in range(rng.randrange(3)):
                words[rng.randrange(90)] = f"edit{rng.randrange(10**6)}"
            versions.append(words)
        for words in versions:
            texts[len(texts) * 7 % 1009 + 1] = " ".join(words)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert groups(near_duplicates.near_duplicates(frame)) == expected(texts)


def test_documents_that_share_much_but_not_enough_stay_apart(spark, monkeypatch):
    """Made-up texts; most share a long passage and are alike by about two thirds, a few by more."""
    monkeypatch.setattr(near_duplicates, "LIST_ROWS", 15)
    monkeypatch.setattr(near_duplicates, "LIST_SHINGLES", 2000)
    rng, shared = random.Random(9), [f"common{i}" for i in range(120)]
    texts = {i: " ".join(shared + [f"own{i}w{k}" for k in range(rng.choice((10, 20, 28, 30)))]) for i in range(1, 80)}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = groups(near_duplicates.near_duplicates(frame))
    assert found == expected(texts)
    assert 10 < len({component for _, component in found.values()}) < 79


def test_odd_rows(spark, odd_docs):
    rows = near_duplicates.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.doc_id: r.component_id for r in rows if r.doc_id != 3} == {None: None, **{i: i for i in (1, 2, 5, 6, 7, 8, 9)}}
    assert all(r.kept for r in rows)
    one = near_duplicates.one_of_each(odd_docs)
    assert one.columns == odd_docs.columns and one.count() == odd_docs.count() - 1
    assert near_duplicates.one_of_each(odd_docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.range(300).selectExpr("(id * 37) % 301 AS a", "((id + 1) * 37) % 301 AS b")
    found = connected_components(links).collect()
    assert len(found) == 301 and {r.component_id for r in found} == {0}
    assert connected_components(links.limit(0)).count() == 0
