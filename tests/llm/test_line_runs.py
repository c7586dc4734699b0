import hashlib
from collections import defaultdict

import pytest

from partwright.llm import jobs
from partwright.llm.line_runs import LineRuns, without_repeated_lines
from partwright.session import work_path


def expected(rows, min_length=10):
    """Brute force: (doc_id, text) -> (text without repeated lines, lines, dropped)."""
    rank = lambda doc_id: (doc_id is None, doc_id or 0)
    key = lambda line: line.strip(" \t\n\v\f\r").encode().lower().decode()
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(rank(doc_id))
    found = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_length or min(holders[key(x)]) == rank(doc_id)]
        found.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(found, key=repr)


def test_whole_table(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").select("doc_id", "text").collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = jobs.documents_without_repeated_lines(spark, corpus_dir).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(((d, n, k, digest(t)) for d, t, n, k in expected(docs)), key=repr)
    assert sum(r.n_dropped for r in rows) > 0


@pytest.mark.parametrize("batches", [1, 5])
def test_blanks_case_and_short_lines(spark, batches):
    rows = [
        (4, "École PRIMAIRE \n\n\nshort\n short"), (3, "École primaire\nshort\nécole primaire"),
        (2, "the same line\nTHE SAME LINE\t\nonly here, twice\nonly here, twice"), (9, "x\nthe Same line"), (7, "the same line\n"),
    ]
    found = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), batches=batches)
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows)


def test_later_deliveries_and_repeats_of_them(spark):
    """Runs are merged on the way; a batch that is added again keeps its lines."""
    runs = LineRuns(spark, work_path(spark, "test-runs"), buckets=2)
    batch = lambda i: spark.createDataFrame([(i, f"common line of all\nline of {i} alone"), (i + 50, f"line of {i} alone")], "doc_id long, text string")
    clean = lambda i: {r.doc_id: r.text for r in without_repeated_lines(batch(i), runs, batches=1).collect()}
    assert clean(9) == {9: "common line of all\nline of 9 alone", 59: ""}
    for i in range(8):
        assert clean(i) == {i: f"line of {i} alone", i + 50: ""}
    assert clean(9) == {9: "common line of all\nline of 9 alone", 59: ""}
    reopened = LineRuns(spark, runs.path)
    assert len(reopened._manifest()["runs"]) < 6 and {r["level"] for r in reopened._manifest()["runs"]} > {0}


def test_odd_rows(spark, odd_docs):
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert sorted(map(tuple, without_repeated_lines(odd_docs).collect()), key=repr) == expected(docs)
    assert without_repeated_lines(odd_docs.limit(0)).count() == 0
