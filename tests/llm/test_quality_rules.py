import re
from collections import Counter

from partwright.llm import jobs, quality_rules


def measures(text):
    words = re.findall("[^\\x20\\x09-\\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeat = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search("[^\\x20\\x09-\\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeat))


def test_measures_match_brute_force(spark, corpus_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()}
    rows = jobs.document_quality_rules(spark, corpus_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.kept and r.base_failed)


def test_measures_of_odd_rows(spark, odd_docs):
    rows = quality_rules.judged_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(r.row.text)
    kept = quality_rules.kept_documents(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == sum(r.kept for r in rows)
    assert quality_rules.kept_documents(odd_docs.limit(0)).count() == 0


def test_hosts_share_their_rates(spark):
    """Made-up hosts: a large bad one, a large good one and a single document."""
    rows = [("bad", i < 90) for i in range(100)] + [("good", i < 5) for i in range(100)] + [("new", True)]
    rates = {r.host: r.host_rate for r in quality_rules.host_rates(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert rates["good"] < 0.1 < rates["new"] < 1 and rates["bad"] > 0.8


def test_only_distrusted_hosts_reject_on_one_sign(spark):
    """Made-up prose: shouting alone is a warning sign."""
    prose = " ".join(f"plain{i}x" for i in range(80))
    junk = "# " * 60 + "## " * 60
    rows = [(i, prose, "calm") for i in range(40)] + [(100, prose.upper().replace("X", ""), "calm")]
    rows += [(200 + i, junk, "loud") for i in range(40)] + [(300, prose.upper().replace("X", ""), "loud"), (301, prose, "loud")]
    kept = quality_rules.kept_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in kept.collect()} == {*range(40), 100, 301}
