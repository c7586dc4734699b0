"""Person/enrollment joins checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from pyspark.sql import functions as F

from partwright.functions import keys as K
from partwright.operators import joins as J

D = dt.datetime
# Made-up people and enrollments for the test, with repeated and null ids.
PERSONS = [
    ("110", "Ann", D(2024, 1, 1)), ("110", "Anna", D(2024, 2, 1)),
    ("222", None, D(2024, 3, 1)), ("222", "Bob", D(2024, 3, 1)),
    ("333", "Cy", D(2024, 1, 1)), ("333", "Cy", D(2024, 1, 1)),
    ("00444", "Dee", D(2024, 1, 1)), ("444", "Dan", D(2023, 1, 1)),
    ("555", "Eve", D(2024, 5, 5)), ("555", "Evé", D(2024, 5, 5)),
    ("666", "Old", D(2024, 1, 1)), ("666", None, D(2024, 6, 1)),
]
ENROLLMENTS = [
    ("110", "North", "001"), ("110", "South", "002"), ("110", "North", "001"),
    ("222", None, "003"), (None, "West", "004"), ("999", "East", "005"),
    (" 444", "Mid", "006"), ("0444", "Mid", "006"), ("555", "Hill", None), ("000", "Zero", None),
]


def _frames(spark):
    p = spark.createDataFrame(PERSONS, "id STRING, name STRING, updated_at TIMESTAMP_NTZ")
    e = spark.createDataFrame(ENROLLMENTS, "id STRING, school STRING, code STRING")
    return p, e


def _latest(rows, key=lambda r: r[0]):
    out = {}
    for r in rows:
        k = key(r)
        rank = (r[2], r[1] is not None, r[1] or "")
        if k not in out or rank > out[k][0]:
            out[k] = (rank, r[1])
    return {k: v[1] for k, v in out.items()}


def test_latest_per_key(spark):
    p, _ = _frames(spark)
    got = {r["id"]: (r["name"], r["n_versions"]) for r in J.latest_per_key(p).collect()}
    want = _latest(PERSONS)
    counts = Counter(r[0] for r in PERSONS)
    assert got == {k: (v, counts[k]) for k, v in want.items()}
    assert got["222"][0] == "Bob" and got["555"][0] == "Evé" and got["666"][0] is None


def test_lookup_join_matches_brute_force(spark):
    p, e = _frames(spark)
    lookup = J.latest_per_key(p).select("id", "name")
    got = Counter(tuple(r) for r in J.lookup_join(e.select("id", "school"), lookup).select("id", "name", "school").collect())
    latest = _latest(PERSONS)
    assert got == Counter((i, latest[i], s) for i, s, _ in ENROLLMENTS if i is not None and i in latest)


def test_all_hot_keys_are_spread(spark):
    big = spark.range(3000).selectExpr("CONCAT('k', id % 30) AS id", "id AS row")
    hot = J.hot_keys(big, "id")
    assert len(hot) == 30
    small = spark.range(40).selectExpr("CONCAT('k', id) AS id", "id AS value")
    joined = J.salted_join(big, small, "id", hot)
    assert joined.count() == 3000 and joined.filter("value <> row % 30").count() == 0


def test_pair_join_is_m_by_n(spark):
    p, e = _frames(spark)
    got = Counter(tuple(r) for r in J.pair_join(p, e).select("id", "name", "school").collect())
    want = Counter((pi, pn, es) for pi, pn, _ in PERSONS for ei, es, _ in ENROLLMENTS if pi is not None and pi == ei)
    assert got == want


def test_salted_join_equals_plain_join(spark):
    p, e = _frames(spark)
    hot = J.hot_keys(e, "id", share=0.2)
    assert hot == ["110"]
    salted = Counter(tuple(r) for r in J.pair_join(p, e, hot=hot).select("id", "name", "school").collect())
    plain = Counter(tuple(r) for r in J.pair_join(p, e).select("id", "name", "school").collect())
    assert salted == plain


def test_join_line_keeps_positions(spark):
    df = spark.createDataFrame([("1", None, "X"), ("2", "B", None)], "id STRING, name STRING, school STRING")
    assert [r[0] for r in df.select(J.join_line("id", "name", "school")).collect()] == ["1,,X", "2,B,"]


def _norm(x):
    if x is None:
        return None
    t = re.sub(r"^\s+|\s+$", "", x)
    z = re.sub(r"^0+", "", t)
    return "0" if t and not z else z


def test_normalized_ids(spark):
    df = spark.createDataFrame([(v,) for v in [" 0042 ", "000", "", None, "7"]], "id STRING")
    got = [r[0] for r in df.select(K.normalized_id(F.col("id"))).collect()]
    assert got == ["42", "0", "", None, "7"]
    p, e = _frames(spark)
    lookup = J.normalized_lookup(p)
    names = _latest(PERSONS, key=lambda r: _norm(r[0]))
    joined = J.lookup_join(e.select(K.normalized_id(F.col("id")).alias("nid"), "school"), lookup, key="nid")
    got = Counter((r["nid"], r["name"], r["school"]) for r in joined.collect())
    want = Counter((_norm(i), names[_norm(i)], s) for i, s, _ in ENROLLMENTS if _norm(i) in names)
    assert got == want


def test_unmatched_and_school_counts(spark):
    p, e = _frames(spark)
    got = {r["id"]: (r["n_rows"], r["n_schools"]) for r in J.unmatched_enrollments(e, p).collect()}
    ids = {r[0] for r in PERSONS}
    miss = [r for r in ENROLLMENTS if r[0] is None or r[0] not in ids]
    want = {}
    for i, s, _ in miss:
        n, schools = want.get(i, (0, set()))
        want[i] = (n + 1, schools | ({s} if s is not None else set()))
    assert got == {k: (n, len(s)) for k, (n, s) in want.items()}
    counts = {r["school"]: r.asDict() for r in J.school_counts(e, p).collect()}
    assert counts["NORTH"]["n_rows"] == 2 and counts["NORTH"]["n_matched_ids"] == 1
    assert counts[None]["n_rows"] == 1
