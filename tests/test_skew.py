"""Repeatable sampling and hot-key detection."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from partwright.operators import approx as AP
from partwright.operators import skew as S


def test_sample_is_repeatable_and_bounded(spark):
    n = 20000
    df = spark.range(n).select(F.col("id").alias("line_no"), (F.col("id") % 7).alias("k"))
    a = S.hash_sample(df, 0.3, ["line_no"])
    b = S.hash_sample(df.repartition(13), 0.3, ["line_no"])
    got = sorted(r[0] for r in a.select("line_no").collect())
    assert got == sorted(r[0] for r in b.select("line_no").collect())
    assert abs(len(got) - 0.3 * n) <= 4 * math.sqrt(0.21 * n) + 1
    assert S.hash_sample(df, 0.0, ["line_no"]).count() == 0
    assert S.hash_sample(df, 1.0, ["line_no"]).count() == n


def test_skew_report_flags_the_largest_key(spark):
    rows = [(30,)] * 60 + [(10,)] * 20 + [(20,)] * 20 + [(None,)] * 5
    df = spark.createDataFrame(rows, "deptno INT")
    rep = {r["deptno"]: (r["n_sampled"], r["is_hot"]) for r in S.skew_report(df, "deptno", 1.0).collect()}
    assert rep == {30: (60, True), 10: (20, False), 20: (20, False), None: (5, False)}


def test_top_keys_and_quantiles(spark):
    rows = [("4242",)] * 50 + [(str(i),) for i in range(30)] + [(None,)] * 10
    top = AP.top_keys(spark.createDataFrame(rows, "id STRING"), "id", 3).collect()
    assert top[0]["id"] == "4242" and top[0]["approx_rows"] == 50 and len(top) == 3
    vals = spark.createDataFrame([("a", float(v)) for v in range(1, 101)], "g STRING, v DOUBLE")
    q = AP.approx_quantiles(vals, "g", "v", {"p50": 0.5, "p90": 0.9}).first()
    assert abs(q["p50"] - 50) <= 2 and abs(q["p90"] - 90) <= 2


def test_frequent_keys_among_many_rare_ones(spark):
    """Summaries of 100 keys a task, over rows that hold 20,000 keys."""
    ids = spark.range(60_000).selectExpr("CASE WHEN id % 10 < 3 THEN -1 WHEN id % 25 = 4 THEN -2 WHEN id % 50 = 9 THEN NULL ELSE id % 20000 END AS id")
    exact = {r.id: r["count"] for r in ids.groupBy("id").count().collect()}
    n = 60_000 - exact[None]
    found = {r.id: r.approx_rows for r in AP.frequent_keys(ids.repartition(7), "id", 0.03, error=0.01).collect()}
    assert set(found) == {-1, -2}
    assert all(exact[k] - 0.01 * n <= v <= exact[k] for k, v in found.items())
    assert AP.frequent_keys(ids.limit(0), "id", 0.5).count() == 0
