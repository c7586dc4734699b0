"""Routed text folders: exact file counts and unchanged line multisets."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from partwright.sinks import routed as W
from tests.helpers import batches_frame, lines_frame


def _frame(spark, counts):
    rows = []
    for key, n in counts.items():
        for i in range(n):
            rows.append((key, i, f"{key}\tline {i}"))
    rows.append((None, 0, "no key"))
    rows.append((None, 1, "no key"))  # repeated line text
    return spark.createDataFrame(rows, "deptno INT, line_no INT, line STRING")


def _stats(spark, path):
    routed = W.read_routed(spark, path, "deptno INT")
    return {r["deptno"]: (r["n_lines"], r["n_files"], r["max_file_lines"]) for r in W.routed_stats(routed, ["deptno"]).collect()}, routed


def test_one_file_per_key(spark, scratch):
    df = _frame(spark, {10: 30, 20: 5, 30: 100})
    W.write_one_file_per_key(df, f"{scratch}/a", "deptno", "line")
    stats, routed = _stats(spark, f"{scratch}/a")
    assert {k: v[1] for k, v in stats.items()} == {10: 1, 20: 1, 30: 1, None: 1}
    assert Counter(r[0] for r in routed.select("value").collect()) == Counter(r[0] for r in df.select("line").collect())


def test_fanout_exact_counts_and_overwrite(spark, scratch):
    path = f"{scratch}/b"
    W.write_one_file_per_key(_frame(spark, {40: 3}), path, "deptno", "line")
    df = _frame(spark, {10: 30, 20: 5, 30: 100})
    W.write_fanout(df, path, "deptno", "line", {30: 2, 10: 3}, ["deptno", "line_no"])
    stats, _ = _stats(spark, path)
    assert {k: v[1] for k, v in stats.items()} == {10: 3, 20: 1, 30: 2, None: 1}
    assert 40 not in stats


def test_sized_files_never_exceed_limit(spark, scratch):
    df = _frame(spark, {10: 23, 20: 5, 30: 50})
    W.write_sized(df, f"{scratch}/c", "deptno", "line", 10, ["deptno", "line_no"])
    stats, routed = _stats(spark, f"{scratch}/c")
    assert stats[10] == (23, 3, 10) and stats[20] == (5, 1, 5) and stats[30] == (50, 5, 10)
    assert stats[None] == (2, 1, 2)
    assert Counter(r[0] for r in routed.select("value").collect()) == Counter(r[0] for r in df.select("line").collect())


def test_partition_filter_prunes_directories(spark, scratch):
    df = _frame(spark, {10: 3, 30: 4})
    W.write_one_file_per_key(df, f"{scratch}/d", "deptno", "line")
    sel = W.read_routed(spark, f"{scratch}/d", "deptno INT").filter(F.col("deptno") == 30)
    plan = sel._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "deptno" in plan
    assert sel.count() == 4


def test_awkward_string_keys_round_trip(spark, scratch):
    # Made-up keys with characters that need escaping in directory names.
    keys = ["a/b", "x=y", "001", "1", " sp ", None]
    rows = [(k, i, f"{k}|{i}") for k in keys for i in range(3)]
    df = spark.createDataFrame(rows, "k STRING, n INT, line STRING")
    W.write_one_file_per_key(df, f"{scratch}/s", "k", "line")
    back = W.read_routed(spark, f"{scratch}/s", "k STRING")
    got = Counter((r["k"], r["value"]) for r in back.collect())
    assert got == Counter((k, line) for k, _, line in rows)
    files = {r["k"]: r["n_files"] for r in W.routed_stats(back, ["k"]).collect()}
    assert files == {k: 1 for k in keys}


def test_fanout_with_more_files_than_rows(spark, scratch):
    df = spark.createDataFrame([(30, 0, "only"), (10, 0, "x")], "deptno INT, line_no INT, line STRING")
    W.write_fanout(df, f"{scratch}/f", "deptno", "line", {30: 4}, ["deptno", "line_no"])
    stats, routed = _stats(spark, f"{scratch}/f")
    assert stats[30] == (1, 1, 1) and stats[10] == (1, 1, 1)


def test_each_full_overwrite_removes_departments_of_earlier_files(spark, scratch):
    """Made-up files: departments 10 and 20, then only 30."""
    from partwright.plans.routing import emp_full_overwrite

    line = lambda dept: "\t".join(["1", "A", "B", "", "2020-1-1", "1.00", "", str(dept)])
    lines_frame(spark, [(2, 1, line(10)), (2, 2, line(20)), (1, 1, line(30)), (1, 2, "")]).write.parquet(f"{scratch}/emp_lines.parquet")
    days = [dt.datetime(2024, 1, d) for d in (1, 2)]
    batches_frame(spark, [(2, "a", days[0], days[0]), (1, "b", days[1], days[1])]).write.parquet(f"{scratch}/emp_batches.parquet")
    left = emp_full_overwrite(spark, scratch, f"{scratch}/out").collect()
    assert [(r["deptno"], r["line_no"]) for r in left] == [(30, 1)]
    assert [n for n in os.listdir(f"{scratch}/out") if "=" in n] == ["deptno=30"]


def test_nested_write_leaves_nothing_of_an_earlier_one(spark, scratch):
    keys, out = ["deptno", "part"], f"{scratch}/nested"
    for rows in ([(10, 1, "a"), (20, 1, "b")], [(10, 2, "c"), (10, 2, "c"), (30, 1, "d")]):
        written = W.write_nested(spark.createDataFrame(rows, "deptno INT, part INT, line STRING"), out, keys, "line")
        assert Counter(W.read_nested(written, out, keys).select(*keys, "value").collect()) == Counter(rows)
        listed = spark.read.schema("value STRING, deptno INT, part INT").text(out)
        assert Counter(listed.select(*keys, "value").collect()) == Counter(rows)
