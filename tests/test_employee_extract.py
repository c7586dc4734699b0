"""End to end on a small employee extract: audit, routing, reloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from partwright.functions import records as R
from partwright.operators import audit as A
from partwright.plans.routing import partition_load_table
from partwright.sinks import routed as W
from partwright.sources.extracts import to_records
from tests.helpers import lines_frame

T = "\t"

# Made-up staff of a bakery: (empno, name, job, mgr, hiredate, sal, comm, deptno).
# The owner lacks a manager and a commission (two gaps in one row), three others
# lack a commission, and one commission is 0.00, which is a value.
EMPLOYEES = [
    (501, "Ostrava", "OWNER", "", "2011-6-30", "4310.50", "", 40),
    (502, "Lindqvist", "ROUTE LEAD", 501, "2015-10-5", "2275.25", "60.00", 50),
    (503, "Okafor", "DRIVER", 502, "2018-3-14", "1640.00", "0.00", 50),
    (504, "Marchetti", "MARKET STALL", 502, "2019-12-9", "1420.75", "215.40", 50),
    (505, "Tamm", "MARKET STALL", 502, "2020-8-1", "1390.00", "", 50),
    (506, "Iyer", "BAKER", 501, "2021-1-18", "1915.00", "", 40),
    (507, "Bakshi", "PACKER", 506, "2022-11-27", "1188.30", "", 60),
]


def _line(e, years=0):
    empno, name, job, mgr, hire, sal, comm, dept = e
    y, m, d = hire.split("-")
    return T.join([str(empno), name, job, str(mgr), f"{int(y) + years}-{m}-{d}", sal, comm, str(dept)])


def _batch(batch_id, years=0, extra=()):
    lines = [_line(e, years) for e in EMPLOYEES] + list(extra)
    rows = [(batch_id, i + 1, line) for i, line in enumerate(lines)]
    blanks = len(lines)
    return rows + [(batch_id, blanks + j + 1, "") for j in range(3)]


def test_audit_counts_cells_not_rows(spark):
    flagged = A.flag_lines(lines_frame(spark, _batch(1)))
    first = A.audit_counts(flagged).first().asDict()
    assert first == dict(batch_id=1, n_lines=10, n_blank=3, n_records=7, n_complete=3,
                         n_incomplete=4, n_empty_cells=5)
    assert A.audit_counts(flagged).first().asDict() == first


def test_routing_and_fanout(spark, scratch):
    recs = to_records(lines_frame(spark, _batch(1))).select(
        "batch_id", "line_no", F.col("record").alias("line"), R.dept_key(F.col("fields")).alias("deptno")
    )
    W.write_one_file_per_key(recs, f"{scratch}/one", "deptno", "line")
    stats = {r["deptno"]: (r["n_lines"], r["n_files"]) for r in
             W.routed_stats(W.read_routed(spark, f"{scratch}/one", "deptno INT"), ["deptno"]).collect()}
    assert stats == {40: (2, 1), 50: (4, 1), 60: (1, 1)}
    W.write_fanout(recs, f"{scratch}/two", "deptno", "line", {50: 2}, ["batch_id", "line_no"])
    stats = {r["deptno"]: r["n_files"] for r in
             W.routed_stats(W.read_routed(spark, f"{scratch}/two", "deptno INT"), ["deptno"]).collect()}
    assert stats == {40: 1, 50: 2, 60: 1}


def test_reloads_replace_and_append(spark, scratch):
    table = partition_load_table(spark, f"{scratch}/load", ("loaded_at", "batch_id"))

    def records(rows, day):
        recs = to_records(lines_frame(spark, rows))
        return recs.select(
            "batch_id", "line_no", F.col("record").alias("line"),
            F.lit(dt.datetime(2024, 1, day)).cast("timestamp_ntz").alias("loaded_at"),
            R.dept_key(F.col("fields")).alias("deptno"), R.hiredate_key(F.col("fields")).alias("hiredate"),
        )

    first = records(_batch(1), 1)
    table.load(first)
    table.load(first)
    assert table.read().count() == 7
    new_hire = T.join(["508", "Vuong", "APPRENTICE", "506", "2024-2-12", "905.00", "", "40"])
    table.load(records(_batch(2, years=10, extra=[new_hire]), 2))
    assert table.read().count() == 15
