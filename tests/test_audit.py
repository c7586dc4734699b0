"""Completeness audit counts, gap profile and their agreement."""

from __future__ import annotations

from pyspark.sql import functions as F

from partwright.operators import audit as A
from partwright.sources.extracts import to_records
from tests.helpers import lines_frame

T = "\t"
# Made-up extract lines for the test.
LINES = [
    (1, 1, T.join(["1", "A", "CLERK", "9", "2000-1-1", "10.00", "1.00", "10"])),
    (1, 2, T.join(["2", "B", "CLERK", "", "2000-1-1", "10.00", "", "10"])),
    (1, 3, T * 7),
    (1, 4, ""),
    (1, 5, "NULL" + T + " " + T * 6 + "x"),
    (2, 1, T.join(["3", "C"])),
    (2, 2, "\r"),
]


def test_counts_per_batch(spark):
    flagged = A.flag_lines(lines_frame(spark, LINES))
    got = {r["batch_id"]: r.asDict() for r in A.audit_counts(flagged).collect()}
    assert got[1] == dict(batch_id=1, n_lines=5, n_blank=1, n_records=4, n_complete=1,
                          n_incomplete=3, n_empty_cells=0 + 2 + 8 + 5)
    assert got[2]["n_blank"] == 1 and got[2]["n_empty_cells"] == 6 and got[2]["n_complete"] == 0
    # A second action on the same frame does not change the counts.
    assert {r["batch_id"]: r.asDict() for r in A.audit_counts(flagged).collect()} == got


def test_gap_profile_agrees_with_audit(spark):
    df = lines_frame(spark, LINES)
    profile = A.gap_profile(to_records(df))
    rows = {r["field"]: r for r in profile.collect()}
    assert rows["empno"]["n_null_word"] == 1 and rows["ename"]["n_spaces"] == 1
    total = profile.agg(F.sum("n_empty")).first()[0]
    audit_total = A.audit_counts(A.flag_lines(df)).agg(F.sum("n_empty_cells")).first()[0]
    assert total == audit_total


def test_status_table_is_clean_folder_and_counts(spark, scratch):
    from partwright.operators import parse as P

    df = lines_frame(spark, LINES)
    A.audited_lines(df).write.mode("overwrite").partitionBy("status").parquet(scratch)
    clean = spark.read.parquet(f"{scratch}/status={A.STATUS_CLEAN}")
    want = P.complete_typed(to_records(df))
    assert sorted(map(tuple, clean.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
    counts = A.counts_from_audited(spark.read.parquet(scratch))
    direct = A.audit_counts(A.flag_lines(df))
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, direct.select(*counts.columns).collect()))


def test_totals_from_the_write_itself(spark, scratch):
    totals = A.write_audited(lines_frame(spark, LINES).repartition(3), f"{scratch}/audited")
    counts = A.counts_from_audited(spark.read.parquet(f"{scratch}/audited"))
    assert totals.get == {name: counts.agg(F.sum(name)).first()[0] for name in ("n_lines", "n_records", "n_complete", "n_empty_cells")}


def test_nothing_to_audit(spark, scratch):
    A.write_audited(lines_frame(spark, []), f"{scratch}/none")
