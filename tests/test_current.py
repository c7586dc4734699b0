"""Current state, history and salary changes from ordered records."""

from __future__ import annotations

import datetime as dt

from partwright.operators import current as C
from partwright.operators import parse as P
from partwright.sinks.keyed_table import CurrentTable
from partwright.sources.extracts import to_records, with_batch_info
from tests.helpers import batches_frame, lines_frame

T = "\t"
D = dt.datetime


def rec(empno, sal, name="A"):
    return T.join([str(empno), name, "CLERK", "", "2000-1-1", sal, "", "10"])


# Made-up extract lines: file 2 is loaded before file 1.
LINES = [
    (1, 1, rec(1, "10.00")), (1, 2, rec(2, "20.00")), (1, 3, rec(1, "11.00")),
    (2, 1, rec(1, "9.00")), (2, 2, rec(3, "")), (2, 3, rec(3, "30.00")),
    (3, 1, rec(2, "20.00", "B")), (3, 2, rec(3, "30.00")), (3, 3, "bad line"),
]
BATCHES = [(1, "f1", D(2024, 1, 2), D(2024, 1, 3)), (2, "f2", D(2024, 1, 1), D(2024, 1, 2)),
           (3, "f3", D(2024, 1, 3), D(2024, 1, 4))]


def _valid(spark):
    recs = to_records(lines_frame(spark, LINES))
    return with_batch_info(P.valid_records(recs), batches_frame(spark, BATCHES), "loaded_at")


def test_current_and_idempotent_merge(spark, scratch):
    valid = _valid(spark)
    cur = {r["empno"]: (float(r["sal"]) if r["sal"] is not None else None, r["ename"], r["batch_id"], r["line_no"])
           for r in C.current_records(valid).collect()}
    assert cur == {1: (11.0, "A", 1, 3), 2: (20.0, "B", 3, 1), 3: (30.0, "A", 3, 2)}
    table = CurrentTable(spark, f"{scratch}/cur", buckets=4)
    table.merge(valid.filter("batch_id = 2"))
    table.merge(valid.filter("batch_id <> 2"))
    first = sorted(map(tuple, table.read().select(*C.CURRENT_COLUMNS).collect()))
    assert first == sorted(map(tuple, C.current_records(valid).select(*C.CURRENT_COLUMNS).collect()))
    table.merge(valid)
    again = sorted(map(tuple, table.read().select(*C.CURRENT_COLUMNS).collect()))
    assert first == again
    # Reopened with another bucket count, the table keeps its recorded one.
    assert CurrentTable(spark, f"{scratch}/cur", buckets=16).table.manifest()["buckets"] == 4


def test_a_stopped_merge_leaves_the_table_as_it_was(spark, scratch, monkeypatch):
    import pytest

    valid = _valid(spark)
    table = CurrentTable(spark, f"{scratch}/cur", buckets=4)
    rows = lambda: sorted(map(tuple, table.read().select(*C.CURRENT_COLUMNS).collect()))
    table.merge(valid.filter("1 = 0"))
    assert rows() == []
    table.merge(valid.filter("batch_id = 2"))
    before = rows()
    for step in ("write_text", "rename"):  # before the manifest is written, and before the switch
        with monkeypatch.context() as stop:
            stop.setattr(table.table.fs, step, lambda *a: (_ for _ in ()).throw(OSError("stopped")))
            with pytest.raises(OSError):
                table.merge(valid)
        assert rows() == before
    table.merge(valid)
    assert rows() == sorted(map(tuple, C.current_records(valid).select(*C.CURRENT_COLUMNS).collect()))


def test_salary_changes_and_history(spark):
    valid = _valid(spark)
    changes = sorted((r["empno"], r["batch_id"], r["line_no"]) for r in C.salary_changes(valid).collect())
    # empno 1: 9.00 (f2) -> 10.00 -> 11.00; empno 3: null -> 30.00, then 30.00 again.
    assert changes == [(1, 1, 1), (1, 1, 3), (3, 2, 3)]
    hist = sorted((r["empno"], r["version_no"], r["is_current"]) for r in C.scd2_history(valid).collect())
    assert hist == [(1, 1, False), (1, 2, False), (1, 3, True), (2, 1, False), (2, 2, True),
                    (3, 1, False), (3, 2, True)]


def test_history_merged_file_by_file_equals_full(spark, scratch):
    from partwright.sinks.keyed_table import HistoryTable

    valid = _valid(spark)
    cols = ["empno", "version_no", "sal", "ename", "valid_from", "valid_to", "is_current"]
    full = sorted(map(tuple, C.scd2_history(valid).select(*cols).collect()))
    table = HistoryTable(spark, f"{scratch}/hist", buckets=2)
    for b in (2, 1, 3):  # arrival (loaded_at) order
        table.merge(valid.filter(f"batch_id = {b}"))
    got = sorted(map(tuple, table.read().select(*cols).collect()))
    assert got == full
    assert table.merge(valid) == 0
    assert sorted(map(tuple, table.read().select(*cols).collect())) == full
