"""Idempotent partition loads checked against a sequential brute-force load."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from partwright.sinks.partition_load import PartitionLoad

D = dt.datetime
SCHEMA = "batch_id BIGINT, loaded_at TIMESTAMP_NTZ, line_no INT, line STRING, deptno INT, hiredate DATE"


def _table(spark, path, order=("loaded_at", "batch_id")):
    return PartitionLoad(
        spark, path, keys=("deptno", "hiredate"), key_schema="deptno INT, hiredate DATE",
        order=order, payload=("batch_id", "line_no", "line"),
        payload_schema="batch_id BIGINT, line_no INT, line STRING",
    )


def _rows(batch, day, items):
    """Records of one file: (line_no, deptno, hire-day) items; day 0 means no date."""
    out = []
    for n, dept, d in items:
        hire = dt.date(1981, 1, d) if d else None
        out.append((batch, D(2024, 1, day), n, f"b{batch}-l{n}", dept, hire))
    return out


FILES = {
    1: _rows(1, 1, [(1, 10, 1), (2, 10, 1), (3, 20, 2), (4, None, 3)]),
    2: _rows(2, 2, [(1, 10, 1), (2, 30, 4), (3, 30, 4)]),
    3: _rows(3, 3, [(1, 20, 2), (2, 20, 0)]),
}


def _brute(files_in_order):
    """Sequential application: each file replaces the partitions it touches."""
    table = {}
    for rows in files_in_order:
        touched = {}
        for b, _, n, line, dept, hire in rows:
            if dept is None or hire is None:
                continue
            touched.setdefault((dept, hire), []).append((b, n, line))
        table.update(touched)
    return Counter((k[0], k[1], b, n, line) for k, v in table.items() for b, n, line in v)


def _read(t):
    return Counter(tuple(r) for r in t.read().select("deptno", "hiredate", "batch_id", "line_no", "line").collect())


def test_load_matches_sequential_and_reruns_are_noops(spark, scratch):
    t = _table(spark, f"{scratch}/t")
    all_rows = [r for b in (1, 2, 3) for r in FILES[b]]
    assert t.load(spark.createDataFrame(all_rows, SCHEMA)) == 3
    want = _brute([FILES[1], FILES[2], FILES[3]])
    assert _read(t) == want
    # Loading the same files again, or any one of them, changes nothing.
    assert t.load(spark.createDataFrame(all_rows, SCHEMA)) == 0
    assert t.load(spark.createDataFrame(FILES[2], SCHEMA)) == 0
    assert _read(t) == want


def test_incremental_loads_equal_one_load(spark, scratch):
    t = _table(spark, f"{scratch}/inc")
    for b in (1, 2, 3):
        t.load(spark.createDataFrame(FILES[b], SCHEMA))
    assert _read(t) == _brute([FILES[1], FILES[2], FILES[3]])
    assert t.rejected().count() == 2


class Stopped(Exception):
    pass


def _stopped_before(monkeypatch, step):
    """A made-up failure: the table's next change ends just before ``step``."""
    def stop(*args, **kwargs):
        raise Stopped

    monkeypatch.setattr(PartitionLoad, step, stop)


@pytest.mark.parametrize("step", ["_write_partitions", "_finish", "_commit"])
def test_a_stopped_load_leaves_the_table_as_it_was(spark, scratch, monkeypatch, step):
    t = _table(spark, f"{scratch}/stopped")
    t.load(spark.createDataFrame(FILES[1], SCHEMA))
    later = spark.createDataFrame(FILES[1] + FILES[2] + FILES[3], SCHEMA)
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        _stopped_before(patched, step)
        t.load(later)
    assert _read(t) == _brute([FILES[1]])
    assert t.load(later) == 2
    assert _read(t) == _brute([FILES[1], FILES[2], FILES[3]])
    assert t.rejected().count() == 2


def test_a_file_without_usable_keys_is_applied_once(spark, scratch):
    t = _table(spark, f"{scratch}/bad")
    bad = spark.createDataFrame(_rows(7, 7, [(1, None, 1), (2, 10, 0)]), SCHEMA)
    assert (t.load(bad), t.load(bad)) == (1, 0)
    assert t.read().count() == 0 and t.rejected().count() == 2


@pytest.mark.parametrize("loads", [[[1, 2, 3]], [[1], [2], [3]], [[3], [1, 2]]])
@pytest.mark.parametrize("batch", [1, 2, 3])
def test_withdrawn_file_as_if_never_loaded(spark, scratch, loads, batch):
    t = _table(spark, f"{scratch}/withdraw")
    for files in loads:
        t.load(spark.createDataFrame([r for f in files for r in FILES[f]], SCHEMA))
    before = _read(t)
    report = t.withdraw(batch).collect()
    assert _read(t) == _brute([FILES[f] for f in (1, 2, 3) if f != batch])
    assert sum(r.n_removed for r in report) == sum(n for row, n in before.items() if row[2] == batch)
    assert sum(r.n_restored for r in report) == sum((_read(t) - before).values())
    t.load(spark.createDataFrame(FILES[batch], SCHEMA))
    assert _read(t) == before


def test_removed_records_leave_other_partitions_alone(spark, scratch):
    t = _table(spark, f"{scratch}/remove")
    t.load(spark.createDataFrame(FILES[1] + FILES[2] + FILES[3], SCHEMA))
    before, folders = _read(t), {r.deptno: r.load_id for r in t.records().collect()}
    t.remove(t.read().where("line IN ('b2-l2', 'b3-l1')"), ("batch_id", "line_no"))
    assert _read(t) == Counter({row: n for row, n in before.items() if row[4] not in ("b2-l2", "b3-l1")})
    after = {r.deptno: r.load_id for r in t.records().collect()}
    assert after[10] == folders[10] and after[30] != folders[30] and 20 not in after
    assert t.load(spark.createDataFrame(FILES[3], SCHEMA)) == 0


def test_older_file_never_overwrites_newer(spark, scratch):
    t = _table(spark, f"{scratch}/old")
    t.load(spark.createDataFrame(FILES[3], SCHEMA))
    t.load(spark.createDataFrame(FILES[1], SCHEMA))
    # File 1 is ordered before file 3, so partition (20, day 2) keeps file 3.
    got = _read(t)
    assert (20, dt.date(1981, 1, 2), 3, 1, "b3-l1") in got
    assert (20, dt.date(1981, 1, 2), 1, 3, "b1-l3") not in got
    assert (10, dt.date(1981, 1, 1), 1, 1, "b1-l1") in got
