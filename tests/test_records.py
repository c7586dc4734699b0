"""Record parsing: carriage returns, short and long lines, conversions, reasons."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from partwright.operators import parse as P
from partwright.sources.extracts import to_records
from tests.helpers import lines_frame

T = "\t"

# Made-up extract lines for the test, one for each way a line can look.
LINES = [
    (1, 1, T.join(["301", "NOVAK", "PLUMBER", "340", "2003-7-9", "1450.00", "120.00", "70"])),
    (1, 2, T.join(["302", "SATO", "ROOFER", "340", "2003-07-19", "1505.50", "80.00", "070"]) + "\r"),
    (1, 3, ""),
    (1, 4, "\r"),
    (1, 5, T * 7),
    (1, 6, T.join(["340", "DIAZ", "FOREMAN", "", "1998-11-2", "3120.00", "", "80"])),
    (1, 7, T.join(["303", "HOLM", "PLUMBER", "340", "2001-2-30", "1440.00", "NULL", "70"])),
    (1, 8, T.join(["304", "ABARA", "WELDER", "340", "2004-5-6", "2,040.00", "", "70"])),
    (1, 9, T.join(["305", "REYES", "WELDER", "340", "2004-8-11"])),
    (1, 10, T.join(["306", " Zoë ", "surveyor", "340", " 2006-1-23 ", " 2750.00", " ", " 80 ", "extra"])),
    (1, 11, T.join(["", "KOHL", "OWNER", "", "1995-9-4", "6400.00", "", "60"])),
    (1, 12, T.join(["307", "MBEKI", "WELDER", "340", "17/4/2005", "1390.00", "", "70"])),
]


def _parsed(spark):
    return {r["line_no"]: r for r in P.delimited_parse(to_records(lines_frame(spark, LINES))).collect()}


def test_blank_lines_are_not_records(spark):
    parsed = _parsed(spark)
    assert 3 not in parsed and 4 not in parsed
    assert len(parsed) == len(LINES) - 2


def test_conversions(spark):
    p = _parsed(spark)
    assert p[1]["hiredate"] == dt.date(2003, 7, 9) and p[1]["sal"] == Decimal("1450.00")
    assert p[2]["deptno"] == 70 and p[2]["hiredate"] == dt.date(2003, 7, 19) and p[2]["is_valid"]
    assert p[10]["ename"] == " Zoë " and p[10]["job"] == "surveyor"
    assert p[10]["hiredate"] == dt.date(2006, 1, 23) and p[10]["deptno"] == 80
    assert p[10]["comm"] is None and p[10]["n_empty"] == 0
    assert p[7]["hiredate"] is None and p[7]["comm"] is None
    assert p[8]["sal"] is None
    assert p[12]["hiredate"] is None


def test_field_counts_and_empties(spark):
    p = _parsed(spark)
    assert p[5]["n_fields"] == 8 and p[5]["n_empty"] == 8
    assert p[6]["n_empty"] == 2
    assert p[9]["n_fields"] == 5 and p[9]["n_empty"] == 3
    assert p[10]["n_fields"] == 9


def test_quarantine_reasons_and_coverage(spark):
    recs = to_records(lines_frame(spark, LINES))
    bad = {r["line_no"]: r["reason"] for r in P.quarantined(recs).collect()}
    assert bad == {5: "missing_key", 7: "bad_value", 8: "bad_value", 9: "field_count",
                   10: "field_count", 11: "missing_key", 12: "bad_value"}
    valid = {r["line_no"] for r in P.delimited_parse(recs).filter("is_valid").collect()}
    assert valid.isdisjoint(bad) and len(valid) + len(bad) == len(LINES) - 2


def test_complete_typed_rows(spark):
    rows = P.complete_typed(to_records(lines_frame(spark, LINES))).collect()
    assert sorted(r["line_no"] for r in rows) == [1, 2]
