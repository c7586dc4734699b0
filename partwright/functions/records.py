"""Column expressions for tab-separated employee records.

An extract line holds eight tab-separated fields, no header and no quoting:
empno, ename, job, mgr, hiredate, sal, comm, deptno. Everything here is a
plain Spark ``Column`` built from ``pyspark.sql.functions`` so that parsing
stays inside whole-stage codegen; nothing calls back into Python.

Conventions shared by every job:

* A line loses exactly one trailing carriage return (files written on
  Windows end every line with ``\\r\\n``).
* A *record* is a line that is non-empty after that; a line of tabs only is a
  record whose eight fields are all empty.
* Positions past the end of a short line are empty; positions past the eighth
  are ignored.
* *Empty* means zero characters. A space or the word ``NULL`` is a value.
* Numeric and date fields ignore surrounding spaces when converted; text
  fields (ename, job) keep their bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field names by position, 1-based in the file layout, 0-based here.
FIELDS = ("empno", "ename", "job", "mgr", "hiredate", "sal", "comm", "deptno")
INT_FIELDS = ("empno", "mgr", "deptno")
DECIMAL_FIELDS = ("sal", "comm")
DATE_FIELDS = ("hiredate",)
# Fields that must convert when non-empty for a record to be loadable.
CONVERTED_FIELDS = ("empno", "mgr", "deptno", "sal", "comm", "hiredate")
# Fields that name the record: without them a record cannot be placed.
KEY_FIELDS = ("empno", "hiredate", "deptno")
MONEY_TYPE = "decimal(7,2)"
# Year-month-day with or without zero padding: 1981-2-20 and 1981-02-20.
DATE_PATTERN = "yyyy-M-d"

N_FIELDS = len(FIELDS)


def position(name: str) -> int:
    """0-based position of a field in the record layout."""
    return FIELDS.index(name)


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return (no regex involved)."""
    return F.when(
        F.endswith(line, F.lit("\r")), F.substr(line, F.lit(1), F.length(line) - 1)
    ).otherwise(line)


def split_fields(text: Column) -> Column:
    """All tab-separated fields of a record, trailing empty ones kept."""
    return F.split(text, "\t", -1)


def raw_field(fields: Column, name: str) -> Column:
    """The raw text at a field's position; a missing position reads as ''."""
    return F.coalesce(F.get(fields, position(name)), F.lit(""))


def is_empty(value: Column) -> Column:
    return value == F.lit("")


def to_int(value: Column) -> Column:
    """INT from text, surrounding spaces ignored; null when it does not convert."""
    return F.trim(value).try_cast("int")


def to_money(value: Column) -> Column:
    """DECIMAL(7,2) from text, surrounding spaces ignored; null when it does not convert."""
    return F.trim(value).try_cast(MONEY_TYPE)


def to_date(value: Column) -> Column:
    """DATE from year-month-day text, padding optional; impossible dates give null."""
    return F.try_to_date(F.trim(value), DATE_PATTERN)


def convert(name: str, value: Column) -> Column:
    """The typed value of field ``name``; empty or unconvertible gives null."""
    if name in INT_FIELDS:
        typed = to_int(value)
    elif name in DECIMAL_FIELDS:
        typed = to_money(value)
    elif name in DATE_FIELDS:
        typed = to_date(value)
    else:
        typed = value
    return F.when(~is_empty(value), typed)


def typed_columns(fields: Column) -> list[Column]:
    """The eight typed fields, named as in :data:`FIELDS`."""
    return [convert(name, raw_field(fields, name)).alias(name) for name in FIELDS]


def n_empty(fields: Column) -> Column:
    """Empty positions among the first eight; missing positions count."""
    return sum(
        (is_empty(raw_field(fields, name)).cast("int") for name in FIELDS),
        F.lit(0),
    )


def fails_conversion(fields: Column, name: str) -> Column:
    """True when the field is non-empty and does not convert to its type."""
    raw = raw_field(fields, name)
    return ~is_empty(raw) & convert(name, raw).isNull()


def failure_reason(fields: Column) -> Column:
    """First reason a record cannot be loaded, or null for a loadable record.

    Checked in order: ``field_count`` (not exactly eight fields),
    ``missing_key`` (empno, hiredate or deptno empty), ``bad_value`` (a
    non-empty numeric or date field that does not convert).
    """
    missing_key = F.lit(False)
    for name in KEY_FIELDS:
        missing_key = missing_key | is_empty(raw_field(fields, name))
    bad_value = F.lit(False)
    for name in CONVERTED_FIELDS:
        bad_value = bad_value | fails_conversion(fields, name)
    return (
        F.when(F.size(fields) != N_FIELDS, F.lit("field_count"))
        .when(missing_key, F.lit("missing_key"))
        .when(bad_value, F.lit("bad_value"))
    )


def dept_key(fields: Column) -> Column:
    """Department as INT from field 8: '030' is 30; empty or bad gives null."""
    return convert("deptno", raw_field(fields, "deptno"))


def hiredate_key(fields: Column) -> Column:
    """Hire date as DATE from field 5; empty or bad gives null."""
    return convert("hiredate", raw_field(fields, "hiredate"))
