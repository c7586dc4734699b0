"""Key normalisation and ordering expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_ws(value: Column) -> Column:
    """Text without surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def strip_leading_zeros(value: Column) -> Column:
    """Code without leading zeros; a code of only zeros becomes '0'."""
    stripped = F.regexp_replace(value, "^0+", "")
    return F.when((value != "") & (stripped == ""), F.lit("0")).otherwise(stripped)


def normalized_id(value: Column) -> Column:
    """Person code compared loosely: trimmed, then without leading zeros."""
    return strip_leading_zeros(trim_ws(value))


def fold_text(value: Column) -> Column:
    """Trimmed upper-case text; empty after trimming gives null."""
    folded = F.upper(trim_ws(value))
    return F.when(folded != "", folded)


def latest_first(ts: Column, value: Column) -> Column:
    """Sort key choosing the latest version of a value.

    Later ``ts`` wins; among ties a non-null value beats null, then the
    greatest value in binary order. Used with ``max`` / ``max_by``.
    """
    return F.struct(ts.alias("ts"), value.isNotNull().alias("has"), value.alias("v"))


def hash_unit(seed: int, *cols: str | Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) from the given columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
