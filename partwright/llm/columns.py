"""Column helpers for expressions over long texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """``frame`` with columns that are computed once per row.

    The one-row generator keeps the optimizer from copying an expression into
    each place, such as a lambda's body, that refers to it.
    """
    made = F.struct(*(c.alias(name) for name, c in columns.items()))
    return frame.select("*", F.inline(F.array(made)))


def without_spans(text: Column, spans: Column, marks: Column | None = None) -> Column:
    """``text`` without its sorted, disjoint spans (``start``, ``end``), or with marks for them."""
    begins = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"].cast("int")))
    ends = F.concat(F.transform(spans, lambda s: s["start"].cast("int")), F.array(F.char_length(text)))
    kept = F.zip_with(begins, ends, lambda a, b: F.substring(text, a + 1, F.greatest(b - a, F.lit(0))))
    return F.array_join(kept if marks is None else F.zip_with(kept, marks, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
