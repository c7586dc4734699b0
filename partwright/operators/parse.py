"""Typed parsing, validation and quarantine of employee records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwright.functions import records as R


def with_computed(df: DataFrame, *cols: F.Column) -> DataFrame:
    """Add columns computed once per row, shielded from filter push-down.

    The columns are packed into one struct by a projection and unpacked by a
    one-row ``inline``. Later filters on them cannot be pushed below that
    ``Generate``, so an expensive expression is never re-inlined into a
    filter (filters do not share subexpressions the way projections do).
    """
    packed = F.struct(*cols).alias("_computed")
    return df.select("*", packed).select(*df.columns, F.inline(F.array(F.col("_computed"))))


def parse_records(records: DataFrame) -> DataFrame:
    """Add the eight typed fields, ``n_fields``, ``n_empty`` and ``reason``.

    ``records`` comes from :func:`partwright.sources.extracts.to_records`.
    ``reason`` is null for a loadable record, else the first check it fails.

    The parsed values are built once per row as one struct column by a
    projection (whose generated code shares the split and the conversions)
    and then unpacked with a one-row ``inline``. A filter on them stays above
    that ``Generate`` instead of being pushed down to the scan with the whole
    parsing expression inlined, where it would be re-run for every reference.
    """
    f = F.col("fields")
    return with_computed(
        records,
        *R.typed_columns(f),
        F.size(f).cast("int").alias("n_fields"),
        R.n_empty(f).cast("int").alias("n_empty"),
        R.failure_reason(f).alias("reason"),
    )


def delimited_parse(records: DataFrame) -> DataFrame:
    """One row per record: typed fields, field count, empty count, validity."""
    parsed = parse_records(records)
    return parsed.select(
        "batch_id",
        "line_no",
        *R.FIELDS,
        "n_fields",
        "n_empty",
        F.col("reason").isNull().alias("is_valid"),
    )


def quarantined(records: DataFrame) -> DataFrame:
    """Records that cannot be loaded, with the first reason and the line."""
    parsed = parse_records(records)
    return parsed.filter(F.col("reason").isNotNull()).select(
        "batch_id", "line_no", "reason", F.col("record").alias("line")
    )


def valid_records(records: DataFrame) -> DataFrame:
    """Loadable records with their typed fields (other columns kept)."""
    return parse_records(records).filter(F.col("reason").isNull())


def complete_typed(records: DataFrame) -> DataFrame:
    """Complete records (no empty position among 1-8) whose fields all convert."""
    parsed = parse_records(records)
    all_converted = F.lit(True)
    for name in R.FIELDS:
        all_converted = all_converted & F.col(name).isNotNull()
    return parsed.filter((F.col("n_empty") == 0) & all_converted).select(
        "batch_id", "line_no", *R.FIELDS
    )
