"""Completeness audit: record, complete-record and empty-cell counts.

The counts are ordinary aggregates, so running another action on a result
cannot change them (unlike counters bumped inside a filter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from partwright.functions import records as R


def flag_lines(lines: DataFrame) -> DataFrame:
    """Per line: blank flag, complete flag and empty-cell count (records only)."""
    record = R.strip_cr(F.col("line"))
    fields = R.split_fields(record)
    blank = record == ""
    return lines.select(
        "*",
        blank.alias("is_blank"),
        F.when(~blank, R.n_empty(fields)).alias("n_empty"),
    )


def audit_counts(flagged: DataFrame, by: str = "batch_id") -> DataFrame:
    """Per group: lines, blank lines, records, complete, incomplete, empty cells."""
    counts = flagged.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("is_blank")).alias("n_blank"),
        F.count_if(F.col("n_empty") == 0).alias("n_complete"),
        F.coalesce(F.sum("n_empty"), F.lit(0)).cast("bigint").alias("n_empty_cells"),
    )
    return counts.select(
        by,
        "n_lines",
        "n_blank",
        (F.col("n_lines") - F.col("n_blank")).alias("n_records"),
        "n_complete",
        (F.col("n_lines") - F.col("n_blank") - F.col("n_complete")).alias("n_incomplete"),
        "n_empty_cells",
    )


def gap_profile(records: DataFrame) -> DataFrame:
    """For each of the eight positions: empty, spaces-only and ``NULL`` counts.

    One pass over the records with 24 conditional counts; the eight result
    rows are then unpivoted from a single aggregate row.
    """
    f = F.col("fields")
    aggs = [F.count(F.lit(1)).alias("n_records")]
    for name in R.FIELDS:
        raw = R.raw_field(f, name)
        aggs += [
            F.count_if(raw == "").alias(f"{name}__empty"),
            F.count_if(raw.rlike("^ +$")).alias(f"{name}__spaces"),
            F.count_if(raw == "NULL").alias(f"{name}__null"),
        ]
    wide = records.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(name).alias("field"),
                    F.col(f"{name}__empty").alias("n_empty"),
                    F.col(f"{name}__spaces").alias("n_spaces"),
                    F.col(f"{name}__null").alias("n_null_word"),
                )
                for i, name in enumerate(R.FIELDS)
            ]
        )
    )
    return wide.select("n_records", rows.alias("r")).select(
        F.col("r.position").cast("int").alias("position"),
        F.col("r.field").alias("field"),
        F.col("n_records"),
        F.col("r.n_empty").alias("n_empty"),
        F.col("r.n_spaces").alias("n_spaces"),
        F.col("r.n_null_word").alias("n_null_word"),
    )


# Status of a line in the audited table, also its directory name.
STATUS_CLEAN = "clean"
STATUS_UNCONVERTIBLE = "unconvertible"
STATUS_INCOMPLETE = "incomplete"
STATUS_BLANK = "blank"


def audited_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields, empty-cell count and audit status.

    ``clean``: all eight positions filled and converting; ``unconvertible``:
    all filled but some field does not convert; ``incomplete``: a record
    with an empty position; ``blank``: not a record. Written partitioned by
    status in one job, it is both the clean folder (``status=clean``) and
    the input of the counts, so the source is read once without caching it.
    """
    record = R.strip_cr(F.col("line"))
    fields = R.split_fields(record)
    typed = R.typed_columns(fields)
    all_converted = F.lit(True)
    for col in typed:
        all_converted = all_converted & col.isNotNull()
    empties = R.n_empty(fields)
    status = (
        F.when(record == "", F.lit(STATUS_BLANK))
        .when(empties > 0, F.lit(STATUS_INCOMPLETE))
        .when(all_converted, F.lit(STATUS_CLEAN))
        .otherwise(F.lit(STATUS_UNCONVERTIBLE))
    )
    return lines.select(
        "batch_id",
        "line_no",
        *typed,
        F.when(record != "", empties).cast("int").alias("n_empty"),
        status.alias("status"),
    )


def write_audited(lines: DataFrame, out: str) -> Observation:
    """Write :func:`audited_lines` to ``out`` by status; returns what the job counted.

    The totals, in the observation's ``get``, are taken while the rows are written, so
    they cost no further read, and a task that runs twice counts once. Without any
    file to read, no task runs and there is nothing to get.
    """
    totals = Observation()
    observed = audited_lines(lines).observe(
        totals,
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("status") != STATUS_BLANK).alias("n_records"),
        F.count_if(F.col("status").isin(STATUS_CLEAN, STATUS_UNCONVERTIBLE)).alias("n_complete"),
        F.coalesce(F.sum("n_empty"), F.lit(0)).alias("n_empty_cells"),
    )
    observed.write.mode("overwrite").partitionBy("status").parquet(out)
    return totals


def counts_from_audited(audited: DataFrame) -> DataFrame:
    """Per-file counts from an audited table (reads three small columns)."""
    blank = F.col("status") == STATUS_BLANK
    complete = F.col("status").isin(STATUS_CLEAN, STATUS_UNCONVERTIBLE)
    counts = audited.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(blank).alias("n_blank"),
        F.count_if(complete).alias("n_complete"),
        F.coalesce(F.sum("n_empty"), F.lit(0)).cast("bigint").alias("n_empty_cells"),
    )
    return counts.select(
        "batch_id",
        "n_lines",
        "n_blank",
        (F.col("n_lines") - F.col("n_blank")).alias("n_records"),
        "n_complete",
        (F.col("n_lines") - F.col("n_blank") - F.col("n_complete")).alias("n_incomplete"),
        "n_empty_cells",
    )
