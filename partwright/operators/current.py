"""Keyed current state and history from ordered record versions.

Records apply in a total order (``loaded_at``, then ``batch_id``, then
``line_no``). The current row per key is the last applied one, found with a
``max`` over an ordering struct: a partial (map-side) aggregate, so a key
restated in every file is still combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partwright.functions import records as R

APPLY_ORDER = ("loaded_at", "batch_id", "line_no")
CURRENT_COLUMNS = (*R.FIELDS, "batch_id", "line_no")


def latest_by_key(
    df: DataFrame, key: str, order: tuple[str, ...], value_cols: tuple[str, ...]
) -> DataFrame:
    """One row per ``key``: the values of the row greatest in ``order``."""
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"v_{c}") for c in value_cols])
    latest = df.groupBy(key).agg(F.max(packed).alias("m"))
    return latest.select(
        key,
        *[F.col(f"m.v_{c}").alias(c) for c in value_cols if c != key],
        *[F.col(f"m.{c}").alias(c) for c in order if c not in value_cols and c != key],
    )


def current_records(valid: DataFrame) -> DataFrame:
    """The current record per empno from loadable records with ``loaded_at``."""
    cur = latest_by_key(valid, "empno", APPLY_ORDER, CURRENT_COLUMNS)
    return cur.select(*CURRENT_COLUMNS, "loaded_at")


def merge_current(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into an existing current table (same columns).

    Both sides carry their apply order, so merging is idempotent: applying a
    file twice, or in a rerun, yields the same table.
    """
    both = updates.select(*CURRENT_COLUMNS, "loaded_at")
    if existing is not None:
        both = existing.select(*CURRENT_COLUMNS, "loaded_at").unionByName(both)
    return current_records(both)


def _same(a: str, b: str) -> F.Column:
    return F.col(a).eqNullSafe(F.col(b))


def scd2_history(valid: DataFrame, keep_start: bool = False) -> DataFrame:
    """Type-2 history: one row per version of each employee.

    Consecutive applied records with equal typed fields form one version.
    A window per employee spans that employee's records only, whose number
    is bounded by the number of files that restate it. With ``keep_start``
    each version also keeps the batch and line of the record that began it.
    """
    w = Window.partitionBy("empno").orderBy(*APPLY_ORDER)
    prev = valid.select(
        "empno",
        *[c for c in R.FIELDS if c != "empno"],
        *APPLY_ORDER,
        *[F.lag(c).over(w).alias(f"p_{c}") for c in R.FIELDS if c != "empno"],
        F.row_number().over(w).alias("rn"),
    )
    changed = F.col("rn") == 1
    for c in R.FIELDS:
        if c != "empno":
            changed = changed | ~_same(c, f"p_{c}")
    starts = prev.filter(changed)
    wv = Window.partitionBy("empno").orderBy(*APPLY_ORDER)
    versions = starts.select(
        "empno",
        F.row_number().over(wv).cast("int").alias("version_no"),
        *[c for c in R.FIELDS if c != "empno"],
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(wv).alias("valid_to"),
        F.lead("rn").over(wv).isNull().alias("is_current"),
        F.col("batch_id").alias("start_batch_id"),
        F.col("line_no").alias("start_line_no"),
    )
    extra = ["start_batch_id", "start_line_no"] if keep_start else []
    return versions.select(
        "empno", "version_no", *[c for c in R.FIELDS if c != "empno"],
        "valid_from", "valid_to", "is_current", *extra,
    )


def salary_changes(valid: DataFrame) -> DataFrame:
    """Each applied record whose salary differs from the employee's previous one."""
    w = Window.partitionBy("empno").orderBy(*APPLY_ORDER)
    with_prev = valid.select(
        "empno", "batch_id", "line_no", "loaded_at", "sal",
        F.lag("sal").over(w).alias("old_sal"),
        F.row_number().over(w).alias("rn"),
    )
    return with_prev.filter(
        (F.col("rn") > 1) & ~F.col("sal").eqNullSafe(F.col("old_sal"))
    ).select(
        "empno", "batch_id", "line_no", "old_sal",
        F.col("sal").alias("new_sal"), "loaded_at",
    )
