"""Partition-load analysis over (deptno, hiredate) partitions.

A load applies files in order; each file replaces wholly every partition it
has records for. Everything here works on the *touch table* - one row per
(file, partition) with the file's record count there - which is far smaller
than the records, so the per-partition windows stay small: a partition's
window holds one row per file that touched it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTITION_KEYS = ("deptno", "hiredate")


def touched_partitions(keyed: DataFrame) -> DataFrame:
    """One row per (batch_id, deptno, hiredate) with the file's record count."""
    return keyed.groupBy("batch_id", *PARTITION_KEYS).agg(
        F.count(F.lit(1)).alias("n_lines")
    )


def partition_owners(touch: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Per partition: the file that wins under ``order`` (last applied or newest).

    ``touch`` must carry the ``order`` columns. Returns the partition keys,
    ``batch_id`` of the winner, its ``n_lines`` and ``order`` values, and
    ``n_replacements`` (files touching the partition).
    """
    packed = F.struct(*[F.col(c) for c in order], F.col("batch_id").alias("b"), F.col("n_lines").alias("n"))
    agg = touch.groupBy(*PARTITION_KEYS).agg(
        F.max(packed).alias("w"), F.count(F.lit(1)).alias("n_replacements")
    )
    return agg.select(
        *PARTITION_KEYS,
        F.col("w.b").alias("batch_id"),
        F.col("w.n").alias("n_lines"),
        *[F.col(f"w.{c}").alias(c) for c in order if c != "batch_id"],
        "n_replacements",
    )


def replacement_history(touch: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Each (file, partition) touch with the previous file that held it."""
    w = Window.partitionBy(*PARTITION_KEYS).orderBy(*order)
    extra = [c for c in touch.columns if c not in (*PARTITION_KEYS, "batch_id", *order)]
    return touch.select(
        *PARTITION_KEYS, "batch_id", *order, *extra,
        F.lag("batch_id").over(w).alias("prev_batch_id"),
    )


def late_batches(touch: DataFrame) -> DataFrame:
    """Files that replaced a partition holding data extracted after them."""
    order = ("loaded_at", "batch_id")
    w = Window.partitionBy(*PARTITION_KEYS).orderBy(*order)
    hist = touch.select(
        "batch_id", "loaded_at", "extracted_at",
        F.lag("extracted_at").over(w).alias("prev_extracted_at"),
    )
    regressed = F.col("prev_extracted_at") > F.col("extracted_at")
    return (
        hist.groupBy("batch_id", "extracted_at", "loaded_at")
        .agg(F.count_if(regressed).alias("n_regressed"))
        .filter(F.col("n_regressed") > 0)
    )


def partition_deletions(touch: DataFrame, members: DataFrame) -> DataFrame:
    """Employees a replacement dropped from a partition.

    ``members`` holds distinct (deptno, hiredate, batch_id, empno). For each
    replacement (file B over previous file P) it returns the empnos that P
    had in the partition and B lacks: a join to P's members, then an anti
    join against B's members.
    """
    hist = replacement_history(touch, ("loaded_at", "batch_id")).filter(
        F.col("prev_batch_id").isNotNull()
    )
    prev_members = members.withColumnRenamed("batch_id", "prev_batch_id")
    candidates = hist.select(*PARTITION_KEYS, "batch_id", "prev_batch_id").join(
        prev_members, [*PARTITION_KEYS, "prev_batch_id"]
    )
    return candidates.join(
        members, [*PARTITION_KEYS, "batch_id", "empno"], "left_anti"
    ).select(*PARTITION_KEYS, "empno", "batch_id", "prev_batch_id")


def superseded_records(records: DataFrame) -> DataFrame:
    """Records of employees of whom a later file's record is in the table too.

    ``records`` holds ``empno``, ``loaded_at`` and ``batch_id``. Adds
    ``latest_batch_id``, the last file in load order with that employee. Records
    without an employee number are never superseded.
    """
    latest = records.where("empno IS NOT NULL").groupBy("empno").agg(F.max(F.struct("loaded_at", "batch_id")).alias("latest"))
    latest = latest.select("empno", F.col("latest.batch_id").alias("latest_batch_id"))
    return records.join(latest, "empno").where("batch_id <> latest_batch_id")


def monthly_workforce(records: DataFrame, last_month: dt.date) -> DataFrame:
    """Per month and department: employees, payroll, and who came and went.

    ``records`` holds, for each ``month`` (its first day), the records in the table at
    its end: ``empno``, ``deptno``, ``sal`` and the load order. Each month is compared
    with the one before; the first has nobody before it.
    """
    latest = F.max(F.struct("loaded_at", "batch_id", "line_no", "deptno", "sal")).alias("r")
    now = records.groupBy("empno", "month").agg(latest).select("empno", "month", "r.deptno", "r.sal")
    before = now.select("empno", F.add_months("month", 1).alias("month"), F.col("deptno").alias("old_deptno")).where(F.col("month") <= F.lit(last_month))
    both = now.unionByName(before, allowMissingColumns=True).groupBy("empno", "month").agg(
        F.max("deptno").alias("new"), F.max("old_deptno").alias("old"), F.max("sal").alias("sal"))
    stays = F.col("new") == F.col("old")
    here = F.struct(F.col("new").alias("deptno"), F.lit(1).alias("now"), "sal", F.col("old").isNull().alias("joined"), F.lit(False).alias("left"),
                    F.coalesce(~stays, F.lit(False)).alias("moved_in"), F.lit(False).alias("moved_out"))
    gone = F.struct(F.col("old").alias("deptno"), F.lit(0).alias("now"), F.lit(None).cast("decimal(7,2)").alias("sal"), F.lit(False).alias("joined"),
                    F.col("new").isNull().alias("left"), F.lit(False).alias("moved_in"), F.coalesce(~stays, F.lit(False)).alias("moved_out"))
    seen = both.select("month", F.inline(F.array(here, gone))).where("deptno IS NOT NULL")
    return seen.groupBy("month", "deptno").agg(
        F.sum("now").alias("n_employees"), F.sum("sal").alias("total_sal"),
        *(F.count_if(F.col(c)).alias(f"n_{c}") for c in ("joined", "left", "moved_in", "moved_out")))
