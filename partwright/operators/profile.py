"""Record profiles: per-department counts, job titles, key spellings, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwright.functions import keys as K
from partwright.functions import records as R


def dept_counts(records: DataFrame) -> DataFrame:
    """Records and distinct files per department (null department its own group)."""
    return (
        records.select(R.dept_key(F.col("fields")).alias("deptno"), "batch_id")
        .groupBy("deptno")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("batch_id").alias("n_batches"),
        )
    )


def orphan_depts(records: DataFrame, depts: DataFrame) -> DataFrame:
    """Departments used in records that the department lookup lacks."""
    counts = dept_counts(records).filter(F.col("deptno").isNotNull())
    known = depts.select("deptno").distinct()
    return counts.join(known, "deptno", "left_anti")


def job_title_profile(records: DataFrame) -> DataFrame:
    """Normalised job titles with their raw spellings and distinct employees."""
    f = F.col("fields")
    raw_job = R.raw_field(f, "job")
    emp = F.trim(R.raw_field(f, "empno"))
    return (
        records.select(
            K.fold_text(raw_job).alias("job"),
            raw_job.alias("raw_job"),
            F.when(emp != "", emp).alias("emp"),
        )
        .groupBy("job")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("raw_job").alias("n_spellings"),
            F.count_distinct("emp").alias("n_employees"),
        )
    )


def keyed_records(records: DataFrame) -> DataFrame:
    """Records with a usable (deptno, hiredate) partition key; others dropped."""
    from partwright.operators.parse import with_computed

    f = F.col("fields")
    keyed = with_computed(records, R.dept_key(f).alias("deptno"), R.hiredate_key(f).alias("hiredate"))
    return keyed.filter(F.col("deptno").isNotNull() & F.col("hiredate").isNotNull())


def partition_spelling_conflicts(records: DataFrame) -> DataFrame:
    """Partitions whose keys are written more than one way in the raw lines."""
    f = F.col("fields")
    keyed = keyed_records(records).select(
        "deptno",
        "hiredate",
        F.struct(
            R.raw_field(f, "deptno").alias("d"), R.raw_field(f, "hiredate").alias("h")
        ).alias("spelling"),
    )
    return (
        keyed.groupBy("deptno", "hiredate")
        .agg(
            F.count_distinct("spelling").alias("n_spellings"),
            F.count(F.lit(1)).alias("n_lines"),
        )
        .filter(F.col("n_spellings") > 1)
    )


def duplicate_lines(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Record texts delivered at least twice, with the file they first came in.

    The per-line aggregate is partial (map-side), so a line repeated in a
    third of all files is still combined before the shuffle.
    """
    ordered = records.join(batches.select("batch_id", "loaded_at"), "batch_id")
    return (
        ordered.groupBy(F.col("record").alias("line"))
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.count_distinct("batch_id").alias("n_batches"),
            F.min(F.struct("loaded_at", "batch_id")).alias("first"),
        )
        .filter(F.col("n_copies") >= 2)
        .select("line", "n_copies", "n_batches", F.col("first.batch_id").alias("first_batch_id"))
    )


def redelivered_batches(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Files whose record multiset equals that of a file loaded earlier.

    A file's content is fingerprinted without gathering its lines: each
    distinct record text contributes ``count * hash`` to two independent
    sums, and files are grouped on (record count, distinct texts, both
    sums). The fingerprint is order-free, so line order does not matter.
    Each candidate pair (file, earliest file of its group) is then confirmed
    exactly by comparing per-text counts in a distributed join, so a hash
    collision can never report two different files as copies.
    """
    per_text = records.groupBy("batch_id", "record").agg(F.count(F.lit(1)).alias("n"))
    # Decimal sums cannot overflow here: |n * hash| < 2^84 per text.
    h1 = F.xxhash64(F.lit(1), "record").cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit(2), "record").cast("decimal(38,0)")
    prints = per_text.groupBy("batch_id").agg(
        F.sum("n").alias("n_records"),
        F.sum(F.col("n") * h1).alias("s1"),
        F.sum(F.col("n") * h2).alias("s2"),
        F.count(F.lit(1)).alias("n_texts"),
    )
    # Files without records have equal contents, too.
    ordered = batches.select("batch_id", "loaded_at").join(prints, "batch_id", "left").fillna(0, ["n_records", "n_texts"]).withColumns(
        {s: F.coalesce(F.col(s), F.lit(0)) for s in ("s1", "s2")})
    group = ["n_records", "s1", "s2", "n_texts"]
    first = ordered.groupBy(*group).agg(F.min(F.struct("loaded_at", "batch_id")).alias("first"))
    candidates = (
        ordered.join(first, group)
        .filter(F.col("batch_id") != F.col("first.batch_id"))
        .select("batch_id", F.col("first.batch_id").alias("original_batch_id"), "n_records", "n_texts")
    )
    # Exact check: every distinct text of the file has the same count in the original.
    mine = candidates.join(per_text, "batch_id", "left")
    theirs = per_text.select(
        F.col("batch_id").alias("original_batch_id"), "record", F.col("n").alias("n_orig")
    )
    matched = (
        mine.join(theirs, ["original_batch_id", "record"], "left")
        .groupBy("batch_id", "original_batch_id", "n_records", "n_texts")
        .agg(F.count_if(F.col("n") == F.col("n_orig")).alias("n_same"))
        .filter(F.col("n_same") == F.col("n_texts"))
    )
    return matched.select(
        "batch_id", "original_batch_id", F.col("n_records").cast("bigint").alias("n_records")
    )
