"""Employee-extract jobs: parsing, audit, profiles, current state, partition loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwright.functions import records as R
from partwright.operators import audit as A
from partwright.operators import current as C
from partwright.operators import parse as P
from partwright.operators import partitions as PT
from partwright.operators import profile as PR
from partwright.operators import skew as S
from partwright.session import work_path
from partwright.sources.extracts import read_whole_files, to_records, with_batch_info
from partwright.sources.tables import read_table

SAMPLE_FRACTION = 0.3


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "emp_lines")


def _batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "emp_batches")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_records(_lines(spark, tables_dir))


def _valid_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = P.valid_records(_records(spark, tables_dir))
    return with_batch_info(valid, _batches(spark, tables_dir), "loaded_at")


def current_by_empno_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current record per empno (typed fields, batch_id, line_no, loaded_at)."""
    return C.current_records(_valid_ordered(spark, tables_dir))


# --- parsing and audit -------------------------------------------------------


def emp_delimited_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record typed, with its field count, empty-cell count and validity."""
    return P.delimited_parse(_records(spark, tables_dir))


def emp_parse_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot be loaded, with the first failing check.

    One parse feeds two folders: failing lines go to the quarantine folder,
    passing records (typed) to the load folder. The result is the quarantine
    folder read back.
    """
    base = work_path(spark, "quarantine")
    parsed = P.parse_records(_records(spark, tables_dir)).select(
        "batch_id", "line_no", "record", *R.FIELDS, "reason"
    )
    (
        parsed.withColumn("passed", F.col("reason").isNull())
        .write.mode("overwrite")
        .partitionBy("passed")
        .parquet(base)
    )
    bad = spark.read.parquet(f"{base}/passed=false")
    return bad.select("batch_id", "line_no", "reason", F.col("record").alias("line"))


def emp_complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed complete records, written as a table and read back."""
    out = work_path(spark, "complete_rows")
    P.complete_typed(_records(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def emp_completeness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, blanks, records, complete, incomplete, empty cells.

    One job reads the lines once and writes every line, typed and flagged,
    into a table partitioned by audit status; its ``status=clean`` directory
    is the clean folder of complete, typed records. The per-file counts are
    then aggregated from three small columns of that table (column pruning
    keeps the read small), so the source is never read twice and nothing is
    cached. Counts are aggregates: further actions never change them.
    """
    out = work_path(spark, "audit")
    lines = _lines(spark, tables_dir).select("batch_id", "line_no", "line")
    A.write_audited(lines, out)
    audited = spark.read.parquet(out).select("batch_id", "n_empty", "status")
    return A.counts_from_audited(audited)


def audit_landed_files(
    spark: SparkSession, landing: str, batches: DataFrame, out: str
) -> DataFrame:
    """The completeness audit over landed extract files read as text.

    Files are read with the declared one-column text schema (nothing is
    inferred), mapped to their batch ids through the batch table, and
    audited exactly like :func:`emp_completeness_audit`: one write of every
    line into ``out`` partitioned by status (``status=clean`` is the clean
    folder), then the per-file counts from that table.
    """
    lines = read_whole_files(spark, landing).join(
        batches.select("file_name", "batch_id"), "file_name"
    )
    A.write_audited(lines.select("batch_id", "line_no", "line"), out)
    audited = spark.read.parquet(out).select("batch_id", "n_empty", "status")
    return A.counts_from_audited(audited)


def emp_field_gap_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field position: empty, spaces-only and NULL-word counts."""
    return A.gap_profile(_records(spark, tables_dir))


# --- profiles ----------------------------------------------------------------


def emp_dept_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact record lines and distinct files per department."""
    return PR.dept_counts(_records(spark, tables_dir))


def emp_orphan_depts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments used in records but missing from the department lookup."""
    return PR.orphan_depts(_records(spark, tables_dir), read_table(spark, tables_dir, "depts"))


def emp_job_title_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised job titles with raw spellings and distinct employees."""
    return PR.job_title_profile(_records(spark, tables_dir))


def emp_partition_spelling_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions whose keys are spelled more than one way in raw lines."""
    return PR.partition_spelling_conflicts(_records(spark, tables_dir))


def emp_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record texts delivered more than once, with their first file."""
    return PR.duplicate_lines(_records(spark, tables_dir), _batches(spark, tables_dir))


def emp_redelivered_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose records repeat an earlier-loaded file's records exactly."""
    return PR.redelivered_batches(_records(spark, tables_dir), _batches(spark, tables_dir))


# --- sampling and skew -------------------------------------------------------


def emp_row_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable 30% Bernoulli sample of record lines."""
    recs = _records(spark, tables_dir).select("batch_id", "line_no", F.col("record").alias("line"))
    return S.hash_sample(recs, SAMPLE_FRACTION, ["batch_id", "line_no"])


def emp_dept_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled lines per department and the hot department."""
    recs = _records(spark, tables_dir)
    sampled = S.hash_sample(recs, SAMPLE_FRACTION, ["batch_id", "line_no"]).select(
        R.dept_key(F.col("fields")).alias("deptno")
    )
    return S.skew_report(sampled, "deptno", SAMPLE_FRACTION)


# --- partition loads ---------------------------------------------------------


def _touch(spark: SparkSession, tables_dir: str, *batch_cols: str) -> DataFrame:
    keyed = PR.keyed_records(_records(spark, tables_dir))
    touch = PT.touched_partitions(keyed)
    if batch_cols:
        touch = touch.join(_batches(spark, tables_dir).select("batch_id", *batch_cols), "batch_id")
    return touch


def emp_touched_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, the (deptno, hiredate) partitions it replaces and its records there."""
    return _touch(spark, tables_dir)


def emp_partition_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition after all loads: the owning file, its rows, replacement count."""
    touch = _touch(spark, tables_dir, "loaded_at")
    owners = PT.partition_owners(touch, ("loaded_at", "batch_id"))
    return owners.select(
        "deptno", "hiredate", "batch_id", "loaded_at",
        F.col("n_lines").alias("n_rows"), "n_replacements",
    )


def emp_late_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late files whose load put older extracted data over newer data."""
    return PT.late_batches(_touch(spark, tables_dir, "loaded_at", "extracted_at"))


def emp_partition_deletions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees dropped when a later file replaced their partition without them."""
    keyed = PR.keyed_records(_records(spark, tables_dir))
    touch = PT.touched_partitions(keyed).join(
        _batches(spark, tables_dir).select("batch_id", "loaded_at"), "batch_id"
    )
    members = (
        keyed.select(
            "deptno", "hiredate", "batch_id",
            R.to_int(R.raw_field(F.col("fields"), "empno")).alias("empno"),
        )
        .filter(F.col("empno").isNotNull())
        .distinct()
    )
    return PT.partition_deletions(touch, members)


# --- current state and history -----------------------------------------------


def emp_salary_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every salary change between an employee's consecutive applied records."""
    return C.salary_changes(_valid_ordered(spark, tables_dir))


def emp_scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each employee with its validity interval.

    The valid records are merged into a bucketed history table (files
    already merged are skipped, so a rerun changes nothing) and the table
    is read back.
    """
    from partwright.sinks.keyed_table import HistoryTable

    table = HistoryTable(spark, work_path(spark, "scd2_history"))
    table.merge(_valid_ordered(spark, tables_dir))
    return table.read().select(
        "empno", "version_no", *[c for c in R.FIELDS if c != "empno"],
        "valid_from", "valid_to", "is_current",
    )


def emp_dept_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current employees with department name and location (left join)."""
    cur = current_by_empno_frame(spark, tables_dir)
    depts = read_table(spark, tables_dir, "depts").select("deptno", "dname", "loc")
    return cur.join(depts, "deptno", "left").select("empno", "ename", "deptno", "dname", "loc")


def emp_manager_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current employees with the name of their current manager record."""
    cur = current_by_empno_frame(spark, tables_dir).select("empno", "ename", "mgr")
    mgrs = cur.select(F.col("empno").alias("mgr"), F.col("ename").alias("mgr_ename"))
    return cur.join(mgrs, "mgr", "left").select("empno", "ename", "mgr", "mgr_ename")


def emp_dept_salary_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department: headcount and salary totals over current records."""
    cur = current_by_empno_frame(spark, tables_dir)
    return cur.groupBy("deptno").agg(
        F.count(F.lit(1)).alias("n_employees"),
        F.sum("sal").cast("decimal(17,2)").alias("total_sal"),
        F.avg(F.col("sal").cast("double")).alias("avg_sal"),
        F.max("sal").alias("max_sal"),
        F.count("comm").alias("n_with_comm"),
    )


def emp_current_by_empno(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current record per empno, merged into a keyed table; invalid records quarantined."""
    from partwright.sinks.keyed_table import CurrentTable

    base = work_path(spark, "current_by_empno")
    records = _records(spark, tables_dir)
    P.quarantined(records).write.mode("overwrite").parquet(f"{base}/_quarantine")
    updates = with_batch_info(P.valid_records(records), _batches(spark, tables_dir), "loaded_at")
    table = CurrentTable(spark, f"{base}/table")
    table.merge(updates)
    return table.read().select(*C.CURRENT_COLUMNS)


# --- hierarchy, approximations and models ---------------------------------------


def emp_management_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current employee: chain length to its top manager, or that it loops."""
    from partwright.operators import hierarchy as H

    return H.management_chain(current_by_empno_frame(spark, tables_dir))


def emp_reports_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current employee: direct reports and all reports through any chain."""
    from partwright.operators import hierarchy as H

    return H.reports_rollup(current_by_empno_frame(spark, tables_dir))


def emp_dept_distinct_employees_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct employees per department over all record lines."""
    from partwright.operators import approx as AP

    f = F.col("fields")
    emp = F.trim(R.raw_field(f, "empno"))
    rows = _records(spark, tables_dir).select(
        R.dept_key(f).alias("deptno"), F.when(emp != "", emp).alias("emp")
    )
    return AP.approx_distinct(rows, "deptno", "emp", "approx_employees")


def emp_salary_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate salary quartiles per department over current records."""
    from partwright.operators import approx as AP

    cur = current_by_empno_frame(spark, tables_dir).select(
        "deptno", F.col("sal").cast("double").alias("sal")
    )
    return AP.approx_quantiles(cur, "deptno", "sal", {"p25": 0.25, "p50": 0.5, "p75": 0.75})


def emp_salary_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary learned from job, department and hire year; held-out predictions.

    Employees whose empno is divisible by 5 are held out; the rest train.
    """
    from partwright.operators import model as M

    examples = M.salary_examples(current_by_empno_frame(spark, tables_dir))
    held_out = F.col("empno") % 5 == 0
    model = M.salary_model(examples.filter(~held_out))
    preds = M.predict_salary(model, examples.filter(held_out))
    return preds.select(
        "empno", F.col("sal").alias("actual_sal"), F.col("predicted_sal").cast("double")
    )


def emp_record_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current employee: z-scores of salary, commission and hire date in its group."""
    from partwright.operators import model as M

    return M.anomaly_scores(current_by_empno_frame(spark, tables_dir))
