"""Routed output and partition-load jobs over the employee extract lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwright.functions import records as R
from partwright.operators.joins import salted_join
from partwright.operators.parse import with_computed
from partwright.session import stored, work_path
from partwright.sinks import routed as W
from partwright.sinks.partition_load import PartitionLoad
from partwright.sources.extracts import to_records, with_batch_info
from partwright.sources.tables import read_table

# Department 30 is the known hot department; it gets two files.
HOT_DEPT_FILES = {30: 2}
MAX_LINES_PER_FILE = 5000
ROUTED_READ_DEPT = 30
LINE_IDS = ["batch_id", "line_no"]


def _routable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with their routing department (null when unusable)."""
    recs = to_records(read_table(spark, tables_dir, "emp_lines"))
    keyed = with_computed(
        recs,
        R.dept_key(F.col("fields")).alias("deptno"),
        R.hiredate_key(F.col("fields")).alias("hiredate"),
    )
    return keyed.select("batch_id", "line_no", F.col("record").alias("line"), "deptno", "hiredate")


def _dept_stats(spark: SparkSession, path: str) -> DataFrame:
    routed = W.read_routed(spark, path, "deptno INT")
    return W.routed_stats(routed, ["deptno"])


def emp_dept_routed_write(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every record line under its department's directory, one file each."""
    out = out or work_path(spark, "routed")
    W.write_one_file_per_key(_routable(spark, tables_dir), out, "deptno", "line")
    return _dept_stats(spark, out).select("deptno", "n_lines", "n_files")


def emp_hot_dept_fanout_write(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Routed write giving the hot department two files and the others one."""
    out = out or work_path(spark, "fanout")
    W.write_fanout(_routable(spark, tables_dir), out, "deptno", "line", HOT_DEPT_FILES, LINE_IDS)
    return _dept_stats(spark, out).select("deptno", "n_lines", "n_files")


def emp_sized_routed_write(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Routed write with ceil(n / 5000) files per department, none over 5000 lines."""
    out = out or work_path(spark, "sized")
    W.write_sized(_routable(spark, tables_dir), out, "deptno", "line", MAX_LINES_PER_FILE, LINE_IDS)
    return _dept_stats(spark, out)


def emp_multilevel_write(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Records nested by department then hire date; unusable keys are not written."""
    out = out or work_path(spark, "nested")
    rows = _routable(spark, tables_dir).filter(
        F.col("deptno").isNotNull() & F.col("hiredate").isNotNull()
    )
    written = W.write_nested(rows, out, ["deptno", "hiredate"], "line")
    routed = W.read_nested(written, out, ["deptno", "hiredate"])
    return routed.groupBy("deptno", "hiredate").agg(F.count(F.lit(1)).alias("n_lines"))


def emp_routed_partition_read(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Department 30 read back from the routed folder, pruning all other directories."""
    out = out or work_path(spark, "routed_read")
    W.write_one_file_per_key(_routable(spark, tables_dir), out, "deptno", "line")
    routed = W.read_routed(spark, out, "deptno INT")
    return routed.filter(F.col("deptno") == ROUTED_READ_DEPT).select(
        "deptno", F.col("value").alias("line")
    )


def emp_dept_hot_key_salted_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its department, the hot department's spread over several tasks."""
    depts = read_table(spark, tables_dir, "depts").select("deptno", "dname", "loc")
    records = _routable(spark, tables_dir).select("batch_id", "line_no", "deptno", "line")
    joined = salted_join(records, depts, "deptno", list(HOT_DEPT_FILES), salt_cols=LINE_IDS)
    return joined.select("batch_id", "line_no", "deptno", "dname", "loc", "line")


def emp_full_overwrite(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The routed folder ``out`` after rewriting it from each file in load order.

    Every run first removes all that the folder held, departments absent from
    its file included, so only the last file's records are left.
    """
    out = out or work_path(spark, "full_overwrite")
    batches = read_table(spark, tables_dir, "emp_batches").orderBy("loaded_at", "batch_id").select("batch_id")
    rows = _routable(spark, tables_dir).select("batch_id", "line_no", "line", "deptno")
    W.overwrite_by_runs(rows, out, "batch_id", "deptno", (b["batch_id"] for b in batches.toLocalIterator()))
    back = spark.read.schema("line_no INT, line STRING, deptno INT").parquet(out)
    return back.select("deptno", "line_no", "line")


def keyed_for_load(spark: SparkSession, tables_dir: str, *batch_cols: str) -> DataFrame:
    """All records with their partition keys and columns of their file."""
    return with_batch_info(_routable(spark, tables_dir), read_table(spark, tables_dir, "emp_batches"), *batch_cols)


def partition_load_table(spark: SparkSession, path: str, order: tuple[str, ...]) -> PartitionLoad:
    """The (deptno, hiredate)-partitioned extract table at ``path``."""
    return PartitionLoad(
        spark,
        path,
        keys=("deptno", "hiredate"),
        key_schema="deptno INT, hiredate DATE",
        order=order,
        payload=("batch_id", "line_no", "line"),
        payload_schema="batch_id BIGINT, line_no INT, line STRING",
    )


def _load_result(table: PartitionLoad) -> DataFrame:
    return table.read().select("deptno", "hiredate", "batch_id", "line_no", "line")


def emp_rerun_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files loaded in arrival order, each replacing the partitions it touches."""
    table = partition_load_table(spark, work_path(spark, "rerun_load"), ("loaded_at", "batch_id"))
    table.load(keyed_for_load(spark, tables_dir, "loaded_at"))
    return _load_result(table)


def emp_load_by_extract_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition load where each partition keeps the newest extract."""
    table = partition_load_table(spark, work_path(spark, "extract_load"), ("extracted_at", "batch_id"))
    table.load(keyed_for_load(spark, tables_dir, "extracted_at"))
    return _load_result(table)
