"""Jobs on the table that extract files are loaded into, partition by partition.

The files are loaded in arrival order into a table of (department, hire date)
partitions, each file replacing the partitions that it has records for. ``out``
names the table's folder; files that an earlier run loaded there are not loaded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwright.functions import records as R
from partwright.operators.partitions import PARTITION_KEYS, monthly_workforce, superseded_records
from partwright.plans.routing import keyed_for_load, partition_load_table
from partwright.session import stored, work_path
from partwright.sinks.partition_load import PartitionLoad
from partwright.sources.tables import read_table


def loaded_table(spark: SparkSession, tables_dir: str, out: str | None) -> PartitionLoad:
    """All extract files loaded in arrival order."""
    table = partition_load_table(spark, out or work_path(spark, "loaded"), ("loaded_at", "batch_id"))
    table.load(keyed_for_load(spark, tables_dir, "loaded_at"))
    return table


def emp_load_withdraw_file(
    spark: SparkSession, tables_dir: str, out: str | None = None, batch_id: int | None = None
) -> DataFrame:
    """Take a wrongly delivered file back: its partitions return to what they held before.

    ``batch_id`` is the file's; by default the last but one that arrived. One row
    per partition that changes.
    """
    table = loaded_table(spark, tables_dir, out)
    if batch_id is None:
        latest = read_table(spark, tables_dir, "emp_batches").orderBy(F.desc("loaded_at"), F.desc("batch_id")).limit(2).collect()
        if not latest:
            raise ValueError("there is no file to withdraw")
        batch_id = latest[-1]["batch_id"]
    return table.withdraw(batch_id)


def emp_moved_employee_cleanup(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Remove records that employees left behind when they moved to another partition.

    A later file replaces only the partitions it has records for, so the record in
    the old department stays. Returns the removed records.
    """
    table = loaded_table(spark, tables_dir, out)
    fields = R.split_fields(F.col("line"))
    left_behind = stored(superseded_records(table.records().withColumn("empno", R.convert("empno", R.raw_field(fields, "empno")))), "left-behind")
    table.remove(left_behind, ("batch_id", "line_no"))
    return left_behind.select("batch_id", "line_no", "empno", *PARTITION_KEYS, "line", "latest_batch_id")


def emp_load_reconciliation(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """What became of every record of each file: rejected, in the table, or replaced since.

    Counted from the load's own ledger, which has a row per file and partition.
    """
    table = loaded_table(spark, tables_dir, out)
    key = ["batch_id", *PARTITION_KEYS]
    delivered = table.touches().groupBy(*key).agg(F.min_by("n_rows", "load_id").alias("n"))
    current = table.partitions().select(*(F.col(c).alias(f"_{c}") for c in key), F.col("n_rows").alias("now"))
    rows = delivered.join(current, [F.col(c) == F.col(f"_{c}") for c in key], "left")
    counts = rows.groupBy("batch_id").agg(
        F.sum("n").alias("n_records"),
        F.sum(F.when(F.col("deptno").isNull(), F.col("n")).otherwise(0)).alias("n_rejected"),
        F.sum(F.coalesce("now", F.lit(0))).alias("n_current"),
    )
    counts = read_table(spark, tables_dir, "emp_batches").select("batch_id").join(counts, "batch_id", "left").fillna(0)
    return counts.withColumn("n_replaced", F.expr("n_records - n_rejected - n_current"))


def emp_load_change_feed(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """What each file's load added to the table and removed from it, line by line.

    Copies of the table elsewhere follow it by applying the changes in load order.
    They are written to ``<out>_changes``, a folder per file, which a rerun replaces.
    """
    out = out or work_path(spark, "loaded")
    history = loaded_table(spark, tables_dir, out).history()
    columns = [*PARTITION_KEYS, "line"]
    added = history.select("batch_id", *columns, F.lit(1).alias("n"))
    removed = history.where("replaced_by IS NOT NULL").select(F.col("replaced_by").alias("batch_id"), *columns, F.lit(-1).alias("n"))
    changes = added.unionByName(removed).groupBy("batch_id", *columns).agg(F.sum("n").alias("n_change")).where("n_change <> 0")
    # A file's changes lie in one task, which writes its folder as one file.
    writer = changes.repartition("batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
    writer.parquet(f"{out}_changes")
    return spark.read.schema(changes.schema).parquet(f"{out}_changes").select("batch_id", *columns, "n_change")


def emp_workforce_monthly(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Headcount, payroll, joiners, leavers and transfers per month and department.

    Each month shows the loaded table as it stood at the month's end, which its kept
    history tells. An employee with several records counts once, by the latest.
    """
    history = loaded_table(spark, tables_dir, out).history()
    files = read_table(spark, tables_dir, "emp_batches").select("batch_id", "loaded_at", F.trunc("loaded_at", "month").alias("since"))
    last = files.agg(F.max("since")).first()[0]
    fields = R.split_fields(F.col("line"))
    typed = [R.convert(name, R.raw_field(fields, name)).alias(name) for name in ("empno", "sal")]
    until = F.coalesce(F.add_months("replaced_in", -1), F.lit(last))
    rows = history.join(files, "batch_id").join(
        files.select(F.col("batch_id").alias("replaced_by"), F.col("since").alias("replaced_in")), "replaced_by", "left")
    rows = rows.where(F.col("since") <= until).select("loaded_at", "batch_id", "line_no", "deptno", *typed, F.explode(F.sequence(
        "since", until, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return monthly_workforce(rows.where("empno IS NOT NULL"), last)
