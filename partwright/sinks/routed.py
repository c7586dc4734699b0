"""Key-routed text folders: one directory per key, with a chosen file count.

A routed folder holds ``<path>/<key>=<value>/part-*`` text files whose lines
are written unchanged; the key lives only in the directory name (and inside
the line, when the line already carried it). Null keys share Spark's
default-partition directory.

File counts are decided by how rows reach the write tasks, because each
task writes one file per directory it has rows for:

* one file per key: hash-partition on the key, so each key is in one task;
* fan-out: a hot key's rows are salted into ``n`` distinct partitions with
  ``repartitionById``, every other key stays in its hash partition;
* size-bounded: every row gets an exact position within its key, the
  position picks a file slot of at most ``max_lines`` rows, and each slot is
  sent to its own partition. Positions come from per-bucket row numbers plus
  bucket offsets, so no key is ever ranked in a single task.

Every write replaces the whole folder (static overwrite), so directories of
keys absent from this run disappear as well.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partwright.sinks.partition_files import open_folder, read_partitions, write_partitions
from partwright.sources.folders import normal_root


def _writer(df: DataFrame, key: str):
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("lineSep", "\n")
        .partitionBy(key)
    )


def write_one_file_per_key(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write ``value`` lines routed by ``key``, exactly one file per directory."""
    rows = df.select(F.col(value).alias("value"), F.col(key))
    _writer(rows.repartition(F.col(key)), key).text(path)


def overwrite_by_runs(df: DataFrame, path: str, run: str, key: str, runs: Iterable) -> None:
    """Parquet form of the routed write, once for each of ``runs``, in their order.

    Each run replaces the whole folder by its own rows, those with its value in the
    column ``run``. The folders of all runs are written at once, beside ``path``, and
    take its place one after the other. Replaced ones stay in ``<path>_runs-*``
    until the owner of the storage clears them.
    """
    beside = f"{path.rstrip('/')}_runs-{uuid.uuid4().hex[:12]}"
    write_partitions(df, beside, [run, key])
    # What the folder held before goes as in any overwriting write.
    df.drop(run).limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(key).parquet(path)
    # Hadoop's local file system takes far longer for a move than the move itself.
    system, folder = open_folder(normal_root(path))
    beside = open_folder(normal_root(beside))[1]
    system.create_dir(f"{beside}/replaced")
    for number, value in enumerate(runs):
        new = f"{beside}/{run}={value}"
        system.create_dir(new)  # a run without rows leaves the folder empty
        system.move(folder, f"{beside}/replaced/{number}")
        system.move(new, folder)


def _partition_count(df: DataFrame, floor: int) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), floor)


def write_fanout(
    df: DataFrame,
    path: str,
    key: str,
    value: str,
    files_for_key: dict,
    id_cols: list[str],
) -> None:
    """Routed write giving listed keys an exact number of files, others one.

    A listed key with ``k`` files has its rows salted by a hash of
    ``id_cols`` into ``k`` slots; the slots are spread ``n // k`` partitions
    apart, so they can never share a write task. A slot is non-empty as long
    as the key has enough distinct rows.
    """
    largest = max(files_for_key.values(), default=1)
    n = _partition_count(df, largest)
    hashed = F.pmod(F.xxhash64(F.col(key)), F.lit(n))
    files = F.lit(1)
    for k, count in files_for_key.items():
        files = F.when(F.col(key) == F.lit(k), F.lit(count)).otherwise(files)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in id_cols]), files)
    stride = F.greatest(F.lit(n) / files, F.lit(1)).cast("long")
    slot = F.pmod(hashed + salt * stride, F.lit(n)).cast("int")
    rows = df.select(F.col(value).alias("value"), F.col(key), slot.alias("_slot"))
    spread = rows.repartitionById(n, F.col("_slot")).drop("_slot")
    _writer(spread, key).text(path)


def _per_key_files(df: DataFrame, key: str, max_lines: int) -> DataFrame:
    """Per key: its file count and the global number of its first file."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    n_files = F.ceil(F.col("_n") / F.lit(max_lines)).cast("long")
    # Running file offset over the per-key table (one row per key).
    key_order = Window.orderBy(F.col(key).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return counts.select(
        key,
        n_files.alias("_files"),
        F.coalesce(F.sum(n_files).over(key_order), F.lit(0)).alias("_file_base"),
    )


def file_slots(
    df: DataFrame, key: str, max_lines: int, id_cols: list[str], per_key: DataFrame | None = None
) -> DataFrame:
    """Add ``_slot``: a global file number, ``max_lines`` rows or fewer per file.

    Each key with ``n`` rows gets ``ceil(n / max_lines)`` consecutive slots;
    all but its last are exactly full. Rows are first hashed into that many
    buckets per key (so a bucket is about ``max_lines`` rows), buckets get
    offsets from a running sum over the small (key, bucket) count table, and
    a row's position is its bucket offset plus its row number in the bucket.
    """
    if per_key is None:
        per_key = _per_key_files(df, key, max_lines)
    with_files = df.join(per_key, df[key].eqNullSafe(per_key[key])).drop(per_key[key])
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in id_cols]), F.col("_files"))
    bucketed = with_files.withColumn("_bucket", bucket)
    bucket_counts = bucketed.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    bucket_order = Window.partitionBy(key).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = bucket_counts.select(
        key, "_bucket", F.coalesce(F.sum("_bn").over(bucket_order), F.lit(0)).alias("_boff")
    )
    placed = bucketed.join(
        offsets,
        bucketed[key].eqNullSafe(offsets[key]) & (bucketed["_bucket"] == offsets["_bucket"]),
    ).drop(offsets[key]).drop(offsets["_bucket"])
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*id_cols)
    pos = F.col("_boff") + F.row_number().over(in_bucket) - 1
    slot = F.col("_file_base") + F.floor(pos / F.lit(max_lines))
    return placed.withColumn("_slot", slot.cast("long")).drop(
        "_files", "_file_base", "_bucket", "_boff"
    )


def write_sized(
    df: DataFrame, path: str, key: str, value: str, max_lines: int, id_cols: list[str]
) -> None:
    """Routed write with ``ceil(n / max_lines)`` files per key, none over the limit.

    Global slot numbers are consecutive within a key and all but a key's
    last slot are exactly full. Tasks receive contiguous slot ranges and
    write rows sorted by (key, slot) with ``maxRecordsPerFile = max_lines``,
    so files roll over exactly at slot boundaries: the file count stays
    exact while the number of write tasks follows the cluster's shuffle
    parallelism rather than the number of files.
    """
    rows = df.select(value, key, *id_cols)
    per_key = _per_key_files(rows, key, max_lines).cache()
    try:
        total = per_key.agg(F.sum("_files")).first()[0] or 0
        slotted = file_slots(rows, key, max_lines, id_cols, per_key)
        tasks = max(1, min(int(total), _partition_count(df, 1)))
        by_range = (F.col("_slot") * F.lit(tasks) / F.lit(max(int(total), 1))).cast("int")
        spread = (
            slotted.select(F.col(value).alias("value"), F.col(key), F.col("_slot"))
            .repartitionById(tasks, by_range)
            .sortWithinPartitions(key, "_slot")
            .drop("_slot")
        )
        _writer(spread, key).option("maxRecordsPerFile", max_lines).text(path)
    finally:
        per_key.unpersist()


def write_nested(df: DataFrame, path: str, keys: list[str], value: str) -> DataFrame:
    """Routed write nested one directory level per key (e.g. dept then date).

    Returns the keys and ``n_rows`` of each directory, for :func:`read_nested`.
    """
    rows = df.select(F.col(value).alias("value"), *[F.col(k) for k in keys])
    # Nothing of an earlier write may stay.
    rows.limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*keys).text(path)
    return write_partitions(rows, path, keys, text=True)


def read_nested(directories: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """The lines (``value``) of the given directories of a nested folder, with their keys."""
    return read_partitions(directories.select(*keys), F.lit(normal_root(path)), keys, StructType.fromDDL("value STRING"), text=True)


def read_routed(spark: SparkSession, path: str, key_schema: str) -> DataFrame:
    """Read a routed folder: ``value``, the typed keys, and each row's file.

    ``key_schema`` declares the directory keys (e.g. ``"deptno INT"``), so
    directory names are parsed with those types and never inferred. A filter
    on a key column prunes directories before any file is opened.
    """
    return (
        spark.read.schema(f"value STRING, {key_schema}")
        .option("lineSep", "\n")
        .text(path)
        .withColumn("_file", F.col("_metadata.file_path"))
    )


def routed_stats(routed: DataFrame, keys: list[str]) -> DataFrame:
    """Per directory: lines, files and the line count of its largest file."""
    per_file = routed.groupBy(*keys, "_file").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy(*keys).agg(
        F.sum("n").alias("n_lines"),
        F.count(F.lit(1)).alias("n_files"),
        F.max("n").alias("max_file_lines"),
    )

