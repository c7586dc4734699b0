"""Per-directory statistics and compaction planning over a file inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwright.operators import approx as AP

SMALL_BYTES = 450
MAX_MERGED_FILES = 4
DIR_KEYS = ("table_dir", "part_path")


def small_files(inventory: DataFrame, small_bytes: int = SMALL_BYTES) -> DataFrame:
    """Files strictly under ``small_bytes`` (zero-byte files included)."""
    return inventory.filter(F.col("n_bytes") < small_bytes)


def compaction_plan(
    inventory: DataFrame, small_bytes: int = SMALL_BYTES, max_files: int = MAX_MERGED_FILES
) -> DataFrame:
    """Per directory: files, small files and bytes, whether it is rewritten, files after.

    A directory is selected when it has at least two small files; its small
    files then become at most ``max_files`` files.
    """
    small = F.col("n_bytes") < small_bytes
    agg = inventory.groupBy(*DIR_KEYS).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(small).alias("n_small"),
        F.coalesce(F.sum(F.when(small, F.col("n_bytes"))), F.lit(0)).cast("bigint").alias("small_bytes"),
    )
    selected = F.col("n_small") >= 2
    after = F.when(
        selected,
        F.col("n_files") - F.col("n_small") + F.least(F.lit(max_files).cast("bigint"), F.col("n_small")),
    ).otherwise(F.col("n_files"))
    return agg.select(*DIR_KEYS, "n_files", "n_small", "small_bytes", selected.alias("selected"),
                      after.cast("bigint").alias("max_files_after"))


def partition_stats(
    inventory: DataFrame, line_counts: DataFrame, small_bytes: int = SMALL_BYTES
) -> DataFrame:
    """Per directory: files, small and empty files, bytes and lines.

    ``line_counts`` holds ``path, n_lines`` for files with at least one line.
    """
    small = F.col("n_bytes") < small_bytes
    files = inventory.join(line_counts, "path", "left")
    return files.groupBy(*DIR_KEYS).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(small).alias("n_small"),
        F.count_if(F.col("n_bytes") == 0).alias("n_empty"),
        F.sum("n_bytes").cast("bigint").alias("total_bytes"),
        F.coalesce(F.sum(F.when(small, F.col("n_bytes"))), F.lit(0)).cast("bigint").alias("small_bytes"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
    )


def size_quantiles(inventory: DataFrame) -> DataFrame:
    """Per dataset root: file count and approximate p50, p90, p99 file sizes."""
    q = AP.approx_quantiles(
        inventory, "table_dir", "n_bytes", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, "n_files"
    )
    return q.select(
        "table_dir", "n_files",
        *[F.col(c).cast("bigint").alias(c) for c in ("p50", "p90", "p99")],
    )
