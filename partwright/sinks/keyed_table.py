"""Keyed tables of employee records, merged bucket by bucket.

Rows are spread over buckets by a hash of the key. A merge reads only the
buckets that its updates touch and writes only those anew, so it costs in
proportion to them, and all its buckets are switched at once: a merge that is
stopped leaves the table as it was.

Rows carry their apply order, so merging the same records again (a replayed
micro-batch, a reloaded file, a rerun) leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwright.functions import records as R
from partwright.operators import current as C
from partwright.sinks.versions import BUCKET, VersionedBuckets


class CurrentTable:
    """Current employee records keyed by empno."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.table = VersionedBuckets(spark, path, "empno", buckets)

    def read(self) -> DataFrame:
        """Current rows: the record columns, ``loaded_at`` and the bucket."""
        return self.table.read()

    def merge(self, updates: DataFrame) -> None:
        """Upsert records (record columns plus ``loaded_at``) by apply order."""
        upd = updates.select(*C.CURRENT_COLUMNS, "loaded_at")
        manifest = self.table.manifest()
        existing = self.table.read(manifest)
        if existing is not None:
            touched = upd.select(self.table.bucket(manifest)).distinct()
            existing = existing.join(touched, BUCKET, "left_semi").drop(BUCKET)
        self.table.replace(C.merge_current(existing, upd), manifest)


class HistoryTable:
    """Type-2 history of employee records, merged file by file.

    Each version row keeps the apply order of the record that began it
    (``start_batch_id``, ``start_line_no`` and ``valid_from``). A merge skips
    files already applied, turns the existing versions of the touched buckets
    back into their starting records, adds the new records and recomputes the
    versions of those employees. Consecutive equal records collapse into one
    version, so a version's starting record stands for all of its records as
    long as files are applied in arrival order, which is how loads run.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.table = VersionedBuckets(spark, path, "empno", buckets)

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, updates: DataFrame) -> int:
        """Merge valid records (typed fields, batch_id, line_no, loaded_at); returns files applied."""
        new = updates.select(*R.FIELDS, "batch_id", "line_no", "loaded_at")
        manifest = self.table.manifest()
        applied = self.table.applied(manifest)
        if applied is not None:
            new = new.join(applied, "batch_id", "left_anti")
        files = new.select("batch_id").distinct()
        n_files = files.count()
        if n_files == 0:
            return 0
        records, existing = new, self.table.read(manifest)
        if existing is not None:
            touched = new.select(self.table.bucket(manifest)).distinct()
            starts = existing.join(touched, BUCKET, "left_semi").select(
                *R.FIELDS,
                F.col("start_batch_id").alias("batch_id"),
                F.col("start_line_no").alias("line_no"),
                F.col("valid_from").alias("loaded_at"),
            )
            records = starts.unionByName(new)
        records = records.dropDuplicates(["empno", "loaded_at", "batch_id", "line_no"])
        self.table.replace(C.scd2_history(records, keep_start=True), manifest, files)
        return n_files
