"""Idempotent partition loads: each file replaces wholly the partitions it touches.

A *load* takes the records of one or more landed files, each record already
carrying its partition keys and the file's order columns (for example
``loaded_at, batch_id``). In every partition the file that comes last in that
order counts; partitions that no file touches stay as they are.

Nothing is overwritten. Every change writes a folder of its own, and a manifest,
renamed into place at the end, makes all of it count at once: a change that is
stopped anywhere leaves the table as it was, and is simply run again.

* ``load_id=<id>/<keys>`` - the records that a change put into partitions;
* ``_replaced`` - records of files that were out of date when they were loaded;
* ``_touches`` - a row per file and partition: its place in the order, its number
  of records and where they lie. A file's records without usable keys are its row
  with null keys, so every applied file has rows;
* ``_rejected`` - the records without usable keys.

The current table follows from the touches alone, and so does every earlier state
of it: :meth:`PartitionLoad.withdraw` undoes the load of one file long after.
Folders of replaced records stay until the owner of the storage clears them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partwright.session import stored
from partwright.sinks.manifest import Manifest
from partwright.sinks.partition_files import read_partitions, write_partitions
from partwright.sources.folders import normal_root

TOUCHES = "_touches"
REJECTED = "_rejected"
REPLACED = "_replaced"
LOAD = "load_id"


class PartitionLoad:
    """A table partitioned by ``keys`` and loaded file by file.

    ``order`` must end on ``batch_id``, the file's number, which ``payload`` holds too.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: tuple[str, ...],
        key_schema: str,
        order: tuple[str, ...],
        payload: tuple[str, ...],
        payload_schema: str,
    ):
        if "batch_id" not in order:
            raise ValueError("the load order must end its ties on batch_id")
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.order = order
        self.payload = payload
        self.schema = f"{payload_schema}, {key_schema}"
        self.manifest = Manifest(spark, self.path)

    # -- what the table consists of ---------------------------------------------

    def touches(self, state: dict | None = None) -> DataFrame | None:
        """A row per file and partition that counts, or None before the first load.

        ``batch_id``, the other order columns, the keys, ``n_rows``, ``load_id``
        and ``placed``: whether the records lie in a partition or are set aside.
        """
        state = state or self.manifest.read()
        if not state.get("loads"):
            return None
        rows = self.spark.read.option("basePath", f"{self.path}/{TOUCHES}").parquet(*(f"{self.path}/{TOUCHES}/{LOAD}={i}" for i in state["loads"]))
        for batch_id, last_load in state["withdrawn"].items():
            rows = rows.where((F.col("batch_id") != int(batch_id)) | (F.col(LOAD) > last_load))
        return rows

    def partitions(self, state: dict | None = None) -> DataFrame | None:
        """Per partition the touch that counts now: the last file's, as last rewritten."""
        touches = self.touches(state)
        return None if touches is None else self._last(touches.where(self._keyed()))

    def _last(self, touches: DataFrame) -> DataFrame:
        order = [*self.order, LOAD, "n_rows", "placed"]
        last = touches.groupBy(*self.keys).agg(F.max(F.struct(*order)).alias("last"))
        return last.select(*self.keys, "last.*")

    def _keyed(self) -> Column:
        return reduce(Column.__and__, (F.col(k).isNotNull() for k in self.keys))

    def read(self) -> DataFrame:
        """The table as loaded: payload columns and typed partition keys."""
        return self.records().select(*self.payload, *self.keys)

    def records(self) -> DataFrame:
        """The table with the order columns of each record's file, and ``load_id``."""
        partitions = self.partitions()
        extra = [c for c in self.order if c not in self.payload]
        if partitions is None:
            return self.spark.createDataFrame([], f"{self.schema}, {LOAD} STRING").select(
                *self.payload, *self.keys, *(F.lit(None).alias(c) for c in extra), LOAD)
        return self._placed(partitions.where("n_rows > 0").select(*self.keys, *extra, LOAD)).select(*self.payload, *self.keys, *extra, LOAD)

    def _placed(self, partitions: DataFrame) -> DataFrame:
        """The records in the folders of the given partitions (keys and ``load_id``)."""
        root = F.concat(F.lit(f"{normal_root(self.path)}/{LOAD}="), LOAD)
        payload = StructType([StructType.fromDDL(self.schema)[c] for c in self.payload])
        return read_partitions(partitions, root, list(self.keys), payload)

    def rejected(self) -> DataFrame:
        """The records without usable keys of all applied files."""
        return self._folders(f"{REJECTED}/").select(*self.payload, *self.keys)

    def history(self) -> DataFrame:
        """Every loaded record as its file brought it, replaced ones too.

        ``replaced_by`` is the file that followed in the partition, or null.
        """
        files = self.touches().where(self._keyed()).groupBy(*self.order, *self.keys).agg(F.min(F.struct(LOAD, "placed")).alias("first"))
        following = F.lead("batch_id").over(Window.partitionBy(*self.keys).orderBy(*self.order))
        files = stored(files.select("batch_id", *self.keys, "first.*", following.alias("replaced_by")), "load-files")
        placed = self._placed(files.where("placed").select(*self.keys, LOAD, "replaced_by"))
        key = [*self.keys, "batch_id", LOAD]
        replaced = self._folders(f"{REPLACED}/").join(files.where("NOT placed").select(*key, "replaced_by"), key)
        columns = [*self.payload, *self.keys, "replaced_by"]
        return placed.select(*columns).unionByName(replaced.select(*columns))

    def _folders(self, part: str) -> DataFrame:
        """All records that finished changes wrote to a part of the table folder."""
        base = f"{self.path}/{part}"
        loads = [i for i in self.manifest.read().get("loads", []) if self.manifest.fs.exists(f"{base}{LOAD}={i}")]
        if not loads:
            return self.spark.createDataFrame([], f"{self.schema}, {LOAD} STRING")
        return self.spark.read.schema(f"{self.schema}, {LOAD} STRING").option("basePath", base).parquet(
            *(f"{base}{LOAD}={i}" for i in loads))

    # -- changes ----------------------------------------------------------------

    def load(self, records: DataFrame) -> int:
        """Apply the files in ``records`` not applied yet; returns files applied.

        ``records`` holds the order columns, the key columns (null when a record
        lacks a usable key) and the payload. Files that were applied before are
        skipped, so loading them again changes nothing.
        """
        load_id, state = self._new_load()
        applied = self.touches(state)
        if applied is not None:
            records = records.join(applied.select("batch_id").distinct(), "batch_id", "left_anti")
        keyed = self._keyed()
        columns = list(dict.fromkeys([*self.order, *self.payload]))
        records = stored(records.select(*columns, *(F.when(keyed, F.col(k)).alias(k) for k in self.keys)), "load-records")
        touched = stored(records.groupBy(*self.order, *self.keys).agg(F.count("*").alias("n_rows")), "load-touches")
        n_files = touched.select("batch_id").distinct().count()
        if n_files == 0:
            return 0
        news = touched.select("*", F.lit(load_id).alias(LOAD), F.lit(True).alias("placed"))
        known = news if applied is None else news.unionByName(applied)
        last = self._last(known.where(self._keyed())).where(F.col(LOAD) == load_id).select(*self.keys, "batch_id", "placed")
        touched = touched.join(last, [*self.keys, "batch_id"], "left").withColumn("placed", F.coalesce("placed", F.lit(False)))
        rows = records.select(*self.payload, *self.keys)
        self._write_partitions(rows.join(last, [*self.keys, "batch_id"], "left_semi"), load_id)
        replaced = rows.where(self._keyed()).join(last, [*self.keys, "batch_id"], "left_anti")
        replaced.select(*self.payload, *self.keys).write.parquet(f"{self.path}/{REPLACED}/{LOAD}={load_id}")
        rows.where(~self._keyed()).write.parquet(f"{self.path}/{REJECTED}/{LOAD}={load_id}")
        self._finish(touched, load_id, state)
        return n_files

    def withdraw(self, batch_id: int) -> DataFrame:
        """Undo the load of one file; the table is as if it had never been loaded.

        Partitions that hold the file's records get back those of the file before
        it, or disappear. Returns a row for each: the keys, ``n_removed``,
        ``restored_batch_id`` (null if none) and ``n_restored``. A file that is not
        loaded changes nothing; a withdrawn one may be loaded again.
        """
        load_id, state = self._new_load()
        touches, partitions = self.touches(state), self.partitions(state)
        if touches is None:
            raise ValueError(f"nothing was loaded into {self.path}")
        held = partitions.where(F.col("batch_id") == batch_id).select(*self.keys, F.col("n_rows").alias("n_removed"))
        others = touches.where((F.col("batch_id") != batch_id) & self._keyed())
        before = self._last(others.join(held, list(self.keys), "left_semi"))
        report = stored(held.join(before, list(self.keys), "left"), "withdrawn")
        # Records in a partition folder count again by themselves; others are put into one.
        aside = report.where("NOT placed").drop("n_removed")
        found = self._folders(f"{REPLACED}/").join(aside.select(*self.keys, "batch_id", LOAD), [*self.keys, "batch_id", LOAD], "left_semi")
        self._write_partitions(found.select(*self.payload, *self.keys), load_id)
        state["withdrawn"][str(batch_id)] = load_id
        self._finish(aside.withColumn("placed", F.lit(True)), load_id, state)
        return report.where("n_removed > 0").select(
            *self.keys, "n_removed", F.col("batch_id").alias("restored_batch_id"), F.coalesce("n_rows", F.lit(0)).alias("n_restored"))

    def remove(self, rows: DataFrame, ids: tuple[str, ...]) -> None:
        """Remove the table's records whose ``keys`` and ``ids`` are in ``rows``.

        Only partitions that hold such records are written anew.
        """
        rows = rows.select(*self.keys, *ids).distinct()
        load_id, state = self._new_load()
        touched = self.records().join(rows.select(*self.keys).distinct(), list(self.keys), "left_semi")
        left = touched.join(rows, [*self.keys, *ids], "left_anti")
        rest = self._write_partitions(left.select(*self.payload, *self.keys), load_id).withColumnRenamed("n_rows", "n")
        partitions = self.partitions(state).join(rows.select(*self.keys).distinct(), list(self.keys), "left_semi")
        touches = partitions.drop("n_rows").join(rest, list(self.keys), "left").withColumn("n_rows", F.coalesce("n", F.lit(0))).drop("n")
        self._finish(touches, load_id, state)

    def _new_load(self) -> tuple[str, dict]:
        """The id of the next change, which sorts after all earlier ones, and the state it starts from."""
        state = {"loads": [], "withdrawn": {}} | self.manifest.read()
        return f"{state['number']:09d}-{uuid.uuid4().hex[:8]}", state

    def _write_partitions(self, rows: DataFrame, load_id: str) -> DataFrame:
        """One file per partition; returns the keys and ``n_rows`` of each."""
        return write_partitions(rows, f"{self.path}/{LOAD}={load_id}", list(self.keys))

    def _finish(self, touches: DataFrame, load_id: str, state: dict) -> None:
        touches.select(*self.order, *self.keys, "n_rows", "placed").write.parquet(f"{self.path}/{TOUCHES}/{LOAD}={load_id}")
        state["loads"].append(load_id)
        self._commit(state)

    def _commit(self, state: dict) -> None:
        self.manifest.commit(state)
