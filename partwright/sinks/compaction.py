"""Crash-safe small-file compaction for folders of ``part-*`` text files.

In every partition directory with at least two files under ``small_bytes``,
the small files are rewritten as one to ``max_files`` new files holding
exactly their lines; larger files are never opened for writing. A run goes
through recorded steps, so that a stop at any point is finished or undone
by the next run:

1. *plan* - inventory the folder and pick the directories; the inventory is
   written into the run folder so the "before" counts survive the swap;
2. *stage* - read only the selected small files and write their lines into a
   staging folder inside the run folder, one sub-folder per directory;
3. *verify* - compare line counts per directory between the originals and
   the staged files, then write the manifest (``old_files``; ``new_files``
   with their destinations) and mark the run ``VERIFIED``;
4. *publish* - move the staged files into their directories, then move
   exactly the old files listed in the manifest to the run's folder
   ``replaced``, where they stay until the owner of the storage clears them;
   write the run's report (files before and after per directory) and mark it
   ``DONE``.

No original is moved before step 3 succeeds. On start, a run left before
``VERIFIED`` is abandoned (marked so; its staged copies are never published
and the originals were never touched) and a run left after it is finished
(remaining moves are redone).

Run folders live under ``<root>/_compaction``; names starting with ``_`` are
skipped by Spark's file listing, so readers of the dataset never see them.
Folders are listed and files read and moved in tasks: no list of files passes through the
driver.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partwright.operators import files as FS
from partwright.session import HadoopFS, file_tasks, stored
from partwright.sinks.partition_files import write_partitions
from partwright.sources.folders import file_inventory, lines_of_files, listed_files, normal_root, read_partition_lines

STATE_DIR = "_compaction"
VERIFIED = "VERIFIED"
DONE = "DONE"
ABANDONED = "ABANDONED"
DEFAULT_TARGET_BYTES = 128 * 1024 * 1024
# Bytes of a directory's lines that one task lays end to end.
SECTION_BYTES = 32 * 1024 * 1024
FILE_NO = "file_no"
# Folder of a run for the originals whose lines now stand in merged files.
REPLACED = "replaced"


class Compactor:
    """Compacts the small files of one dataset root."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        small_bytes: int = FS.SMALL_BYTES,
        max_files: int = FS.MAX_MERGED_FILES,
        target_bytes: int = DEFAULT_TARGET_BYTES,
    ):
        self.spark = spark
        self.name = name
        self.root = normal_root(location)
        self.small_bytes = small_bytes
        self.max_files = max_files
        self.target_bytes = target_bytes
        self.fs = HadoopFS(spark, self.root)
        self.state = f"{self.root}/{STATE_DIR}"

    # -- steps ----------------------------------------------------------------

    def plan(self, run: str) -> DataFrame:
        """Write the inventory and the per-directory plan into the run folder."""
        run_dir = f"{self.state}/{run}"
        inv = file_inventory(self.spark, {self.name: self.root})
        inv.write.mode("overwrite").parquet(f"{run_dir}/inventory")
        inv = self.spark.read.parquet(f"{run_dir}/inventory")
        plan = FS.compaction_plan(inv, self.small_bytes, self.max_files).filter("selected")
        files_wanted = F.ceil(F.col("small_bytes") / F.lit(self.target_bytes))
        k = F.least(
            F.greatest(files_wanted, F.lit(1)), F.lit(self.max_files), F.col("n_small")
        ).cast("int")
        dirs = plan.select(
            "part_path",
            k.alias("k"),
            F.xxhash64("part_path").cast("string").alias("dir_id"),
        )
        dirs.write.mode("overwrite").parquet(f"{run_dir}/dirs")
        return self.spark.read.parquet(f"{run_dir}/dirs")

    def _selected_small(self, run_dir: str) -> DataFrame:
        inv = self.spark.read.parquet(f"{run_dir}/inventory")
        dirs = self.spark.read.parquet(f"{run_dir}/dirs")
        return (
            inv.filter(F.col("n_bytes") < self.small_bytes)
            .join(dirs, "part_path")
            .select("path", "part_path", "dir_id", "k", "n_bytes")
        )

    def _original_lines(self, run_dir: str) -> DataFrame:
        """Lines of the selected small files, read from those files only."""
        return lines_of_files(self._selected_small(run_dir).where("n_bytes > 0").select("path", "dir_id", "k"))

    def stage(self, run: str) -> None:
        """Write the selected small files' lines into per-directory staging folders."""
        run_dir = f"{self.state}/{run}"
        lines = self._original_lines(run_dir)
        # Deterministic, so a retried task routes its rows the same way.
        number = F.pmod(F.xxhash64("path", "value"), F.col("k"))
        self._write_staged(lines.select("value", "dir_id", number.alias(FILE_NO)), run_dir)

    def _write_staged(self, lines: DataFrame, run_dir: str) -> None:
        """One file per directory and ``file_no``.

        Spark's writer would report every folder it wrote to the driver.
        """
        self.fs.mkdirs(f"{run_dir}/staged")
        write_partitions(lines, f"{run_dir}/staged", ["dir_id", FILE_NO], text=True)

    def verify(self, run: str) -> bool:
        """Check staged line counts per directory, then write the manifest.

        Every selected file with content must have been read, too.
        """
        run_dir = f"{self.state}/{run}"
        read = stored(self._original_lines(run_dir).groupBy("path", "dir_id").agg(F.count(F.lit(1)).alias("n")), "original-lines")
        unread = self._selected_small(run_dir).filter("n_bytes > 0").join(read, "path", "left_anti")
        if unread.limit(1).count():
            return False
        before = read.groupBy("dir_id").agg(F.sum("n").alias("n"))
        staged = lines_of_files(self._staged_files(run_dir)).groupBy("dir_id").agg(F.count(F.lit(1)).alias("n"))
        dirs = self.spark.read.parquet(f"{run_dir}/dirs").select("dir_id")
        compare = dirs.join(before, "dir_id", "left").join(
            staged.withColumnRenamed("n", "m"), "dir_id", "left"
        )
        bad = compare.filter(~F.coalesce(F.col("n"), F.lit(0)).eqNullSafe(F.coalesce(F.col("m"), F.lit(0)))).count()
        if bad:
            return False
        self._selected_small(run_dir).select("path", "part_path").write.mode("overwrite").parquet(
            f"{run_dir}/old_files"
        )
        self._new_files(run).write.mode("overwrite").parquet(f"{run_dir}/new_files")
        self.fs.write_text(f"{run_dir}/{VERIFIED}", run)
        return True

    def _staged_files(self, run_dir: str) -> DataFrame:
        """``path, dir_id`` of the staged files; none when all originals are empty."""
        staged = f"{run_dir}/staged"
        return listed_files(self.spark, staged).where("n_bytes > 0").select(
            "path", F.regexp_extract(F.substr("path", F.lit(len(staged) + 1)), "/dir_id=([^/]+)/", 1).alias("dir_id"))

    def _new_files(self, run: str) -> DataFrame:
        """The staged files of a run with the path each is published under."""
        run_dir = f"{self.state}/{run}"
        staged = self._staged_files(run_dir).select(
            "dir_id", F.col("path").alias("staged_path"), F.regexp_extract("path", "([^/]*)$", 1).alias("file_name"))
        dirs = self.spark.read.parquet(f"{run_dir}/dirs").select("dir_id", "part_path")
        # Files in the sub-folders of a directory are named alike.
        number = F.regexp_extract("staged_path", f"/({FILE_NO}=[0-9]+/)", 1)
        dest = F.concat(
            F.lit(self.root + "/"), F.col("part_path"), F.lit("/"), F.lit(f"part-{run}-"),
            F.regexp_replace(number, f"{FILE_NO}=([0-9]+)/", "$1-"), F.regexp_replace(F.col("file_name"), "^part-", ""),
        )
        moved = staged.join(dirs, "dir_id").select("staged_path", dest.alias("dest_path"), "part_path")
        # Empty files alone leave no lines; one new empty file takes their place.
        empty = F.concat(F.lit(self.root + "/"), F.col("part_path"), F.lit("/" + new_file_name(run, "empty.txt")))
        return moved.unionByName(dirs.join(staged, "dir_id", "left_anti").select(
            F.lit(None).cast("string").alias("staged_path"), empty.alias("dest_path"), "part_path"))

    def publish(self, run: str, limit: int | None = None) -> bool:
        """Move staged files in, then set the listed originals aside; True when done.

        Tasks move the files; what an earlier attempt did is skipped.
        ``limit`` ends the call after so many moves, for a later call or recovery
        to finish.
        """
        run_dir = f"{self.state}/{run}"
        moves = self.spark.read.parquet(f"{run_dir}/new_files").select("staged_path", "dest_path")
        if limit is not None:
            _in_tasks(moves.limit(limit), _move_files())
            return False
        _in_tasks(moves, _move_files())
        aside = F.concat(F.lit(f"{run_dir}/{REPLACED}"), F.substr("path", F.lit(len(self.root) + 1)))
        old = self.spark.read.parquet(f"{run_dir}/old_files").select(F.col("path").alias("staged_path"), aside.alias("dest_path"))
        _in_tasks(old, _move_files())
        self._finish(run)
        return True

    def _finish(self, run: str) -> None:
        """Write the run's report, then mark the run done."""
        self.report(run).write.mode("overwrite").parquet(f"{self.state}/{run}/report")
        self.fs.write_text(f"{self.state}/{run}/{DONE}", run)

    # -- driving ----------------------------------------------------------------

    def recover(self) -> list[str]:
        """Finish verified runs and abandon unverified ones left by a stop."""
        handled = []
        for run in sorted(self.fs.list_names(self.state)):
            run_dir = f"{self.state}/{run}"
            names = set(self.fs.list_names(run_dir))
            if DONE in names or ABANDONED in names:
                continue
            if VERIFIED in names:
                self.publish(run)
            else:
                # Nothing was moved or deleted yet; its staged copies stay unused.
                self.fs.write_text(f"{run_dir}/{ABANDONED}", run)
            handled.append(run)
        return handled

    def new_run(self) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S")
        return f"run-{stamp}-{uuid.uuid4().hex[:8]}"

    def run(self) -> str | None:
        """Recover, then compact once; returns the run id (None if nothing to do)."""
        self.recover()
        run = self.new_run()
        dirs = self.plan(run)
        if dirs.limit(1).count() == 0:
            self.fs.write_text(f"{self.state}/{run}/{DONE}", run)
            return None
        self.stage(run)
        if not self.verify(run):
            # This run's own staging folder; the originals were not touched.
            self.fs.delete(f"{self.state}/{run}", recursive=True)
            raise RuntimeError("staged line counts differ from the originals; nothing was changed")
        self.publish(run)
        return run

    def report(self, run: str, run_day: str | None = None) -> DataFrame:
        """Per compacted directory: files before and after, and the reduction.

        ``run_day`` labels the rows (``yyyyMMdd``); by default it is the
        session's current date.
        """
        run_dir = f"{self.state}/{run}"
        inv = self.spark.read.parquet(f"{run_dir}/inventory")
        before = inv.groupBy("part_path").agg(F.count(F.lit(1)).alias("n_before"))
        small = self.spark.read.parquet(f"{run_dir}/old_files").groupBy("part_path").agg(
            F.count(F.lit(1)).alias("s")
        )
        dirs = self.spark.read.parquet(f"{run_dir}/dirs")
        new_files = self._published_counts(run, dirs)
        out = dirs.join(before, "part_path").join(small, "part_path").join(new_files, "part_path", "left")
        n_after = F.col("n_before") - F.col("s") + F.coalesce(F.col("k_new"), F.lit(0))
        return out.select(
            F.lit(self.name).alias("table_dir"),
            "part_path",
            (F.lit(run_day) if run_day else F.date_format(F.current_date(), "yyyyMMdd")).alias("run_day"),
            F.col("n_before").cast("bigint"),
            n_after.cast("bigint").alias("n_after"),
            (F.col("n_before") - n_after).cast("bigint").alias("n_removed"),
        )

    def _published_counts(self, run: str, dirs: DataFrame) -> DataFrame:
        """New files per directory, counted from the dataset after publishing."""
        inv = file_inventory(self.spark, {self.name: self.root})
        return (
            inv.filter(F.col("file_name").startswith(new_file_name(run, "")))
            .groupBy("part_path")
            .agg(F.count(F.lit(1)).alias("k_new"))
        )


def _in_tasks(files: DataFrame, action) -> None:
    """Run an action on all rows, spread over the cluster."""
    tasks = file_tasks(files.sparkSession)
    files.repartition(tasks).mapInPandas(action, "n LONG").agg(F.sum("n")).collect()


def _move_files():
    """Move each ``staged_path`` to its ``dest_path``; a row without one makes an empty file."""

    def moved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for batch in batches:
            for source, target in zip(batch["staged_path"], batch["dest_path"]):
                system, path = fs.FileSystem.from_uri(quote(target, safe=":/"))
                if system.get_file_info(path).type != fs.FileType.NotFound:
                    continue
                if source is None:
                    system.open_output_stream(path).close()
                else:
                    system.create_dir(path.rsplit("/", 1)[0])
                    system.move(fs.FileSystem.from_uri(quote(source, safe=":/"))[1], path)
            yield pd.DataFrame({"n": [len(batch)]})

    return moved


class SizedCompactor(Compactor):
    """Merges small files into files of about ``target_bytes``, however many that takes.

    No new file is larger, and at most one per directory is under half of it, so
    a second run finds nothing to merge. That needs lines of at most a quarter of
    the target, which ``small_bytes`` bounds.

    Lines are laid end to end per directory and cut at even distances. The running
    sum of their bytes is taken in sections of about ``SECTION_BYTES``, so that a
    directory with many files is spread over many tasks.
    """

    def __init__(self, spark: SparkSession, name: str, location: str, target_bytes: int, small_bytes: int = FS.SMALL_BYTES):
        if small_bytes * 4 > target_bytes:
            raise ValueError(f"target_bytes must be at least {small_bytes * 4}, four times small_bytes")
        super().__init__(spark, name, location, small_bytes, target_bytes=target_bytes)

    def stage(self, run: str) -> None:
        """Write each new file's lines into a folder of its own."""
        run_dir = f"{self.state}/{run}"
        lines = self._original_lines(run_dir).select("dir_id", "path", "value", (F.octet_length("value") + 1).alias("size"))
        sections = lines.groupBy("dir_id").agg(F.ceil(F.sum("size") / SECTION_BYTES).alias("sections"), F.max("size").alias("longest"))
        lines = lines.join(sections, "dir_id").withColumn("section", F.pmod(F.xxhash64("path"), F.col("sections")))
        before = Window.partitionBy("dir_id").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
        starts = lines.groupBy("dir_id", "section").agg(F.sum("size").alias("bytes")).select(
            "dir_id", "section", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start"))
        # Equal lines of a file are alike, so their order doesn't change what a retried task writes.
        order = Window.partitionBy("dir_id", "section").orderBy("path", "value").rowsBetween(Window.unboundedPreceding, 0)
        placed = lines.withColumn("end", F.sum("size").over(order)).join(starts, ["dir_id", "section"])
        at = F.col("start") + F.col("end") - F.col("size")
        number = F.floor(at / (F.lit(self.target_bytes + 1) - F.col("longest")))
        self._write_staged(placed.select("value", "dir_id", number.alias(FILE_NO)), run_dir)

    def merged_files(self, run: str | None) -> DataFrame:
        """Per directory: small files replaced, new files, and lines and bytes in these."""
        columns = "table_dir STRING, part_path STRING, n_small BIGINT, n_new BIGINT, n_lines BIGINT, new_bytes BIGINT, max_new_bytes BIGINT"
        if run is None:
            return self.spark.createDataFrame([], columns)
        run_dir = f"{self.state}/{run}"
        old = self.spark.read.parquet(f"{run_dir}/old_files").groupBy("part_path").agg(F.count("*").alias("n_small"))
        files = self.spark.read.parquet(f"{run_dir}/new_files")
        new = lines_of_files(files.select(F.col("dest_path").alias("path"))).groupBy(F.col("path").alias("dest_path")).agg(
            F.count("*").alias("n_lines"), F.sum(F.octet_length("value") + 1).alias("n_bytes"))
        files = files.join(new, "dest_path", "left").fillna(0, ["n_lines", "n_bytes"])
        sums = files.groupBy("part_path").agg(
            F.count("*").alias("n_new"), F.sum("n_lines").alias("n_lines"), F.sum("n_bytes").alias("new_bytes"), F.max("n_bytes").alias("max_new_bytes"))
        return old.join(sums, "part_path").select(F.lit(self.name).alias("table_dir"), "part_path", "n_small", "n_new", "n_lines", "new_bytes", "max_new_bytes")


def new_file_name(run: str, staged_name: str) -> str:
    """Published name of a merged file: keeps the ``part-`` prefix, tags the run."""
    return f"part-{run}-{staged_name.removeprefix('part-')}"


def write_merged(spark: SparkSession, location: str, part_path: str, out: str, max_files: int = FS.MAX_MERGED_FILES) -> None:
    """A copy of one partition directory's lines in at most ``max_files`` files.

    Tasks read several files each and write what they read, so nothing is shuffled.
    The directory itself stays as it is.
    """
    lines = read_partition_lines(spark, location, part_path).select("line")
    lines.coalesce(max_files).write.option("lineSep", "\n").text(out)
