"""File inventories and partition reads over folders of ``part-*`` text files.

A *dataset* is a named root folder whose files sit in partition
directories below it (for example ``day=2024-06-02/minute=5``). Datasets
are passed as ``{name: location}``; results report the name, the partition
directory relative to the root, and the file name.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from partwright.session import file_tasks, stored

PART_GLOB = "part-*"
#: Lines or folder entries that a task hands on at a time.
ROWS = 20_000


def _normal_path(col: F.Column) -> F.Column:
    """A path with its local-file scheme spelled one way (file:/x == file:///x)."""
    return F.regexp_replace(col, "^file:/+", "file:///")


def scanned_file_path() -> F.Column:
    """The path of the file a scanned row comes from, spelled as in the inventory.

    The metadata column percent-encodes it, as URLs do, but for plus signs.
    """
    encoded = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    return _normal_path(F.url_decode(encoded))


def listed_files(spark: SparkSession, root: str) -> DataFrame:
    """``path, n_bytes`` of every file under a folder, empty ones included.

    Each task lists some directories, level by level, so no path passes through
    the driver. Names that start with ``_`` or ``.`` are skipped, as Spark does.
    """
    tasks = file_tasks(spark)
    folders, levels = spark.createDataFrame([(normal_root(root),)], "path STRING"), []
    while not levels or not folders.isEmpty():
        entries = stored(folders.repartition(tasks).mapInPandas(_list_folders(), "path STRING, n_bytes LONG"), "listing")
        levels.append(entries.where("n_bytes IS NOT NULL"))
        folders = entries.where("n_bytes IS NULL").select("path")
    return reduce(DataFrame.unionByName, levels)


def _list_folders():
    """Entries of the folders in ``path``; those without a size are folders."""

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for batch in batches:
            for uri in batch["path"]:
                system, folder = fs.FileSystem.from_uri(quote(uri, safe=":/"))
                entries = [e for e in system.get_file_info(fs.FileSelector(folder)) if e.base_name[0] not in "_."]
                for start in range(0, len(entries), ROWS):
                    part = entries[start : start + ROWS]
                    yield pd.DataFrame({
                        "path": [f"{uri}/{e.base_name}" for e in part],
                        "n_bytes": pd.array([e.size if e.is_file else None for e in part], "Int64"),
                    })

    return listed


def lines_of_files(files: DataFrame) -> DataFrame:
    """The lines (``value``) of the text files in ``path``, with the columns of ``files``.

    Tasks open the files that the table names. Spark's own reader gathers the names
    of all files on the driver first, which folders of very many small files outgrow.
    Lines end at ``\\n`` and keep their bytes; a missing final newline adds no row.
    """
    kept = files.columns

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            owners, lines = [], []

            def rows():
                mine = batch.select(kept).take(pa.array(owners, pa.int64()))
                return pa.RecordBatch.from_arrays([*mine.columns, pa.array(lines, pa.binary())], [*kept, "value"])

            for i, uri in enumerate(batch["path"].to_pylist()):
                system, path = fs.FileSystem.from_uri(quote(uri, safe=":/"))
                with io.BufferedReader(system.open_input_stream(path)) as source:
                    for line in source:
                        owners.append(i)
                        lines.append(line.removesuffix(b"\n"))
                        if len(lines) == ROWS:
                            yield rows()
                            owners, lines = [], []
            if lines:
                yield rows()

    tasks = file_tasks(files.sparkSession)
    found = files.repartition(tasks).mapInArrow(read, StructType(files.schema.fields).add("value", BinaryType()))
    return found.withColumn("value", F.col("value").cast("string"))


def file_inventory(spark: SparkSession, datasets: dict[str, str]) -> DataFrame:
    """One row per ``part-*`` file: table_dir, part_path, file_name, n_bytes, path.

    Only directories are read, not the files.
    """
    frames = []
    for name, location in datasets.items():
        rel = F.substr(F.col("path"), F.lit(len(normal_root(location)) + 2))
        frames.append(
            listed_files(spark, location).select(
                F.lit(name).alias("table_dir"),
                F.regexp_extract(rel, r"^(.*)/[^/]*$", 1).alias("part_path"),
                F.regexp_extract(rel, r"([^/]*)$", 1).alias("file_name"),
                "n_bytes",
                "path",
            ).where(F.col("file_name").startswith(PART_GLOB.removesuffix("*")))
        )
    return reduce(DataFrame.unionByName, frames)


def normal_root(root: str) -> str:
    """A root folder spelled like :func:`_normal_path` spells file paths."""
    root = root.rstrip("/")
    if root.startswith("/"):
        root = "file://" + root
    return re.sub(r"^file:/+", "file:///", root)


def read_partition_lines(spark: SparkSession, location: str, part_path: str) -> DataFrame:
    """All lines of one partition directory's ``part-*`` files: file_name, line.

    Only that directory is listed and read. Lines end at ``\\n``; blank lines
    are rows and a missing final newline adds no row.
    """
    folder = f"{location.rstrip('/')}/{part_path.strip('/')}"
    return (
        spark.read.schema("value STRING")
        .option("lineSep", "\n")
        .option("pathGlobFilter", PART_GLOB)
        .text(folder)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
    )
