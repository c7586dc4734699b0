"""Folders with very many partitions: one file each, written and read in tasks.

The layout is Spark's own (``deptno=10/hiredate=2003-04-16/part-00000.parquet``), so
``spark.read`` reads such a folder, too. Spark's writer sets up every file through
Hadoop, and its reader first lists all of them on the driver. With a handful of
rows in each of some hundred thousand partitions that takes far longer than the
rows themselves. Here, tasks write a partition after the other, and read those that
a table names.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partwright.session import file_tasks, stored
from partwright.sources.folders import normal_root

FOLDER = "_folder"
#: Spark's name for the partition of null keys.
NULL_KEY = "__HIVE_DEFAULT_PARTITION__"
#: Rows that a task hands on at a time.
ROWS = 20_000
#: With a handful of rows in a file, dictionaries and statistics take longer than the rows.
PLAIN = {"use_dictionary": False, "write_statistics": False, "store_schema": False}
_ESCAPED = re.compile("[\x00-\x1f\x7f\"#%'*/:=?\\\\{\\[\\]^]")


def _folder_name(values: dict) -> str:
    """The partition's folder below the root, spelled as Spark spells it."""
    return "/".join(f"{k}={_ESCAPED.sub(lambda c: f'%{ord(c[0]):02X}', v)}" for k, v in values.items())


def _keys(keys: list[str]) -> Column:
    names = (F.coalesce(F.nullif(F.col(k).cast("string"), F.lit("")), F.lit(NULL_KEY)).alias(k) for k in keys)
    return F.struct(*names).alias(FOLDER)


def open_folder(uri: str):
    """The file system of a folder and its path there."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(quote(uri, safe=":/"))


def write_partitions(rows: DataFrame, folder: str, keys: list[str], text: bool = False) -> DataFrame:
    """Write one file per partition, and return the keys and ``n_rows`` of each.

    With ``text`` the only other column is written as lines.
    A file is renamed into place when it is whole, so a repeated task replaces it.
    """
    root, kind = normal_root(folder), "txt" if text else "parquet"
    columns = [c for c in rows.columns if c not in keys]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import compute, parquet

        system, base = open_folder(root)
        now, out, n, done = None, None, 0, []

        def close():
            writer.close()
            if not text:
                out.close()
            system.move(draft, f"{path}/part-00000.{kind}")
            done.append(now | {"n_rows": n})

        for batch in batches:
            partition, data = batch[FOLDER], batch.select(columns)
            # Rows are sorted by partition: a new one starts where a key differs from the row before.
            starts = [0] if len(batch) else []
            if len(batch) > 1:
                differs = [compute.not_equal(v[1:], v[:-1]).to_numpy(zero_copy_only=False) for v in partition.flatten()]
                starts += [int(i) + 1 for i in sum(differs).nonzero()[0]]
            for start, end, values in zip(starts, [*starts[1:], len(batch)], partition.take(pa.array(starts, pa.int64())).to_pylist()):
                part = data.slice(start, end - start)
                if values != now:
                    if now is not None:
                        close()
                    now, n, path = values, 0, f"{base}/{_folder_name(values)}"
                    system.create_dir(path)
                    draft = f"{path}/.{uuid.uuid4().hex}"
                    out = system.open_output_stream(draft)
                    writer = out if text else parquet.ParquetWriter(out, part.schema, **PLAIN)
                if text:
                    out.write(b"".join((line or b"") + b"\n" for line in part[0].cast(pa.binary()).to_pylist()))
                else:
                    writer.write_batch(part)
                n += len(part)
        if now is not None:
            close()
        yield pa.RecordBatch.from_pylist(done, pa.schema([*((k, pa.string()) for k in keys), ("n_rows", pa.int64())]))

    # The work lies in the number of files, not in their size, by which Spark would merge tasks.
    tasks = file_tasks(rows.sparkSession)
    dealt = rows.select(*columns, _keys(keys)).repartition(tasks, FOLDER).sortWithinPartitions(FOLDER)
    written = stored(dealt.mapInArrow(write, ", ".join([*(f"`{k}` STRING" for k in keys), "n_rows LONG"])), "partitions")
    return written.select(*(F.nullif(F.col(k), F.lit(NULL_KEY)).cast(rows.schema[k].dataType).alias(k) for k in keys), "n_rows")


def read_partitions(partitions: DataFrame, root: Column, keys: list[str], schema: StructType, text: bool = False) -> DataFrame:
    """The rows (``schema``) of the given partitions, with the columns of ``partitions``.

    ``root`` is the folder that :func:`write_partitions` wrote a partition below.
    """
    kept = partitions.columns
    names = [f.name for f in schema]
    kind = "txt" if text else "parquet"

    def parts_of(source) -> Iterator[pa.RecordBatch]:
        from pyarrow import parquet

        if not text:
            # Handing a small file's columns to other threads takes longer than reading them.
            yield from parquet.ParquetFile(source).iter_batches(ROWS, columns=names, use_threads=False)
        else:
            for lines in batched(io.TextIOWrapper(source, "utf-8", newline="\n"), ROWS):
                yield pa.RecordBatch.from_arrays([pa.array([line.removesuffix("\n") for line in lines], pa.string())], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        systems = {}
        for batch in batches:
            owners, parts = [], []

            def rows():
                found = pa.Table.from_batches(parts).combine_chunks()
                mine = pa.Table.from_batches([batch]).select(kept).take(pa.array(owners, pa.int64()))
                for name in names:
                    mine = mine.append_column(name, found[name])
                return mine.combine_chunks().to_batches()

            for i, (base, values) in enumerate(zip(batch["_root"].to_pylist(), batch[FOLDER].to_pylist())):
                if base not in systems:
                    systems[base] = open_folder(base)
                system, path = systems[base]
                with system.open_input_file(f"{path}/{_folder_name(values)}/part-00000.{kind}") as source:
                    for part in parts_of(source):
                        parts.append(part)
                        owners += [i] * len(part)
                        if len(owners) >= ROWS:
                            yield from rows()
                            owners, parts = [], []
            if owners:
                yield from rows()

    tasks = file_tasks(partitions.sparkSession)
    dealt = partitions.select(*kept, root.alias("_root"), _keys(keys)).repartition(tasks, FOLDER)
    return dealt.mapInArrow(read, StructType([*partitions.schema.fields, *schema.fields]))
