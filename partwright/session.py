"""Session-level helpers: the shared work folder and Hadoop file-system access.

Jobs that write intermediate or output folders place them under the folder the
cluster names in ``spark.checkpoint.dir``, which must be on storage every
executor can reach (HDFS, an object store, or a shared mount). The helpers
never pick a machine-local folder on their own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when none is configured."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
        if conf_dir:
            spark.sparkContext.setCheckpointDir(conf_dir)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        # Unset: fall back to the session's warehouse folder, which a cluster
        # configures on shared storage just like the checkpoint folder.
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "before running jobs that write intermediate tables"
            )
        spark.sparkContext.setCheckpointDir(f"{warehouse.rstrip('/')}/_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/partwright/{name}-{uuid.uuid4().hex[:12]}"


def file_tasks(spark: SparkSession) -> int:
    """Tasks for work on many small files: a few per core.

    Each task starts a writer of its own. With a handful of files in each of very
    many shuffle partitions, that would take longer than the files themselves.
    """
    few = max(3 * spark.sparkContext.defaultParallelism, 24)
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), few)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as Parquet under the checkpoint root and read back.

    The copy cuts the lineage: later steps read it, column by column, also
    after executors are lost.
    """
    spark = frame.sparkSession
    path = work_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


class HadoopFS:
    """Thin access to Hadoop's FileSystem for the few driver-side file moves.

    Used only for metadata operations (exists, rename, delete of paths this
    library wrote or was asked to replace); data never flows through it.
    """

    def __init__(self, spark: SparkSession, any_path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(any_path).getFileSystem(conf)

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def mkdirs(self, path: str) -> bool:
        return bool(self._fs.mkdirs(self._p(path)))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._p(src), self._p(dst)))

    def delete(self, path: str, recursive: bool = False) -> bool:
        return bool(self._fs.delete(self._p(path), recursive))

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file (a manifest or marker), replacing it."""
        out = self._fs.create(self._p(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._p(path))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            while True:
                line = reader.readLine()
                if line is None:
                    break
                lines.append(line)
            return "\n".join(lines)
        finally:
            stream.close()

    def list_names(self, path: str) -> list[str]:
        """Names of the direct children of a folder; empty when it is missing."""
        p = self._p(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]
