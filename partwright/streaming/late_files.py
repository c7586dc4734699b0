"""Ingest records of files whose description may arrive long after their lines.

Lines wait, on shared storage, until their file's row arrives. All folders are
written per micro-batch and depend only on earlier ones, so a micro-batch that is
repeated after a stop overwrites its own output: each record counts exactly once.

* ``records/epoch=<id>`` - records with their file's columns, in the micro-batch
  in which the later of the two arrived;
* ``waiting/epoch=<id>`` - records that arrived before their file's row;
* ``files/epoch=<id>`` - the rows of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from partwright.session import HadoopFS
from partwright.sources.extracts import to_records

RECORD = "batch_id BIGINT, line_no INT, line STRING"
FILE = "file_name STRING, loaded_at TIMESTAMP_NTZ"


class LateFileTable:
    """The records of a stream of lines, joined to a stream of file rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fs = HadoopFS(spark, self.path)

    def start(self, lines: DataFrame, files: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Ingest the streams ``lines`` (batch_id, line_no, line) and ``files`` (batch_id, file_name, loaded_at)."""
        records = to_records(lines).select("batch_id", "line_no", F.col("record").alias("line"))
        both = records.unionByName(files.select("batch_id", "file_name", "loaded_at"), allowMissingColumns=True)
        writer = both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self._take)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def read(self) -> DataFrame:
        """All records so far; those whose file has no row yet have null for its columns."""
        waiting = self._folder("waiting", RECORD).join(self._folder("files", f"batch_id BIGINT, {FILE}"), "batch_id", "left_anti")
        known = self._folder("records", f"{RECORD}, {FILE}").drop("epoch")
        return known.unionByName(waiting.drop("epoch"), allowMissingColumns=True)

    def _folder(self, name: str, columns: str) -> DataFrame:
        path, columns = f"{self.path}/{name}", f"{columns}, epoch BIGINT"
        return self.spark.read.schema(columns).parquet(path) if self.fs.exists(path) else self.spark.createDataFrame([], columns)

    def _take(self, arrived: DataFrame, epoch: int) -> None:
        def write(rows: DataFrame, name: str) -> None:
            rows.write.mode("overwrite").parquet(f"{self.path}/{name}/epoch={epoch}")

        arrived.persist()
        earlier = F.col("epoch") < epoch
        known = self._folder("files", f"batch_id BIGINT, {FILE}").where(earlier).drop("epoch")
        new = arrived.where("line IS NULL").select("batch_id", "file_name", "loaded_at").dropDuplicates(["batch_id"])
        write(new.join(known, "batch_id", "left_anti"), "files")
        new = self._folder("files", f"batch_id BIGINT, {FILE}").where(F.col("epoch") == epoch).drop("epoch")
        lines = arrived.where("line IS NOT NULL").select("batch_id", "line_no", "line")
        write(lines.join(known.unionByName(new), "batch_id", "left_anti"), "waiting")
        released = self._folder("waiting", RECORD).where(earlier).drop("epoch").join(new, "batch_id")
        write(lines.join(known.unionByName(new), "batch_id").unionByName(released), "records")
        arrived.unpersist()
