"""Hash buckets whose new contents are written beside the old and switched at once.

``version=<id>/bucket=<n>`` holds a bucket as one merge wrote it. A small
manifest names the version of each bucket. It is written last, under a name
that readers don't look at, and renamed into place, so a reader sees a merge
whole or not at all, and a stopped merge leaves the table as it was. Replaced
versions stay until the owner of the storage clears them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partwright.session import HadoopFS, file_tasks

BUCKET = "bucket"
MANIFESTS = "_manifests"


class VersionedBuckets:
    """A table in hash buckets of ``key``; the first merge fixes their number."""

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.fs = HadoopFS(spark, self.path)
        self.wanted = buckets

    def manifest(self) -> dict:
        """Bucket count, version of each bucket, and the merges so far."""
        names = sorted(n for n in self.fs.list_names(f"{self.path}/{MANIFESTS}") if n.startswith("m-"))
        if names:
            return json.loads(self.fs.read_text(f"{self.path}/{MANIFESTS}/{names[-1]}"))
        buckets = self.wanted or file_tasks(self.spark)
        return {"number": 0, "buckets": buckets, "versions": {}, "merges": []}

    def bucket(self, manifest: dict) -> F.Column:
        return F.pmod(F.xxhash64(self.key), F.lit(manifest["buckets"])).cast("int").alias(BUCKET)

    def read(self, manifest: dict | None = None) -> DataFrame | None:
        """The current rows with their bucket; None before the first merge."""
        manifest = manifest or self.manifest()
        versions = manifest["versions"]
        if not versions:
            known = manifest.get("schema")
            return self.spark.createDataFrame([], StructType.fromJson(known)) if known else None
        folders = [f"{self.path}/version={v}/{BUCKET}={b}" for b, v in versions.items()]
        return self.spark.read.option("basePath", self.path).parquet(*folders).drop("version")

    def replace(self, rows: DataFrame, manifest: dict, files: DataFrame | None = None) -> None:
        """Switch every bucket that ``rows`` holds to those rows.

        ``files`` lists what this merge applied; it counts once the switch is made.
        """
        version = uuid.uuid4().hex[:16]
        folder = f"{self.path}/version={version}"
        if files is not None:
            files.write.parquet(f"{self.path}/_applied/{version}")
        rows = rows.withColumn(BUCKET, self.bucket(manifest))
        rows.repartition(BUCKET).write.partitionBy(BUCKET).parquet(folder)
        new = {n.split("=")[1]: version for n in self.fs.list_names(folder) if n.startswith(f"{BUCKET}=")}
        number = manifest["number"] + 1
        after = manifest | {"number": number, "versions": manifest["versions"] | new, "merges": [*manifest["merges"], version]}
        after["schema"] = rows.schema.jsonValue()
        self.fs.write_text(f"{self.path}/{MANIFESTS}/.{version}", json.dumps(after))
        if not self.fs.rename(f"{self.path}/{MANIFESTS}/.{version}", f"{self.path}/{MANIFESTS}/m-{number:012d}"):
            raise RuntimeError(f"another merge changed {self.path} meanwhile; run this one again")

    def applied(self, manifest: dict) -> DataFrame | None:
        """What earlier merges applied; None before the first."""
        folders = [f"{self.path}/_applied/{v}" for v in manifest["merges"]]
        return self.spark.read.parquet(*folders) if folders else None
