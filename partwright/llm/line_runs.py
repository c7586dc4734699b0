"""Lines that repeat across documents, against sorted runs of the lines seen so far.

Each batch of documents merges its distinct line hashes with the runs of earlier
batches. Hashes that no run holds form a new run on level 0; when a level is full,
its runs are merged into one on the next level, so few runs stay to be searched.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partwright.llm.columns import computed_once
from partwright.session import HadoopFS, stored, work_path

#: Runs that a level holds before they are merged.
LEVEL_RUNS = 3
#: Distinct lines a bucket of a run is meant to hold.
BUCKET_LINES = 500_000
MOST_BUCKETS = 50_000
BLANKS = " \t\n\v\f\r"
_HASH = ["h1", "h2"]


class LineRuns:
    """The lines seen so far: their hashes, and the document that keeps each.

    Runs are Parquet tables in ``path``, bucketed and sorted by hash, so merging
    with them shuffles only the new lines. A manifest that is renamed into place
    lists them: a stopped batch leaves the runs as they were, and adding a batch
    again gives the same result. Merged runs stay in the folder until its owner
    clears them.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 200):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fs = HadoopFS(spark, self.path)
        self.wanted = buckets

    def add(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` (``h1, h2, doc_id``) whose line another document keeps.

        A line that earlier batches hold stays where it was kept; a new one is kept
        by the smallest ``doc_id`` of this batch.
        """
        state = self._manifest()
        merged = lines.groupBy(*_HASH).agg(F.min("doc_id").alias("first"))
        known = []
        for i, run in enumerate(state["runs"]):
            held = self._table(run, state["buckets"]).select(*_HASH, F.struct("doc_id").alias(f"run_{i}"))
            merged = merged.join(held, _HASH, "left")
            known.append(F.col(f"run_{i}"))
        keeper = F.coalesce(*known, F.struct(F.col("first").alias("doc_id")))
        new = F.coalesce(*known, F.lit(None)).isNull()
        merged = stored(merged.select(*_HASH, keeper["doc_id"].alias("doc_id"), new.alias("new")), "merged-lines")
        state["runs"].append(self._written(merged.where("new").drop("new"), 0, state["buckets"]))
        self._commit(self._compacted(state))
        keeps = merged.select(*(F.col(c).alias(f"kept_{c}") for c in [*_HASH, "doc_id"]))
        same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"kept_{c}")) for c in [*_HASH, "doc_id"]))
        return lines.join(keeps, same, "left_anti")

    def _compacted(self, state: dict) -> dict:
        level = 0
        while len(full := [r for r in state["runs"] if r["level"] == level]) >= LEVEL_RUNS:
            rows = reduce(DataFrame.unionByName, (self._table(r, state["buckets"]) for r in full))
            others = [r for r in state["runs"] if r["level"] != level]
            state["runs"] = [*others, self._written(rows, level + 1, state["buckets"])]
            level += 1
        return state

    def _written(self, rows: DataFrame, level: int, buckets: int) -> dict:
        run = {"level": level, "name": f"line_run_{uuid.uuid4().hex}", "schema": rows.schema.simpleString()}
        sorted_rows = rows.repartition(buckets, *_HASH).write.bucketBy(buckets, *_HASH).sortBy(*_HASH)
        sorted_rows.format("parquet").option("path", f"{self.path}/{run['name']}").saveAsTable(run["name"])
        return run

    def _table(self, run: dict, buckets: int) -> DataFrame:
        """A run as a table, which a new session's catalog may not know yet."""
        if not self.spark.catalog.tableExists(run["name"]):
            columns = run["schema"].removeprefix("struct<").removesuffix(">").replace(":", " ")
            self.spark.sql(
                f"CREATE TABLE {run['name']} ({columns}) USING parquet CLUSTERED BY (h1, h2) SORTED BY (h1, h2) "
                f"INTO {buckets} BUCKETS LOCATION '{self.path}/{run['name']}'")
        return self.spark.table(run["name"])

    def _manifest(self) -> dict:
        names = sorted(n for n in self.fs.list_names(f"{self.path}/_manifests") if n.startswith("m-"))
        if names:
            return json.loads(self.fs.read_text(f"{self.path}/_manifests/{names[-1]}"))
        return {"number": 0, "buckets": self.wanted, "runs": []}

    def _commit(self, state: dict) -> None:
        state["number"] += 1
        draft = f"{self.path}/_manifests/.{uuid.uuid4().hex}"
        self.fs.write_text(draft, json.dumps(state))
        if not self.fs.rename(draft, f"{self.path}/_manifests/m-{state['number']:012d}"):
            raise RuntimeError(f"another batch changed {self.path} meanwhile; add this one again")


def line_key(line: Column) -> Column:
    """The line without blanks at its ends, A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    line = F.btrim(line, F.lit(BLANKS))
    is_ascii = F.octet_length(line) == F.char_length(line)
    return F.when(is_ascii, F.lower(line)).otherwise(F.translate(line, upper, upper.lower()))


def without_repeated_lines(docs: DataFrame, runs: LineRuns | None = None, batches: int = 4, min_length: int = 10) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped``: documents without lines that another keeps.

    Lines are equal if their keys are; those with keys of fewer than ``min_length``
    code points always stay. Of the others, the smallest ``doc_id`` that holds a
    line keeps all its copies, and other documents lose theirs. Documents that
    ``runs`` already knows count as smaller. Documents are added in ``batches`` of
    ascending ``doc_id``, which must be a number; null counts as the largest. Rows
    with the same ``doc_id`` are one document. Null and empty texts have one empty
    line. Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text"))
    cuts = docs.select(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    batch = reduce(Column.__add__, (F.coalesce((F.col("doc_id") > c).cast("int"), F.lit(1)) for c in cuts), F.lit(0))
    key = computed_once(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("place", "line")),
        key=line_key(F.col("line")))
    lines = stored(
        key.where(F.char_length("key") >= min_length).select(
            batch.alias("batch"), "doc_id", "text_hash", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")),
        "lines")
    if runs is None:
        buckets = min(max(lines.count() // BUCKET_LINES, 8), MOST_BUCKETS)
        runs = LineRuns(spark, work_path(spark, "line-runs"), buckets)
    dropped = reduce(DataFrame.unionByName, [runs.add(lines.where(F.col("batch") == b)) for b in range(len(cuts) + 1)])
    places = dropped.groupBy(F.col("doc_id").alias("id"), "text_hash").agg(F.collect_set("place").alias("dropped"))
    found = docs.join(places, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_hash")), "left")
    found = computed_once(found, lines=F.split("text", "\n"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    rest = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    return found.select(
        "doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(rest).alias("text"),
        F.size("lines").cast("long").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
