"""Employee extract files: landed text files and their record lines.

Extract lines arrive either as a table ``(batch_id, line_no, line)`` or as
text files in a landing folder. Both are turned into the same *records*
frame: one row per non-empty line, carrying the line without its trailing
carriage return (``record``) and its tab-split fields (``fields``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partwright.functions import records as R

# The text source has exactly one column; declaring it avoids any inference.
TEXT_SCHEMA = "value STRING"


def read_extract_files(spark: SparkSession, path: str, drop_cr: bool = True) -> DataFrame:
    """Read landed extract files as ``(file_name, line_no, line)``.

    Large files are read in splits by several tasks. A first read counts the lines
    of each split, which tells the number of its first line; line numbers are then
    exact however Spark cuts the files, as long as files don't change in between.

    A line is cut at ``\\n``; one carriage return before it belongs to the line
    ending. Blank and tab-only lines are kept, trailing ones included. Text is
    UTF-8 and is not altered otherwise.
    """
    # Row ids count up within a task, and the lines of a split follow each other there.
    lines = spark.read.schema(TEXT_SCHEMA).option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_name").alias("file_name"), F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    splits = lines.groupBy("file", "start").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    before = F.sum("n").over(Window.partitionBy("file").orderBy("start")) - F.col("n")
    splits = splits.select("file", "start", (before - F.col("first") + 1).alias("shift"))
    # The splits are as few as the files that Spark lists; the lines stay in the tasks that read them.
    return lines.join(F.broadcast(splits), ["file", "start"]).select(
        "file_name", (F.col("id") + F.col("shift")).cast("int").alias("line_no"), (R.strip_cr(F.col("line")) if drop_cr else F.col("line")).alias("line"))


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_extract_files` with carriage returns kept, in one read.

    A task holds a whole file at a time, so files must fit into its memory.
    """
    raw = spark.read.schema(TEXT_SCHEMA).text(path, wholetext=True)
    return file_lines(raw.select(F.col("_metadata.file_name").alias("file_name"), "value"), drop_cr=False)


def split_file(value: F.Column, drop_cr: bool = True) -> F.Column:
    """A whole file's text as its array of lines.

    The text after the last newline is a line only if it is non-empty, so a
    file ending in a newline has no extra empty line. With ``drop_cr`` one
    carriage return before each newline is treated as part of the ending.
    """
    body = F.when(
        F.endswith(value, F.lit("\n")), F.substr(value, F.lit(1), F.length(value) - 1)
    ).otherwise(value)
    return F.when(value == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.split(body, "\n", -1), lambda x: R.strip_cr(x))
        if drop_cr
        else F.split(body, "\n", -1)
    )


def file_lines(files: DataFrame, drop_cr: bool = True) -> DataFrame:
    """``(file_name, value)`` whole-file rows to ``(file_name, line_no, line)``."""
    lines = files.select("file_name", split_file(F.col("value"), drop_cr).alias("lines"))
    return lines.select(
        "file_name", F.posexplode("lines").alias("pos", "line")
    ).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def to_records(lines: DataFrame) -> DataFrame:
    """Record lines: non-empty after dropping one trailing carriage return.

    Keeps every input column and adds ``record`` (the cleaned text) and
    ``fields`` (its tab-separated fields).
    """
    cleaned = lines.withColumn("record", R.strip_cr(F.col("line")))
    return cleaned.filter(F.col("record") != "").withColumn(
        "fields", R.split_fields(F.col("record"))
    )


def with_batch_info(records: DataFrame, batches: DataFrame, *cols: str) -> DataFrame:
    """Attach per-file columns (such as ``loaded_at``) from the batch table.

    The batch table has one row per landed file, far fewer than lines; the
    adaptive planner broadcasts it when its measured size allows and falls
    back to a shuffle join otherwise.
    """
    wanted = ["batch_id", *cols]
    return records.join(batches.select(*wanted), "batch_id", "inner")
