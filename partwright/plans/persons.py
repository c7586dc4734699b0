"""Person and school enrollment jobs: lookups, pair joins, misses and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partwright.functions import keys as K
from partwright.operators import approx as AP
from partwright.operators import joins as J
from partwright.session import work_path
from partwright.sources.tables import read_table

HOT_ID_SHARE = 0.01


def _persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "persons")


def _enrollments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "enrollments")


def person_latest_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current name per exact person id, with its number of versions."""
    return J.latest_per_key(_persons(spark, tables_dir))


def person_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids recorded more than once, with distinct names and exact repeats."""
    return J.duplicate_ids(_persons(spark, tables_dir))


def person_school_lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each enrollment with the latest name of its person; misses dropped."""
    lookup = J.latest_per_key(_persons(spark, tables_dir)).select("id", "name")
    joined = J.lookup_join(_enrollments(spark, tables_dir).select("id", "school"), lookup)
    return joined.select("id", "name", "school")


def person_school_shuffle_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (person row, enrollment row) pair with equal ids.

    Ids holding a large share of enrollments are found first and salted, so
    the busiest id is joined by many tasks instead of one.
    """
    enrollments = _enrollments(spark, tables_dir)
    hot = J.hot_keys(enrollments.select("id"), "id")
    return J.pair_join(_persons(spark, tables_dir), enrollments, hot=hot).select(
        "id", "name", "school"
    )


def person_school_join_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined pairs written as comma-separated lines to a text folder, read back."""
    out = work_path(spark, "join_lines")
    enrollments = _enrollments(spark, tables_dir)
    hot = J.hot_keys(enrollments.select("id"), "id")
    pairs = J.pair_join(_persons(spark, tables_dir), enrollments, hot=hot)
    pairs.select(J.join_line("id", "name", "school").alias("value")).write.mode(
        "overwrite"
    ).option("lineSep", "\n").text(out)
    return spark.read.schema("value STRING").option("lineSep", "\n").text(out).select(
        F.col("value").alias("line")
    )


def person_school_normalized_key_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup join tolerant of surrounding spaces and leading zeros in ids."""
    lookup = J.normalized_lookup(_persons(spark, tables_dir))
    enr = _enrollments(spark, tables_dir).select(
        K.normalized_id(F.col("id")).alias("nid"), F.col("id").alias("raw_id"), "school"
    )
    joined = J.lookup_join(enr, lookup, key="nid")
    return joined.select(F.col("nid").alias("id"), "raw_id", "name", "school")


def person_school_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollments the exact lookup join drops, grouped by id."""
    return J.unmatched_enrollments(_enrollments(spark, tables_dir), _persons(spark, tables_dir))


def school_enrollment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised school: enrollments, distinct ids, distinct matched ids."""
    return J.school_counts(_enrollments(spark, tables_dir), _persons(spark, tables_dir))


def enrollment_clean_table(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Clean enrollments written under ``out``; rows without an id go to their own folder."""
    out = out or work_path(spark, "clean_enrollments")
    clean, aside = J.clean_enrollments(_enrollments(spark, tables_dir))
    aside.write.mode("overwrite").parquet(f"{out}/without_id")
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    return spark.read.schema(clean.schema).parquet(f"{out}/clean")


def enrollment_hot_ids_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All enrollment ids with over 1% of the rows: the keys that skew the school join."""
    return AP.frequent_keys(_enrollments(spark, tables_dir), "id", HOT_ID_SHARE).orderBy(F.desc("approx_rows"), "id")
