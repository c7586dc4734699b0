"""Person/enrollment joins: latest-name lookup, pair join, misses and counts.

Enrollments are the large side and are skewed (one id can hold a large share
of rows). The lookup side is deduplicated to one row per id first, so a
lookup join yields at most one row per enrollment. Joins salt the ids that hold
a large share of the enrollments, and the adaptive planner broadcasts a side
whose measured size allows it. Reports aggregate enrollments before they join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwright.functions import keys as K
from partwright.operators.approx import frequent_keys

def latest_per_key(people: DataFrame, key: str = "id") -> DataFrame:
    """One row per key: name and updated_at of its latest version, plus n_versions.

    Later ``updated_at`` wins; ties go to a non-null name, then to the
    greatest name in binary order.
    """
    order = K.latest_first(F.col("updated_at"), F.col("name"))
    agg = people.groupBy(key).agg(
        F.max(order).alias("m"), F.count(F.lit(1)).alias("n_versions")
    )
    return agg.select(
        key,
        F.col("m.v").alias("name"),
        F.col("m.ts").alias("updated_at"),
        "n_versions",
    )


def lookup_join(enrollments: DataFrame, lookup: DataFrame, key: str = "id") -> DataFrame:
    """Inner join of each enrollment to at most one lookup row on ``key``.

    Keys that hold a large share of the enrollments are spread over several
    tasks. The adaptive planner broadcasts the lookup instead when its measured
    bytes are under the session's broadcast threshold.
    """
    return salted_join(enrollments, lookup, key, hot_keys(enrollments.select(key), key))


def pair_join(
    persons: DataFrame, enrollments: DataFrame, key: str = "id", hot: list | None = None
) -> DataFrame:
    """Inner equi-join keeping every matching pair (m x n rows per key).

    With ``hot`` keys the large side's hot rows are salted across tasks
    (:func:`salted_join`); otherwise the planner's own skew handling splits
    an oversized partition.
    """
    left = enrollments.select(key, "school")
    right = persons.select(key, "name")
    if hot:
        return salted_join(left, right, key, hot)
    return right.join(left, key, "inner")


def join_line(id_col: str, name_col: str, school_col: str) -> F.Column:
    """id,name,school as text; a null value becomes empty and keeps its place."""
    return F.array_join(
        F.array(F.col(id_col), F.col(name_col), F.col(school_col)), ",", ""
    )


def normalized_lookup(persons: DataFrame) -> DataFrame:
    """Latest name per normalised person id (trimmed, leading zeros dropped)."""
    norm = persons.select(
        K.normalized_id(F.col("id")).alias("nid"), "name", "updated_at"
    ).filter(F.col("nid").isNotNull())
    return latest_per_key(norm, "nid").select("nid", "name")


def unmatched_enrollments(enrollments: DataFrame, persons: DataFrame) -> DataFrame:
    """Enrollments whose id matches no person, grouped by id (null its own group)."""
    by_id = enrollments.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("school").alias("n_schools"),
    )
    return by_id.join(persons.select("id").distinct(), "id", "left_anti")


def school_counts(enrollments: DataFrame, persons: DataFrame) -> DataFrame:
    """Per normalised school: rows, distinct ids, distinct ids that match a person.

    One row per school and id is joined, so an id with many enrollments is as
    light as any other.
    """
    ids = persons.select("id").distinct().withColumn("matched", F.lit(1))
    pairs = enrollments.groupBy(K.fold_text(F.col("school")).alias("school"), "id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.join(ids, "id", "left").groupBy("school").agg(
        F.sum("n").alias("n_rows"),
        F.count("id").alias("n_ids"),
        F.count("matched").alias("n_matched_ids"),
    )


def clean_enrollments(enrollments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per normalised (id, school) with the school's usual code, and rows without id.

    A school's code is the one that most of its enrollments have, the smallest
    on ties. ``n_rows`` counts the enrollments folded into a row.
    """
    rows = enrollments.select("*", K.normalized_id(F.col("id")).alias("_id"), K.fold_text(F.col("school")).alias("_school"))
    has_id = F.coalesce(F.col("_id") != "", F.lit(False))
    usual = F.min(F.struct((-F.col("n")).alias("n"), "code")).alias("usual")
    codes = rows.filter("_school IS NOT NULL AND code IS NOT NULL").groupBy("_school", "code").agg(F.count(F.lit(1)).alias("n"))
    codes = codes.groupBy("_school").agg(usual).select("_school", "usual.code")
    clean = rows.filter(has_id).groupBy("_id", "_school").agg(F.count(F.lit(1)).alias("n_rows")).join(codes, "_school", "left")
    return (
        clean.select(F.col("_id").alias("id"), F.col("_school").alias("school"), "code", "n_rows"),
        rows.filter(~has_id).select(*enrollments.columns),
    )


def duplicate_ids(persons: DataFrame) -> DataFrame:
    """Ids recorded more than once, with distinct names and exact repeats."""
    return (
        persons.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("name").alias("n_names"),
            F.count_distinct(F.struct("name", "updated_at")).alias("n_distinct"),
            F.max("updated_at").alias("last_updated_at"),
        )
        .filter(F.col("n_rows") >= 2)
        .select(
            "id", "n_rows", "n_names",
            (F.col("n_rows") - F.col("n_distinct")).alias("n_exact_repeats"),
            "last_updated_at",
        )
    )


# A key is hot when it holds at least this share of the large side's rows.
HOT_SHARE = 0.02
DEFAULT_SALTS = 16


def hot_keys(big: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """All keys that hold more than ``share`` of ``big``'s rows, and perhaps some just under it.

    One scan finds them; there are about 1 / share at most.
    """
    return sorted(r[key] for r in frequent_keys(big, key, share).collect())


def salted_join(
    big: DataFrame, small: DataFrame, key: str, hot: list, salts: int = DEFAULT_SALTS,
    salt_cols: list[str] | None = None,
) -> DataFrame:
    """Inner equi-join that spreads each hot key over ``salts`` tasks.

    Rows of ``big`` with a hot key get a salt from a hash of ``salt_cols``
    (all columns by default), so retries route them the same way; the
    matching rows of ``small`` are replicated once per salt. Other keys
    keep salt 0 and join as usual. The result equals the plain join.
    """
    if not hot:
        return big.join(small, key, "inner")
    is_hot = F.col(key).isin(hot)
    cols = salt_cols or big.columns
    big_salted = big.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(salts))).otherwise(F.lit(0))
    )
    fan = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    small_salted = small.withColumn("_salt", F.explode(fan))
    return big_salted.join(small_salted, [key, "_salt"], "inner").drop("_salt")
