"""Repeatable sampling and skew detection.

A Bernoulli sample keeps each row independently with probability
``fraction``. Spark's ``sample`` depends on partitioning, so reruns on a
different cluster would differ; here a row is kept when a hash of its
identifying columns, mapped to [0, 1), falls under ``fraction``. The result
is the same on every run and under any partitioning, and is independent of
the key being measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwright.functions import keys as K

DEFAULT_SEED = 42


def hash_sample(
    df: DataFrame, fraction: float, id_cols: list[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Rows kept independently with probability ``fraction`` (no replacement)."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.filter(K.hash_unit(seed, *id_cols) < F.lit(fraction))


def skew_report(sampled: DataFrame, key: str, fraction: float) -> DataFrame:
    """Sampled rows per key, the estimated total, and the hot key(s).

    The hot keys are those with the largest sampled count. The maximum is a
    single aggregate row joined back by broadcast, so no key group is ever
    gathered in one task.
    """
    counts = sampled.groupBy(key).agg(F.count(F.lit(1)).alias("n_sampled"))
    top = counts.agg(F.max("n_sampled").alias("top_n")).withColumn("_one", F.lit(1))
    return counts.withColumn("_one", F.lit(1)).join(F.broadcast(top), "_one").select(
        key,
        "n_sampled",
        (F.col("n_sampled") / F.lit(fraction)).alias("est_lines"),
        (F.col("n_sampled") == F.col("top_n")).alias("is_hot"),
    )
