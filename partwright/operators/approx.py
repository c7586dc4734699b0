"""Approximate aggregates: distinct counts, quantiles and frequent keys."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwright.session import stored

# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error is about 1/accuracy of n.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, by: str, value: str, alias: str) -> DataFrame:
    """Estimated distinct values per group (HyperLogLog++, mergeable partials)."""
    return df.groupBy(by).agg(
        F.approx_count_distinct(value, rsd=DISTINCT_RSD).alias(alias)
    )


def approx_quantiles(
    df: DataFrame, by: str, value: str, probs: dict[str, float], count_alias: str | None = None
) -> DataFrame:
    """Quantiles per group from a mergeable sketch; each is an actual value."""
    qs = F.percentile_approx(value, list(probs.values()), QUANTILE_ACCURACY)
    aggs = [qs.alias("q")]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    out = df.filter(F.col(value).isNotNull()).groupBy(by).agg(*aggs)
    return out.select(
        by,
        *([count_alias] if count_alias else []),
        *[F.col("q")[i].alias(name) for i, name in enumerate(probs)],
    )


def top_keys(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-null keys with their counts.

    Counts are exact (a partial aggregate collapses a hot key on each task
    before the shuffle); only the top ``k`` rows are kept, which is the
    report itself.
    """
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("approx_rows")
    )
    return counts.orderBy(F.col("approx_rows").desc(), F.col(key)).limit(k)


def frequent_keys(df: DataFrame, key: str, share: float, error: float | None = None) -> DataFrame:
    """Every non-null key that holds more than ``share`` of the rows: key, approx_rows.

    One scan: each task keeps a Misra-Gries summary of its rows, which has about
    ``1 / error`` keys whatever the number of distinct ones, and summaries are merged
    by adding them up. A count is at most ``error`` times the rows too low and
    never too high; ``error`` is a twentieth of ``share`` by default. Keys just
    under ``share`` may be reported too: none under ``share - error``. There are
    fewer than ``1 / (share - error)`` of them.
    """
    error = error or share / 20
    kind = df.schema[key].dataType.simpleString()
    keys = df.where(F.col(key).isNotNull()).select(key)
    parts = keys.mapInArrow(_summaries(int(1 / error)), f"`{key}` {kind}, n long, seen long")
    counts = stored(parts.groupBy(key).agg(F.sum("n").alias("approx_rows"), F.sum("seen").alias("seen")), "frequent-keys")
    total = counts.agg(F.sum("seen")).first()[0] or 0
    return counts.where(F.col(key).isNotNull() & (F.col("approx_rows") > (share - error) * total)).select(key, "approx_rows")


def _summaries(size: int):
    """Per task: the keys of its rows that can be frequent, with how often they were seen at least.

    The last row has no key and the number of rows in ``seen``.
    """

    def summarized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, seen, kind = None, 0, None
        for batch in batches:
            kind = batch.schema[0].type
            seen += batch.num_rows
            new = batch.column(0).value_counts()
            new = pa.table({"key": new.field("values"), "n": new.field("counts")})
            kept = new if kept is None else pa.concat_tables([kept, new]).group_by("key").aggregate([("n", "sum")]).rename_columns(["key", "n"])
            if len(kept) > size:
                # Taking the same from each key, down to the first that is one too many, errs by
                # less than the rows over the size.
                least = pc.sort_indices(kept["n"], sort_keys=[("", "descending")])[size].as_py()
                rest = pc.subtract(kept["n"], kept["n"][least])
                kept = kept.set_column(1, "n", rest).filter(pc.greater(rest, 0))
        if kept is not None:
            zeros = pa.array([0] * len(kept), pa.int64())
            yield pa.RecordBatch.from_arrays([kept["key"].combine_chunks(), kept["n"].combine_chunks(), zeros], ["key", "n", "seen"])
            yield pa.RecordBatch.from_arrays([pa.nulls(1, kind), pa.array([0]), pa.array([seen])], ["key", "n", "seen"])

    return summarized
