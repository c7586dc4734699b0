"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partwright.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every id in ``links`` (``a, b``): the smallest id it reaches.

    Alternating star contraction: each pass relinks all neighbours of an id to
    the smallest of them, first the larger ones, then the smaller ones. The
    passes grow with the logarithm of the longest path. Every pass works on
    links only and writes its result to shared storage.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            break
        state = found
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = stored(larger.where("a <> b").distinct(), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        links = stored(smaller.union(least).distinct(), "links")
    roots = links.select(F.col("b").alias("id")).distinct().withColumn("component_id", F.col("id"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(roots)
