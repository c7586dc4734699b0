"""Bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier learns from, about; a larger table is sampled.
TRAINING_ROWS = 20_000


def remainder(modulus: int, doc_id: str = "doc_id") -> Column:
    """The fold of a document: the CRC of its id, as text, modulo ``modulus``."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % modulus


def training_documents(docs: DataFrame, labels: DataFrame, label: str, learnable: Column, rows: int) -> DataFrame:
    """``text, label, fold`` of about ``rows`` labelled documents where ``learnable``.

    ``fold`` is 0 or 1. Rows without an id or label are left out, and an id
    with several labels counts with the largest.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & learnable)
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    share = min(1.0, rows / max(known.count(), 1))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    sample = known.where(draw < share * (1 << 20)).withColumn("fold", (F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(2))).cast("int"))
    # At most about ``rows`` short rows, whatever the size of the tables.
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id").drop("doc_id")
