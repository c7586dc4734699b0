"""From raw documents to packed token sequences for training.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps, as rewritten by it; the last returns the places of their tokens in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partwright.llm.decontamination import decontaminated
from partwright.llm.near_duplicates import one_of_each
from partwright.llm.packing import packed
from partwright.llm.personal_data import redacted, train_candidate_model
from partwright.llm.quality_rules import kept_documents
from partwright.session import stored
from partwright.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their host."""
    return kept_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of benchmark items; mostly copied ones go."""
    return decontaminated(docs, read_table(spark, tables_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data and credentials replaced by their kind."""
    return redacted(docs, train_candidate_model(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 2048 tokens."""
    return packed(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each writes its result for the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
