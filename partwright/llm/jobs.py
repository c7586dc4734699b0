"""The corpus jobs: each applies one operator to whole tables.

Every function takes ``(spark, tables_dir)`` and returns one row per result in
a compact form: counts, digests and verdicts instead of texts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partwright.llm import (
    decontamination,
    language_model,
    line_runs,
    near_duplicates,
    packing,
    passages,
    personal_data,
    quality_model,
    quality_rules,
    sharding,
    toxicity,
    vector_codes,
)
from partwright.llm.labelled import remainder
from partwright.session import stored
from partwright.sources.tables import read_table


#: Scores from here on count as label 1.
POSITIVE_SCORE = 0.7


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document inside 10-word benchmark passages, and the items hit."""
    found = decontamination.benchmark_matches(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of each document, and the one that is kept."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    placed = sharding.shards(read_table(spark, tables_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures of each document and whether the rules keep it."""
    judged = quality_rules.judged_documents(read_table(spark, tables_dir, "documents"), carried=["doc_id"])
    return judged.select(F.col("row")["doc_id"].alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "signs", "host_rate")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' tokens in sequences of 2048, piece by piece."""
    return packing.packed(read_table(spark, tables_dir, "documents"))


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents share, where they stand and where they are kept."""
    return passages.repeated_passages(read_table(spark, tables_dir, "documents"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned quality score per document; a quarter of the ids is never learned from."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = quality_model.train_quality_model(docs, labels, remainder(4) != 2)
    return _judged(quality_model.quality_scores(docs, model), remainder(4) == 2)


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document; a tenth of the ids is never learned from."""
    docs = read_table(spark, tables_dir, "documents")
    model, counts = language_model.train_language_model(docs.where(remainder(10) != 0))
    return language_model.text_scores(docs, model, counts).select(
        "doc_id", (remainder(10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned toxicity score per document; a third of the ids is never learned from."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = toxicity.train_toxicity_model(docs, labels, remainder(3) != 1)
    return _judged(toxicity.toxicity_scores(docs, model), remainder(3) == 1)


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= POSITIVE_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data or credentials."""
    docs = read_table(spark, tables_dir, "documents")
    found = personal_data.with_personal_data(docs.select("doc_id", "text"), personal_data.train_candidate_model(docs))
    kinds = F.array(*(F.lit(kind) for kind in personal_data.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")
    count = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        F.col("row.doc_id").alias("doc_id"), *(count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS[:4])),
        F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the lines that a document with a smaller id holds."""
    rest = line_runs.without_repeated_lines(read_table(spark, tables_dir, "documents"))
    return rest.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings as eight codebook indexes each, with their errors by row and by label."""
    coded, books = vector_codes.vector_codes(read_table(spark, tables_dir, "embeddings"))
    coded = stored(coded, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("code", lambda i: F.lpad(F.lower(F.hex(i)), 2, "0")), "").alias("code")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code, "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
