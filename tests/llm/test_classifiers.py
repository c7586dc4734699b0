import os

import numpy as np
from pyspark.sql import functions as F

from partwright.llm import boosting, jobs, quality_model, toxicity


def held_out_rank(spark, scores, folder, label):
    """The chance that a held-out example of label 1 scores above one of label 0."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scores.where("held_out").join(labels, "doc_id").select("score", label).collect()
    good, bad = ([s for s, y in rows if y == k] for k in (1, 0))
    return np.mean([[(a > b) + (a == b) / 2 for b in bad] for a in good])


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet").count()
    for job, label, least in ((jobs.document_quality_scores, "quality", 0.95), (jobs.document_toxicity_scores, "toxic", 0.9)):
        scores = job(spark, folder).cache()
        assert scores.count() == documents and scores.where("score NOT BETWEEN 0 AND 1 OR score IS NULL").count() == 0
        assert held_out_rank(spark, scores, folder, label) > least


def test_odd_rows_and_missing_labels(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1, 0), (3, 0, 1), (3, None, 1), (None, 1, 1), (99, 1, 0)], "doc_id long, quality int, toxic int")
    for some in (labels, labels.limit(0)):
        for train, score in ((quality_model.train_quality_model, quality_model.quality_scores), (toxicity.train_toxicity_model, toxicity.toxicity_scores)):
            for docs in (odd_docs, odd_docs.limit(0)):
                rows = score(odd_docs, train(docs, some, F.lit(True))).collect()
                assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)


def test_trees_and_tables_learn_interactions():
    rng = np.random.default_rng(2)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    trees = boosting.fit_trees(x[:3000], y[:3000])
    assert ((boosting.tree_scores(trees, x[3000:]) > 0) == y[3000:]).mean() > 0.95
    assert ((quality_model.fit_additive(x[:3000], y[:3000]).scores(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9


def test_isotonic_calibration():
    rng = np.random.default_rng(3)
    chance = rng.random(20_000)
    fit = boosting.isotonic(np.log(chance / (1 - chance)) * 3, (rng.random(20_000) < chance).astype(float))
    for p in (0.1, 0.5, 0.9):
        assert abs(fit(np.log(p / (1 - p)) * 3) - p) < 0.05
    assert (np.diff(fit(np.linspace(-40, 40, 500))) >= 0).all()
