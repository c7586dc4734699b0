"""Corpora for the tests: the smallest tables folder and a small odd one."""

import os

import pytest


@pytest.fixture(scope="session")
def corpus_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls, empty, repeated and long texts, and columns that operators might add."""
    prose = " ".join(f"word{i} and plain{i % 7}" for i in range(60))
    rows = [
        (1, None, None, "x", 1), (2, "", "en", "x", 2), (3, prose, "en", "y", 3), (3, prose, "en", "y", 3),
        (None, prose + " more", None, None, None), (5, "\t \n", "en", "y", 5), (6, "one", "en", None, 6),
        (7, "long" * 30_000, "en", "y", 7), (8, "a b c d e f g " * 5_000, "en", "z", 8),
        (9, "\u00e9t\u00e9 \u4f60\u597d " * 40, "fr", "z", 9),
    ]
    columns = "doc_id long, text string, lang string, source string, n_words long"
    return spark.createDataFrame(rows, columns).selectExpr("*", "n_words AS hits", "lang AS `row`", "lang AS `key`")
