import hashlib

import numpy as np

from partwright.llm import jobs
from partwright.llm.vector_codes import vector_codes


def expected(rows, parts, entries, passes):
    """Brute force over (vec_id, vector) with integer components, in order of vec_id."""
    vectors = np.array([v for _, v in rows], np.int64)
    cut = vectors.reshape(len(rows), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    near = lambda: ((cut[:, :, None] - books[None]) ** 2).sum(3)
    for _ in range(passes):
        nearest = near().argmin(2)
        for p in range(parts):
            for e in range(books.shape[1]):
                mine = cut[nearest[:, p] == e, p]
                if len(mine):
                    books[p, e] = [int(x) // len(mine) for x in mine.sum(0)]
    return near().argmin(2), near().min(2).sum(1), books


def test_whole_table(spark, corpus_dir):
    table = spark.read.parquet(f"{corpus_dir}/embeddings.parquet").orderBy("vec_id").collect()
    table = [r for r in table if r.embedding is not None and np.isfinite(np.array(r.embedding, float)).all()]
    nearest, errors, books = expected([(r.vec_id, np.floor(np.array(r.embedding, float) * 4096)) for r in table], 8, 16, 6)
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    by_label = {}
    for r, e in zip(table, errors):
        by_label[r.label] = by_label.get(r.label, 0) + e
    wanted = [(r.vec_id, "".join(f"{x:02x}" for x in n), e, by_label[r.label], digest) for r, n, e in zip(table, nearest, errors)]
    assert sorted(map(tuple, jobs.embedding_codes(spark, corpus_dir).collect())) == wanted


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, None, None), (2, [], 1), (3, [1.0, None], 1), (4, [nan, 0.0], 1), (5, [0.0, -inf], 2),
        (6, [0.5, -0.0001], None), (7, [0.5, -0.0001], 2), (7, [0.5, -0.0001], 2), (9, [-0.5, 3.0], None),
    ]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "label AS code", "1 AS error")
    coded, books = vector_codes(table, parts=2, entries=3)
    found = sorted((r.vec_id, tuple(r.code), r.error) for r in coded.collect())
    # Three equal vectors start the codebooks: entry 0 takes all parts, and its mean settles.
    kept = [(6, [2048, -1]), (7, [2048, -1]), (7, [2048, -1]), (9, [-2048, 12288])]
    nearest, errors, wanted = expected(kept, 2, 3, 6)
    assert found == [(v, tuple(n), e) for (v, _), n, e in zip(kept, nearest.tolist(), errors.tolist())]
    assert (books == wanted).all()
    assert vector_codes(table.limit(0))[0].count() == 0
