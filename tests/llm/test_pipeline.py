import corpus_pipeline
from partwright.session import stored


def test_stages_keep_the_columns_and_take_effect(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    fields, sizes = docs.dtypes, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stored(stage(spark, docs, corpus_dir), "stage")
        assert docs.dtypes == fields, name
        assert docs.select("doc_id").exceptAll(before.select("doc_id")).count() == 0
        assert docs.exceptAll(before).count() + before.exceptAll(docs).count() > 0, name
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] == sizes[4] > sizes[0] / 2
    rows = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}
    assert sum(r.length for r in rows) == sum(r.doc_tokens for r in rows if r.start == 0)


def test_odd_rows_pass_through(spark, odd_docs, corpus_dir):
    for docs in (odd_docs, odd_docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stored(stage(spark, docs, corpus_dir), "stage")
            assert docs.columns == odd_docs.columns
        corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir).collect()
