import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_drop_clean_and_encode(spark, small_base):
    docs = spark.read.parquet(os.path.join(small_base, "documents.parquet"))
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, small_base), name)
        assert docs.columns == columns
        assert 0.6 * rows < docs.count() <= rows
        rows = docs.count()
    out = corpus_pipeline.with_tokens(spark, docs, small_base)
    assert out.count() == rows and out.where(~F.col("round_trip") | (F.col("n_tokens") < 1)).count() == 0


def test_null_empty_and_repeated_documents(spark, docs_of, small_base):
    docs = docs_of([(1, None), (2, ""), (3, "A text of its own, ann@site.com"), (3, "A text of its own, ann@site.com"), (None, None)])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_base)
    assert sorted((str(r.doc_id), bool(r.text)) for r in docs.collect()) == [("1", False), ("3", True), ("None", False)]
    empty = docs_of([])
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, small_base)
    assert empty.count() == 0


def test_columns_with_the_names_of_results_and_a_very_long_text(spark, docs_of, small_base):
    docs = docs_of([(1, "a text"), (2, "long " * 100_000)])
    for name in ("n_tokens", "token_ids", "ROUND_TRIP", "row", "score", "id", "words"):
        docs = docs.withColumn(name, F.lit("old"))
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_base)
    rows = {r.doc_id: r for r in docs.collect()}
    assert rows[2].n_tokens >= 100_000 and rows[2].round_trip and rows[1].score == "old"
