"""The corpus pipeline keeps clean documents and drops what its stages are for."""

import os
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_root


def test_stages(spark):
    base = os.path.join(data_root(), "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.persist_table(stage(spark, docs, base), "stage")
        assert docs.columns == columns and 0.7 * before < docs.count() < before
        before = docs.count()
    out = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert out.count() == before and not out.where("not lossless").count()


def test_filters_decide_on_rows(spark):
    """A text's fate is the same where ids are null or shared."""
    base = os.path.join(data_root(), "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    table = docs
    for same in (None, -1):
        table = table.union(docs.withColumn("doc_id", F.lit(same).cast("long")))
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_contaminated):
        rows = [(r.doc_id, r.text) for r in stage(spark, table, base).collect()]
        unnamed, shared, own = (Counter(t for i, t in rows if kind(i)) for kind in (lambda i: i is None, lambda i: i == -1, lambda i: i not in (None, -1)))
        assert unnamed == shared == own and 0 < own.total() < docs.count()


def test_one_row_of_each_group_stays(spark):
    """Null, shared and repeated ids; the texts are made up for the test."""
    texts = [" ".join(f"{word}{k}" for k in range(40)) for word in ("river", "stone", "cloud", "maple")]
    apart = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3])]

    def left(stage, rows):
        table = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, n_chars long")
        return sorted(((r.doc_id, r.text) for r in stage(spark, table.repartition(3), "").collect()), key=str)

    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        assert left(stage, apart * 3 + [(None, texts[2])]) == sorted(apart, key=str)
    near = [(i, t + end) for i, t in apart for end in ("", " end")]
    assert [i for i, _ in left(corpus_pipeline.drop_near_copies, near)] == [7, 7, None, None]


def test_columns_named_like_results_stay(spark):
    base = os.path.join(data_root(), "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(60)
    names = ["key", "row", "score", "predicted", "n_hit", "spans", "document"]
    docs = docs.withColumns({c: F.concat(F.lit(c), "doc_id") for c in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for table in (docs, docs.limit(0)):
            out = stage(spark, table, base)
            rows = out.collect()
            assert out.columns == docs.columns and bool(rows) == (table is docs)
            assert all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in names)
