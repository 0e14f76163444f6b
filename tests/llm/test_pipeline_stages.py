"""Stages of the corpus pipeline on small documents."""

import corpus_pipeline
from samples import prose


def test_only_near_duplicates_are_dropped(spark, rng):
    a, b, c, d, e = (prose(rng, 60) for _ in range(5))
    rows = [(1, a, "x"), (1, b, "x"), (None, c, "x"), (None, d, "x"), (None, a, "x"), (7, c, None), (8, e, "x"), (8, e, "x"),
            (9, None, "x"), (None, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(got.collect(), key=str) == sorted(spark.createDataFrame(
        [(1, a, "x"), (1, b, "x"), (7, c, None), (None, d, "x"), (8, e, "x"), (9, None, "x")], docs.schema).collect(), key=str)
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").isEmpty()
