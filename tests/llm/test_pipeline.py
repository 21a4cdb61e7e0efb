"""Stages of the corpus pipeline on made-up rows."""

import corpus_pipeline


def test_one_row_of_each_near_duplicate_class_stays(spark):
    long, other = (" ".join(f"{word}{i}" for i in range(80)) for word in "ab")
    rows = [(1, long), (1, long), (2, f"{long} end"), (None, f"{long} other end"), (3, "one"), (3, "one"),
            (None, other), (None, other), (None, f"{other} end"), (None, None), (None, None), (4, None)]
    docs = spark.createDataFrame([("x", *row) for row in rows], "source string, doc_id long, text string")
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert kept.columns == docs.columns
    found = [(r.doc_id, r.text and r.text.removesuffix(" end")) for r in kept.collect()]
    assert sorted(found, key=str) == sorted([(1, long), (3, "one"), (None, other), (None, None), (None, None), (4, None)], key=str)
