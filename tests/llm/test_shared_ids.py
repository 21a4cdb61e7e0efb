"""Rows that share a doc_id but not their text, and columns named like the operators' own."""

import random

from quayside.llm.substring_dedup import remove_repeated_passages
from quayside.llm.suffix_dedup import remove_repeated_strings, replace_texts

DRAW = random.Random(9)


def words(count):
    return " ".join("".join(DRAW.choices("abcdefghij", k=6)) for _ in range(count))


def test_no_clean_text_is_lost(spark):
    passage, clean = words(60), words(300)
    rows = [(1, f"{words(50)} {passage}"), (1, clean), (2, f"{passage} {words(20)}"), (2, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {(r.doc_id, r.n_words, r.n_removed): r.kept_text for r in remove_repeated_passages(docs).collect()}
    assert set(kept) == {(1, 110, 60), (1, 300, 0), (2, 80, 60), (2, 1, 0)} and kept[1, 300, 0] == clean
    left = {(r.doc_id, r.n_bytes): r.n_removed for r in remove_repeated_strings(docs).collect()}
    assert left[1, len(clean)] == left[2, 5] == left[1, len(rows[0][1])] == 0 and left[2, len(rows[2][1])] >= len(passage)


def test_columns_with_clashing_names_stay(spark):
    docs = spark.createDataFrame([(1, "a", 5, "x", 2.0)], "doc_id long, text string, `_` int, start string, `c0` double")
    assert [tuple(r) for r in replace_texts(docs).collect()] == [(1, "a", 5, "x", 2.0)]
    assert replace_texts(docs).columns == docs.columns
