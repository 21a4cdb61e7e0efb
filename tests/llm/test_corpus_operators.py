"""Corpus operators on small made-up rows, odd ones included, against brute force."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import (
    bpe,
    embedding_dedup,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    shingle_join,
    substring_dedup,
    suffix_dedup,
    warc,
)
from quayside.session import fresh_dir

DRAW = random.Random(5)
WORDS = ["".join(DRAW.choices("abcdeéß", k=DRAW.randint(2, 7))) for _ in range(400)]
PASSAGE = " ".join(DRAW.choices(WORDS, k=60))
LONG = " ".join(DRAW.choices(WORDS, k=200))
ROWS = [
    (1, f"{LONG} end"), (2, f"{LONG} end"), (3, f"{LONG} other end"), (4, None), (5, ""), (6, " \n\t "), (7, "one"), (8, "one"),
    (9, f"{' '.join(DRAW.choices(WORDS, k=90))} {PASSAGE}\n{' '.join(DRAW.choices(WORDS, k=50))}"),
    (10, f"{PASSAGE} {' '.join(DRAW.choices(WORDS, k=70))} {PASSAGE}"), (11, "ab " * 3000), (12, "z" * 5000)]
TEXTS = {i: text or "" for i, text in ROWS}


@pytest.fixture(scope="module")
def docs(spark):
    """With columns that operators might also use inside."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in ROWS], "doc_id long, text string, places string, node int")


def test_repeated_strings(docs):
    seen, want = set(), {}
    for i, text in sorted(TEXTS.items()):
        data = text.encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k: k + 100] in seen:
                gone[k: k + 100] = b"\1" * 100
            seen.add(data[k: k + 100])
        want[i] = bytes(b for b, g in zip(data, gone) if not g)
    assert {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeated_strings(docs).collect()} == want
    replaced = suffix_dedup.replace_texts(docs)
    assert replaced.columns == docs.columns
    assert {r.doc_id: r.text or "" for r in replaced.collect()} == {i: b.decode(errors="ignore") for i, b in want.items()}


def test_a_repeated_row_does_not_repeat_itself(spark):
    first, *edges = (" ".join(DRAW.choices(WORDS, k=40)) for _ in range(4))
    rows = [(1, f"{first}[{PASSAGE}]{edges[0]}"), *[(2, f"{edges[1]}({PASSAGE}){edges[2]}")] * 2]
    left = suffix_dedup.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.kept.decode()) for r in left) == [rows[0], *[(2, f"{edges[1]}(){edges[2]}")] * 2]


def test_repeated_passages(docs):
    uses = {}
    for text in TEXTS.values():
        words = text.split()
        for k in range(len(words) - 34):
            key = tuple(words[k: k + 35])
            uses[key] = uses.get(key, 0) + 1
    for r in substring_dedup.remove_repeated_passages(docs).collect():
        words = TEXTS[r.doc_id].split()
        gone = {j for k in range(len(words) - 34) if uses[tuple(words[k: k + 35])] > 1 for j in range(k, k + 35)}
        assert (r.n_words, r.n_removed) == (len(words), len(gone))
        assert r.kept_text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_places_in_a_row_without_an_id_are_its_own(spark):
    first, second, other = (" ".join(DRAW.choices(WORDS, k=k)) for k in (60, 60, 250))
    rows = [(None, f"{first} [ {PASSAGE} ] {second} ( {PASSAGE} )"), (None, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = {f"{first} [ {PASSAGE} ] {second} ()", other}
    assert {r.kept.decode() for r in suffix_dedup.remove_repeated_strings(docs).collect()} == want
    assert {r.text for r in suffix_dedup.replace_texts(docs).collect()} == want
    found = {r.kept_text for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert found == {f"{first} [ ] {second} ( )", other}


def test_the_cover_has_every_difference():
    cover, period = substring_dedup.COVER, substring_dedup.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_near_duplicates(docs):
    found = {r.doc_id: (r.class_id, r.n_links) for r in shingle_join.join_near_duplicates(docs).collect()}
    assert found == {i: (i, 0) for i in TEXTS} | {1: (1, 2), 2: (1, 2), 3: (1, 2), 7: (7, 1), 8: (7, 1)}


def test_near_duplicates_whatever_texts_lie_beside_them(spark):
    alone = spark.createDataFrame([(1, LONG)], "doc_id long, text string")
    beside = spark.createDataFrame([(2, LONG), (3, "one")], "doc_id long, text string").coalesce(1)
    found = {r.doc_id: (r.class_id, r.n_links) for r in shingle_join.join_near_duplicates(alone.union(beside)).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (3, 0)}


def test_vectors(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=16)
    rows = [(i, (base + draw.normal(0, 0.03, 16)).tolist(), i % 2) for i in range(40)]
    rows += [(40, base.tolist(), 0), (41, base.tolist(), 0), (42, None, 0), (43, [0.0] * 16, 0), (44, base.tolist(), None),
             (45, [float("nan")] * 16, 0), (46, [], 0)]
    good = {i: np.array(np.float32(v), float) for i, v, label in rows if v and label is not None and np.isfinite(v).all() and any(v)}
    labels = {i: label for i, _, label in rows}
    unit = {i: v / np.linalg.norm(v) for i, v in good.items()}
    want = {i: sum(j != i and labels[j] == labels[i] and unit[i] @ unit[j] >= 0.98 for j in unit) if i in unit else 0
            for i, _, _ in rows}
    found = embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert {r.vec_id: r.n_links for r in found.collect()} == want


def test_tokens_round_trip(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    coder = bpe.transducer(path)
    parts = ["a", "ing", " ", "  ", "\n", "'s", "é", "漢", "12", "!!", "<|endoftext|>", "😀", "\r\n", "the"]
    for text in [*TEXTS.values(), *("".join(DRAW.choices(parts, k=12)) for _ in range(500))]:
        ids = np.frombuffer(b"".join(coder.encode(text)), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
    for r in bpe.encode_and_decode(docs, path).collect():
        assert r.decoded_sha256 == hashlib.sha256(TEXTS[r.doc_id].encode()).hexdigest()


def test_packing_keeps_every_token(docs):
    rows = packing.byte_sequences(docs).toPandas()
    assert rows.groupby("doc_id").piece_length.sum().to_dict() == {i: len(t.encode()) + 1 for i, t in TEXTS.items()}
    bins = rows.groupby(["bin_group", "bin"])
    assert (bins.piece_length.sum() <= bins.bin_capacity.first()).all()


def test_patterns_and_redaction():
    # Made up for the test.
    text = "mail a.b@c.example, call +1 (132) 555-1352 or 10.0.0.256 and 10.0.0.25."
    spans = pii.pattern_spans(text)
    assert [text[a:b] for a, b, _ in spans] == ["a.b@c.example", "+1 (132) 555-1352", "10.0.0.25"]
    assert pii.redact(text, spans) == "mail <email>, call <phone> or 10.0.0.256 and <ip>."


def test_archives(spark):
    rows = [(1, "http://a", "x" * 50), (2, None, "x" * 50), (3, "http://b\n", None), (4, "u", ""), (5, "u", "é" * 9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = warc.read_archives(warc.archive_pages(pages, fresh_dir(spark, "warc"))).collect()
    assert {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in found} == {
        (1, 50, "revisit", 2), (2, 50, "response", None), (3, 0, "revisit", 4), (4, 0, "response", None), (5, 18, "response", None)}


def test_rules_and_classifier(spark, docs, data_dir):
    judged = {r.doc_id: r for r in quality_rules.apply_rules(docs).collect()}
    assert judged[4].base_failed and judged[11].base_failed and not judged[1].base_failed
    assert judged[11].n_repeat_words == 3000
    scored = quality_classifier.document_quality(spark, os.path.join(data_dir, "sf0.01"))
    labels = spark.read.parquet(os.path.join(data_dir, "sf0.01", "labels.parquet"))
    right = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")))
    assert right.first()[0] > 0.93


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    for operator in (suffix_dedup.remove_repeated_strings, substring_dedup.remove_repeated_passages,
                     shingle_join.join_near_duplicates, packing.byte_sequences, quality_rules.apply_rules):
        assert operator(none).count() == 0
