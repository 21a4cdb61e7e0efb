"""Token alignment against a plain walk over both token lists."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quayside.llm.token_alignment import align_tokens, common_ends

FOLDER = os.environ["TOKENIZER_DIR"]
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [None, "", " ", "\n\n", "a", "The quick brown fox", "The quick brown fox", "naïve façade 日本語 🙂🙂 café",
         "<|endoftext|> and <s> are plain text", "a▁b", "tab\tand  two spaces ", "x" * 3000, "0123456789 " * 700]


def expected():
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    rows, uses = [], Counter()
    for text in TEXTS:
        groups, links = [], []
        if text:
            data = b" " + text.encode()
            ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            pieces = [b.id_to_piece(i) for i in ids_b]
            bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces)]
            if b"".join(bytes_b) == data:
                # each letter of a byte-level token stands for one byte
                ends_a = np.cumsum([len(t) for t in a.encode(" " + text, add_special_tokens=False).tokens]).tolist()
                assert ends_a[-1] == len(data)
                ends_b = np.cumsum([len(x) for x in bytes_b]).tolist()
                i = j = 0
                for end in sorted(set(ends_a) & set(ends_b)):
                    k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
                    groups.append((ids_a[i:k], ids_b[j:m]))
                    links.append((ids_a[k - 1], ids_b[m - 1]))
                    i, j = k, m
        uses.update(links)
        rows.append((groups, links))
    most = {}
    for (_, j), n in uses.items():
        most[j] = max(most.get(j, 0), n)
    for groups, links in rows:
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        yield (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
               sum(uses[p] == most[p[1]] for p in links), sum(uses[p] for p in links),
               hashlib.sha256(written.encode()).hexdigest() if groups else "")


def test_alignment_of_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, links int")
    got = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, A, B).collect()}
    assert got == dict(enumerate(expected()))
    assert align_tokens(docs.where("false"), A, B).count() == 0


def test_very_long_runs_of_blanks(spark):
    docs = spark.createDataFrame([(1, "a" + "\n" * 1_500_000 + "b")], "doc_id long, text string")
    row = align_tokens(docs, A, B).first()
    assert row.n_a > 2 and row.n_b > 2 and row.n_groups > 2


@pytest.mark.parametrize("piece", [1, 3, 256])
def test_pieces_of_any_length_find_the_same_common_ends(piece):
    draw = np.random.default_rng(piece)
    for _ in range(60):
        a, b = (np.unique(draw.integers(0, 60, draw.integers(0, 40))) for _ in range(2))
        _, at_a, at_b = np.intersect1d(a, b, return_indices=True)
        found = common_ends(a, b, piece)
        assert (found[0].tolist(), found[1].tolist()) == (at_a.tolist(), at_b.tolist())
