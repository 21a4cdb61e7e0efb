"""Alignment of two tokenizers' tokens by merge-path partitioning.

Both tokenizers cut the same bytes, so each gives a sorted list of token ends. Merging the
two lists is a walk through a grid, and binary searches along its diagonals cut the walk
into pieces of equal length, however long or short the texts are. All pieces are merged
side by side. Each emits the ends that both lists hold; a group of tokens that reaches over
the border of two pieces is stitched together by the running number of its common end.

Two linked tokens end together, so one's bytes are a suffix of the other's. All pairs that
can ever be linked thus follow from the vocabularies alone: their table of counts is
bounded, however large the corpus is, and is the only thing sent to every task.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.bpe import PIECES, byte_letters
from quayside.llm.linking import stored
from quayside.sources.tables import read_table

PIECE = 256  # steps of the merge walk in one piece
RUN_CHARS = 1 << 20
BLANKS = 50_000
LONG_BLANK = re.compile(rf"\s{{{BLANKS}}}")


class Vocabulary:
    """Token ids of one tokenizer: how each is written, and its bytes."""

    def __init__(self, bytes_of: list[bytes]):
        self.bytes_of = bytes_of
        self.sizes = np.fromiter(map(len, bytes_of), np.int64, len(bytes_of))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(bytes_of), np.uint8)
        digits = len(str(max(len(bytes_of) - 1, 0)))
        self.last, self.inner = (np.array([f"{i}{mark}" for i in range(len(bytes_of))], f"S{digits + 1}")
                                 for mark in self.marks)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of a run of tokens."""
        sizes = self.sizes[ids]
        return self.letters[np.arange(sizes.sum()) + np.repeat(self.starts[ids] - np.cumsum(sizes) + sizes, sizes)]


class ByteLevel(Vocabulary):
    """A byte-level BPE file of the tokenizers library; it reads a space before each text.

    Where ids follow the merge list, tiktoken gives the same tokens four times as fast. Only
    very long runs of blanks are too much for its pattern matcher."""

    marks = "|,"

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.coder = Tokenizer.from_file(path)
        self.coder.encode_special_tokens = True
        self.coder.no_truncation()
        self.coder.no_padding()
        letters = byte_letters()
        names = [self.coder.id_to_token(i) or "" for i in range(self.coder.get_vocab_size())]
        super().__init__([bytes(letters[c] for c in t) if all(c in letters for c in t) else t.encode() for t in names])
        with open(path, encoding="utf-8") as file:
            merges = json.load(file)["model"]["merges"]
        made = [self.coder.token_to_id("".join(m.split(" ") if isinstance(m, str) else m)) for m in merges]
        special = self.coder.get_added_tokens_decoder()
        self.fast = tiktoken.Encoding("byte-level", pat_str=PIECES.pattern, special_tokens={}, mergeable_ranks={
            token: i for i, token in enumerate(self.bytes_of) if token and i not in special}) if made == sorted(made) else None

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.fast.encode_ordinary(f" {t}") if self.fast and not (len(t) > BLANKS and LONG_BLANK.search(t))
                else self.coder.encode(f" {t}", add_special_tokens=False).ids for t in texts]


class Pieces(Vocabulary):
    """A sentencepiece model, which puts a space before each text itself."""

    marks = ";,"

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.coder = SentencePieceProcessor(model_file=path)
        ids = range(self.coder.get_piece_size())
        super().__init__([bytes([int(t[3:5], 16)]) if self.coder.is_byte(i) else t.replace("▁", " ").encode()
                          for i, t in zip(ids, self.coder.id_to_piece(list(ids)))])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.coder.encode(texts, num_threads=1)


@lru_cache(maxsize=2)
def vocabularies(a_path: str, b_path: str) -> tuple[ByteLevel, Pieces, np.ndarray]:
    """Both vocabularies and, sorted, every pair (A id << 32 | B id) of which one token's bytes
    end with the other's. Built once in each Python worker."""
    a, b = ByteLevel(a_path), Pieces(b_path)
    pairs = set()
    for one, other, pair in ((a, b, lambda i, j: i << 32 | j), (b, a, lambda i, j: j << 32 | i)):
        ids_of: dict[bytes, list[int]] = {}
        for j, token in enumerate(other.bytes_of):
            ids_of.setdefault(token, []).append(j)
        for i, token in enumerate(one.bytes_of):
            for cut in range(len(token)):
                pairs.update(pair(i, j) for j in ids_of.get(token[cut:], ()))
    return a, b, np.sort(np.fromiter(pairs, np.int64, len(pairs)))


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the values that both of these rising lists hold."""
    total = len(a) + len(b)
    diagonals = np.arange(0, total, piece)
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (low < high).any():  # how many of the first values of the merged list come from a
        middle = (low + high) // 2
        more = (low < high) & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - middle - 1, 0, len(b) - 1)])
        low, high = np.where(more, middle + 1, low), np.where(more | (low >= high), high, middle)
    at_a, at_b = low, diagonals - low
    a, b = np.append(a, np.iinfo(np.int64).max), np.append(b, np.iinfo(np.int64).max - 1)
    found = []
    for step in range(min(piece, total)):
        if step == total - diagonals[-1]:  # the last piece may be shorter
            at_a, at_b = at_a[:-1], at_b[:-1]
        from_a = a[at_a] <= b[at_b]
        both = np.flatnonzero(~from_a & (a[at_a - 1] == b[at_b]) & (at_a > 0))
        found.append((at_a[both] - 1, at_b[both]))
        at_a, at_b = at_a + from_a, at_b + ~from_a
    ends_a, ends_b = (np.sort(np.concatenate(x)) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 2
    return ends_a, ends_b


def _runs(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Bounds of runs of whole texts of about a million characters."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= RUN_CHARS:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and where each text's begin."""
    bounds = np.r_[0, np.cumsum([len(x) for x in lists])].astype(np.int64)
    return np.fromiter(chain.from_iterable(lists), np.int64, bounds[-1]), bounds


def _agreed(vocabularies: tuple[Vocabulary, Vocabulary], texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and bounds by both tokenizers; none where a text is empty or either changes its bytes."""
    filled = [text or "" for text in texts]
    data = [f" {text}".encode() if text else b"" for text in filled]
    lists = [v.encode(filled) for v in vocabularies]
    changed = {i for i, text in enumerate(data) if not text}
    for v, ids in zip(vocabularies, lists):
        flat, bounds = _flat(ids)
        spelled, ends = v.spell(flat).tobytes(), np.r_[0, np.cumsum(v.sizes[flat])][bounds].tolist()
        changed.update(i for i, text in enumerate(data) if spelled[ends[i]: ends[i + 1]] != text)
    for i in changed:
        for ids in lists:
            ids[i] = []
    return [_flat(ids) for ids in lists]


def _aligned(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Numbers of tokens and groups, the groups' digest and the links of every text. A link is
    the place of its pair among all that the vocabularies allow."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, pairs = vocabularies(a_path, b_path)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for first, last in _runs(texts):
                (ids_a, bounds_a), (ids_b, bounds_b) = _agreed((a, b), texts[first:last])
                ends_a, ends_b = common_ends(np.cumsum(a.sizes[ids_a]), np.cumsum(b.sizes[ids_b]))
                # each group's tokens of A stand before its tokens of B
                group_a = np.searchsorted(ends_a, np.arange(len(ids_a)))
                group_b = np.searchsorted(ends_b, np.arange(len(ids_b)))
                names = np.empty(len(ids_a) + len(ids_b), f"S{max(a.last.itemsize, b.last.itemsize)}")
                closes_a, closes_b = np.zeros(len(ids_a), bool), np.zeros(len(ids_b), bool)
                closes_a[ends_a] = closes_b[ends_b] = True
                names[np.arange(len(ids_a)) + np.r_[0, ends_b + 1][group_a]] = np.where(closes_a, a.last[ids_a], a.inner[ids_a])
                names[np.arange(len(ids_b)) + (ends_a + 1)[group_b]] = np.where(closes_b, b.last[ids_b], b.inner[ids_b])
                letters = names.view(np.uint8).reshape(len(names), -1)
                cuts = np.r_[0, np.cumsum((letters != 0).sum(axis=1))][bounds_a + bounds_b]
                written = letters[letters != 0].tobytes()
                digests = [hashlib.sha256(written[low: high - 1]).hexdigest() if high > low else ""
                           for low, high in zip(cuts[:-1], cuts[1:])]
                links = np.searchsorted(pairs, ids_a[ends_a] << 32 | ids_b[ends_b])
                groups = np.searchsorted(ends_a, bounds_a)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), *map(pa.array, map(np.diff, (bounds_a, bounds_b, groups))),
                     pa.array(digests, pa.string()),
                     pa.ListArray.from_arrays(pa.array(groups, pa.int32()), pa.array(links, pa.int32()))],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>")


def link_counts(aligned: DataFrame, pairs: int) -> np.ndarray:
    """How often each of the possible pairs is linked in the whole corpus. A task sends one row
    for each pair it has seen, so no more come back than the vocabularies allow."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(pairs, np.int64)
        for batch in batches:
            uses += np.bincount(batch.column("links").flatten().to_numpy(), minlength=pairs)
        seen = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(uses[seen])], ["pair", "uses"])

    found = aligned.select("links").mapInArrow(tally, "pair int, uses long").groupBy("pair").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(pairs, np.int64)
    counts[found["pair"].to_numpy()] = found["uses"].to_numpy()
    return counts


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Align the tokens of a byte-level BPE file (A) and a sentencepiece model (B) in each text.

    ``docs`` has (doc_id, text); other columns are ignored. Places where tokens of both end
    cut a text into groups, and the two tokens that end there are linked. Returns per row,
    repeated rows too: ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links
    to the A token that their B token is linked with most often in all of ``docs``, ties
    included), ``count_sum`` (sum over links of how often their pair is linked in all of
    ``docs``) and ``groups_sha256``, the digest of the groups written as ``a1,a2|b1;a3|b2``. A text
    that is null or empty, or whose bytes a tokenizer changes, has no tokens: zeros and ''.
    """
    _, _, pairs = vocabularies(a_path, b_path)
    aligned = stored(_aligned(docs, a_path, b_path), "token-links")
    counts = link_counts(aligned, len(pairs))
    b_ids = pairs & 0xFFFFFFFF
    most = np.zeros(int(b_ids.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, b_ids, counts)
    known = docs.sparkSession.sparkContext.broadcast((counts, counts == most[b_ids]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = known.value
        for batch in batches:
            links = batch.column("links")
            bounds = np.r_[0, np.cumsum(links.value_lengths().to_numpy())]
            pair = links.flatten().to_numpy()
            totals = [np.diff(np.r_[0, np.cumsum(x[pair])][bounds]) for x in (best, counts)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups")), *map(pa.array, (np.diff(bounds), *totals)),
                 batch.column("groups_sha256")],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return aligned.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                   "count_sum long, groups_sha256 string")


def document_token_alignment(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Align the tokens of every document; the vocabulary files lie in the folder that
    ``TOKENIZER_DIR`` names, or in ``tokenizers``."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, source_dir, "documents"),
                        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
