"""Byte-level BPE as a streaming transducer with bounded memory.

The encoding of a text is the one token sequence in which every two neighbours are
what the merge list makes of their joined bytes. So the last token of every prefix is
known as soon as the prefix is read, and it depends only on prefixes at most one token
length back: that length, taken from the merge list, is the sufficient lookahead.
Tokens on which the encodings of all those prefixes agree can't change any more and
are emitted. Decoding feeds the tokens' bytes to an incremental UTF-8 decoder.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from quayside.sources.tables import read_table

# How byte-level BPE vocabularies of this kind cut a text into pieces.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED = 600_000  # words whose tokens a worker remembers


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: itself if printable
    and no blank, else the next one from code point 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


class Transducer:
    """Encode and decode with the vocabulary and merge list of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in spec["model"]["vocab"].items()
                         if all(c in letters for c in token)}
        self.id_of = {token: i for i, token in self.bytes_of.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        ids = spec["model"]["vocab"]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.made_of = {ids[a + b]: (rank, ids[a], ids[b]) for rank, (a, b) in enumerate(pairs)}
        self.special = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
        self.bytes_of |= {i: content.encode() for content, i in self.special.items()}
        for content in self.special:
            self.id_of.pop(content.encode(), None)
        self.lookahead = max(map(len, self.id_of))
        self.cut = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self._neighbours: dict[tuple[int, int], bool] = {}
        self._pieces: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}  # each as it follows a space

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """What stands at the left (0) or right (1) edge of a token while it is built, each
        with the rank of the merge that takes it up."""
        edge, taken_up = [], 1 << 30
        while True:
            edge.append((token, taken_up))
            if token not in self.made_of:
                return edge
            taken_up, *parts = self.made_of[token]
            token = parts[side]

    def _fits(self, left: int, right: int) -> bool:
        """Whether the merge list leaves these two tokens side by side: no merge across
        their border comes before those that build them (of equal ones the left is first)."""
        known = self._neighbours.get((left, right))
        if known is None:
            if len(self._neighbours) >= 2 * CACHED:
                self._neighbours.clear()
            ranks, starts = self.ranks, self._edge(right, 0)
            known = not any((rank := ranks.get((a, b))) is not None and rank < until_a and rank <= until_b
                            for a, until_a in self._edge(left, 1) for b, until_b in starts)
            self._neighbours[left, right] = known
        return known

    def stream(self, chunks: Iterable[bytes]) -> Iterator[int]:
        """Tokens of one piece read in chunks; the state is a few lookaheads long."""
        window, last, done = b"", [-1], 0  # last[i]: the last token of the text up to window[:i]
        reach, id_of, neighbours = self.lookahead, self.id_of, self._neighbours
        for chunk in chunks:
            first = len(window) + 1
            window += chunk
            for end in range(first, len(window) + 1):
                for start in range(max(0, end - reach), end):
                    token = id_of.get(window[start:end])
                    if token is not None:
                        before = last[start]
                        if before < 0 or neighbours.get((before, token)) or self._fits(before, token):
                            last.append(token)
                            break
            if len(window) >= 4 * reach:
                stable = self._agreed(last, done, len(window) - reach)
                yield from self._back(last, done, stable)
                drop = min(stable, len(window) - reach)
                window, last, done = window[drop:], last[drop:], stable - drop
        yield from self._back(last, done, len(window))

    def _back(self, last: list, start: int, end: int) -> list[int]:
        """The tokens between two prefix ends, found from the later one."""
        tokens = []
        while end > start:
            tokens.append(last[end])
            end -= len(self.bytes_of[last[end]])
        return tokens[::-1]

    def _agreed(self, last: list, start: int, live: int) -> int:
        """The latest prefix end through which the encodings of all live prefixes go."""
        ends = set(range(live, len(last)))
        while len(ends) > 1:
            latest = max(ends)
            ends.discard(latest)
            ends.add(latest - len(self.bytes_of[last[latest]]) if latest > start else start)
        return max(start, ends.pop())

    def _run(self, text: str) -> bytes:
        """Ids of a run of text that no piece crosses, as little-endian 32-bit integers."""
        out = []
        for piece in PIECES.findall(text):
            ids = self._pieces.get(piece)
            if ids is None:
                data = piece.encode()
                ids = array("I", self.stream(data[i: i + 256] for i in range(0, len(data), 256))).tobytes()
                self._keep(self._pieces, piece, ids)
            out.append(ids)
        return b"".join(out)

    def _keep(self, known: dict[str, bytes], text: str, ids: bytes) -> None:
        if len(text) <= self.lookahead:
            if len(known) >= CACHED:
                known.clear()
            known[text] = ids

    def encode(self, text: str) -> Iterator[bytes]:
        """Ids of a text in order, as little-endian 32-bit integers, run by run."""
        at = 0
        for match in self.cut.finditer(text) if self.cut else ():
            yield from self._plain(text[at: match.start()])
            yield self.special[match[0]].to_bytes(4, "little")
            at = match.end()
        yield from self._plain(text[at:] if at else text)

    def _plain(self, text: str) -> Iterator[bytes]:
        """Ids of a text without special tokens. No piece crosses the place between a
        visible character and a space, so words are looked up with the space before them;
        blanks wait for the word that they lead to."""
        words, held = self._words, ""
        for k, word in enumerate(text.split(" ")):
            ids = None if held or not k else words.get(word)
            if ids is None:
                alone = not held and k and word and not word[0].isspace()
                held += " " + word if k else word
                if not held or held[-1].isspace():
                    continue
                ids = self._run(held)
                if alone:
                    self._keep(words, word, ids)
                held = ""
            yield ids
        if held:
            yield self._run(held)

    def decode(self, ids: Iterable[bytes]) -> Iterator[str]:
        """Text of a stream of encoded runs; a character may be spread over several."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for run in ids:
            yield machine.decode(b"".join(map(self.bytes_of.__getitem__, np.frombuffer(run, "<u4").tolist())))
        yield machine.decode(b"", final=True)


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    """The transducer of a tokenizer file, built once in each Python worker."""
    return Transducer(path)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every text with the tokenizer file and decode it again (doc_id, text).

    Returns the number of tokens and digests of the ids and of the decoded text. A null
    text is empty: no tokens. Strings of special tokens become those tokens. Each row
    stands for itself, repeated ones too; other columns are ignored. The file must lie
    at the same path on every machine.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = transducer(tokenizer)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids_hash, text_hash, count = hashlib.sha256(), hashlib.sha256(), 0
                pending: list[bytes] = []
                runs = coder.encode(text or "")
                while pending := [ids for _, ids in zip(range(4096), runs)]:
                    ids = b"".join(pending)
                    ids_hash.update(ids)
                    count += len(ids) // 4
                    for part in coder.decode([ids]):
                        text_hash.update(part.encode())
                rows.append((count, ids_hash.hexdigest(), text_hash.hexdigest()))
            yield pd.DataFrame({"doc_id": batch["doc_id"], **dict(zip(
                ("n_tokens", "ids_sha256", "decoded_sha256"), map(list, zip(*rows)) if rows else ([], [], [])))})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document and decode it again; the tokenizer file defaults to the
    byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return encode_and_decode(read_table(spark, source_dir, "documents"),
                             tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
