"""Personal data in texts: exact patterns, and a semi-Markov conditional random field.

The patterns find e-mail and IP addresses, card and telephone numbers. The random field
adds spans that they miss. It looks at runs of tokens with digits or an @, scores
every candidate span as a whole (its shape, digits, checks and the word before it), and
dynamic programming over spans of a few tokens chooses boundaries and kinds together.
Its weights are fitted on spans of the patterns in a bounded sample of the corpus.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, int]  # start, end, kind


def luhn(digits: str) -> bool:
    """The check of card numbers: every second digit from the right counts twice."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _octets(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind that pass its check, by start and kind."""
    spans, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            spans.append((start, end, 0))
        at = text.find("@", max(at + 1, end))
    spans += [(*m.span(), 1) for m in IP.finditer(text) if _octets(m[0])]
    spans += [(*m.span(), 2) for m in CARD.finditer(text) if m.end() - m.start() >= 14
              and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        spans += [(*m.span(), 3) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[0], s[2]))


TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
TRIM = ".,;:!?\"'<>[]{}|="
MAX_TOKENS = 4
WEIGHTS = 1 << 12
SAMPLE = 1500  # runs of tokens that the random field is fitted on, at most


def _runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of tokens with digits or an @ that one space parts, without outer punctuation."""
    run, end = [], -2
    for match in TOKEN.finditer(text):
        token = match[0]
        start = match.start() + len(token) - len(token.lstrip(TRIM))
        if run and (match.start() != end + 1 or text[end] != " "):
            yield run
            run = []
        end = match.end()
        if (stop := match.start() + len(token.rstrip(TRIM))) > start:
            run.append((start, stop))
    if run:
        yield run


def _features(text: str, start: int, end: int, tokens: int) -> list[int]:
    """Hashed features of a candidate span as a whole."""
    span = text[start:end]
    digits = _digits(span)
    shape = re.sub(r"a+", "a", re.sub(r"0+", "0", re.sub(r"[0-9]", "0", re.sub(r"[^\W\d_]", "a", span))))
    before = text[max(0, start - 20): start].split()
    said = [f"shape {shape}", f"digits {len(digits)}", f"tokens {tokens}", f"ends {shape[:1]}{shape[-1:]}",
            f"luhn {len(digits) in range(14, 20) and luhn(digits)} {shape == '0'}",
            f"octets {span.count('.') == 3 and shape == '0.0.0.0' and _octets(span)}",
            f"before {before[-1].lower() if before else ''}"]
    return [zlib.crc32(x.encode()) % WEIGHTS for x in said]


@dataclass
class SpanField:
    """Weights of each feature for each kind; a token outside of spans scores 0."""

    weights: np.ndarray

    def _scores(self, text: str, run: list[tuple[int, int]]) -> tuple[dict, dict]:
        places = {(i, j): _features(text, run[i][0], run[j - 1][1], j - i)
                  for j in range(1, len(run) + 1) for i in range(max(0, j - MAX_TOKENS), j)}
        return places, {place: self.weights[index].sum(0) for place, index in places.items()}

    def learn(self, text: str, run: list[tuple[int, int]], truth: set[Span], rate: float) -> None:
        """One step up the likelihood of the true spans, from the expected use of each
        candidate over all ways to divide the run."""
        places, scores = self._scores(text, run)
        size = len(run)
        ahead, back = np.full(size + 1, -np.inf), np.full(size + 1, -np.inf)
        ahead[0] = back[size] = 0
        for j in range(1, size + 1):
            ways = [ahead[j - 1]] + [ahead[i] + s for i in range(max(0, j - MAX_TOKENS), j) for s in scores[i, j]]
            ahead[j] = np.logaddexp.reduce(ways)
        for i in range(size - 1, -1, -1):
            ways = [back[i + 1]] + [back[j] + s for j in range(i + 1, min(size, i + MAX_TOKENS) + 1) for s in scores[i, j]]
            back[i] = np.logaddexp.reduce(ways)
        for (i, j), index in places.items():
            slope = -np.exp(ahead[i] + scores[i, j] + back[j] - ahead[size])
            for kind in range(len(KINDS)):
                slope[kind] += (run[i][0], run[j - 1][1], kind) in truth
            np.add.at(self.weights, index, rate * slope)

    def spans(self, text: str, run: list[tuple[int, int]]) -> list[Span]:
        """The most likely spans of a run."""
        best: list[tuple[float, int, int]] = [(0.0, 0, -1)]
        for j in range(1, len(run) + 1):
            choice = (best[j - 1][0], j - 1, -1)
            for i in range(max(0, j - MAX_TOKENS), j):
                scores = self.weights[_features(text, run[i][0], run[j - 1][1], j - i)].sum(0)
                kind = int(scores.argmax())
                choice = max(choice, (best[i][0] + float(scores[kind]), i, kind))
            best.append(choice)
        found, j = [], len(run)
        while j:
            _, i, kind = best[j]
            if kind >= 0:
                found.append((run[i][0], run[j - 1][1], kind))
            j = i
        return found[::-1]


def fit_field(docs: DataFrame, sample: int = SAMPLE, epochs: int = 3) -> SpanField:
    """Fit the random field on at most ``sample`` runs of tokens with the patterns' spans as
    truth; they are chosen by a hash, so that all of the corpus has a part in them."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                for tokens in _runs(text or ""):
                    low, high = tokens[0][0], tokens[:12][-1][1]
                    rows.append(text[max(0, low - 20): min(high, low + 400) + 1])
            rows = sorted(set(rows), key=lambda x: (zlib.crc32(x.encode()), x))[:sample]
            yield pd.DataFrame({"text": rows}, dtype=object)

    texts = (docs.select("text").mapInPandas(run, "text string").orderBy(F.xxhash64("text"), "text").limit(sample))
    field = SpanField(np.zeros((WEIGHTS, len(KINDS))))
    cases = [(r.text, tokens[:12], set(pattern_spans(r.text))) for r in texts.collect() for tokens in _runs(r.text)]
    for epoch in range(epochs):
        for text, tokens, truth in cases:
            field.learn(text, tokens, truth, 0.2 / (1 + epoch))
    return field


def find_spans(text: str, field: SpanField) -> list[Span]:
    """The patterns' spans, and those of the random field that overlap none of them."""
    spans = pattern_spans(text)
    taken, at, more = sorted(spans), 0, []
    for run in _runs(text):
        for start, end, kind in field.spans(text, run):
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            if not any(s < end and e > start for s, e, _ in taken[at: at + len(KINDS)]):
                more.append((start, end, kind))
    return sorted(spans + more, key=lambda s: (s[0], s[2]))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind; of overlapping spans the first names all."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_texts(docs: DataFrame, field: SpanField) -> DataFrame:
    """``docs`` with all their columns, and personal data in texts replaced by its kind."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text and redact(text, find_spans(text, field)) for text in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def find_personal_data(docs: DataFrame, field: SpanField) -> DataFrame:
    """Spans of personal data in every text (doc_id, text).

    Returns doc_id, the number of pattern matches of each kind, ``base_spans`` (those
    matches), ``spans`` (with what the random field adds) and ``redacted``. Spans are written
    kind:start:end in code points. A null text is empty and has none. Each row stands for
    itself; other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text or ""
                base, spans = pattern_spans(text), find_spans(text, field)
                kinds = [kind for _, _, kind in base]
                rows.append((doc_id, *map(kinds.count, range(len(KINDS))), _joined(base), _joined(spans), redact(text, spans)))
            yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_spans", "spans", "redacted"]
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        run, "doc_id string, n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans string, "
             "redacted string").withColumn("doc_id", F.col("doc_id").cast("long"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the personal data of the whole corpus."""
    docs = read_table(spark, source_dir, "documents")
    return find_personal_data(docs, fit_field(docs)).selectExpr(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "sha2(cast(base_spans as binary), 256) as base_sha256", "spans")
