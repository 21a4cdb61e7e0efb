"""Repeated byte strings by fingerprints of a sparse set of suffixes.

The rank of a suffix is a 64-bit fingerprint of its first bytes, which a task computes where
the text lies. Spark brings equal ranks together, once, and drops suffixes whose rank is unique.

1. Of every string of the threshold's length, the suffix with the smallest 24-byte rank
   represents it, so equal strings have equal representatives: one suffix in 39 or so is
   ranked across the corpus. Strings with a unique one cannot repeat.
2. Neighbouring strings with one representative form a span. Spans past the threshold
   are ranked whole: all copies of a span but the first go.
3. Only where different spans share a representative, as at the edges of a repeated
   passage, are single strings ranked, once for each span, and all but the first of
   equal ones go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.arrays import BASE, Texts, covered, mix, run_hashes, slices
from quayside.llm.linking import stored
from quayside.llm.repeats import (KEY, bucket_count, buckets, gather, heads, identified, key_numbers, lists, owners, parcels,
                                  place_lists, with_places)
from quayside.sources.tables import read_table

THRESHOLD = 100
PREFIX = 24
PART_SPANS = 1000  # spans of one representative whose strings meet in one place
PLACES = np.uint64((1 << 31) - 1)
LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
OTHER_BASE = np.uint64(0xC2B2AE3D27D4EB4F)


def prefix_ranks(data: np.ndarray, length: int, base: np.uint64 = BASE) -> np.ndarray:
    """Rank of every suffix by its first ``length`` bytes, from rank pairs at offsets that
    double; the last offset overlaps if the length is no power of two."""
    ranks, span = LETTERS[data], 1
    while span < length and len(ranks):
        offset = min(span, length - span)
        ranks = ranks[:max(0, len(ranks) - offset)] * np.uint64(pow(int(base), span, 1 << 64)) + ranks[offset:]
        span += offset
    return mix(ranks)


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive keys."""
    span = 1
    while span < width:
        step = min(span, width - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    return keys


def _spans(texts: Texts, threshold: int) -> tuple[np.ndarray, ...]:
    """Text, first string, number of strings and rank of the representative of each span."""
    empty = np.empty(0, np.int64)
    if len(texts.data) < threshold:
        return empty, empty, empty, empty.astype(np.uint64)
    ranks = prefix_ranks(texts.data, PREFIX)
    places = np.arange(len(ranks), dtype=np.uint64)
    chosen = (_lowest((ranks & ~PLACES) | places, threshold - PREFIX + 1) & PLACES).astype(np.int64)
    sizes = np.diff(texts.bounds)
    left = np.repeat(texts.bounds[1:], sizes)[:len(chosen)] - np.arange(len(chosen))
    chosen[left < threshold] = -1
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    count = np.diff(np.r_[first, len(chosen)])
    use = chosen[first] >= 0
    first, count = first[use], count[use]
    text = np.searchsorted(texts.bounds, first, "right") - 1
    return text, first - texts.bounds[text], count, ranks[chosen[first]]


SPANS = "rank array<long>, span_rank array<int>, doc_id array<long>, text_id array<long>, start array<int>, strings array<int>"
FOUND = "doc_id long, text_id long, start array<int>, size array<int>, rank array<long>, parts array<long>"


def _later(rank: np.ndarray, span_rank: np.ndarray, place: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The first of all equal spans, and those that come after it. A row that is there twice
    gives the same span at the same place, which is neither."""
    order = np.lexsort((*place[::-1], span_rank, rank))
    first = heads(rank[order], span_rank[order])
    origin = np.repeat(first, np.diff(np.append(first, len(order))))
    after = np.any([p[order] != p[order][origin] for p in place], axis=0)
    return order[first], order[after]


def _representatives(docs: DataFrame, threshold: int, count: int) -> DataFrame:
    """Spans and the ranks of their representatives, dealt into buckets. A span that has come
    before in the same slice is sent with rank 0: it is known to repeat."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                text, start, strings, rank = _spans(texts, threshold)
                if not len(text):
                    continue
                low = texts.bounds[text] + start
                whole = run_hashes(texts.data, low, low + strings + threshold - 1).astype(np.uint32)
                keys = owners(batch, texts.first + text)
                first, after = _later(rank, whole, (*key_numbers(keys), start))
                bucket = (rank >> np.uint64(20)) % np.uint64(count)
                for use, sent, to in ((np.sort(first), rank, bucket), (np.sort(after), np.zeros_like(rank), np.full_like(bucket, bucket[-1]))):
                    if len(use):
                        yield parcels(to[use], ["rank", "span_rank", *KEY, "start", "strings"],
                                      [sent[use].view(np.int64), whole[use].view(np.int32), *(k.take(pa.array(use)) for k in keys),
                                       start[use].astype(np.int32), strings[use].astype(np.int32)])

    return docs.select(*KEY, "text").mapInArrow(run, f"bucket int, {SPANS}")


def _shared_spans(spans: DataFrame, threshold: int) -> DataFrame:
    """Places of spans that have come before (``rank`` is null), and one span of each kind whose
    representative other spans share, to be looked at string by string in ``parts`` places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in buckets(batches):
            rank, whole, start, strings = (found[c].to_numpy() for c in ("rank", "span_rank", "start", "strings"))
            doc, text = key_numbers(found)
            sent = np.flatnonzero(rank)
            first, after = _later(rank[sent], whole[sent], (doc[sent], text[sent], start[sent]))
            first, after = sent[first], np.append(sent[after], np.flatnonzero(rank == 0))
            groups = heads(rank[first])  # ``first`` is in the order of ranks
            kinds = np.diff(np.append(groups, len(first)))
            kinds = np.repeat(kinds, kinds)
            first, kinds = first[kinds > 1], kinds[kinds > 1]
            for use, size, more in ((after, strings[after] + threshold - 1, None),
                                    (first, strings[first], (rank[first], -(-kinds // PART_SPANS)))):
                order = np.lexsort((start[use], text[use], doc[use]))
                use, size = use[order], size[order].astype(np.int32)
                runs = heads(doc[use], text[use])
                lone = pa.array(use[runs])
                yield pa.RecordBatch.from_arrays(
                    [*(found[c].take(lone) for c in KEY), lists(start[use], runs), lists(size, runs),
                     *(lists(x[order], runs) if more else pa.nulls(len(runs), pa.list_(pa.int64())) for x in more or (None, None))],
                    [*KEY, "start", "size", "rank", "parts"])

    return gather(spans).mapInArrow(run, FOUND)


def _ranked_strings(docs: DataFrame, threshold: int) -> DataFrame:
    """What tells the single strings of spans apart. Strings that all meet in one place are sent
    as the bytes they cover; where there are several parts, each gets the ranks of its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                text, rank, parts, start, count = place_lists(batch, texts.first, len(texts), "rank", "parts", "start", "size")
                low = texts.bounds[text] + start
                one = np.flatnonzero(parts == 1)
                sizes = count[one].astype(np.int64) + threshold - 1
                ends = np.cumsum(sizes)
                data = texts.data[np.arange(sizes.sum()) + np.repeat(low[one] - ends + sizes, sizes)]
                covers = pa.BinaryArray.from_buffers(pa.binary(), len(one), [None, pa.py_buffer(np.r_[0, ends].astype(np.int32)), pa.py_buffer(data)])
                names = ["rank", "part", *KEY, "start", "covers", "nth", "ranks"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rank[one]), pa.array(np.zeros(len(one), np.int64)), *owners(batch, texts.first + text[one]), pa.array(start[one]),
                     covers, pa.nulls(len(one), pa.list_(pa.int32())), pa.nulls(len(one), pa.list_(pa.int64()))], names)
                many = np.flatnonzero(parts > 1)
                if not len(many):
                    continue
                ranks = prefix_ranks(texts.data, threshold, OTHER_BASE)
                span = np.repeat(many, count[many])
                nth = np.arange(len(span)) - np.repeat(np.cumsum(count[many]) - count[many], count[many])
                found = ranks[low[span] + nth]
                part = (found % parts[span].astype(np.uint64)).astype(np.int64)
                order = np.lexsort((nth, part, span))
                span, nth, part, found = span[order], nth[order], part[order], found[order]
                runs = heads(span, part)
                of = span[runs]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rank[of]), pa.array(part[runs]), *owners(batch, texts.first + text[of]), pa.array(start[of]),
                     pa.nulls(len(of), pa.binary()), lists(nth.astype(np.int32), runs), lists(found.view(np.int64), runs)], names)

    return docs.mapInArrow(run, "rank long, part long, doc_id long, text_id long, start int, covers binary, nth array<int>, ranks array<long>")


def _later_strings(strings: DataFrame, threshold: int) -> DataFrame:
    """Places of strings that a span of the same representative and part has had before. A
    span comes once for each time its document's row is repeated, but is never before itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, span, seen = None, None, set()
        for batch in batches:
            rows, starts, sizes = [], [], []
            nths, ranks, covers = (batch.column(c) for c in ("nth", "ranks", "covers"))
            covers = covers.cast(pa.large_binary()).fill_null(b"")
            bounds = np.frombuffer(covers.buffers()[1], np.int64)[covers.offset: covers.offset + len(covers) + 1]
            data = np.frombuffer(covers.buffers()[2] or b"", np.uint8)[bounds[0]: bounds[-1]]
            inner = prefix_ranks(data, threshold, OTHER_BASE)
            bounds = (bounds - bounds[0]).tolist()
            keys, places = (zip(*(batch.column(c).to_pylist() for c in columns))
                            for columns in (("rank", "part"), (*KEY, "start")))
            for i, (key, place) in enumerate(zip(keys, places)):
                if key != group:
                    group, seen = key, set()
                elif place == span:
                    continue
                span = place
                covered_bytes = bounds[i + 1] - bounds[i]
                own = (inner[bounds[i]: bounds[i + 1] - threshold + 1] if covered_bytes else ranks[i].values.to_numpy().view(np.uint64)).tolist()
                known = np.fromiter(map(seen.__contains__, own), bool, len(own))
                seen.update(own)
                if known.any():
                    at = np.flatnonzero(known) if covered_bytes else nths[i].values.to_numpy()[known]
                    first = np.flatnonzero(np.r_[True, np.diff(at) != 1])
                    last = np.r_[first[1:], len(at)] - 1
                    rows.append(i)
                    starts.append((at[first] + place[-1]).astype(np.int32))
                    sizes.append((at[last] - at[first] + threshold).astype(np.int32))
            if rows:
                ends = np.cumsum([len(x) for x in starts])
                yield pa.RecordBatch.from_arrays(
                    [*owners(batch, rows), *(lists(np.concatenate(x), np.r_[0, ends[:-1]]) for x in (starts, sizes))], [*KEY, "start", "size"])

    return (strings.repartition("rank", "part").sortWithinPartitions("rank", "part", *KEY, "start")
            .mapInArrow(run, "doc_id long, text_id long, start array<int>, size array<int>"))


def _repeated_places(docs: DataFrame, threshold: int) -> DataFrame:
    """Start and size of what repeats an earlier string (doc_id, text_id, start, size), in lists."""
    if threshold <= PREFIX:
        raise ValueError(f"the threshold must be above {PREFIX} bytes")
    found = stored(_shared_spans(_representatives(docs, threshold, bucket_count(docs)), threshold), "spans")
    near = with_places(docs, found.where("rank is not null"), ["rank", "parts", "start", "size"], "inner")
    single = _later_strings(_ranked_strings(near, threshold), threshold)
    return found.where("rank is null").select(*KEY, "start", "size").union(single)


def _cut(batch: pa.RecordBatch) -> Iterator[tuple[Texts, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices without their places: texts, the bytes left and their bounds, and the bytes and
    runs removed from each text."""
    for texts in slices(batch.column("text")):
        text, start, size = place_lists(batch, texts.first, len(texts), "start", "size")
        low = np.minimum(texts.bounds[text] + start, texts.bounds[text + 1])
        gone = covered(low, np.minimum(size, texts.bounds[text + 1] - low), len(texts.data))
        opens = gone & ~np.r_[False, gone[:-1]]
        heads = texts.bounds[:-1][np.diff(texts.bounds) > 0]
        opens[heads] = gone[heads]
        removed, runs = (np.r_[0, np.cumsum(x)][texts.bounds] for x in (gone, opens))
        yield texts, texts.data[~gone], texts.bounds - removed, np.diff(removed), np.diff(runs)


def remove_repeated_strings(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Remove every byte covered by a string of ``threshold`` bytes that also starts earlier:
    in a smaller doc_id, or before in the same text. Strings are judged on the input.

    ``docs`` has (doc_id, text); other columns are ignored. Returns doc_id, ``kept`` (the
    remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs of removed bytes). A null
    text is empty. A repeated row is judged as one text. Rows that share a doc_id but not their
    text stand in an order of their own, and so do rows without one, which come before all others.
    """
    docs = identified(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, left, bounds, removed, runs in _cut(batch):
                kept = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(texts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(left)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, len(texts)), kept.cast(pa.binary()),
                     pa.array(np.diff(texts.bounds), pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                    ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return with_places(docs, _repeated_places(docs, threshold), ["start", "size"], "left").mapInArrow(
        run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def replace_texts(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """``docs`` with all their columns and what ``remove_repeated_strings`` leaves of each
    text. Bytes of a character that a cut has parted are dropped; a null text stays null."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(0), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(rest)]).alias("rest"))
    known = identified(packed, "rest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, left, bounds, _, _ in _cut(batch):
                part = batch.slice(texts.first, len(texts))
                kept = [left[low:high].tobytes().decode(errors="ignore") if known else None for low, high, known in zip(
                    bounds[:-1], bounds[1:], part.column("text").is_valid().to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(kept, pa.string()), part.column("rest")], ["doc_id", "text", "rest"])

    return (with_places(known, _repeated_places(identified(docs), threshold), ["start", "size"], "left", "rest")
            .mapInArrow(run, packed.schema)
            .select(*[F.col(c) if c in ("doc_id", "text") else F.col("rest").getField(f"c{rest.index(c)}").alias(c) for c in docs.columns]))


def corpus_without_repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove strings of 100 bytes or more that occur earlier in the corpus; what is kept is
    returned as digests."""
    docs = read_table(spark, source_dir, "documents")
    return remove_repeated_strings(docs).selectExpr(
        "doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) as kept_sha256")
