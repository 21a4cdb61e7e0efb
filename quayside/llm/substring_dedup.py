"""Repeated passages of many words, found by difference-cover anchors.

The places of a text whose number modulo a period lies in a difference cover are its
anchors, and only the words from there on are hashed. For any two places of any two texts
some shift below the period brings both onto anchors, so two equal windows always share
an aligned anchor. Windows around anchors that occur twice are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quayside.llm.arrays import covered, gram_hashes, run_hashes, slices, word_bounds
from quayside.llm.repeats import HASHES, KEY, bucket_count, hash_parcels, identified, place_lists, repeated_places, with_places
from quayside.sources.tables import read_table

WINDOW = 35
PERIOD = 21
COVER = (0, 1, 4, 14, 16)  # every residue modulo the period is a difference of two of these


def _anchors(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    span = window - PERIOD + 1
    cover = np.isin(np.arange(PERIOD), COVER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                starts, ends, first = word_bounds(texts)
                owner = np.repeat(np.arange(len(texts)), np.diff(first))
                grams = gram_hashes(run_hashes(texts.data, starts, ends), span)
                at = np.arange(len(grams)) - first[owner[:len(grams)]]
                use = np.flatnonzero(cover[at % PERIOD] & (owner[:len(grams)] == owner[span - 1:][:len(grams)]))
                yield from hash_parcels(batch, texts.first + owner[use], at[use], grams[use], grams[use] >> np.uint64(20), buckets)

    return docs.select(*KEY, "text").mapInArrow(run, HASHES)


def _windows(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """Hashes of all windows that contain an anchor in ``at``. A second hash chooses the bucket,
    so that windows count as equal only if both agree."""
    reach = PERIOD - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                starts, ends, first = word_bounds(texts)
                owner = np.repeat(np.arange(len(texts)), np.diff(first))
                text, anchors = place_lists(batch, texts.first, len(texts), "at")
                low = np.maximum(anchors - reach, 0) + first[text]
                near = covered(low, anchors + first[text] - low + 1, len(starts))
                words = run_hashes(texts.data, starts, ends)
                grams = gram_hashes(words, window)
                use = np.flatnonzero(near[:len(grams)] & (owner[:len(grams)] == owner[window - 1:][:len(grams)]))
                yield from hash_parcels(batch, texts.first + owner[use], use - first[owner[use]], grams[use],
                                        gram_hashes(words, window, 1)[use], buckets)

    return docs.mapInArrow(run, HASHES)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word covered by a ``window`` of words that also starts anywhere else.

    ``docs`` has (doc_id, text); other columns are ignored. Words are runs of characters
    between blanks; windows are judged on the input, and no copy is spared. Returns doc_id,
    ``kept_text`` (kept words joined by one space), ``n_words`` and ``n_removed``. A null text
    is empty. Every row counts, so the text of a repeated row repeats. Rows that share a
    doc_id, or have none, may have any text.
    """
    if window < PERIOD:
        raise ValueError(f"a window must have at least {PERIOD} words")
    docs = identified(docs)
    buckets = bucket_count(docs)
    near = with_places(docs, repeated_places(_anchors(docs, window, buckets)), ["at"], "inner")
    found = repeated_places(_windows(near, window, buckets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                starts, ends, first = word_bounds(texts)
                owner, places = place_lists(batch, texts.first, len(texts), "at")
                rows = np.searchsorted(owner, np.arange(len(texts) + 1))
                kept, removed = [], []
                for i in range(len(texts)):
                    low, high = first[i], first[i + 1]
                    at = places[rows[i]: rows[i + 1]]
                    text = texts.data[texts.bounds[i]: texts.bounds[i + 1]].tobytes()
                    if not len(at):
                        kept.append(b" ".join(text.split()))
                        removed.append(0)
                        continue
                    gone = covered(at, window, high - low)
                    words = text.split()
                    kept.append(b" ".join(words[k] for k in np.flatnonzero(~gone)))
                    removed.append(int(gone.sum()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, len(texts)), pa.array(kept, pa.binary()).cast(pa.string()),
                     pa.array(np.diff(first), pa.int64()), pa.array(removed, pa.int64())],
                    ["doc_id", "kept_text", "n_words", "n_removed"])

    return with_places(docs, found, ["at"], "left").mapInArrow(
        run, "doc_id long, kept_text string, n_words long, n_removed long")


def corpus_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove passages of 35 words or more that repeat anywhere in the corpus; the kept
    texts are returned as digests."""
    docs = read_table(spark, source_dir, "documents")
    return remove_repeated_passages(docs).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(cast(kept_text as binary), 256) as kept_sha256")
