"""Helpers for passages that repeat: hashes found in one pass over the texts are dealt into
buckets, each bucket finds what occurs twice, and the places found go back to their texts.

A slice of texts sends each bucket one row of arrays. What occurs twice within the slice is
known to repeat at once: it is sent on by itself, and its hash only once, so that a very
frequent passage does not gather in one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["doc_id", "text_id"]
BUCKET_BYTES = 16 << 20  # text whose hashes meet in one bucket
LEAST_BUCKETS = 64  # so that a cluster shares the work on small inputs too


def identified(docs: DataFrame, *more: str) -> DataFrame:
    """``docs`` (doc_id, text and ``more``) with a ``text_id``, which tells rows without a
    doc_id of their own apart by their text. It is null elsewhere, and so takes little room."""
    shared = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("uses")).where("uses > 1")
    alone = F.col("doc_id").isNotNull()
    if not shared.isEmpty():
        docs = docs.select("doc_id", "text", *more).join(shared, "doc_id", "left")
        alone = alone & F.col("uses").isNull()
    return docs.select("doc_id", F.when(~alone, F.xxhash64("text")).alias("text_id"), "text", *more)


def bucket_count(docs: DataFrame) -> int:
    """How many buckets the hashes of ``docs`` need, by the size of their texts."""
    return max(LEAST_BUCKETS, (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES)


def owners(batch: pa.RecordBatch, rows: np.ndarray | list[int]) -> list[pa.Array]:
    """The doc_id and text_id of the given rows of a batch."""
    return [batch.column(c).take(pa.array(rows, pa.int64())) for c in KEY]


def lists(values: pa.Array | np.ndarray, heads: np.ndarray) -> pa.Array:
    """``values`` cut into lists that begin at ``heads``."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array(np.append(heads, len(values)), pa.int32()), values)


def heads(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin."""
    if not len(keys[0]):
        return np.empty(0, np.int64)
    return np.flatnonzero(np.r_[True, np.any([k[1:] != k[:-1] for k in keys], axis=0)])


def parcels(bucket: np.ndarray, names: list[str], columns: list[pa.Array | np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket, with lists of what belongs to it in its old order."""
    order = np.argsort(bucket, kind="stable")
    at = heads(bucket[order])
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[order][at].astype(np.int32)),
         *(lists(c.take(pa.array(order)) if isinstance(c, pa.Array) else c[order], at) for c in columns)], ["bucket", *names])


def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Array]]:
    """The joined lists of each bucket, whose rows come one after another."""
    bucket, parts = None, []

    def joined() -> dict[str, pa.Array]:
        return {name: pa.concat_arrays([p.column(name).flatten() for p in parts]) for name in parts[0].schema.names[1:]}

    for batch in batches:
        keys = batch.column("bucket").to_numpy()
        for low, high in pairwise(np.append(heads(keys), len(keys))):
            if parts and keys[low] != bucket:
                yield joined()
                parts = []
            bucket = keys[low]
            parts.append(batch.slice(low, high - low))
    if parts:
        yield joined()


def gather(parcels: DataFrame) -> DataFrame:
    """Bring the rows of each bucket together."""
    return parcels.repartition("bucket").sortWithinPartitions("bucket")


def key_numbers(columns: dict[str, pa.Array] | list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """doc_id and text_id as plain numbers, null first."""
    doc, text = (columns[c] for c in KEY) if isinstance(columns, dict) else columns
    return doc.fill_null(-(1 << 63)).to_numpy(zero_copy_only=False), text.fill_null(0).to_numpy(zero_copy_only=False)


HASHES = "bucket int, hash array<long>, doc_id array<long>, text_id array<long>, at array<int>"


def hash_parcels(batch: pa.RecordBatch, rows: np.ndarray, at: np.ndarray, hashes: np.ndarray, spread: np.ndarray,
                 count: int) -> Iterator[pa.RecordBatch]:
    """Send hashes and their places to ``count`` buckets, chosen by ``spread``. A hash of 0 stands
    for a place that is known to repeat; there are always two of them or more."""
    if not len(hashes):
        return
    _, first, inverse, uses = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    first.sort()
    known = np.flatnonzero(uses[inverse] > 1)
    bucket = (spread % np.uint64(count)).astype(np.int64)
    for use, sent, to in ((first, hashes[first], bucket[first]),
                          (known, np.zeros(len(known), np.uint64), np.full(len(known), bucket[-1]))):
        if len(use):
            yield parcels(to, ["hash", *KEY, "at"], [sent.view(np.int64), *owners(batch, rows[use]), at[use].astype(np.int32)])


def repeated_places(hashes: DataFrame) -> DataFrame:
    """Places (doc_id, text_id, at) of the hashes that occur more than once, in lists."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in buckets(batches):
            _, inverse, uses = np.unique(found["hash"].to_numpy(), return_inverse=True, return_counts=True)
            use = pa.array(np.flatnonzero(uses[inverse] > 1))
            doc, text, at = (found[c].take(use) for c in (*KEY, "at"))
            runs = heads(*key_numbers([doc, text]))
            yield pa.RecordBatch.from_arrays([doc.take(pa.array(runs)), text.take(pa.array(runs)), lists(at, runs)], [*KEY, "at"])

    return gather(hashes).mapInArrow(run, "doc_id long, text_id long, at array<int>")


def with_places(docs: DataFrame, places: DataFrame, columns: list[str], how: str, *more: str) -> DataFrame:
    """``docs`` (``identified``, with ``more``) with the lists ``columns`` of all ``places`` of each."""
    listed = (places.groupBy(F.col("doc_id").alias("at_doc"), F.col("text_id").alias("at_text"))
              .agg(*[F.flatten(F.collect_list(c)).alias(c) for c in columns]))
    same = F.col("doc_id").eqNullSafe(F.col("at_doc")) & F.col("text_id").eqNullSafe(F.col("at_text"))
    return docs.join(listed, same, how).select(*KEY, "text", *more, *columns)


def place_lists(batch: pa.RecordBatch, first: int, count: int, *columns: str) -> tuple[np.ndarray, ...]:
    """The text and the values of the list ``columns`` of ``count`` rows from ``first`` on."""
    found = [batch.column(c).slice(first, count).fill_null([]) for c in columns]
    return np.repeat(np.arange(count), found[0].value_lengths().to_numpy()), *(x.flatten().to_numpy() for x in found)
