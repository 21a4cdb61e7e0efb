"""Near-duplicate texts by the Jaccard similarity of their five-word shingles.

MinHash bands propose groups: texts meet if all hash values of some band are equal. The
length of the bands follows from the threshold: the longest at which texts at the threshold
meet with the target recall. All texts of a group are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.arrays import BASE, gram_hashes, mix, run_hashes, slices, word_bounds
from quayside.llm.linking import components, link_within, stored
from quayside.sources.tables import read_table

SHINGLE = 5
THRESHOLD = 0.8
TREES = 32
FULL_DEPTH = 12
TARGET_RECALL = 0.999


def prefix_depth(threshold: float, trees: int = TREES, recall: float = TARGET_RECALL) -> int:
    """The longest prefix by which texts at the threshold still meet often enough."""
    depth = FULL_DEPTH
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < recall:
        depth -= 1
    return depth


def _shingles(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sorted distinct shingle hashes of consecutive texts, and where each text's begin; a
    text of one to four words is one shingle."""
    for texts in slices(column):
        starts, ends, first = word_bounds(texts)
        words = run_hashes(texts.data, starts, ends)
        grams = gram_hashes(words, SHINGLE)
        counts = np.diff(first)
        owner = np.repeat(np.arange(len(texts)), counts)
        whole = owner[:len(grams)] == owner[SHINGLE - 1:][:len(grams)]
        sizes = np.where(counts < SHINGLE, counts > 0, counts - SHINGLE + 1)
        bounds = np.r_[0, np.cumsum(sizes)]
        values, new = np.empty(bounds[-1], np.uint64), np.ones(bounds[-1], bool)
        values[np.repeat(counts >= SHINGLE, sizes)] = grams[whole]
        for i in np.flatnonzero((counts > 0) & (counts < SHINGLE)):
            values[bounds[i]] = gram_hashes(words[first[i]: first[i + 1]], int(counts[i]))[0]
        for i in np.flatnonzero(sizes > 1):
            values[bounds[i]: bounds[i + 1]].sort()
        new[1:] = values[1:] != values[:-1]
        new[bounds[:-1][sizes > 0]] = True
        yield texts.first, values[new], np.r_[0, np.cumsum(new)][bounds]


def _signatures(docs: DataFrame, depth: int) -> DataFrame:
    """Per text with a word: two hashes of its shingle set, and its prefix in each tree."""
    seeds = mix(np.arange(1, TREES * depth + 1, dtype=np.uint64) * BASE).view(np.uint32).reshape(-1, 2) | np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, bounds in _shingles(batch.column("text")):
                filled = np.flatnonzero(np.diff(bounds))
                if not len(filled):
                    continue
                cuts = bounds[filled]
                prefix = np.zeros((TREES, len(filled)), np.uint64)
                halves = values.astype(np.uint32)
                for k, (flip, factor) in enumerate(seeds):
                    low = np.minimum.reduceat((halves ^ flip) * factor, cuts)
                    prefix[k % TREES] = prefix[k % TREES] * BASE + low
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(first + filled)),
                    pa.array(np.add.reduceat(values, cuts).view(np.int64)),
                    pa.array(np.add.reduceat(mix(values ^ BASE), cuts).view(np.int64)),
                    pa.FixedSizeListArray.from_arrays(pa.array(mix(prefix).T.ravel().view(np.int64)), TREES)
                    .cast(pa.list_(pa.int64()))], ["doc_id", "set_a", "set_b", "prefixes"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, set_a long, set_b long, prefixes array<long>")


def _sets(docs: DataFrame) -> DataFrame:
    """``docs`` with their shingle sets as payload."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, bounds in _shingles(batch.column("text")):
                part = batch.slice(first, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("group"), part.column("node"), part.column("copies"),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))],
                    ["group", "node", "copies", "payload"])

    return docs.select("group", "node", "copies", "text").mapInArrow(
        run, "group long, node long, copies long, payload array<long>")


def _similar_sets(threshold: float):
    def similar(payload: pd.Series) -> np.ndarray:
        """Which shingle sets have a Jaccard similarity of at least the threshold."""
        sizes = payload.map(len).to_numpy()
        owner = np.repeat(np.arange(len(payload)), sizes)
        values, column, uses = np.unique(np.concatenate(payload.to_list()), return_inverse=True, return_counts=True)
        shared = uses > 1  # the others are in no intersection
        place = np.cumsum(shared) - 1
        keep = shared[column]
        owner, column = owner[keep], place[column[keep]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(payload), len(payload)), np.float32)
        for low in range(0, int(shared.sum()), 4096):
            part = slice(*np.searchsorted(column, (low, low + 4096)))
            use = np.zeros((len(payload), 4096), np.float32)
            use[owner[part], column[part] - low] = 1
            common += use @ use.T
        return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    return similar


def join_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Class and number of links of every document (doc_id, text).

    Two texts are linked if the Jaccard similarity of their sets of five-word shingles is
    at least ``threshold``. Returns one row per document: ``doc_id``, ``class_id`` (the
    smallest doc_id reachable by links, itself included), ``n_links`` (other documents
    linked directly, equal texts too) and ``kept`` (doc_id = class_id). A null or blank
    text has no shingles and no links. Rows without a doc_id have null results; other
    columns are ignored.
    """
    named = docs.select("doc_id", "text").where("doc_id is not null")
    signed = stored(_signatures(named, prefix_depth(threshold)), "signatures")
    sets = signed.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    members = stored(signed.select("doc_id", "set_a", "set_b").join(sets, ["set_a", "set_b"])
                     .select("doc_id", "node", "copies"), "members")
    nodes = signed.join(members.where("doc_id = node"), "doc_id").select(
        "node", F.explode("prefixes").alias("prefix"))  # each tree has its own hash values
    lowest = nodes.groupBy("prefix").agg(F.min("node").alias("low"), F.count("*").alias("n")).where("n > 1")
    met = components(nodes.join(lowest, "prefix").select(F.col("node").alias("a"), F.col("low").alias("b")))
    grouped = met.union(met.select("component", "component").distinct()).toDF("node", "group")
    copies = members.where("doc_id = node").select("node", "copies")
    payload = _sets(named.join(grouped.join(copies, "node"), named.doc_id == F.col("node")))
    links = stored(link_within(payload, _similar_sets(threshold)), "links")
    classes = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = (members.dropDuplicates(["doc_id"]).join(counted, "node", "left").join(classes, "node", "left")
             .select(F.col("doc_id").alias("id"), F.coalesce("component", "node").alias("class"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (docs.select("doc_id").join(found, F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", F.coalesce("class", "doc_id").alias("class_id"),
                    F.coalesce("links", F.lit(0)).cast("long").alias("n_links"))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the near-duplicate classes of the whole corpus."""
    return join_near_duplicates(read_table(spark, source_dir, "documents"))
