"""Near-duplicate embeddings: Euclidean p-stable hashing, then exact cosines.

Random projections of the normalised vectors are cut into cells of fixed width. Only
vectors of one label that share a cell of some table are compared, in double precision, cell
by cell. A pair that meets in several tables counts in the first of them. Cells of different
tables that hold the same vectors are one group, so that copies are not compared again and again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.arrays import BASE, mix
from quayside.llm.linking import components, link_within, stored
from quayside.sources.tables import read_table

COSINE = 0.98
TABLES = 64
PROJECTIONS = 24
WIDTH = 2.0


def _matrix(vectors: list | np.ndarray) -> np.ndarray:
    vectors = np.array(vectors, np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares of extreme values would overflow
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _cells(vectors: DataFrame) -> DataFrame:
    """One cell number per table for each vector. It takes in the table, the label and the
    vector's length, so only vectors that may be linked meet."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["embedding"].map(len)):
                draw = np.random.default_rng(size)
                planes = draw.normal(size=(size, TABLES * PROJECTIONS))
                shifts = draw.uniform(0, WIDTH, TABLES * PROJECTIONS)
                for at in range(0, len(part), 1024):
                    rows = part.iloc[at: at + 1024]
                    steps = np.floor((_matrix(rows["embedding"].to_list()) @ planes + shifts) / WIDTH).astype(np.int64)
                    labels = rows["label"].to_numpy().astype(np.uint64)
                    cells = mix(labels * BASE + np.uint64(size))[:, None] + np.arange(TABLES, dtype=np.uint64)
                    for k in range(PROJECTIONS):
                        cells = cells * BASE + steps[:, k::PROJECTIONS].astype(np.uint64)
                    yield pd.DataFrame({"node": rows["vec_id"], "cells": list(mix(cells).view(np.int64))})

    return vectors.select("vec_id", "label", "embedding").mapInPandas(
        run, "node long, cells array<long>")


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links and components of embeddings (vec_id, embedding, label).

    Two vectors are linked if their labels are equal and not null and their cosine is at
    least ``cosine``. Vectors that are null, empty or zero, or that hold a null, infinite or
    NaN component, link with nothing. Returns per row: ``vec_id``, ``n_links``,
    ``component_id`` (smallest vec_id reachable by links) and ``kept``. Other columns are
    ignored; rows without a vec_id link with nothing.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
                           & F.exists("embedding", lambda x: x != 0)).select(
        "vec_id", "label", "embedding", F.xxhash64("label", "embedding").alias("key_a"),
        F.xxhash64(F.lit(1), "label", "embedding").alias("key_b"))
    keys = ["key_a", "key_b"]  # 128 bits stand for a vector where only its number is asked for
    whole = stored(usable.groupBy("label", "embedding", *keys).agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    members = usable.select("vec_id", *keys).join(whole.select("node", "copies", *keys), keys)
    cells = stored(_cells(whole.select(F.col("node").alias("vec_id"), "label", "embedding")), "cells")
    met = cells.select("node", F.posexplode("cells").alias("table", "cell"))
    alike = (met.groupBy("cell").agg(F.min("node").alias("low"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("nodes"),
                                     F.min("table").alias("table")).where("n > 1"))
    groups = (alike.groupBy("low", "n", "nodes").agg(F.min(F.struct("table", "cell")).alias("first"))
              .select(F.col("first.cell").alias("group"), F.col("first.table").alias("nth")))
    inside = met.join(groups, F.col("cell") == F.col("group")).select("node", "group", "nth")
    # a vector's payload: the number of the group's table, its cell in each table, its components
    short = F.transform("cells", lambda c: c.bitwiseAND((1 << 52) - 1).cast("double"))
    payload = inside.join(cells.join(whole, "node"), "node").select("group", "node", "copies", F.concat(
        F.array(F.col("nth").cast("double")), short, F.col("embedding").cast("array<double>")).alias("payload"))

    def similar(payload: pd.Series) -> np.ndarray:
        rows = np.array(payload.to_list())  # a cell's vectors are of one length
        unit, cells = _matrix(rows[:, TABLES + 1:]), rows[:, 1: TABLES + 1]
        links = unit @ unit.T >= cosine
        one, other = np.nonzero(np.triu(links, 1))
        for at in range(0, len(one), 1 << 14):
            a, b = one[at: at + (1 << 14)], other[at: at + (1 << 14)]
            seen = (cells[a] == cells[b]).argmax(axis=1) != rows[0, 0]
            links[a[seen], b[seen]] = links[b[seen], a[seen]] = False
        return links

    links = stored(link_within(payload, similar), "links")
    tied = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = (members.join(counted, "node", "left").join(tied, "node", "left").groupBy(F.col("vec_id").alias("id"))
             .agg(F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                  F.min(F.coalesce("component", "node")).alias("component")))
    return (vectors.select("vec_id").join(found, F.col("vec_id") == F.col("id"), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the near-duplicate components of all embeddings."""
    return link_vectors(read_table(spark, source_dir, "embeddings"))
