"""Links between rows and the groups that links form, both at any group size.

``components`` labels the nodes of a link graph by alternating star steps, each a
grouped minimum and a join. ``link_within`` compares all members of a candidate group:
a large group is cut into blocks, and each pair of blocks is a task of bounded size
that returns one row per member, never one per pair.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import fresh_dir

BLOCK = 256


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read again: it cuts the lineage and
    survives lost executors."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _star(edges: DataFrame) -> DataFrame:
    """Link every neighbour ``b`` of a node ``a`` to the smallest of them and ``a``."""
    lowest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return edges.join(lowest, "a")


def _settled(edges: DataFrame) -> bool:
    """Whether each node ``a`` has one lower neighbour ``b``, which has none itself."""
    ends = edges.selectExpr("a", "1 as lower", "0 as higher").union(edges.selectExpr("b", "0", "1"))
    return ends.groupBy("a").agg(F.sum("lower").alias("lower"), F.max("higher").alias("higher")).where(
        "lower + higher > 1 and lower > 0").count() == 0


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph (a, b) with their smallest reachable node.

    Returns (node, component) for each node that is larger than its component's label; an
    empty graph gives no rows. Loops and repeated links do not matter.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = stored(edges, "links")
    while not _settled(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _star(large)
        edges = stored(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(small.select("a", F.col("low").alias("b"))).where("a > b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def link_within(members: DataFrame, similar: Callable[[pd.Series], np.ndarray]) -> DataFrame:
    """Find all links inside candidate groups.

    ``members`` has (group, node, copies, payload); ``similar`` gives the boolean matrix of
    linked payloads. Returns (node, links, root) rows: the copies of the nodes linked to
    ``node`` in one block pair, and the smallest node it is tied to there.
    """
    blocks = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 0")
    tiles = (members.join(blocks, "group")
             .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "node", "copies", "payload"))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        block, node = tile["block"].to_numpy(), tile["node"].to_numpy()
        links = similar(tile["payload"])
        if tile["low"].iat[0] != tile["high"].iat[0]:
            links &= block[:, None] != block[None, :]
        np.fill_diagonal(links, False)
        root = node.copy()
        while True:
            lower = np.minimum(root, np.where(links, root[None, :], root[:, None]).min(axis=1))
            if (lower == root).all():
                break
            root = lower
        return pd.DataFrame({"node": node, "links": links @ tile["copies"].to_numpy(), "root": root})

    return tiles.groupBy("group", "low", "high").applyInPandas(compare, "node long, links long, root long")
