"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents are dealt into groups of bounded size by a hash, and each group is packed on its
own, longest piece first. A piece goes where it leaves the least room. Where it fits
nowhere, a new bin opens in the size that costs least for each token it can still be
filled with. At the end each bin shrinks to the smallest permitted length that holds it.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.tables import read_table

CAPACITIES = (2048, 4096, 8192, 16384)
# What a sequence costs, in tokens: its own, a fixed part, and attention by the square.
BIN_COST = 64
ATTENTION = 1 << 16
GROUP_ROWS = 50_000


def pack(lengths: np.ndarray, capacities: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each piece, and the length of each bin. Pieces of equal length keep
    their order; none may be longer than the largest capacity."""
    order = np.argsort(-lengths, kind="stable")
    ascending = np.sort(lengths)
    totals = np.r_[0, np.cumsum(ascending)]
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[tuple[int, int]] = []  # free room and number of each bin, in order
    used: list[int] = []
    for rank, piece in enumerate(order):
        size = int(lengths[piece])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, target = room.pop(at)
        else:
            later = len(lengths) - rank - 1  # pieces still to come are the smallest ones
            def price(capacity: int) -> float:
                filling = totals[min(later, int(np.searchsorted(ascending, capacity - size, "right")))]
                return (capacity + capacity ** 2 / ATTENTION + BIN_COST) / min(capacity, size + int(filling))
            free = min((c for c in capacities if c >= size), key=price)
            target = len(used)
            used.append(0)
        bins[piece], offsets[piece] = target, used[target]
        used[target] += size
        if free > size:
            insort(room, (free - size, target))
    filled = np.array(used, np.int64)
    return bins, offsets, np.array(capacities)[np.searchsorted(capacities, filled)] if len(filled) else filled


def pack_documents(docs: DataFrame, length: str, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Pack documents (doc_id and the ``length`` column, in tokens) into sequences.

    Returns one row per piece: ``doc_id``, ``piece_start`` and ``piece_length`` in the document,
    the sequence (``bin_group``, ``bin``), its length ``bin_capacity`` and the piece's
    ``bin_offset``. Documents longer than the largest capacity are cut; their full pieces are
    sequences of their own. Every row counts, repeated ones and those without a doc_id too;
    a null or negative length is 0, and such a document still has its (empty) piece. Other
    columns are ignored.
    """
    capacities = tuple(sorted(capacities))
    groups = max(1, -(-docs.count() // GROUP_ROWS))
    sized = docs.select("doc_id", F.greatest(F.coalesce(F.col(length), F.lit(0)), F.lit(0)).cast("long").alias("size"))
    dealt = sized.withColumn("bin_group", F.pmod(F.xxhash64("doc_id", "size"), F.lit(groups)))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "size"], ignore_index=True)
        size, top = group["size"].to_numpy(), capacities[-1]
        full = size // top - ((size % top == 0) & (size > 0))
        bins, offsets, lengths = pack(size - full * top, capacities)
        row = np.repeat(np.arange(len(group)), full)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(full) - full, full)
        return pd.DataFrame({
            "doc_id": pd.concat([group["doc_id"], group["doc_id"].iloc[row]]).to_numpy(),
            "piece_start": np.r_[full * top, nth * top],
            "piece_length": np.r_[size - full * top, np.full(len(row), top)],
            "bin_group": group["bin_group"].iat[0],
            "bin": np.r_[bins, len(lengths) + np.arange(len(row))],
            "bin_capacity": np.r_[lengths[bins], np.full(len(row), top)],
            "bin_offset": np.r_[offsets, np.zeros(len(row), np.int64)]})

    return dealt.groupBy("bin_group").applyInPandas(
        run, "doc_id long, piece_start long, piece_length long, bin_group long, bin long, bin_capacity long, bin_offset long")


def byte_sequences(docs: DataFrame) -> DataFrame:
    """Pack texts for a byte-level model: a token for each UTF-8 byte and one for the end."""
    return pack_documents(docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("tokens")), "tokens")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack the whole corpus into sequences of permitted lengths."""
    return byte_sequences(read_table(spark, source_dir, "documents"))
