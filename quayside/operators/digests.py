"""Find where two copies of a keyed table differ, without joining them.

Each range of keys is summed up by a digest of its rows. Ranges with equal digests hold
equal rows; only the others need a closer look. Digests are taken first for wide ranges,
which every task can sum up before the shuffle in whatever order the rows come, and then
for narrow ones within the wide ranges that differ.

Digests add up 64-bit hashes, so two different sets of rows pass as equal about once in
2^64 comparisons.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys per range, from wide to narrow.
RANGE_WIDTHS = (1 << 20, 1 << 8)


def key_range(key: str, width: int) -> Column:
    """Number of the range of ``width`` consecutive integer keys that holds ``key``."""
    return F.floor(F.col(key) / F.lit(width)).cast("bigint")


def differing_ranges(left: DataFrame, right: DataFrame, key: str, width: int) -> DataFrame:
    """The key ranges (column ``key_range``) in which the two frames hold different rows.

    Both need the same columns and types. Rows count on one side as plus, on the other as
    minus, so equal ranges add up to zero in a single aggregation."""
    def signed(rows: DataFrame, sign: int) -> DataFrame:
        # a hash passes over nulls, so which columns are null is hashed too
        digest = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns])
        return rows.select(key_range(key, width).alias("key_range"), F.lit(sign).cast("bigint").alias("rows"), digest.alias("digest")).select(
            "key_range", "rows", (F.col("digest").bitwiseAND(0xFFFFFFFF) * sign).alias("low"),
            (F.shiftrightunsigned("digest", 32) * sign).alias("high"))  # halves add up without overflow

    sums = ("rows", "low", "high")
    return (signed(left, 1).union(signed(right, -1)).groupBy("key_range").agg(*[F.sum(c).alias(c) for c in sums])
            .where(reduce(or_, [F.col(c) != 0 for c in sums])).select("key_range"))


def within_ranges(rows: DataFrame, ranges: DataFrame, key: str, width: int) -> DataFrame:
    """The rows whose key lies in one of ``ranges``."""
    return rows.join(ranges, key_range(key, width) == F.col("key_range"), "left_semi")


def differing_parts(left: DataFrame, right: DataFrame, key: str, keep: Callable[[int, DataFrame], DataFrame],
                    widths: Sequence[int] = RANGE_WIDTHS) -> tuple[DataFrame, DataFrame]:
    """Both frames cut down to the key ranges in which they differ.

    ``keep(width, ranges)`` stores the ranges found at one width and returns them as stored,
    so that no digest is taken twice."""
    for width in widths:
        ranges = keep(width, differing_ranges(left, right, key, width))
        left, right = (within_ranges(side, ranges, key, width) for side in (left, right))
    return left, right
