"""Equi-joins for enrichment: inner lookups and the rows they drop."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _condition(left: DataFrame, right: DataFrame, keys: Sequence[str], null_keys_match: bool) -> Column:
    cond = None
    for k in keys:
        eq = left[k].eqNullSafe(right[k]) if null_keys_match else left[k] == right[k]
        cond = eq if cond is None else cond & eq
    return cond


def lookup_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                null_keys_match: bool = False) -> DataFrame:
    """Inner join on shared key columns, keeping the left's key columns once.

    Rows without a match are dropped and a key on several right rows yields one row
    each. With ``null_keys_match`` null keys match each other (in-memory frame
    semantics); otherwise a null key matches nothing and Spark filters null keys out
    before the shuffle. A non-key column present on both sides is refused, since the
    result could not name both. Output columns: the left's, then the right's
    non-key columns.
    """
    keys = list(keys)
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    if clash:
        raise ValueError(f"columns on both sides of the join: {sorted(clash)}; rename one side first")
    right_values = [c for c in right.columns if c not in keys]
    joined = left.join(right, _condition(left, right, keys, null_keys_match), "inner")
    return joined.select(*[left[c] for c in left.columns], *[right[c] for c in right_values])


def unmatched_flags(left: DataFrame, right: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """``left`` with a boolean column ``flag``: true when no right row has its key.

    A null key never matches. Implemented as a left join with the right's distinct
    keys (a grouped aggregation first, so a lookup table with repeated keys cannot
    multiply the left rows)."""
    keys = list(keys)
    right_keys = right.select(*keys).where(
        F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))).distinct() \
        .withColumn(f"_{flag}_hit", F.lit(True))
    joined = left.join(right_keys, keys, "left")
    return joined.withColumn(flag, F.col(f"_{flag}_hit").isNull()).drop(f"_{flag}_hit") \
        .select(*left.columns, flag)
