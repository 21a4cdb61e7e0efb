"""Null-safe column comparison used by change detection and merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def differs(left: Column, right: Column) -> Column:
    """True when the values differ; two nulls are equal and a null differs from a value.

    Never null (SQL ``IS DISTINCT FROM``)."""
    return ~left.eqNullSafe(right)


def first_difference(diff_flags: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first column whose flag is true, in the given order, else null."""
    out = F.lit(None).cast("string")
    for name, flag in reversed(diff_flags):
        out = F.when(flag, F.lit(name)).otherwise(out)
    return out


def count_true(flags: Sequence[Column]) -> Column:
    """How many of the (never null) flags are true, as an int."""
    total = F.lit(0)
    for flag in flags:
        total = total + flag.cast("int")
    return total.cast("int")
