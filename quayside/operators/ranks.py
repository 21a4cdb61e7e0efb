"""Exact ranks within groups of any size.

A window over a group sorts the whole group in one task. Here rows are counted by value, and
the counts are summed over ever wider intervals of values, so that no window spans more than
a fixed number of rows however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Values, or intervals of values, that form the next wider interval (twice as many around zero).
SPAN = 100_000


def with_rank(rows: DataFrame, group: Sequence[str], value: str, name: str, span: int = SPAN) -> DataFrame:
    """``rows`` with column ``name``: 1 plus the number of rows of the group with a greater value.

    ``value`` is a decimal of up to 18 digits or a whole number. Equal values share a rank.
    Rows that lack the value or a group column have none."""
    kind = rows.schema[value].dataType
    digits, scale = (kind.precision, kind.scale) if isinstance(kind, T.DecimalType) else (18, 0)
    if digits > 18:
        raise ValueError(f"{value} has {digits} digits; at most 18 can be ranked")
    counts = (rows.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count("*").alias("_rows"))
              .withColumn("_0", (F.col(value) * 10 ** scale).cast("bigint")))
    levels = [counts]
    while span ** len(levels) < 10 ** digits:  # intervals of values, then intervals of those
        n = len(levels)
        levels[-1] = levels[-1].withColumn(f"_{n}", F.expr(f"_{n - 1} div {span}"))
        levels.append(levels[-1].groupBy(*group, f"_{n}").agg(F.sum("_rows").alias("_rows")))

    above = None  # rows with greater values than those of an interval
    for n in reversed(range(len(levels))):
        wider = [*group, f"_{n + 1}"] if above is not None else [*group]
        greater = Window.partitionBy(*wider).orderBy(F.desc(f"_{n}")).rowsBetween(Window.unboundedPreceding, -1)
        level = levels[n].withColumn("_above", F.coalesce(F.sum("_rows").over(greater), F.lit(0)))
        if above is not None:
            level = level.join(above, wider).withColumn("_above", F.col("_above") + F.col("_wider"))
        above = level.select(*group, f"_{n}", *([value] if n == 0 else []), F.col("_above").alias("_wider"))
    ranks = above.select(*group, value, (F.col("_wider") + 1).cast("int").alias(name))
    return rows.join(ranks, [*group, value], "left").select(*rows.columns, name)
