"""Keyed merges of a source batch into a target table, as pure DataFrame functions.

Two update modes:

* ``"all"`` sets every non-key column of a matched key to the source value: the
  state the database merge converges to.
* ``"first_diff"`` reproduces one run of the database merge, whose ordered
  ``WHEN MATCHED AND t.c IS DISTINCT FROM s.c THEN UPDATE SET c = s.c`` clauses fire
  only the first true clause per row: of the non-key columns, compared in table
  order with nulls equal, only the first differing one takes the source value. All
  guards are built from the original target values in one projection, so a later
  column is never compared against an already updated one.

Keys are never updated. ``mirror`` also deletes target keys the source lacks;
``upsert`` never deletes. Callers reject sources with null or repeated keys first
(:func:`quayside.operators.checks.require_unique_keys`), because a join multiplies
repeated keys silently.

Physical plans: ``mirror`` joins the source to the target (left join, source
side kept). ``upsert`` with ``"all"`` is an anti join of the target against the
source keys plus the source, so Spark can broadcast the source and never shuffle the
target. ``upsert`` with ``"first_diff"`` needs matched target rows: when the source
is known to be small it is a broadcast left join plus an anti join against the
(small) matched keys; otherwise one shuffled full outer join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.compare import count_true, differs, first_difference

UPDATE_MODES = ("all", "first_diff")


def _check_mode(update: str) -> None:
    if update not in UPDATE_MODES:
        raise ValueError(f"update must be one of {UPDATE_MODES}, got {update!r}")


def _value_columns(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None) -> list[str]:
    return list(columns) if columns is not None else [c for c in df.columns if c not in keys]


def _side(df: DataFrame, prefix: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Prefix every column (keys included) and add a presence flag ``{prefix}present``."""
    return df.select(*[F.col(k).alias(f"{prefix}{k}") for k in keys],
                     *[F.col(c).alias(f"{prefix}{c}") for c in columns],
                     F.lit(True).alias(f"{prefix}present"))


def _on(keys: Sequence[str], left: str = "s_", right: str = "t_") -> Column:
    cond = None
    for k in keys:
        eq = F.col(f"{left}{k}") == F.col(f"{right}{k}")
        cond = eq if cond is None else cond & eq
    return cond


def _diff_flags(columns: Sequence[str]) -> list[tuple[str, Column]]:
    return [(c, differs(F.col(f"t_{c}"), F.col(f"s_{c}"))) for c in columns]


def first_diff_values(columns: Sequence[str]) -> list[Column]:
    """Per column: the source value if it is the first differing column, else the target
    value. Reads only the original ``t_``/``s_`` columns."""
    out = []
    earlier_equal = F.lit(True)
    for c, flag in _diff_flags(columns):
        out.append(F.when(earlier_equal & flag, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        earlier_equal = earlier_equal & ~flag
    return out


def align(target: DataFrame, source: DataFrame, keys: Sequence[str],
          columns: Sequence[str] | None = None) -> DataFrame:
    """Full outer join by key: the key (from whichever side has it), presence flags
    ``in_source`` and ``in_target``, and both sides' values as ``s_*`` and ``t_*``."""
    columns = _value_columns(source, keys, columns)
    s = _side(source, "s_", keys, columns)
    t = _side(target, "t_", keys, columns)
    joined = s.join(t, _on(keys), "full_outer")
    return joined.select(
        *[F.coalesce(F.col(f"s_{k}"), F.col(f"t_{k}")).alias(k) for k in keys],
        F.col("s_present").isNotNull().alias("in_source"),
        F.col("t_present").isNotNull().alias("in_target"),
        *[F.col(f"s_{c}") for c in columns],
        *[F.col(f"t_{c}") for c in columns])


def classify(target: DataFrame, source: DataFrame, keys: Sequence[str],
             columns: Sequence[str] | None = None, deletes: bool = True) -> DataFrame:
    """One outcome per key: 'insert', 'delete' (or 'keep' when ``deletes`` is False),
    'update' or 'unchanged', with the first changed column and the number of changed
    columns (0 unless the key is on both sides)."""
    columns = _value_columns(source, keys, columns)
    aligned = align(target, source, keys, columns)
    flags = _diff_flags(columns)
    both = F.col("in_source") & F.col("in_target")
    changed = F.when(both, count_true([f for _, f in flags])).otherwise(F.lit(0))
    outcome = (F.when(~F.col("in_target"), F.lit("insert"))
               .when(~F.col("in_source"), F.lit("delete" if deletes else "keep"))
               .when(changed > 0, F.lit("update"))
               .otherwise(F.lit("unchanged")))
    return aligned.select(*keys, outcome.alias("outcome"),
                          F.when(both, first_difference(flags)).alias("first_changed"),
                          changed.cast("int").alias("changed_columns"))


def changed_columns(target: DataFrame, source: DataFrame, keys: Sequence[str],
                    columns: Sequence[str] | None = None) -> DataFrame:
    """For keys on both sides: one ``<column>_changed`` flag per non-key column."""
    columns = _value_columns(source, keys, columns)
    joined = _side(source, "s_", keys, columns).join(_side(target, "t_", keys, columns), _on(keys), "inner")
    return joined.select(*[F.col(f"t_{k}").alias(k) for k in keys],
                         *[flag.alias(f"{c}_changed") for c, flag in _diff_flags(columns)])


def first_diff_updates(target: DataFrame, source: DataFrame, keys: Sequence[str],
                       columns: Sequence[str] | None = None) -> DataFrame:
    """Matched keys whose rows differ, as they stand after one first-difference update,
    with ``updated_column`` naming the column that changed."""
    columns = _value_columns(source, keys, columns)
    joined = _side(source, "s_", keys, columns).join(_side(target, "t_", keys, columns), _on(keys), "inner")
    flags = _diff_flags(columns)
    any_diff = F.lit(False)
    for _, f in flags:
        any_diff = any_diff | f
    return joined.where(any_diff).select(*[F.col(f"t_{k}").alias(k) for k in keys],
                                         *first_diff_values(columns),
                                         first_difference(flags).alias("updated_column"))


def merge_inserts(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is not in the target."""
    return source.join(target.select(*keys), list(keys), "left_anti")


def merge_deletes(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not in the source: what a mirror removes."""
    return target.join(source.select(*keys), list(keys), "left_anti")


def mirror(target: DataFrame, source: DataFrame, keys: Sequence[str],
           columns: Sequence[str] | None = None, update: str = "all") -> DataFrame:
    """The target made to mirror the source: source-only keys inserted, target-only keys
    deleted, matched keys updated by ``update``. An empty source gives an empty table."""
    _check_mode(update)
    columns = _value_columns(source, keys, columns)
    if update == "all":
        return source.select(*keys, *columns)
    joined = _side(source, "s_", keys, columns).join(_side(target, "t_", keys, columns), _on(keys), "left")
    matched = F.col("t_present").isNotNull()
    values = []
    for c, value in zip(columns, first_diff_values(columns)):
        values.append(F.when(matched, value).otherwise(F.col(f"s_{c}")).alias(c))
    return joined.select(*[F.col(f"s_{k}").alias(k) for k in keys], *values)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           columns: Sequence[str] | None = None, update: str = "all") -> DataFrame:
    """Source rows inserted or applied to matched keys by ``update``; target-only keys
    kept. Never deletes. Spark picks the join strategy from the sizes it measures."""
    _check_mode(update)
    columns = _value_columns(source, keys, columns)
    keys = list(keys)
    if update == "all":
        src = source.select(*keys, *columns)
        kept = target.select(*keys, *columns).join(src.select(*keys), keys, "left_anti")
        return kept.unionByName(src)
    s = _side(source, "s_", keys, columns)
    t = _side(target, "t_", keys, columns)
    joined = s.join(t, _on(keys), "full_outer")
    in_s, in_t = F.col("s_present").isNotNull(), F.col("t_present").isNotNull()
    values = [F.when(in_s & in_t, v).when(in_s, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c)
              for c, v in zip(columns, first_diff_values(columns))]
    return joined.select(*[F.coalesce(F.col(f"s_{k}"), F.col(f"t_{k}")).alias(k) for k in keys], *values)


def upsert_logged(target: DataFrame, source: DataFrame, keys: Sequence[str],
                  columns: Sequence[str] | None = None, update: str = "all") -> DataFrame:
    """The rows of :func:`upsert` with what became of each: ``_change`` is 'insert', 'update' or
    null (left as it was), and ``_old_<column>`` holds an updated row's values before."""
    _check_mode(update)
    columns = _value_columns(source, keys, columns)
    aligned = align(target, source, keys, columns)
    both = F.col("in_source") & F.col("in_target")
    updated = both & reduce(or_, [flag for _, flag in _diff_flags(columns)], F.lit(False))
    matched = first_diff_values(columns) if update == "first_diff" else [F.col(f"s_{c}") for c in columns]
    return aligned.select(
        *keys,
        *[F.when(both, v).when(F.col("in_source"), F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c)
          for c, v in zip(columns, matched)],
        F.when(~F.col("in_target"), "insert").when(updated, "update").alias("_change"),
        *[F.when(updated, F.col(f"t_{c}")).alias(f"_old_{c}") for c in columns])


def upsert_with_passes(target: DataFrame, source: DataFrame, keys: Sequence[str],
                       columns: Sequence[str] | None = None) -> DataFrame:
    """The fixpoint of repeated first-difference upserts, with the passes each row needed.

    Each pass fixes exactly one differing column of a matched row and never creates a
    new difference (the source does not change), so a row needs one pass per
    differing column, an inserted key one pass, and a target-only key none; the
    fixpoint equals the ``"all"`` upsert. That closed form replaces the repeated
    passes: one shuffled join instead of up to ``len(columns) + 1`` table rewrites.
    """
    columns = _value_columns(source, keys, columns)
    aligned = align(target, source, keys, columns)
    flags = [f for _, f in _diff_flags(columns)]
    in_s, in_t = F.col("in_source"), F.col("in_target")
    passes = (F.when(in_s & in_t, count_true(flags)).when(in_s, F.lit(1)).otherwise(F.lit(0)))
    return aligned.select(*keys,
                          *[F.when(in_s, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in columns],
                          passes.cast("int").alias("passes"))


def key_buckets(source: DataFrame, bucket: Column) -> list[int]:
    """Distinct buckets of the source's keys (at most one row per bucket comes back)."""
    return sorted(int(r[0]) for r in source.select(bucket.alias("_b")).distinct().collect())


def upsert_buckets(target: DataFrame, source: DataFrame, keys: Sequence[str], bucket_column: str,
                   bucket: Column, columns: Sequence[str] | None = None, update: str = "all",
                   logged: bool = False) -> DataFrame:
    """The upsert restricted to the key buckets the source touches (:func:`upsert_logged` if ``logged``).

    ``target`` is partitioned by ``bucket_column`` (a function ``bucket`` of the key,
    so a key never changes bucket). Only the touched buckets are read — the filter
    prunes the other partitions — and the result holds exactly those buckets' new
    rows, ready to replace them. Buckets the source does not touch are unchanged by
    an upsert, which never deletes."""
    columns = _value_columns(source, keys, columns)
    touched = key_buckets(source, bucket)
    old = target.where(F.col(bucket_column).isin(touched)).select(*keys, *columns)
    merged = (upsert_logged if logged else upsert)(old, source.select(*keys, *columns), keys, columns, update)
    return merged.withColumn(bucket_column, bucket)
