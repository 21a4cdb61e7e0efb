"""Load checks: not-null, primary key, types and lengths, as distributed reports.

The inputs are extract *lines*: one row per CSV data line with every field as text,
plus line metadata (batch, file, line number). The same functions serve a CSV file
read by position as text. Each report is a single scan (violations become an array
per line that is exploded), and the key check is a grouped count with map-side
partial aggregation, so a key repeated on a third of all lines still spreads its
counting over every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.parsing import Converted, convert
from quayside.spec import TableSpec

LINE_COLUMNS = ("batch_id", "file_id", "line_no")


def converted(spec: TableSpec, column: str, text: Column | None = None) -> Converted:
    """The typed value and violated rule of one text column under ``spec``."""
    return convert(F.col(column) if text is None else text, spec.type_of(column),
                   spec.max_lengths.get(column))


def value_col(column: str) -> str:
    return f"_v_{column}"


def rule_col(column: str) -> str:
    return f"_r_{column}"


def parse(lines: DataFrame, spec: TableSpec, keep: Sequence[str] = (),
          columns: Sequence[str] | None = None) -> DataFrame:
    """Lines with, for each spec column, its text as written plus ``_v_<column>`` (the
    typed value) and ``_r_<column>`` (the violated rule), computed once per line so
    later checks reference columns instead of re-deriving them."""
    columns = list(spec.columns if columns is None else columns)
    parsed = []
    for c in columns:
        conv = converted(spec, c)
        parsed += [conv.value.alias(value_col(c)), conv.rule.alias(rule_col(c))]
    texts = [c for c in spec.columns if c not in keep]
    return lines.select(*keep, *texts, *parsed)


def _explode_nonnull(items: list[Column]) -> Column:
    return F.explode(F.array_compact(F.array(*items)))


def null_violations(lines: DataFrame, spec: TableSpec,
                    line_columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """One row per line and required column whose field is null.

    The empty string is a value, not a null."""
    hits = [F.when(F.col(c).isNull(), F.lit(c)) for c in spec.not_null]
    return lines.select(*line_columns, _explode_nonnull(hits).alias("column_name"))


def type_violations(lines: DataFrame, spec: TableSpec,
                    line_columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """One row per non-null field whose text breaks its column's rule, with the rule
    ('syntax', 'range' or 'length') and the text as written."""
    parsed = parse(lines, spec, keep=line_columns)
    hits = [F.when(F.col(rule_col(c)).isNotNull(),
                   F.struct(F.lit(c).alias("column_name"), F.col(rule_col(c)).alias("rule"),
                            F.col(c).alias("value")))
            for c in spec.columns]
    return (parsed.select(*line_columns, _explode_nonnull(hits).alias("v"))
            .select(*line_columns, "v.column_name", "v.rule", "v.value"))


def _keys_usable(keys: Sequence[str]) -> Column:
    out = F.lit(True)
    for k in keys:
        out = out & F.col(k).isNotNull()
    return out


def duplicate_keys(lines: DataFrame, spec: TableSpec, batch_column: str = "batch_id") -> DataFrame:
    """One row per batch and key found on two or more lines of that batch.

    Only keys whose text converts cleanly take part, compared as typed values;
    repeated identical lines count as repeats."""
    keys = list(spec.keys)
    return (lines.select(batch_column, *[converted(spec, k).value.alias(k) for k in keys])
            .where(_keys_usable(keys))
            .groupBy(batch_column, *keys)
            .agg(F.count(F.lit(1)).alias("lines"))
            .where(F.col("lines") >= 2))


def _other_violation(spec: TableSpec) -> Column:
    """True when a parsed line has a null in a required column or any type violation."""
    out = F.lit(False)
    for c in spec.not_null:
        out = out | F.col(c).isNull()
    for c in spec.columns:
        out = out | F.col(rule_col(c)).isNotNull()
    return out


def flag_lines(lines: DataFrame, spec: TableSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Lines typed once: the ``keep`` columns, every spec column as its typed value, and
    ``_bad`` — true when the line has a null in a required column or any type
    violation. The repeated-key part of the verdict needs all lines of a batch and is
    added by :func:`audit_flagged`."""
    parsed = parse(lines, spec, keep=keep)
    return parsed.select(*keep, *[F.col(value_col(c)).cast(spec.type_of(c)).alias(c) for c in spec.columns],
                         _other_violation(spec).alias("_bad"))


def audit_flagged(flagged: DataFrame, spec: TableSpec, batch_column: str = "batch_id") -> DataFrame:
    """The load audit of flagged lines (see :func:`flag_lines`), per batch.

    Two aggregations and no join: first per (batch, key) — lines with an unusable
    key share a null key — counting lines and otherwise-bad lines, then per batch,
    where a repeated key makes all of its lines bad."""
    keys = list(spec.keys)
    per_key = (flagged.groupBy(batch_column, *keys)
               .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("_bad").cast("int")).alias("_m")))
    bad = F.when(_keys_usable(keys) & (F.col("_n") >= 2), F.col("_n")).otherwise(F.col("_m"))
    return (per_key.groupBy(batch_column)
            .agg(F.sum("_n").cast("bigint").alias("lines"), F.sum(bad).cast("bigint").alias("bad_lines"))
            .select(F.col(batch_column), "lines", "bad_lines",
                    (F.col("bad_lines") == 0).alias("accepted"),
                    F.when(F.col("bad_lines") == 0, F.col("lines")).otherwise(F.lit(0))
                    .cast("bigint").alias("rows_loaded")))


def load_audit(lines: DataFrame, spec: TableSpec, batch_column: str = "batch_id") -> DataFrame:
    """Per batch: lines, bad lines, whether the load accepts it, and rows loaded.

    A line is bad when it has a null or type violation or its key is repeated in
    its batch; one bad line rejects the batch."""
    keys = list(spec.keys)
    flagged = flag_lines(lines, spec, keep=[batch_column]).select(batch_column, *keys, "_bad")
    return audit_flagged(flagged, spec, batch_column)


def quarantine(lines: DataFrame, spec: TableSpec, batch_column: str = "batch_id",
               line_columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Type every line and give each its sorted distinct 'column:rule' reasons.

    Good lines carry typed values; quarantined lines carry nulls in the typed columns.
    The repeated-key flag comes from a join with the (usually small) set of repeated
    keys; adaptive execution broadcasts that set when it is small and splits skewed
    partitions when it is not.
    """
    keys = list(spec.keys)
    parsed = parse(lines, spec, keep=line_columns)
    reason_items = [F.when(F.col(c).isNull(), F.lit(f"{c}:null")) for c in spec.not_null]
    reason_items += [F.when(F.col(rule_col(c)).isNotNull(), F.concat(F.lit(f"{c}:"), F.col(rule_col(c))))
                     for c in spec.columns]
    base = parsed.select(*line_columns, *[F.col(value_col(c)).alias(c) for c in spec.columns],
                         F.array_compact(F.array(*reason_items)).alias("_reasons"))
    repeated = (duplicate_keys(lines, spec, batch_column)
                .select(batch_column, *keys, F.lit(True).alias("_repeated")))
    joined = base.join(repeated, on=[batch_column, *keys], how="left")
    dup_reason = F.array(*[F.lit(f"{k}:duplicate_key") for k in keys])
    reasons = F.array_sort(F.array_distinct(F.when(F.col("_repeated"), F.concat("_reasons", dup_reason))
                                            .otherwise(F.col("_reasons"))))
    flagged = joined.withColumn("reasons", reasons).withColumn("quarantined", F.size("reasons") > 0)
    keep = ~F.col("quarantined")
    return flagged.select(*line_columns,
                          *[F.when(keep, F.col(c)).cast(spec.type_of(c)).alias(c) for c in spec.columns],
                          "quarantined", "reasons")


def typed_rows(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """The typed columns of lines known to be good (after an accepted audit)."""
    return lines.select(*[converted(spec, c).value.cast(spec.type_of(c)).alias(c) for c in spec.columns])


def key_report(df: DataFrame, keys: Sequence[str]) -> dict[str, int]:
    """Rows, null keys and repeated keys of a typed frame, in one aggregation pass."""
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    row = per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
                      F.coalesce(F.sum(F.when(any_null, F.col("_n"))), F.lit(0)).alias("null_keys"),
                      F.count_if(~any_null & (F.col("_n") > 1)).alias("repeated_keys")).first()
    return {"rows": int(row["rows"]), "null_keys": int(row["null_keys"]),
            "repeated_keys": int(row["repeated_keys"])}


def require_unique_keys(df: DataFrame, keys: Sequence[str], table: str) -> int:
    """Raise LoadRejected when ``df`` has null or repeated keys; return its row count."""
    from quayside.warehouse import LoadRejected

    report = key_report(df, keys)
    bad = {k: v for k, v in report.items() if k != "rows" and v}
    if bad:
        raise LoadRejected(table, bad)
    return report["rows"]


def constraint_violations(df: DataFrame, spec: TableSpec) -> dict[str, int]:
    """Counts of NOT NULL violations per column on a typed frame (one pass)."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in spec.not_null]).first()
    return {c: int(row[c]) for c in spec.not_null}
