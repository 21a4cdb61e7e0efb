"""Compare a Spark result with the same question asked of DuckDB, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from quayside.sources.tables import SOURCE_TABLES


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value != 0 else decimal.Decimal(0)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


# DuckDB type names and the Spark types they correspond to.
DUCKDB_TO_SPARK = {
    "BIGINT": "bigint", "INTEGER": "int", "SMALLINT": "smallint", "DOUBLE": "double", "BOOLEAN": "boolean",
    "VARCHAR": "string", "DATE": "date", "TIMESTAMP": "timestamp_ntz", "VARCHAR[]": "array<string>",
}


def _spark_type(duck_type: str) -> str:
    text = str(duck_type)
    if text.startswith("DECIMAL"):
        return text.lower().replace(" ", "")
    return DUCKDB_TO_SPARK.get(text, text)


def duckdb_result(sql: str, source_dir: str) -> tuple[list[str], list[str], Counter]:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    rel = con.sql(sql)
    columns = list(rel.columns)
    types = [_spark_type(t) for t in rel.types]
    rows = Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())
    con.close()
    return columns, types, rows


def spark_result(df) -> tuple[list[str], list[str], Counter]:
    return (list(df.columns), [f.dataType.simpleString() for f in df.schema.fields],
            Counter(tuple(_norm(v) for v in row) for row in df.collect()))


def differences(df, sql: str, source_dir: str, limit: int = 5) -> str | None:
    """None when equal (names, types and rows as a multiset); else what differs."""
    s_cols, s_types, s_rows = spark_result(df)
    d_cols, d_types, d_rows = duckdb_result(sql, source_dir)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    if s_types != d_types:
        return f"types differ: spark {s_types} vs sql {d_types}"
    if s_rows == d_rows:
        return None
    only_s = list((s_rows - d_rows).elements())[:limit]
    only_d = list((d_rows - s_rows).elements())[:limit]
    return (f"rows differ: spark {sum(s_rows.values())} vs sql {sum(d_rows.values())}; "
            f"only in spark {only_s}; only in sql {only_d}")
