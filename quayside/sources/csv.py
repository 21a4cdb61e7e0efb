"""Headed CSV in the source database's dialect: writers and readers.

The dialect doubles embedded quotes, keeps surrounding whitespace, allows quoted
newlines, writes a null as an empty field and the empty string as ``""``, and keeps
timestamps to the microsecond. Spark's defaults differ on each point (backslash
escapes, trimming on write, millisecond timestamps, ``""`` read as null), so these
presets set every option explicitly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Read-side stand-in for null text, random so that no data holds it: with it, a quoted
# empty field reads as the empty string while an unquoted one still reads as null.
NULL_SENTINEL = f"null-{uuid.uuid4().hex}"

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}

READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_SENTINEL,
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headed CSV parts under ``path`` (a folder), replacing it by default.

    A frame of one column cannot tell a null row from an empty line in CSV, so such
    a frame with nulls is refused rather than written lossily."""
    if len(df.columns) == 1 and df.where(df[df.columns[0]].isNull()).limit(1).count():
        raise ValueError("a one-column frame with nulls cannot be written losslessly as CSV")
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv_by_position(spark: SparkSession, path: str, schema: T.StructType,
                         multi_line: bool = True, mode: str = "FAILFAST") -> DataFrame:
    """Read headed CSV binding columns by position to ``schema`` (the header is skipped,
    not matched). ``multi_line`` allows quoted newlines; such files are read whole per
    file rather than split."""
    return (spark.read.schema(schema).options(**READ_OPTIONS)
            .option("multiLine", str(multi_line).lower())
            .option("enforceSchema", "true")
            .option("mode", mode)
            .csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: list[str], multi_line: bool = True) -> DataFrame:
    """Read headed CSV by position with every field as text (for checked loads)."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return read_csv_by_position(spark, path, schema, multi_line=multi_line)


def inferred_types(schema: T.StructType) -> dict[str, T.DataType]:
    """The types that columns of these types have after a trip through text: whole numbers
    are bigint, decimals double. Used as ``overrides``, they also hold where a column's text
    would suggest another type, or is missing altogether."""
    kinds = {T.ByteType: T.LongType(), T.ShortType: T.LongType(), T.IntegerType: T.LongType(), T.DecimalType: T.DoubleType()}
    return {f.name: kinds.get(type(f.dataType), f.dataType) for f in schema.fields}


def _widen(data_type: T.DataType) -> T.DataType:
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType)):
        return T.LongType()
    if isinstance(data_type, T.TimestampType):
        return T.TimestampNTZType()
    return data_type


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = True,
                      overrides: dict[str, T.DataType] | None = None) -> DataFrame:
    """Read headed CSV taking names from the header and types from the content.

    Integers widen to bigint and timestamps are read without a time zone. One pass
    infers the schema; the read then uses the adjusted schema, so a timestamp is
    parsed straight into ``timestamp_ntz`` and never shifted by a zone. ``overrides``
    pins the type of named columns."""
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower())
    inferred = reader.option("inferSchema", "true").csv(path).schema
    fields = [T.StructField(f.name, (overrides or {}).get(f.name, _widen(f.dataType)), True)
              for f in inferred.fields]
    return (spark.read.schema(T.StructType(fields)).options(**READ_OPTIONS)
            .option("multiLine", str(multi_line).lower()).option("mode", "FAILFAST").csv(path))
