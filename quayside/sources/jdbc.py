"""Operational database access over JDBC.

Reads split a table into ranges of a numeric key so that every executor pulls its
own slice; Spark's JDBC reader makes the first and last ranges open-ended, so rows
outside the given bounds are still read exactly once. Timestamps are read without a
time zone. A caller's query becomes a derived table, which can be partitioned the
same way (the ``query`` option cannot).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table_in_ranges(spark: SparkSession, url: str, table: str, key: str,
                         lower: int, upper: int, partitions: int,
                         properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole table in ``partitions`` parallel ranges of ``key``."""
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest key, computed by the database (one row comes back)."""
    row = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                          properties=properties or {}).first()
    return int(row[0] or 0), int(row[1] or 0)


def read_query(spark: SparkSession, url: str, select_sql: str, column_names: list[str] | None = None,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Run a caller's SELECT in the database; optionally label the result columns by position."""
    df = spark.read.jdbc(url, f"({select_sql}) q", properties={"preferTimestampNTZ": "true",
                                                               **(properties or {})})
    return df.toDF(*column_names) if column_names else df


def replace_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Drop and recreate ``table`` in the database from the frame's rows and schema."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties or {})
