"""Reading the operational tables, extract-line tables and booking feed from a folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reads are lazy, so
filters and column selections later in a plan reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = (
    "actor", "actor_extract", "payment", "payment_tmp", "payment_stage", "payment_extract",
    "booking", "client", "hotel",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder`` as a DataFrame."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def one_table(folder: str, name: str) -> str:
    """A pattern that matches just the table's path. Streams take a plain path for a folder;
    by a pattern they read a table stored as one file as well."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def register_views(spark: SparkSession, folder: str, names=SOURCE_TABLES, prefix: str = "") -> None:
    """Register tables of ``folder`` as temporary views under their names."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(f"{prefix}{name}")
