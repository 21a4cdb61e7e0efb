"""Take whole source tables into the warehouse by one general job.

Every table goes the same way: a headed CSV extract, a typed landing load with key checks,
then the stage table. A further table needs only its name, columns and key (a
:class:`TableSpec`); no code is written per table.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.operators.checks import require_unique_keys
from quayside.plans.common import table
from quayside.plans.loading import extract_csv
from quayside.sources.csv import read_csv_by_position
from quayside.spec import TableSpec
from quayside.warehouse import LoadRejected, Warehouse

# The business tables to take in, each with its key; order lines have none.
BUSINESS_TABLES = {
    "customer": ("c_custkey",), "supplier": ("s_suppkey",), "part": ("p_partkey",), "nation": ("n_nationkey",), "region": ("r_regionkey",),
    "orders": ("o_orderkey",), "lineitem": (), "events": ("event_id",), "client": ("client_id",), "hotel": ("hotel_id",)}


def take_table(warehouse: Warehouse, source: DataFrame, spec: TableSpec) -> bool:
    """Bring one table from its source to the stage; whether the load was accepted.

    A null or repeated key rejects the load whole: landing and stage then keep the rows they
    had, none if they are new. Readers see the old stage table or the new one, never a part."""
    landing, stage = f"landing.{spec.name}", f"stage.{spec.name}"
    for name in (landing, stage):
        warehouse.create_table(name, spec.schema)
    extract_at, _ = extract_csv(warehouse, spec.name, source, spec)
    has_text = any(isinstance(f.dataType, T.StringType) for f in spec.schema)  # only text can hold line breaks
    typed = read_csv_by_position(warehouse.spark, extract_at, spec.schema, multi_line=has_text)
    try:
        rows = warehouse.publish(landing, typed, check=lambda written: spec.keys and require_unique_keys(written, spec.keys, landing))
    except LoadRejected:
        return False
    warehouse.publish(stage, rows)
    return True


def column_report(warehouse: Warehouse, spec: TableSpec, accepted: bool) -> DataFrame:
    """One row per column of a stage table: its rows, the column's nulls and its characters."""
    def characters(field: T.StructField):
        if not isinstance(field.dataType, T.StringType):
            return F.lit(None).cast("bigint")
        return F.coalesce(F.sum(F.length(field.name)), F.lit(0)).cast("bigint")

    counted = warehouse.table(f"stage.{spec.name}").agg(F.count("*").alias("rows"), F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.count_if(F.col(f.name).isNull()).alias("nulls"), characters(f).alias("characters"))
        for f in spec.schema]).alias("columns"))
    return counted.select("rows", F.inline("columns")).select(
        F.lit(spec.name).alias("table_name"), "column_name", F.lit(accepted).alias("accepted"), "rows", "nulls", "characters")


def take_tables(warehouse: Warehouse, sources: Iterable[tuple[DataFrame, TableSpec]]) -> DataFrame:
    """Take in each table, whatever becomes of the others; the report on all their columns."""
    return reduce(DataFrame.union, [column_report(warehouse, spec, take_table(warehouse, source, spec)) for source, spec in sources])


def warehouse_tables_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take the business tables into a new warehouse with the columns that their source has."""
    sources = {name: table(spark, source_dir, name) for name in BUSINESS_TABLES}
    return take_tables(Warehouse.fresh(spark, "warehouse-tables-load"),
                       [(rows, TableSpec(name, rows.schema, BUSINESS_TABLES[name])) for name, rows in sources.items()])
