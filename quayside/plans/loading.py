"""Shared steps of the loading jobs: provisioning, CSV extracts and checked landing loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.operators.checks import audit_flagged, flag_lines, load_audit, typed_rows
from quayside.sources.csv import read_csv_by_position, read_csv_text
from quayside.sources.tables import read_table
from quayside.spec import ACTOR, PAYMENT, TableSpec
from quayside.warehouse import LoadRejected, Warehouse

ZONES = ("landing", "stage", "extract")

# Warehouse tables and the specification each one follows.
TABLES: dict[str, TableSpec] = {
    "landing.actor": ACTOR,
    "stage.actor": ACTOR,
    "landing.payment": PAYMENT,
    "stage.payment_tmp": PAYMENT,
    "stage.payment": PAYMENT,
    "extract.actor": ACTOR,
    "extract.payment": PAYMENT,
}


def provision(warehouse: Warehouse) -> dict[str, bool]:
    """Create the zones and the typed tables if absent; existing tables keep their rows.
    Returns for each table whether it was created."""
    for zone in ZONES:
        warehouse.create_zone(zone)
    return {table: warehouse.create_table(table, spec.schema) for table, spec in TABLES.items()}


def provision_report(warehouse: Warehouse) -> DataFrame:
    """Provision the warehouse and report each table: whether this run created it, its rows
    and its columns with their types."""
    def report(table: str, created: bool) -> DataFrame:
        rows = warehouse.table(table)
        types = [F.lit(f"{f.name} {f.dataType.simpleString()}") for f in rows.schema]
        return rows.agg(F.count("*").alias("rows")).select(
            F.lit(table).alias("table_name"), F.lit(created).alias("created"), "rows", F.array(*types).alias("column_types"))

    return reduce(DataFrame.union, [report(*made) for made in provision(warehouse).items()])


def warehouse_provision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Provision a warehouse that holds only the batch and fact tables so far."""
    warehouse = Warehouse.fresh(spark, "warehouse-provision")
    for table, source in (("stage.payment_tmp", "payment_tmp"), ("stage.payment", "payment_stage")):
        warehouse.publish(table, conform(read_table(spark, source_dir, source), PAYMENT))
    return provision_report(warehouse)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The spec's columns in table order, cast to the declared types."""
    return df.select(*[F.col(c).cast(spec.type_of(c)).alias(c) for c in spec.columns])


def extract_csv(warehouse: Warehouse, name: str, df: DataFrame, spec: TableSpec) -> tuple[str, int]:
    """Write ``df`` (in table column order) as the current CSV extract of ``name``.

    Returns the extract's folder and the number of rows written, counted by the write."""
    seen = Observation(f"{name}_rows")
    location = warehouse.publish_csv(f"extract.{name}", df.select(*spec.columns).observe(seen, F.count(F.lit(1)).alias("n")))
    return location, int(seen.get["n"])


def read_extract(warehouse: Warehouse, location: str, spec: TableSpec) -> DataFrame:
    """An extract read back by position with the declared types."""
    return read_csv_by_position(warehouse.spark, location, spec.schema)


def _malformed(error: Exception) -> bool:
    return "MALFORMED" in str(error).upper()


def reject_bad_lines(spec: TableSpec, table: str):
    """A check for :meth:`Warehouse.stage`: raise LoadRejected unless every written line
    is good (audited from the written columns, not from the raw text again)."""
    def check(written: DataFrame) -> None:
        audit = audit_flagged(written, spec, "_batch").first()
        if audit is not None and not audit["accepted"]:
            raise LoadRejected(table, {"bad_lines": int(audit["bad_lines"])})
    return check


def flagged_text(text: DataFrame, spec: TableSpec) -> DataFrame:
    """Text lines of one load typed once, with the per-line verdict columns."""
    return flag_lines(text.withColumn("_batch", F.lit(0)), spec, keep=["_batch"])


def checked_version(warehouse: Warehouse, table: str, spec: TableSpec, text: DataFrame,
                    step: str | None = None) -> str:
    """Write the typed lines of one load once, then audit what was written; raise
    LoadRejected (leaving every table as it was) on any bad line. Returns the folder
    of the new version, whose table columns are the spec's.

    The raw extract is read exactly once: typing, null and type checks happen in the
    write, and the key check is an aggregation over the written key column."""
    check = reject_bad_lines(spec, table)
    try:
        if step is None:
            return warehouse.stage(table, flagged_text(text, spec), check)
        return warehouse.step(step, table, lambda: flagged_text(text, spec), check)
    except LoadRejected:
        raise
    except Exception as error:
        if _malformed(error):
            raise LoadRejected(table, {"malformed_csv_lines": 1}) from error
        raise


def checked_rows(text: DataFrame, spec: TableSpec, table: str) -> DataFrame:
    """The typed rows of text lines, or LoadRejected if any line breaks a rule (one
    audit pass first; for loads into a warehouse prefer :func:`checked_version`)."""
    try:
        audit = load_audit(text.withColumn("batch_id", F.lit(0)), spec).first()
    except Exception as error:
        if _malformed(error):
            raise LoadRejected(table, {"malformed_csv_lines": 1}) from error
        raise
    if audit is not None and not audit["accepted"]:
        raise LoadRejected(table, {"bad_lines": int(audit["bad_lines"])})
    return typed_rows(text, spec)


def load_landing(warehouse: Warehouse, table: str, spec: TableSpec, extract_location: str) -> dict:
    """Replace a landing table with a checked, typed extract; reject it whole on any violation.

    The previous rows stay readable when the load is rejected. ``rows_before`` is the
    count of the emptied table (0); ``rows_after`` the count after the load."""
    text = read_csv_text(warehouse.spark, extract_location, spec.columns)
    location = checked_version(warehouse, table, spec, text)
    warehouse.commit({table: location})
    return {"table_name": table, "rows_before": 0, "rows_after": warehouse.count(table)}
