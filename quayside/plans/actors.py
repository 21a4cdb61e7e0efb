"""Actor dimension jobs: extract, checked landing load and all-or-nothing refresh.

The dimension keeps no history: each refresh replaces ``stage.actor`` with the listed
columns of ``landing.actor``. A reader sees the old or the new dimension, never a mix
or an empty table, because the new rows are written and checked before the table is
repointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.checks import constraint_violations, require_unique_keys
from quayside.plans.common import payment_window, table
from quayside.plans.loading import conform, extract_csv, load_landing, provision, read_extract
from quayside.spec import ACTOR, PAYMENT
from quayside.warehouse import LoadRejected, Warehouse

DIMENSION_COLUMNS = ["actor_id", "first_name", "last_name", "last_update"]


def duplicate_full_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full names (compared exactly as stored) held by two or more actor rows."""
    actor = table(spark, source_dir, "actor")
    return (actor.groupBy("first_name", "last_name")
            .agg(F.count(F.lit(1)).alias("actors"), F.min("actor_id").cast("bigint").alias("min_actor_id"))
            .where(F.col("actors") >= 2))


def csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """The actor table exported as headed CSV and read back by position, typed."""
    warehouse = Warehouse.fresh(spark, "actor-csv-round-trip")
    location, _ = extract_csv(warehouse, "actor", table(spark, source_dir, "actor"), ACTOR)
    return read_extract(warehouse, location, ACTOR)


def _check_dimension(rows: DataFrame) -> None:
    nulls = {f"null_{k}": v for k, v in constraint_violations(rows, ACTOR).items() if v}
    if nulls:
        raise LoadRejected("stage.actor", nulls)
    require_unique_keys(rows, ACTOR.keys, "stage.actor")


def refresh_dimension(warehouse: Warehouse, columns: list[str] = DIMENSION_COLUMNS) -> DataFrame:
    """Replace ``stage.actor`` with the listed columns of ``landing.actor``, all or nothing."""
    rows = conform(warehouse.table("landing.actor").select(*columns), ACTOR)
    return warehouse.publish("stage.actor", rows, check=_check_dimension)


def dimension_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the stage dimension from a landing table holding the typed actor rows."""
    warehouse = Warehouse.fresh(spark, "actor-dimension-refresh")
    provision(warehouse)
    warehouse.publish("landing.actor", conform(table(spark, source_dir, "actor"), ACTOR),
                      check=_check_dimension)
    return refresh_dimension(warehouse)


def load_dimension(warehouse: Warehouse, actor: DataFrame) -> tuple[DataFrame, dict]:
    """The dimension job: provision, extract all actors, checked landing load, refresh.

    Every step replaces its output from the same inputs, so a rerun (also after a stop
    at any step) gives the same rows."""
    provision(warehouse)
    location, _ = extract_csv(warehouse, "actor", actor, ACTOR)
    audit = load_landing(warehouse, "landing.actor", ACTOR, location)
    return refresh_dimension(warehouse), audit


def dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dimension job end to end."""
    warehouse = Warehouse.fresh(spark, "actor-dimension-load")
    dimension, _ = load_dimension(warehouse, table(spark, source_dir, "actor"))
    return dimension


def source_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nightly source extract: all actors and the March payments as headed CSV,
    with the rows each file reads back to."""
    warehouse = Warehouse.fresh(spark, "source-extract")
    _, actor_rows = extract_csv(warehouse, "actor", table(spark, source_dir, "actor"), ACTOR)
    _, payment_rows = extract_csv(warehouse, "payment",
                                  payment_window(table(spark, source_dir, "payment")), PAYMENT)
    return spark.createDataFrame([("actor", actor_rows), ("payment", payment_rows)],
                                 "table_name string, rows bigint")


def landing_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract, then load both landing tables with every check; the audit counts."""
    warehouse = Warehouse.fresh(spark, "landing-load")
    provision(warehouse)
    actor_at, _ = extract_csv(warehouse, "actor", table(spark, source_dir, "actor"), ACTOR)
    payment_at, _ = extract_csv(warehouse, "payment", payment_window(table(spark, source_dir, "payment")),
                                PAYMENT)
    audits = [load_landing(warehouse, "landing.actor", ACTOR, actor_at),
              load_landing(warehouse, "landing.payment", PAYMENT, payment_at)]
    return spark.createDataFrame([(a["table_name"], a["rows_before"], a["rows_after"]) for a in audits],
                                 "table_name string, rows_before bigint, rows_after bigint")
