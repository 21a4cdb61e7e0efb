"""Monthly loads in separate runs over one lasting warehouse.

A run is given nothing but the warehouse's location and the source. It opens the tables as
the last run saved them, replaces the extracts, loads and merges, and saves. Until then
other sessions go on reading the tables of the run before.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.windows import month_windows
from quayside.plans.actors import load_dimension
from quayside.plans.common import MARCH_2007, table
from quayside.plans.loading import conform, provision
from quayside.plans.payments import load_window
from quayside.session import fresh_dir
from quayside.spec import PAYMENT
from quayside.warehouse import Warehouse

APRIL_2007 = month_windows(MARCH_2007[1], 1)[0]
ACTOR_TABLES = ("extract.actor", "landing.actor", "stage.actor")
PAYMENT_TABLES = ("extract.payment", "landing.payment", "stage.payment_tmp", "stage.payment")


def found_warehouse(spark: SparkSession, root: str, batch: DataFrame, fact: DataFrame) -> None:
    """Set up a lasting warehouse under ``root`` with the current batch and fact tables."""
    warehouse = Warehouse.open(spark, root)
    for name, rows in (("stage.payment_tmp", batch), ("stage.payment", fact)):
        warehouse.publish(name, conform(rows, PAYMENT))
    provision(warehouse)
    warehouse.save()


def reload_month(spark: SparkSession, root: str, actor: DataFrame, payment: DataFrame, window: tuple[datetime, datetime]) -> None:
    """One run: extract all actors and the window's payments, load landing with every check,
    replace the dimension, mirror the batch table and upsert the fact table."""
    warehouse = Warehouse.open(spark, root)
    load_dimension(warehouse, actor)
    load_window(warehouse, payment, window)
    warehouse.save()


def stock(spark: SparkSession, root: str) -> DataFrame:
    """Rows and amounts of every extract and table of a lasting warehouse, payments by month."""
    warehouse = Warehouse.open(spark, root)
    month = F.date_format("payment_date", "yyyy-MM").alias("month")
    counted = [warehouse.table(name).agg(F.count("*").alias("rows")).select(
        F.lit(name).alias("dataset"), F.lit(None).cast("string").alias("month"), "rows", F.lit(None).cast("decimal(15,2)").alias("amount"))
        for name in ACTOR_TABLES]
    counted += [conform(warehouse.table(name), PAYMENT).groupBy(month)
                .agg(F.count("*").alias("rows"), F.sum("amount").cast("decimal(15,2)").alias("amount"))
                .select(F.lit(name).alias("dataset"), "month", "rows", "amount") for name in PAYMENT_TABLES]
    return reduce(DataFrame.union, counted)


def warehouse_month_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """March as it was first extracted, then April, then March again for its late payments."""
    root = fresh_dir(spark, "warehouse-month-reload")
    actor, payment, first = (table(spark, source_dir, name) for name in ("actor", "payment", "payment_tmp"))
    found_warehouse(spark, root, first, table(spark, source_dir, "payment_stage"))
    for source, window in ((first, MARCH_2007), (payment, APRIL_2007), (payment, MARCH_2007)):
        reload_month(spark, root, actor, source, window)
    return stock(spark, root)
