"""Erase a customer: remove their payments from every place where the warehouse keeps them.

Payments lie in the raw extract lines, the landing table, the batch table and the fact table,
and in earlier versions of each. An erasure writes the tables that hold the customer anew
without them, switches to the new versions and deletes the old ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.parsing import to_integer
from quayside.plans.common import table
from quayside.plans.extracts import extract_lines, load_batches
from quayside.plans.payments import PAYMENT_BUCKET_WIDTH, seeded_fact_warehouse
from quayside.spec import PAYMENT
from quayside.warehouse import Warehouse

EXTRACT, FILES = "extract.payment", "extract.payment_file"
PLACES = (EXTRACT, "landing.payment", "stage.payment_tmp", "stage.payment")
# The landing load keeps the typed lines of all batches; its table reads one batch of them.
COPIES = (*PLACES, "landing.payment_lines")
REPORT = "stage.erasure"
ERASED_CUSTOMER = 214


def of_customer(rows: DataFrame, customer_id: int) -> Column:
    """Whether a row is the customer's. Text counts as the number it stands for."""
    found = F.col("customer_id")
    if rows.schema["customer_id"].dataType.simpleString() == "string":
        found = to_integer(found, PAYMENT.type_of("customer_id")).value
    return F.coalesce(found == customer_id, F.lit(False))


def lowered_counts(files: DataFrame, removed: DataFrame) -> DataFrame:
    """The announced files, each with as many lines fewer as ``removed`` holds of it."""
    gone = removed.groupBy("file_id").agg(F.count("*").alias("_gone"))
    lines = (F.col("lines") - F.coalesce("_gone", F.lit(0))).cast(files.schema["lines"].dataType)
    return files.join(gone, "file_id", "left").withColumn("lines", lines).select(*files.columns)


def erase_customer(warehouse: Warehouse, customer_id: int, request: str) -> DataFrame:
    """Erase the customer's payments and return, for each place, the rows before, removed and
    after.

    ``request`` names the erasure. One that was stopped is finished by calling it again with
    its name, before anything else is loaded; a finished one is left alone and reports what it
    did. Places without the customer are not written again, and of a key-bucketed table only
    the buckets with the customer are. Versions that other runs wrote are not deleted:
    :meth:`Warehouse.unread_folders` of each of ``COPIES`` names what is left to remove."""
    name = f"erase-{request}"
    done = warehouse.path("steps", name, "committed")

    def counts() -> DataFrame:
        each = [warehouse.table(place).select(of_customer(warehouse.table(place), customer_id).alias("theirs"))
                .agg(F.count("*").alias("rows_before"), F.count_if("theirs").alias("removed"))
                .select(F.lit(place).alias("place"), "*") for place in PLACES]
        return reduce(DataFrame.union, each).withColumn("rows_after", F.col("rows_before") - F.col("removed")).coalesce(1)

    report = warehouse.read_version(warehouse.step(name, REPORT, counts))
    if warehouse.path_exists(done):
        return report

    versions, buckets = {}, {}
    for place in [r.place for r in report.where("removed > 0").collect()]:
        rows = warehouse.table(place)
        theirs, layout = of_customer(rows, customer_id), warehouse.bucketing(place)
        if layout is None:
            if place == EXTRACT:
                versions[FILES] = warehouse.step(
                    name, FILES, lambda: lowered_counts(warehouse.table(FILES), rows.where(theirs)))
            versions[place] = warehouse.step(name, place, lambda: rows.where(~theirs))
        else:
            column = layout[0]
            touched = [r[0] for r in rows.where(theirs).select(column).distinct().collect()]
            kept_at = warehouse.step(name, place, lambda: rows.where(F.col(column).isin(touched) & ~theirs), partition_by=[column])
            buckets[place] = kept_at, touched, column
    warehouse.commit(versions)
    for place, switch in buckets.items():
        warehouse.replace_buckets(place, *switch)
    for place in COPIES:
        warehouse.drop_unread(place)
    warehouse.spark.range(1).write.parquet(done)
    return report


def customer_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase customer 214 from a warehouse that holds the payment extracts, the landing table
    loaded from them, the batch table and the fact table; what was removed from each."""
    warehouse = seeded_fact_warehouse(spark, source_dir, "customer-erasure", PAYMENT_BUCKET_WIDTH)
    lines = warehouse.publish(EXTRACT, extract_lines(spark, source_dir, "payment_extract"), replace_schema=True)
    warehouse.publish(FILES, table(spark, source_dir, "payment_extract_file"), replace_schema=True)
    warehouse.publish("stage.payment_tmp", table(spark, source_dir, "payment_tmp"))
    load_batches(warehouse, lines, PAYMENT, "landing.payment")
    return erase_customer(warehouse, ERASED_CUSTOMER, f"customer-{ERASED_CUSTOMER}")
