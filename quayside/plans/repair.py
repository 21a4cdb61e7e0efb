"""Bring the fact table back in line with the operational source, and log each repair.

The monthly loads miss payments that arrive late and correct only one column at a time. A
repair compares the whole table with the source by digests of key ranges, joins only the
ranges that differ and rewrites only the buckets that hold a repair.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.compare import differs
from quayside.operators import merge
from quayside.operators.checks import require_unique_keys
from quayside.operators.digests import differing_parts
from quayside.plans.common import PAYMENT_KEYS, PAYMENT_VALUES, table
from quayside.plans.loading import conform
from quayside.plans.payments import PAYMENT_BUCKET_WIDTH, fact_rows, key_bucket, seeded_fact_warehouse
from quayside.spec import PAYMENT
from quayside.warehouse import Warehouse

REPAIRS = "stage.payment_repairs"
REPORT = ["action", "changed_columns", "amount_change"]
REPAIRS_SCHEMA = T.StructType(
    [*PAYMENT.schema[:1].fields, T.StructField("action", T.StringType()), T.StructField("changed_columns", T.ArrayType(T.StringType())),
     T.StructField("amount_change", T.DecimalType(6, 2)), *PAYMENT.schema.fields[1:]])


def payment_repairs(fact: DataFrame, source: DataFrame) -> DataFrame:
    """One row per source payment that ``fact`` lacks or holds with other values: what to do,
    which columns differ, by how much the table's total changes, and the values to take."""
    aligned = merge.align(fact, source, PAYMENT_KEYS, PAYMENT_VALUES)
    flags = {c: F.col("in_target") & differs(F.col(f"t_{c}"), F.col(f"s_{c}")) for c in PAYMENT_VALUES}
    zero = F.lit(0).cast(PAYMENT.type_of("amount"))
    return aligned.where(F.col("in_source") & (~F.col("in_target") | reduce(or_, flags.values()))).select(
        *PAYMENT_KEYS, F.when(F.col("in_target"), "update").otherwise("insert").alias("action"),
        F.array_compact(F.array(*[F.when(flag, F.lit(c)) for c, flag in flags.items()])).alias("changed_columns"),
        (F.coalesce("s_amount", zero) - F.coalesce("t_amount", zero)).cast("decimal(6,2)").alias("amount_change"),
        *[F.col(f"s_{c}").alias(c) for c in PAYMENT_VALUES])


def repair_fact(warehouse: Warehouse, source: DataFrame, run: int) -> DataFrame:
    """Repair the key-bucketed fact table from ``source`` and return the repairs of this run.

    ``run`` numbers the repairs of one warehouse. A run that was stopped is finished by
    calling it again with its number; a finished one is left alone. Fact rows that the source
    lacks stay: deletions never reach this table. A source with repeated keys is refused."""
    name = f"repair-{run}"
    done = warehouse.path("steps", name, "committed")
    warehouse.create_bucketed(REPAIRS, REPAIRS_SCHEMA, "run", 1, "run")
    if not warehouse.path_exists(done):
        def keep(width: int, ranges: DataFrame) -> DataFrame:
            return warehouse.read_version(warehouse.step(f"{name}-ranges-{width}", REPAIRS, lambda: ranges))

        def repairs() -> DataFrame:
            parts = differing_parts(fact_rows(warehouse), conform(source, PAYMENT), *PAYMENT_KEYS, keep)
            return payment_repairs(*parts).withColumn("run", F.lit(run).cast("bigint"))

        log_at = warehouse.step(name, REPAIRS, repairs, partition_by=["run"])
        column, key, width = warehouse.bucketing("stage.payment")

        def repaired() -> DataFrame:
            rows = conform(warehouse.read_version(log_at), PAYMENT)
            return merge.upsert_buckets(warehouse.table("stage.payment"), rows, PAYMENT_KEYS, column, key_bucket(key, width), PAYMENT_VALUES)

        if warehouse.has_files(log_at):  # none without repairs
            require_unique_keys(warehouse.read_version(log_at), PAYMENT_KEYS, "stage.payment")
            fact_at = warehouse.step(name, "stage.payment", repaired, partition_by=[column])
            warehouse.commit_buckets("stage.payment", fact_at, column)
            warehouse.commit_buckets(REPAIRS, log_at, "run")
        warehouse.spark.range(1).write.parquet(done)
    return warehouse.table(REPAIRS).where(F.col("run") == run).select(*PAYMENT_KEYS, *REPORT)


def payment_fact_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mend the fact table from the current source payments; one row per repaired payment."""
    warehouse = seeded_fact_warehouse(spark, source_dir, "payment-fact-repair", PAYMENT_BUCKET_WIDTH)
    return repair_fact(warehouse, table(spark, source_dir, "payment"), run=1)
