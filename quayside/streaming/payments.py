"""Continuous payment extract ingestion: validate whole batches, upsert accepted ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import merge
from quayside.plans.common import PAYMENT_KEYS, PAYMENT_VALUES
from quayside.plans.loading import conform
from quayside.plans.payments import PAYMENT_BUCKET_WIDTH, fact_rows, key_bucket, seeded_fact_warehouse
from quayside.sources.tables import one_table
from quayside.spec import PAYMENT
from quayside.streaming.batches import BatchIngest, file_stream, run_available
from quayside.warehouse import Warehouse

FACT = "stage.payment"


def payment_ingest(warehouse: Warehouse) -> BatchIngest:
    """An ingest that upserts the whole rows of each accepted batch into the fact table."""
    def upsert(step: str, rows: DataFrame, first_at: datetime, batch_id: int) -> None:
        buckets = warehouse.bucketing(FACT)
        if buckets is None:
            def build() -> DataFrame:
                return conform(merge.upsert(warehouse.table(FACT), rows, PAYMENT_KEYS, PAYMENT_VALUES, update="all"), PAYMENT)

            warehouse.commit({FACT: warehouse.step(step, FACT, build)})
            return
        bucket_column, key, width = buckets

        def build_buckets() -> DataFrame:
            touched = merge.upsert_buckets(warehouse.table(FACT), rows, PAYMENT_KEYS, bucket_column,
                                           key_bucket(key, width), PAYMENT_VALUES, update="all")
            return touched.select(*[F.col(c).cast(PAYMENT.type_of(c)) for c in PAYMENT.columns],
                                  F.col(bucket_column).cast("bigint"))

        location = warehouse.step(step, FACT, build_buckets, partition_by=[bucket_column])
        warehouse.commit_buckets(FACT, location, bucket_column)

    return BatchIngest(warehouse, PAYMENT, "payment_extract", upsert)


def run_ingest(warehouse: Warehouse, lines: DataFrame, input_finished: bool = True) -> DataFrame:
    """Process every line that has arrived, then, when ``input_finished``, judge the last
    batch too. Returns the fact table."""
    ingest = payment_ingest(warehouse)
    run_available(ingest, lines)
    if input_finished:
        ingest.finish()
    return fact_rows(warehouse)


def payment_extract_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the payment extract as a stream into a fact table that starts as the
    current fact table, upserting each accepted batch whole."""
    warehouse = seeded_fact_warehouse(spark, source_dir, "payment-extract-stream-upsert", PAYMENT_BUCKET_WIDTH)
    return run_ingest(warehouse, file_stream(spark, one_table(source_dir, "payment_extract")))
