"""Continuous booking enrichment: booking files as a stream, clients and hotels static.

Each arriving booking row is enriched exactly as the batch job does it (stream-static
inner joins, date and currency clean-up) and appended to the booking record through
Spark's file sink, whose commit log together with the query checkpoint makes the
output exactly-once: a stop and restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.plans.bookings import enrich
from quayside.plans.common import table
from quayside.sources.tables import one_table
from quayside.streaming.batches import file_stream
from quayside.warehouse import Warehouse

RECORD = "stage.booking_record"


def start_enrichment(warehouse: Warehouse, bookings: DataFrame, client: DataFrame, hotel: DataFrame,
                     available_now: bool = True, null_keys_match: bool = False) -> StreamingQuery:
    """Start appending enriched bookings to table ``booking_record``, which is created if
    absent. With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running."""
    enriched = enrich(bookings, client, hotel, null_keys_match)
    warehouse.create_table(RECORD, enriched.schema)
    writer = (enriched.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", warehouse.path("checkpoints", "booking_record")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.toTable(warehouse.qualified(RECORD))


def booking_record(warehouse: Warehouse) -> DataFrame:
    """The record with all rows appended so far."""
    warehouse.spark.catalog.refreshTable(warehouse.qualified(RECORD))
    return warehouse.table(RECORD)


def booking_enrichment_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the booking feed through the enrichment into the booking record and return
    the record once everything that has arrived is processed."""
    warehouse = Warehouse.fresh(spark, "booking-enrichment-stream")
    start_enrichment(warehouse, file_stream(spark, one_table(source_dir, "booking")),
                     table(spark, source_dir, "client"), table(spark, source_dir, "hotel")).awaitTermination()
    return booking_record(warehouse)
