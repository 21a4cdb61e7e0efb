"""Streaming jobs: arrivals in several files, stop and restart, exactly-once results."""

import os
import tempfile
from datetime import datetime

import pytest
from compare import differences

from quayside.plans import payments
from quayside.plans.loading import provision
from quayside.plans.reference_sql import reference_sql
from quayside.streaming import actors as actor_stream
from quayside.streaming import bookings as booking_stream
from quayside.streaming.batches import file_stream, run_available
from quayside.warehouse import Warehouse


def arrivals_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_booking_stream_restart_neither_loses_nor_repeats(spark, small):
    landing = arrivals_folder()
    booking = spark.read.parquet(f"{small}/booking.parquet")
    first, second = booking.randomSplit([0.5, 0.5], seed=7)
    client = spark.read.parquet(f"{small}/client.parquet")
    hotel = spark.read.parquet(f"{small}/hotel.parquet")
    wh = Warehouse.fresh(spark, "test-booking-stream")
    first.write.parquet(os.path.join(landing, "arrival-1"))
    booking_stream.start_enrichment(wh, file_stream(spark, landing, recursive=True), client, hotel).awaitTermination()
    # the stream stops here and restarts later, when more files have arrived
    second.write.parquet(os.path.join(landing, "arrival-2"))
    booking_stream.start_enrichment(wh, file_stream(spark, landing, recursive=True), client, hotel).awaitTermination()
    # a third run with nothing new adds nothing
    booking_stream.start_enrichment(wh, file_stream(spark, landing, recursive=True), client, hotel).awaitTermination()
    assert differences(booking_stream.booking_record(wh), reference_sql("booking_enrichment"), small) is None


def test_actor_batches_are_judged_once_all_their_lines_are_there(spark):
    def line(batch, file, number, actor, name):
        return batch, file, datetime(2007, 1, batch, 0, 0, file), number, str(actor), name, "Day", None

    def arrive(*rows):
        spark.createDataFrame(rows, "batch_id int, file_id long, extracted_at timestamp_ntz, line_no int, actor_id string, "
                              "first_name string, last_name string, last_update string").coalesce(1).write.parquet(
            os.path.join(landing, f"arrival-{len(os.listdir(landing))}"))

    def refresh():
        run_available(ingest, file_stream(spark, landing, recursive=True))
        return sorted((r.actor_id, r.first_name) for r in wh.table("stage.actor").collect())

    landing, wh = arrivals_folder(), Warehouse.fresh(spark, "test-actor-stream")
    provision(wh)
    announced = spark.createDataFrame([(1, 1, 1), (2, 2, 1), (3, 2, 1), (4, 3, 2), (5, 4, 1)], "file_id long, batch_id int, lines long")
    ingest = actor_stream.actor_ingest(wh, announced)
    arrive(line(2, 2, 2, 7, "Ann"))
    assert refresh() == []  # one file of batch 2 is missing
    arrive(line(2, 3, 2, 8, "Bob"))
    assert refresh() == [(7, "Ann"), (8, "Bob")]
    arrive(line(1, 1, 2, 7, "Old"))
    assert refresh() == [(7, "Ann"), (8, "Bob")]  # batch 1 is older
    arrive(line(3, 4, 2, 7, "Eve"), line(3, 4, 3, 7, "Eve"))
    assert refresh() == [(7, "Ann"), (8, "Bob")]  # batch 3 repeats a key
    assert {r.batch_id: r.accepted for r in ingest.verdicts().collect()} == {1: True, 2: True, 3: False}
    arrive(line(4, 5, 2, 7, "Ida"), line(4, 5, 3, 8, "Ida"))
    with pytest.raises(Exception, match="more lines than announced"):
        refresh()
