"""Types that hold after a trip through CSV whatever the text looks like, and the key index of appends."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quayside.plans import bookings, extracts, payments
from quayside.plans.common import MAY_2007, table
from quayside.plans.loading import conform
from quayside.session import fresh_dir
from quayside.spec import PAYMENT
from quayside.warehouse import Warehouse


def test_booking_columns_keep_their_types(spark):
    folder = fresh_dir(spark, "digits")
    # made up for this test: digits where names belong, whole costs, no hotel at all
    rows = [(1, "2007-03-05", "101", None, 90.0, "7"), (2, "2007-03-06", "0202", None, 80.0, None)]
    schema = "client_id bigint, booking_date string, room_type string, hotel_id bigint, booking_cost double, currency string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/booking.parquet")
    got = bookings.booking_csv_inferred(spark, folder)
    assert got.schema == spark.createDataFrame([], schema).schema
    assert {tuple(r) for r in got.collect()} == set(rows)


@pytest.mark.parametrize("window, rows", [(MAY_2007, True), ((dt.datetime(1999, 1, 1), dt.datetime(1999, 2, 1)), False)])
def test_a_copied_window_has_the_same_types_with_and_without_rows(spark, small, window, rows):
    copy = payments.copy_window(Warehouse.fresh(spark, "copy"), table(spark, small, "payment"), window)
    assert copy.schema.simpleString() == ("struct<payment_id:bigint,customer_id:bigint,staff_id:bigint,rental_id:bigint,"
                                          "amount:double,payment_date:timestamp_ntz>")
    assert (copy.count() > 0) == rows


def test_the_key_index_finds_what_a_join_finds(spark):
    keys = spark.createDataFrame([(k,) for k in (-70_000, -1, 0, 1, 32_767, 32_768, 32_769, 2**31 - 1)], "k int")
    bits = extracts.key_bits(keys, "k")
    assert bits.agg(F.sum(F.bitmap_count("bits"))).first()[0] == keys.count()
    for k in (-70_001, -70_000, -2, -1, 0, 2, 32_768, 32_770, 2**31 - 1):
        joint = bits.union(extracts.key_bits(spark.createDataFrame([(k,)], "k int"), "k")).groupBy("bucket").agg(F.bitmap_or_agg("bits").alias("b"))
        found = joint.agg(F.sum(F.bitmap_count("b"))).first()[0] == keys.count()
        assert found == (keys.where(F.col("k") == k).count() > 0)


def test_an_index_that_missed_an_append_is_made_anew(spark, small):
    lines = extracts.extract_lines(spark, small, "payment_extract")
    warehouse = Warehouse.fresh(spark, "index")
    extracts.append_batches(warehouse, lines.where("batch_id = 1"), PAYMENT, "landing.p")
    stray = table(spark, small, "payment").where("payment_date >= timestamp_ntz'2007-04-05' and payment_date < timestamp_ntz'2007-04-20'").limit(1)
    warehouse.append("landing.p", conform(stray, PAYMENT).withColumn("batch_id", F.lit(0)))
    assert [r["appended"] for r in extracts.append_batches(warehouse, lines.where("batch_id = 4"), PAYMENT, "landing.p")] == [False]
