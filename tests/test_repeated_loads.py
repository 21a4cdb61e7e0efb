"""A warehouse that is used more than once."""

import datetime as dt

from pyspark.sql import functions as F

from quayside.operators.windows import month_windows
from quayside.plans import bookings, extracts, payments
from quayside.plans.common import MARCH_2007, table
from quayside.session import run_id
from quayside.spec import PAYMENT
from quayside.warehouse import Warehouse

APRIL_2007 = month_windows(dt.datetime(2007, 4, 1), 1)[0]


def test_loading_a_month_again_keeps_later_rows_and_takes_late_ones(spark, small):
    source = table(spark, small, "payment").select(*PAYMENT.columns)
    late = source.where("payment_date between timestamp_ntz'2007-03-05' and timestamp_ntz'2007-03-06'").limit(1).collect()[0]
    early = source.where(F.col("payment_id") != late.payment_id)
    warehouse = payments.seeded_fact_warehouse(spark, small, "repeated")
    payments.load_window(warehouse, early, MARCH_2007)
    payments.load_window(warehouse, early, APRIL_2007)
    before = {r.payment_id for r in payments.fact_rows(warehouse).collect()}
    payments.load_window(warehouse, source, MARCH_2007)
    after = {r.payment_id for r in payments.fact_rows(warehouse).collect()}
    assert after == before | {late.payment_id}


def test_a_finished_step_is_left_alone(spark, small):
    source = table(spark, small, "payment")
    warehouse = payments.seeded_fact_warehouse(spark, small, "resumed")
    payments.load_window(warehouse, source, MARCH_2007, step="march")
    payments.load_window(warehouse, source, APRIL_2007, step="april")
    april = warehouse.location("stage.payment")
    payments.load_window(warehouse, source, MARCH_2007, step="march")
    assert warehouse.location("stage.payment") == april


def test_a_second_append_loads_its_own_lines(spark, small):
    lines = extracts.extract_lines(spark, small, "payment_extract")
    warehouse = Warehouse.fresh(spark, "appends")
    first = extracts.append_batches(warehouse, lines.where("batch_id = 1"), PAYMENT, "landing.p")
    second = extracts.append_batches(warehouse, lines.where("batch_id = 4"), PAYMENT, "landing.p")
    assert [r["batch_id"] for r in second] == [4]
    assert second[0]["stored_rows"] == warehouse.count("landing.p") > first[0]["stored_rows"]


def test_replacing_jobs_run_twice(spark, small):
    warehouse = Warehouse.fresh(spark, "twice")
    record = bookings.enrich(*(table(spark, small, t) for t in ("booking", "client", "hotel")))
    bookings.load_booking_record(warehouse, record)
    bookings.load_booking_record(warehouse, record.limit(3))
    assert warehouse.count("stage.booking_record") == warehouse.count("extract.booking_record") == 3
    payment = table(spark, small, "payment")
    payments.copy_window(warehouse, payment, APRIL_2007)
    empty = payments.copy_window(warehouse, payment, (dt.datetime(1999, 1, 1), dt.datetime(1999, 2, 1)))
    assert empty.count() == 0 and empty.schema["payment_date"].dataType.simpleString() == "timestamp_ntz"


def test_bucketed_upsert_gives_the_rows_of_the_plain_one(spark, small):
    plain, bucketed = payments.fact_upsert(spark, small), payments.fact_bucketed_upsert(spark, small, 50)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, bucketed.collect()))


def test_run_names_are_unique():
    assert run_id("x") != run_id("x")


def test_texts_that_end_in_a_line_break_are_no_dates(spark):
    from quayside.functions.booking import parse_date_text
    from quayside.functions.parsing import TIMESTAMP_TEXT

    rows = spark.createDataFrame([("2007-03-05",), ("2007-03-05\n",)], "d string").select(
        parse_date_text(F.col("d")).isNotNull(), F.concat("d", F.lit("")).rlike(TIMESTAMP_TEXT)).collect()
    assert [tuple(r) for r in rows] == [(True, False), (False, False)]


def test_extract_tables_keep_empty_and_control_texts(spark):
    warehouse = Warehouse.fresh(spark, "texts")
    rows = [("1", ""), ("2", None), ("3", "\u0001")]
    warehouse.publish_csv("extract.names", spark.createDataFrame(rows, "id string, name string"))
    assert sorted(map(tuple, warehouse.table("extract.names").collect())) == rows
