"""Publishing: a failed or rejected write leaves the previous table readable and unchanged."""

import pytest
from pyspark.sql import functions as F

from quayside.plans import actors, payments
from quayside.plans.loading import load_landing, provision
from quayside.sources.csv import write_csv
from quayside.spec import ACTOR, PAYMENT
from quayside.warehouse import LoadRejected, Warehouse


def test_create_table_is_idempotent_and_keeps_rows(spark):
    wh = Warehouse.fresh(spark, "test-create")
    provision(wh)
    wh.publish("landing.actor", spark.createDataFrame([(1, "a", "b", None)], ACTOR.schema))
    provision(wh)
    assert wh.count("landing.actor") == 1


def test_failed_publish_keeps_previous_rows(spark):
    wh = Warehouse.fresh(spark, "test-failed-publish")
    wh.publish("stage.t", spark.createDataFrame([(1,), (2,)], "x int"))
    boom = spark.range(3).select(F.raise_error(F.lit("disk full")).cast("int").alias("x"))
    with pytest.raises(Exception):
        wh.publish("stage.t", boom)
    assert sorted(r.x for r in wh.table("stage.t").collect()) == [1, 2]


def test_check_failure_keeps_previous_rows(spark):
    wh = Warehouse.fresh(spark, "test-check")
    wh.publish("stage.t", spark.createDataFrame([(1,)], "x int"))

    def reject(df):
        raise LoadRejected("stage.t", {"bad": df.count()})

    with pytest.raises(LoadRejected):
        wh.publish("stage.t", spark.createDataFrame([(5,)], "x int"), check=reject)
    assert [r.x for r in wh.table("stage.t").collect()] == [1]


def test_rejected_landing_load_keeps_previous_rows(spark, small):
    wh = Warehouse.fresh(spark, "test-rejected-load")
    provision(wh)
    good = wh.path("good")
    write_csv(spark.read.parquet(f"{small}/actor.parquet").select(*ACTOR.columns), good)
    first = load_landing(wh, "landing.actor", ACTOR, good)
    # made-up rows for the test: a repeated key and a missing first name
    bad = wh.path("bad")
    write_csv(spark.createDataFrame([("1", "a", "b", None), ("1", None, "c", None)], ACTOR.text_schema()), bad)
    with pytest.raises(LoadRejected):
        load_landing(wh, "landing.actor", ACTOR, bad)
    assert wh.count("landing.actor") == first["rows_after"] > 0


def test_rerun_of_dimension_job_gives_same_rows(spark, small):
    wh = Warehouse.fresh(spark, "test-rerun")
    actor = spark.read.parquet(f"{small}/actor.parquet")
    first, _ = actors.load_dimension(wh, actor)
    rows = sorted(first.collect())
    again, _ = actors.load_dimension(wh, actor)
    assert sorted(again.collect()) == rows


def test_steps_resume_without_recomputing(spark):
    wh = Warehouse.fresh(spark, "test-steps")
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(1,)], "x int")

    first = wh.step("s1", "stage.t", build)
    second = wh.step("s1", "stage.t", build)
    assert first == second and len(calls) == 1


def test_backfill_resumes_after_a_stop(spark, small):
    payment = spark.read.parquet(f"{small}/payment.parquet")
    windows = [w for w in payments.month_windows(payments.BACKFILL_FROM, 3)]

    def seeded(label):
        wh = Warehouse.fresh(spark, label)
        wh.adopt("stage.payment_tmp", f"{small}/payment_tmp.parquet")
        wh.adopt("stage.payment", f"{small}/payment_stage.parquet")
        provision(wh)
        return wh

    straight = sorted(payments.backfill(seeded("test-backfill-a"), payment, windows).collect())
    stopped = seeded("test-backfill-b")
    payments.backfill(stopped, payment, windows[:2], run="first-quarter")
    # a rerun over all windows resumes: finished windows are not applied twice
    resumed = sorted(payments.backfill(stopped, payment, windows, run="first-quarter").collect())
    assert resumed == straight
    assert PAYMENT.columns == list(payments.backfill(stopped, payment, windows, run="first-quarter").columns)


def test_truncate_keeps_schema_and_previous_version(spark):
    wh = Warehouse.fresh(spark, "test-truncate")
    wh.publish("stage.t", spark.createDataFrame([(1, "a")], "x int, y string"))
    before = wh.location("stage.t")
    wh.truncate("stage.t")
    assert wh.count("stage.t") == 0
    assert wh.table("stage.t").schema.simpleString() == "struct<x:int,y:string>"
    assert spark.read.parquet(before).count() == 1
