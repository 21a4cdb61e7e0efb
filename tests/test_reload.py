"""Runs that share nothing but a warehouse's location."""

import pytest

from quayside.operators import merge
from quayside.plans import payments, reload
from quayside.plans.common import MARCH_2007, PAYMENT_KEYS, PAYMENT_VALUES, payment_window, table
from quayside.session import fresh_dir
from quayside.spec import PAYMENT
from quayside.warehouse import Warehouse


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_three_runs_keep_april_and_take_late_payments(spark, small):
    got = {(r.dataset, r.month): (r.rows, r.amount) for r in reload.warehouse_month_reload(spark, small).collect()}
    actor, payment, batch, fact = (table(spark, small, t) for t in ("actor", "payment", "payment_tmp", "payment_stage"))
    for source, window in ((batch, MARCH_2007), (payment, reload.APRIL_2007), (payment, MARCH_2007)):
        month = payment_window(source, window).select(*PAYMENT.columns)
        batch = spark.createDataFrame(merge.mirror(batch, month, PAYMENT_KEYS, PAYMENT_VALUES, "first_diff").collect(), PAYMENT.schema)
        fact = spark.createDataFrame(merge.upsert(fact, batch, PAYMENT_KEYS, PAYMENT_VALUES, "first_diff").collect(), PAYMENT.schema)
    want = {(name, None): (actor.count(), None) for name in reload.ACTOR_TABLES}
    for name, df in zip(reload.PAYMENT_TABLES, (month, month, batch, fact)):
        for r in df.selectExpr("date_format(payment_date, 'yyyy-MM') as m", "amount").groupBy("m").agg({"*": "count", "amount": "sum"}).collect():
            want[name, r[0]] = (r["count(1)"], r["sum(amount)"])
    assert got == want


def test_a_stopped_run_leaves_the_last_saved_tables(spark, small, monkeypatch):
    root = fresh_dir(spark, "stopped")
    actor, payment, batch, fact = (table(spark, small, t) for t in ("actor", "payment", "payment_tmp", "payment_stage"))
    reload.found_warehouse(spark, root, batch, fact)
    reload.reload_month(spark, root, actor, payment, MARCH_2007)
    before = {r for r in reload.stock(spark.newSession(), root).collect()}

    def stop(*_, **__):
        raise InterruptedError

    monkeypatch.setattr(Warehouse, "save", stop)
    with pytest.raises(InterruptedError):
        reload.reload_month(spark, root, actor.limit(3), payment, reload.APRIL_2007)
    assert {r for r in reload.stock(spark.newSession(), root).collect()} == before


def test_a_bucketed_table_is_found_again(spark, small):
    warehouse = payments.seeded_fact_warehouse(spark, small, "buckets", 500)
    warehouse.save()
    found = Warehouse.open(spark.newSession(), warehouse.root)
    assert found.bucketing("stage.payment") == ("key_bucket", "payment_id", 500)
    assert rows(payments.fact_rows(found)) == rows(payments.fact_rows(warehouse)) and found.count("stage.actor") == 0
