"""Waiting extracts are loaded once, logged, and finished after a stop."""

import datetime as dt

import pytest

from quayside.plans import catch_up, extracts
from quayside.plans.common import  table
from quayside.plans.payments import PAYMENT_BUCKET_WIDTH, fact_rows, seeded_fact_warehouse


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def feeds(spark, small):
    return {f: (table(spark, small, f"{f}_extract"), table(spark, small, f"{f}_extract_file")) for f in ("actor", "payment")}


@pytest.fixture(scope="module")
def loaded(spark, small, feeds):
    """All waiting batches, loaded by a run that stopped while it changed the fact table."""
    warehouse = seeded_fact_warehouse(spark, small, "catch-up", PAYMENT_BUCKET_WIDTH)
    catch_up.catch_up(warehouse, "actor", *feeds["actor"])
    before, commit = rows(fact_rows(warehouse)), warehouse.commit_buckets

    def stop(*_):
        raise InterruptedError

    warehouse.commit_buckets = stop
    with pytest.raises(InterruptedError):
        catch_up.catch_up(warehouse, "payment", *feeds["payment"])
    assert rows(fact_rows(warehouse)) == before
    warehouse.commit_buckets = commit
    catch_up.catch_up(warehouse, "payment", *feeds["payment"])
    return warehouse


def test_the_tables_are_those_of_the_batch_by_batch_loads(spark, small, loaded):
    assert rows(fact_rows(loaded)) == rows(extracts.payment_sequence_load(spark, small))
    assert rows(loaded.table("stage.actor")) == rows(extracts.actor_sequence_load(spark, small))


def test_the_audit_adds_up(spark, small, loaded, feeds):
    audit = loaded.table(catch_up.AUDIT).collect()
    accepted = {(f, r.batch_id): r.accepted for f, load_audit in (("actor", extracts.actor_load_audit), ("payment", extracts.payment_load_audit))
                for r in load_audit(spark, small).collect()}
    assert {(r.feed, r.batch_id): r.status for r in audit} == {
        **{key: "loaded" if ok else "rejected" for key, ok in accepted.items()}, ("actor", 5): "incomplete", ("payment", 9): "incomplete"}
    for feed, start in (("actor", 0), ("payment", table(spark, small, "payment_stage").count())):
        done = sorted((r for r in audit if r.feed == feed and r.status == "loaded"), key=lambda r: r.batch_id)
        for r in done:
            start += r.inserted - r.deleted
            assert r.rows_after == start
    assert all(r.rows_after is None and r.inserted == r.updated == r.deleted == 0 for r in audit if r.status != "loaded")


def test_a_second_run_loads_nothing_again_but_takes_what_has_come(spark, loaded, feeds):
    at, audit = loaded.location("stage.actor"), rows(loaded.table(catch_up.AUDIT))
    assert rows(catch_up.catch_up(loaded, "actor", *feeds["actor"])) == audit and loaded.location("stage.actor") == at
    lines, files = feeds["actor"]
    late = lines.where("batch_id = 1").selectExpr("5 as batch_id", "file_id + 1000000 as file_id", *lines.columns[2:])
    announced = late.groupBy("file_id", "batch_id").count().withColumnRenamed("count", "lines")
    after = rows(catch_up.catch_up(loaded, "actor", lines.union(late), files.where("batch_id != 5").unionByName(announced)))
    assert {r[:2] for r in after - audit} == {("actor", 5)} and {r[2] for r in after - audit} == {"loaded"}


@pytest.mark.parametrize("announced, complete", [([(1, 1, 2)], True), ([(1, 1, 3)], False), ([(1, 1, 2), (2, 1, 1)], False),
                                                 ([(1, 1, 2), (2, 1, 0)], True), ([], False), ([(1, 2, 2)], False)])
def test_a_batch_is_complete_with_exactly_its_announced_lines(spark, announced, complete):
    lines = spark.createDataFrame([(1, 1), (1, 1)], "batch_id int, file_id long")
    files = spark.createDataFrame(announced, "file_id long, batch_id int, lines long")
    assert {r.batch_id: r.complete for r in catch_up.arrived_batches(lines, files).collect()}[1] == complete
