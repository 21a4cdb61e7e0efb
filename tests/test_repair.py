"""Repairs of the fact table: complete, made once, and confined to what differs."""

import pytest

from quayside.operators.digests import differing_parts, differing_ranges
from quayside.plans import repair
from quayside.plans.common import table
from quayside.plans.payments import fact_rows, seeded_fact_warehouse
from quayside.warehouse import LoadRejected


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_a_stopped_repair_is_finished_and_a_second_finds_nothing(spark, small):
    source = table(spark, small, "payment")
    warehouse = seeded_fact_warehouse(spark, small, "repair", 4096)
    before, commit = rows(fact_rows(warehouse)), warehouse.commit_buckets

    def stop(*_):
        raise InterruptedError

    warehouse.commit_buckets = stop
    with pytest.raises(InterruptedError):
        repair.repair_fact(warehouse, source, 1)
    assert rows(fact_rows(warehouse)) == before
    warehouse.commit_buckets = commit
    log = repair.repair_fact(warehouse, source, 1).collect()
    after, wanted = rows(fact_rows(warehouse)), rows(source)
    current = {r[0] for r in wanted}
    assert after == wanted | {r for r in before if r[0] not in current}
    assert sum(r.amount_change for r in log) == sum(r[4] for r in after) - sum(r[4] for r in before)
    assert repair.repair_fact(warehouse, source, 2).count() == 0 and rows(fact_rows(warehouse)) == after
    assert repair.repair_fact(warehouse, source, 1).count() == len(log)


def test_a_source_with_repeated_keys_is_refused(spark, small):
    source = table(spark, small, "payment")
    warehouse = seeded_fact_warehouse(spark, small, "repair-repeated", 4096)
    before = rows(fact_rows(warehouse))
    with pytest.raises(LoadRejected):
        repair.repair_fact(warehouse, source.union(source), 1)
    assert rows(fact_rows(warehouse)) == before


def test_only_ranges_that_differ_are_looked_at(spark):
    left = spark.range(5000).selectExpr("id as k", "if(id % 2 = 0, null, id) as a", "if(id % 2 = 0, id, null) as b")
    right = left.selectExpr("k", "if(k = 1234, b, a) as a", "if(k = 1234, a, b) as b").where("k != 4999")  # one value changes columns
    assert rows(differing_ranges(left, right, "k", 100)) == {(12,), (49,)}
    assert differing_ranges(left, left.orderBy("b"), "k", 100).count() == 0
    kept = []
    parts = differing_parts(left, right, "k", lambda width, ranges: kept.append(width) or ranges, widths=(1000, 10))
    assert kept == [1000, 10] and [p.count() for p in parts] == [20, 19]
