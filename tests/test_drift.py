"""Batch profiles estimate within their bounds, and earlier batches are not read again."""

from quayside.plans import drift
from quayside.plans.extracts import payment_load_audit
from quayside.plans.common import table
from quayside.functions.parsing import to_decimal, to_integer
from quayside.spec import PAYMENT
from quayside.warehouse import Warehouse
from pyspark.sql import functions as F

LINE = "batch_id int, file_id long, extracted_at timestamp_ntz, line_no int, " + ", ".join(f"{c} string" for c in PAYMENT.columns)


def near(estimate, exact):
    return abs(estimate - exact) <= 0.05 * exact


def is_quantile(value, q, amounts):
    below, up_to = (sum(a < value for a in amounts), sum(a <= value for a in amounts))
    return value in amounts and below <= (q + 0.02) * len(amounts) and up_to >= (q - 0.02) * len(amounts)


def test_estimates_are_within_bounds(spark, small):
    lines = table(spark, small, "payment_extract")
    accepted = {r.batch_id: r.accepted for r in payment_load_audit(spark, small).collect()}
    typed = lines.select("batch_id", "extracted_at", to_integer(F.col("payment_id"), PAYMENT.type_of("payment_id")).value.alias("id"),
                         to_decimal(F.col("amount"), PAYMENT.type_of("amount")).value.cast("double").alias("amount")).collect()
    first = {b: min((r.extracted_at, b) for r in typed if r.batch_id == b) for b in accepted}
    found = {r.batch_id: r for r in drift.payment_batch_drift(spark, small).collect()}
    assert set(found) == set(accepted)
    for b, r in found.items():
        own, base = [x for x in typed if x.batch_id == b], [x for x in typed if accepted[x.batch_id] and first[x.batch_id] < first[b]]
        assert r.lines == len(own) and near(r.payments, len({x.id for x in own} - {None}))
        assert is_quantile(r.amount_median, 0.5, [x.amount for x in own if x.amount is not None])
        if not base:
            assert r.base_payments is r.base_p25 is r.base_p75 is r.drifted is None
            continue
        assert near(r.base_payments, len({x.id for x in base}))
        assert is_quantile(r.base_p25, 0.25, [x.amount for x in base]) and is_quantile(r.base_p75, 0.75, [x.amount for x in base])
        assert r.drifted == (not r.base_p25 <= r.amount_median <= r.base_p75)


def batch(spark, batch_id, amounts):
    """Lines made up for the test, one payment each."""
    made = [(batch_id, batch_id, None, n, str(n), "1", "1", "1", a, f"2007-0{batch_id}-01 00:00:00") for n, a in enumerate(amounts)]
    return spark.createDataFrame(made, LINE).withColumn("extracted_at", F.lit(f"2007-0{batch_id}-02").cast("timestamp_ntz"))


def test_stored_profiles_stand_in_for_earlier_batches(spark):
    warehouse = Warehouse.fresh(spark, "drift")
    drift.profile_new(warehouse, batch(spark, 1, ["1.00", "2.00", "3.00", "4.00"]))
    drift.profile_new(warehouse, batch(spark, 2, ["90.00", "91.00"]))  # the first batch's lines are gone by now
    profiles = drift.profile_new(warehouse, batch(spark, 3, ["x", None]).union(batch(spark, 2, ["1.00"])))
    found = {r.batch_id: r for r in drift.drift(profiles).collect()}
    assert (found[2].base_payments, found[2].drifted, found[2].lines) == (4, True, 2)
    assert (found[3].payments, found[3].amount_median, found[3].base_payments, found[3].drifted) == (2, None, 4, None)
