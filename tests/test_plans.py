"""Plan shape: filters reach the scan, only needed columns are read, no Python UDFs and
no Cartesian products."""

import pytest

from quayside.plans import actors, bookings, extracts, payments


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_is_pushed_to_the_scan(spark, small):
    window = payments.payment_window(spark.read.parquet(f"{small}/payment.parquet"))
    text = plan(window)
    assert "PushedFilters: [IsNotNull(payment_date), GreaterThanOrEqual(payment_date" in text


def test_orphan_report_reads_only_needed_columns(spark, small):
    text = plan(bookings.booking_enrichment_orphans(spark, small))
    assert "address" not in text


@pytest.mark.parametrize("job", [payments.batch_alignment, payments.merge_classify, payments.upsert_classify,
                                 payments.new_keys, payments.batch_deletes, payments.first_diff_updates,
                                 payments.changed_columns, payments.fact_converge, payments.fact_reconcile,
                                 payments.late_arrivals, payments.window_boundary_rows,
                                 extracts.payment_load_audit, extracts.payment_type_violations,
                                 extracts.payment_null_violations, extracts.payment_duplicate_keys,
                                 extracts.actor_load_audit, extracts.actor_type_violations,
                                 bookings.booking_standardized, bookings.booking_enrichment_orphans,
                                 bookings.client_key_violations, bookings.booking_record_constraint_report,
                                 actors.duplicate_full_names])
def test_no_python_udf_or_cartesian_product(spark, small, job):
    text = plan(job(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_enrichment_with_a_hot_key_and_null_keys(spark):
    """A third of the bookings on one client and a third with no client (made-up rows)."""
    from quayside.plans.bookings import enrich

    bookings_rows = []
    for i in range(300):
        client = 1 if i % 3 == 0 else (None if i % 3 == 1 else 100 + i)
        bookings_rows.append((client, "2007-03-05", "Double", i % 7 if i % 11 else None, float(i), "EUR"))
    booking = spark.createDataFrame(bookings_rows, "client_id bigint, booking_date string, room_type string, "
                                                   "hotel_id bigint, booking_cost double, currency string")
    clients = [(1, 40, "Agency", "company"), (1, 41, "Agency", "company"), (None, 30, "Walk-in", "person")]
    clients += [(100 + i, 20 + i % 50, f"C{i}", "person") for i in range(300) if i % 3 == 2]
    client = spark.createDataFrame(clients, "client_id bigint, age bigint, name string, type string")
    hotel = spark.createDataFrame([(h, f"H{h}", "addr") for h in range(7)] + [(None, "Nowhere", None)],
                                  "hotel_id bigint, name string, address string")

    def brute(null_keys_match):
        def same(a, b):
            return a == b if (a is not None and b is not None) else (null_keys_match and a is None and b is None)
        out = []
        for b in bookings_rows:
            for c in clients:
                if not same(b[0], c[0]):
                    continue
                for h in [(h, f"H{h}") for h in range(7)] + [(None, "Nowhere")]:
                    if same(b[3], h[0]):
                        out.append((b[0], b[3], round(b[4] * 0.8, 6), "GBP", c[1], c[2], c[3], h[1]))
        return sorted(out, key=repr)

    for null_keys_match in (False, True):
        got = enrich(booking, client, hotel, null_keys_match).collect()
        rows = sorted(((r.client_id, r.hotel_id, round(r.booking_cost, 6), r.currency, r.age, r.client_name,
                        r.client_type, r.hotel_name) for r in got), key=repr)
        assert rows == brute(null_keys_match)
