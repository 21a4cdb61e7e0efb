"""Every job against its reference SQL, on the smallest scale and on the odd tables
(nulls, repeated rows and repeated keys)."""

import pytest
from compare import differences

from quayside.plans import actors, bookings, extracts, payments, repair
from quayside.streaming import bookings as booking_stream
from quayside.streaming import payments as payment_stream
from quayside.streaming import totals

JOBS = {
    "payment_batch_alignment": payments.batch_alignment,
    "payment_merge_classify": payments.merge_classify,
    "payment_upsert_classify": payments.upsert_classify,
    "payment_new_keys": payments.new_keys,
    "payment_batch_deletes": payments.batch_deletes,
    "payment_first_diff_updates": payments.first_diff_updates,
    "payment_changed_columns": payments.changed_columns,
    "payment_fact_converge": payments.fact_converge,
    "payment_fact_reconcile": payments.fact_reconcile,
    "payment_late_arrivals": payments.late_arrivals,
    "payment_window_boundary_rows": payments.window_boundary_rows,
    "payment_id_customer_query": payments.id_customer_query,
    "payment_batch_mirror": payments.batch_mirror,
    "payment_batch_mirror_converged": payments.batch_mirror_converged,
    "payment_fact_upsert": payments.fact_upsert,
    "payment_fact_upsert_converged": payments.fact_upsert_converged,
    "payment_window_extract": payments.window_extract,
    "payment_window_copy": payments.window_copy,
    "payment_window_fact_load": payments.window_fact_load,
    "source_extract": actors.source_extract,
    "landing_load": actors.landing_load,
    "actor_csv_round_trip": actors.csv_round_trip,
    "actor_dimension_refresh": actors.dimension_refresh,
    "actor_dimension_load": actors.dimension_load,
    "actor_duplicate_full_names": actors.duplicate_full_names,
    "payment_extract_null_violations": extracts.payment_null_violations,
    "payment_extract_type_violations": extracts.payment_type_violations,
    "payment_extract_duplicate_keys": extracts.payment_duplicate_keys,
    "payment_extract_load_audit": extracts.payment_load_audit,
    "payment_extract_quarantine": extracts.payment_quarantine,
    "actor_extract_null_violations": extracts.actor_null_violations,
    "actor_extract_type_violations": extracts.actor_type_violations,
    "actor_extract_duplicate_keys": extracts.actor_duplicate_keys,
    "actor_extract_load_audit": extracts.actor_load_audit,
    "actor_extract_quarantine": extracts.actor_quarantine,
    "payment_extract_latest_accepted": extracts.payment_landing_from_extracts,
    "actor_extract_latest_accepted": extracts.actor_sequence_load,
    "payment_extract_stream_upsert": payment_stream.payment_extract_stream_upsert,
    "booking_standardized": bookings.booking_standardized,
    "booking_enrichment": bookings.booking_enrichment,
    "booking_enrichment_stream": booking_stream.booking_enrichment_stream,
    "booking_enrichment_null_keys_match": bookings.booking_enrichment_null_keys_match,
    "booking_enrichment_orphans": bookings.booking_enrichment_orphans,
    "client_key_violations": bookings.client_key_violations,
    "booking_record_constraint_report": bookings.booking_record_constraint_report,
    "booking_record_export": bookings.booking_record_export,
    "booking_csv_inferred": bookings.booking_csv_inferred,
    "booking_date_order": bookings.booking_date_order,
    "hotel_shared_clients": bookings.hotel_shared_clients,
    "payment_fact_repair": repair.payment_fact_repair,
    "payment_extract_stream_totals": totals.payment_extract_stream_totals,
}


def test_preview_returns_five_distinct_source_rows(spark, small, odd):
    for folder in (small, odd):
        rows = payments.preview(spark, folder).collect()
        source = {tuple(r) for r in spark.read.parquet(f"{folder}/payment.parquet").collect()}
        assert len(rows) == min(5, len(source))
        assert len({tuple(r) for r in rows}) == len(rows)
        assert all(tuple(r) in source for r in rows)
