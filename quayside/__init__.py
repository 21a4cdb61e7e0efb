"""quayside: batch warehouse loading on Spark.

Extract whole tables or time windows to headed CSV, load them into typed landing
tables with key, null, type and length checks, refresh dimensions, keep fact tables
current with keyed mirror and upsert merges, and enrich bookings through joins,
date normalisation and currency conversion. Every operator is a DataFrame function
that Spark plans and runs; writes go through :class:`quayside.warehouse.Warehouse`,
which publishes a table only after its new rows are fully written and checked.
"""

from quayside.spec import ACTOR, BOOKING_RECORD, PAYMENT, TableSpec
from quayside.warehouse import LoadRejected, Warehouse

__all__ = ["ACTOR", "BOOKING_RECORD", "PAYMENT", "LoadRejected", "TableSpec", "Warehouse"]
