"""Live totals don't depend on how lines arrive, and a stop loses or repeats none."""

import pytest

from quayside.plans.common import table
from quayside.streaming import totals
from quayside.streaming.batches import file_stream
from quayside.warehouse import Warehouse


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_any_order_of_arrival_and_a_stop_give_the_same_totals(spark, small):
    wanted = rows(totals.payment_extract_stream_totals(spark, small))
    lines = table(spark, small, "payment_extract")
    warehouse = Warehouse.fresh(spark, "live-totals")
    arrivals = warehouse.path("arrivals")
    # newest batches first, so that older lines come late; lines of all batches in the last part
    for part in ("batch_id > 5 and line_no % 3 != 0", "batch_id <= 5 and line_no % 3 != 0", "line_no % 3 = 0"):
        lines.where(part).coalesce(1).write.mode("append").parquet(arrivals)
        commit = warehouse.commit

        def stop(tables):
            commit(tables)
            raise InterruptedError

        warehouse.commit = stop  # the totals are switched, but the stream has not noted that it got so far
        with pytest.raises(Exception, match="InterruptedError"):
            totals.start_totals(warehouse, file_stream(spark, arrivals)).awaitTermination()
        warehouse.commit = commit
        totals.start_totals(warehouse, file_stream(spark, arrivals)).awaitTermination()
    assert rows(warehouse.table(totals.TOTALS)) == wanted


def test_a_newer_line_moves_its_payment_to_another_month(spark):
    """The extract lines are made up for this test."""
    warehouse = Warehouse.fresh(spark, "live-totals-moved")
    arrivals = warehouse.path("arrivals")
    for at, amount, paid in ((2, "5.00", "2007-02-01 00:00:00"), (1, "9.00", "2007-01-01 00:00:00"), (3, "-1.005", "2007-03-01 00:00:00"), (4, "x", "2007-04-01 00:00:00")):
        spark.sql(f"""SELECT 1 AS batch_id, 1L AS file_id, timestamp_ntz '2007-05-0{at} 00:00:00' AS extracted_at, 2 AS line_no, ' 17' AS payment_id,
            '1' AS customer_id, '1' AS staff_id, '1' AS rental_id, '{amount}' AS amount, '{paid}' AS payment_date""").write.mode("append").parquet(arrivals)
        totals.start_totals(warehouse, file_stream(spark, arrivals)).awaitTermination()
        found = [(r.month, r.payments, str(r.amount)) for r in warehouse.table(totals.TOTALS).collect()]
        assert found == ([("2007-02", 1, "5.00")] if at < 3 else [("2007-03", 1, "-1.01")])
