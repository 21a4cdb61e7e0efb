"""Payment totals per month, kept live while extract lines arrive in any order.

Spark's state store holds the newest line of each payment. A newer one sends out what it
withdraws and what it adds, so a micro-batch shuffles its own lines only and no stored
payment is read again. Each micro-batch writes a whole new version of the small totals table,
built on that of the one before; repeating it after a stop finds the version written.

For more payments than executors have memory, let the session keep state in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quayside.operators.checks import flag_lines
from quayside.sources.tables import one_table
from quayside.spec import PAYMENT
from quayside.streaming.batches import file_stream
from quayside.warehouse import Warehouse

TOTALS = "stage.payment_live_totals"
TOTALS_SCHEMA = "month string, payments bigint, amount decimal(15,2)"
# Neighbouring payment ids that share one entry of the state: Python is called per entry, not
# per payment, and an entry stays within a few kilobytes.
IDS_PER_ENTRY = 128
ORDER = ["extracted_at", "file_id", "line_no"]
# The newest line of a payment: its place in the order of lines, then what it says.
LINE = "payment_id: int, extracted_at: bigint, file_id: bigint, line_no: bigint, month: string, cents: bigint"
LINE_COLUMNS = ["payment_id", *ORDER, "month", "cents"]
CHANGE = "month string, payments bigint, cents bigint"


def good_lines(lines: DataFrame) -> DataFrame:
    """Lines without a null or type violation, with their month and amount."""
    good = flag_lines(lines, PAYMENT, keep=ORDER).where("not _bad")
    at = F.unix_micros(F.col("extracted_at").cast("timestamp"))  # only compared, so the zone doesn't matter
    entry = F.floor(F.col("payment_id") / F.lit(IDS_PER_ENTRY))
    return good.select(entry.alias("entry"), "payment_id", at.alias("extracted_at"), F.col("file_id").cast("bigint"), F.col("line_no").cast("bigint"),
                       F.date_format("payment_date", "yyyy-MM").alias("month"), (F.col("amount") * 100).cast("bigint").alias("cents"))


def replace_newest(key: tuple, lines: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the newest line of each payment in one entry; what that changes in the totals."""
    newest = {line[0]: tuple(line) for line in state.get[0]} if state.exists else {}
    before = {}
    for part in lines:
        for line in part[LINE_COLUMNS].itertuples(index=False, name=None):
            held = newest.get(line[0])
            if held is None or line[1:4] > held[1:4]:
                before.setdefault(line[0], held)
                newest[line[0]] = line
    if before:
        state.update((list(newest.values()),))
        changes = [(*newest[payment][4:], 1) for payment in before] + [(line[4], -line[5], -1) for line in before.values() if line]
        yield pd.DataFrame(changes, columns=["month", "cents", "payments"]).groupby("month", as_index=False).sum()[["month", "payments", "cents"]]


def start_totals(warehouse: Warehouse, lines: DataFrame, available_now: bool = True) -> StreamingQuery:
    """Start to keep the totals of a stream of extract lines. A later call on the same
    warehouse goes on where this one stops."""
    empty = warehouse.spark.createDataFrame([], TOTALS_SCHEMA)
    warehouse.create_table(TOTALS, empty.schema)

    def store(changes: DataFrame, number: int) -> None:
        def totals() -> DataFrame:
            last = warehouse.finished_step(f"totals-{number - 1}", TOTALS)
            before = warehouse.read_version(last) if last else empty
            added = changes.select("month", "payments", (F.col("cents") / F.lit(100).cast("decimal(3,0)")).cast("decimal(15,2)").alias("amount"))
            return (before.union(added).groupBy("month").agg(F.sum("payments").alias("payments"), F.sum("amount").cast("decimal(15,2)").alias("amount"))
                    .where("payments > 0").coalesce(1))

        if warehouse.finished_step(f"totals-{number}", TOTALS):  # written before a stop, but the state must see the lines again
            changes.write.format("noop").mode("append").save()
        warehouse.commit({TOTALS: warehouse.step(f"totals-{number}", TOTALS, totals)})

    changes = good_lines(lines).groupBy("entry").applyInPandasWithState(
        replace_newest, CHANGE, f"newest array<struct<{LINE}>>", "update", GroupStateTimeout.NoTimeout)
    writer = (changes.writeStream.outputMode("update").foreachBatch(store)
              .option("checkpointLocation", warehouse.path("checkpoints", "payment_live_totals")))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def payment_extract_stream_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments and amount per month once every extract line has arrived."""
    warehouse = Warehouse.fresh(spark, "payment-stream-totals")
    start_totals(warehouse, file_stream(spark, one_table(source_dir, "payment_extract"))).awaitTermination()
    return warehouse.table(TOTALS)
