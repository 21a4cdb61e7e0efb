"""Bring a warehouse up to date from whatever extracts are waiting, and keep a load audit.

A batch is loaded once all its announced files are there in full and its lines pass the
load checks. The audit is a lasting table with one row per batch. It tells a later run what
is done, so nothing is loaded twice, and batches that were incomplete get another chance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.merge import classify
from quayside.plans.common import table
from quayside.plans.extracts import batch_folder, extract_lines, stage_lines, staged_verdicts
from quayside.plans.loading import conform, provision
from quayside.plans.payments import PAYMENT_BUCKET_WIDTH, apply_batch, seeded_fact_warehouse
from quayside.spec import ACTOR, PAYMENT, TableSpec
from quayside.warehouse import Warehouse

AUDIT = "stage.load_audit"
AUDIT_SCHEMA = "feed string, batch_id int, status string, lines bigint, inserted bigint, updated bigint, deleted bigint, rows_after bigint"
OUTCOMES = {"inserted": "insert", "updated": "update", "deleted": "delete"}


def arrived_batches(lines: DataFrame, files: DataFrame) -> DataFrame:
    """(batch_id, lines, complete) of every batch that has lines or announced files.

    A batch is complete if it has lines, each announced file holds exactly the lines it was
    announced with, and no other file came."""
    came = lines.groupBy("batch_id", "file_id").agg(F.count("*").alias("came"))
    announced = files.select("batch_id", "file_id", F.col("lines").alias("announced"))
    whole = F.col("announced").isNotNull() & (F.coalesce("came", F.lit(0)) == F.col("announced"))
    return (came.join(announced, ["batch_id", "file_id"], "full_outer").groupBy("batch_id")
            .agg(F.coalesce(F.sum("came"), F.lit(0)).alias("lines"), F.every(whole).alias("whole"))
            .select("batch_id", "lines", (F.col("whole") & (F.col("lines") > 0)).alias("complete")))


def _load_actors(warehouse: Warehouse, landing_at: str, name: str) -> dict[str, int]:
    """Replace the actor dimension by one batch. What it changes is stored before the switch,
    so a run that resumes after the switch still knows it."""
    rows = conform(warehouse.read_version(landing_at), ACTOR)
    changes = warehouse.read_version(warehouse.step(name, "stage.actor_load", lambda: classify(
        warehouse.table("stage.actor"), rows, ACTOR.keys, ACTOR.value_columns).groupBy("outcome").count()))
    found = {r["outcome"]: r["count"] for r in changes.collect()}
    warehouse.commit({"landing.actor": landing_at})
    warehouse.publish("stage.actor", rows)
    return {column: found.get(outcome, 0) for column, outcome in OUTCOMES.items()}


def _load_payments(warehouse: Warehouse, landing_at: str, name: str) -> dict[str, int]:
    """One batch of the fact job; the merge itself marks the rows that it changes."""
    found = {}
    apply_batch(warehouse, landing_at, name, keys_verified=True,
                record=lambda rows: found.update({r[0]: r[1] for r in rows.groupBy("_change").count().collect()}))
    return {column: found.get(outcome, 0) for column, outcome in OUTCOMES.items()}


FEEDS = {"actor": (ACTOR, "stage.actor", _load_actors), "payment": (PAYMENT, "stage.payment", _load_payments)}


def catch_up(warehouse: Warehouse, feed: str, lines: DataFrame, files: DataFrame) -> DataFrame:
    """Load the waiting batches of one feed ('actor' or 'payment') in extraction order.

    ``lines`` are all extract lines that have arrived, ``files`` the announced files (file_id,
    batch_id, lines). Batches loaded or rejected by an earlier run are left alone; each batch
    is entered in the audit as soon as its tables are committed. A run stopped in between
    resumes at that batch. Returns the audit of all feeds."""
    spec: TableSpec
    spec, target, load = FEEDS[feed]
    provision(warehouse)
    warehouse.create_table(AUDIT, warehouse.spark.createDataFrame([], AUDIT_SCHEMA).schema)
    audit = {(r.feed, r.batch_id): r.asDict() for r in warehouse.table(AUDIT).collect()}

    def enter(batch_id: int, **values) -> None:
        audit[feed, batch_id] = {"feed": feed, "batch_id": batch_id, "inserted": 0, "updated": 0, "deleted": 0, "rows_after": None} | values

    def store() -> None:
        warehouse.publish(AUDIT, warehouse.spark.createDataFrame(list(audit.values()), AUDIT_SCHEMA).coalesce(1))

    known = {b for f, b in audit if f == feed and audit[f, b]["status"] != "incomplete"}
    waiting = {r.batch_id: r for r in arrived_batches(lines, files).collect() if r.batch_id not in known}
    for batch_id, batch in waiting.items():
        if not batch.complete:
            enter(batch_id, status="incomplete", lines=batch.lines)
    complete = [b for b, batch in waiting.items() if batch.complete]
    if complete:
        staged_at = stage_lines(warehouse, lines.where(F.col("batch_id").isin(complete)), spec, feed)
        order, verdicts = staged_verdicts(warehouse, staged_at, spec)
        for batch_id in order:
            if not verdicts[batch_id]["accepted"]:
                enter(batch_id, status="rejected", lines=waiting[batch_id].lines)
                continue
            changes = load(warehouse, batch_folder(staged_at, batch_id), f"catch-up-{feed}-{batch_id}")
            enter(batch_id, status="loaded", lines=waiting[batch_id].lines, rows_after=warehouse.count(target), **changes)
            store()
    if waiting:
        store()
    return warehouse.table(AUDIT)


def warehouse_extract_catch_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring both feeds up to date from all waiting extracts; the load audit."""
    warehouse = seeded_fact_warehouse(spark, source_dir, "warehouse-extract-catch-up", PAYMENT_BUCKET_WIDTH)
    for feed in FEEDS:
        audit = catch_up(warehouse, feed, extract_lines(spark, source_dir, f"{feed}_extract"), table(spark, source_dir, f"{feed}_extract_file"))
    return audit
