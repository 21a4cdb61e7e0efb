"""The actor dimension refreshed continuously from arriving extract batches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.common import table
from quayside.plans.loading import provision
from quayside.sources.tables import one_table
from quayside.spec import ACTOR
from quayside.streaming.batches import BatchIngest, file_stream, run_available
from quayside.warehouse import Warehouse

DIMENSION = "stage.actor"


def actor_ingest(warehouse: Warehouse, announced: DataFrame) -> BatchIngest:
    """An ingest that replaces the dimension by each accepted batch, unless it already holds
    a newer one. A batch is judged as soon as all its ``announced`` lines are there."""
    def replace(step: str, rows: DataFrame, first_at: datetime, batch_id: int) -> None:
        age = F.struct(F.col("first_at"), F.col("batch_id"))
        this = F.struct(F.lit(first_at).cast("timestamp_ntz").alias("first_at"), F.lit(batch_id).alias("batch_id"))
        if ingest.verdicts().where(F.col("accepted") & (age > this)).isEmpty():
            warehouse.commit({DIMENSION: warehouse.step(step, DIMENSION, lambda: rows)})

    ingest = BatchIngest(warehouse, ACTOR, "actor_extract", replace, announced)
    return ingest


def actor_extract_stream_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the actor extract as a stream and return the dimension it leaves."""
    warehouse = Warehouse.fresh(spark, "actor-extract-stream-refresh")
    provision(warehouse)
    ingest = actor_ingest(warehouse, table(spark, source_dir, "actor_extract_file"))
    run_available(ingest, file_stream(spark, one_table(source_dir, "actor_extract")))
    return warehouse.table(DIMENSION)
