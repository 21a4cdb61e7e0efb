"""Jobs over raw extract lines: load checks, audits, quarantine and batch-by-batch loads.

An extract table holds one row per CSV data line with every field as text, plus the
batch it belongs to, the file, the line number and when the file was written. A
batch is accepted only if none of its lines breaks a rule; accepted batches are loaded
in the order they were extracted (earliest ``extracted_at`` first). The audit of all
batches is one distributed job; each load then reads only its batch's lines (a
pushed-down filter on ``batch_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from quayside.operators.checks import (audit_flagged, duplicate_keys, flag_lines, load_audit, null_violations,
                                       quarantine, type_violations)
from quayside.plans.common import table
from quayside.plans.loading import conform, provision
from quayside.plans.payments import PAYMENT_BUCKET_WIDTH, apply_batch, fact_rows, seeded_fact_warehouse
from quayside.session import run_id
from quayside.spec import ACTOR, PAYMENT, TableSpec
from quayside.warehouse import Warehouse

LINE_META = ["batch_id", "file_id", "line_no"]


def extract_lines(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """An extract-line table, spread over the cluster for per-line parsing."""
    return table(spark, source_dir, name)


def batch_order(lines: DataFrame) -> list[int]:
    """Batch ids in the order they were extracted. One small row per batch comes back."""
    rows = (lines.groupBy("batch_id").agg(F.min("extracted_at").alias("first_at"))
            .orderBy("first_at", "batch_id").collect())
    return [int(r["batch_id"]) for r in rows]


# -- reports ----------------------------------------------------------------------------

def _null_report(lines: DataFrame, spec: TableSpec) -> DataFrame:
    return null_violations(lines, spec, LINE_META)


def _type_report(lines: DataFrame, spec: TableSpec) -> DataFrame:
    return type_violations(lines, spec, LINE_META)


def _key_report(lines: DataFrame, spec: TableSpec) -> DataFrame:
    return duplicate_keys(lines, spec).select("batch_id", *spec.keys, "lines")


def actor_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actor extract lines missing a required value, one row per line and column."""
    return _null_report(extract_lines(spark, source_dir, "actor_extract"), ACTOR)


def actor_type_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actor extract fields that break their column's type or length rule."""
    return _type_report(extract_lines(spark, source_dir, "actor_extract"), ACTOR)


def actor_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actor ids found on more than one line of the same batch."""
    return _key_report(extract_lines(spark, source_dir, "actor_extract"), ACTOR)


def payment_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment extract lines missing a required value, one row per line and column."""
    return _null_report(extract_lines(spark, source_dir, "payment_extract"), PAYMENT)


def payment_type_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment extract fields whose text does not convert to the declared type."""
    return _type_report(extract_lines(spark, source_dir, "payment_extract"), PAYMENT)


def payment_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment ids found on more than one line of the same batch."""
    return _key_report(extract_lines(spark, source_dir, "payment_extract"), PAYMENT)


def actor_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per actor extract batch: lines, bad lines, accepted, rows loaded."""
    return load_audit(extract_lines(spark, source_dir, "actor_extract"), ACTOR)


def payment_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payment extract batch: lines, bad lines, accepted, rows loaded."""
    return load_audit(extract_lines(spark, source_dir, "payment_extract"), PAYMENT)


def actor_versions(lines: DataFrame) -> DataFrame:
    """Every version of each actor in successive full extracts, with its time span.

    Only accepted batches count. A version starts where the accepted batch before lacks the
    actor or holds other values, and ends at the first accepted batch without it."""
    flagged = flag_lines(lines, ACTOR, keep=["batch_id", "extracted_at"])
    accepted = audit_flagged(flagged.select("batch_id", *ACTOR.keys, "_bad"), ACTOR).where("accepted").select("batch_id")
    in_time = Window.orderBy("at", "batch_id")  # one row per batch
    batches = (flagged.groupBy("batch_id").agg(F.min("extracted_at").alias("at")).join(accepted, "batch_id")
               .select("batch_id", "at", F.row_number().over(in_time).alias("nth"), F.lead("at").over(in_time).alias("next_at")))
    by_actor, values = Window.partitionBy(*ACTOR.keys).orderBy("nth"), F.struct(*ACTOR.value_columns)
    goes_on = F.lag("nth").over(by_actor).eqNullSafe(F.col("nth") - 1) & F.lag(values).over(by_actor).eqNullSafe(values)
    return (flagged.join(batches, "batch_id").withColumn("starts", (~goes_on).cast("int"))
            .withColumn("version", F.sum("starts").over(by_actor).cast("int"))
            .groupBy(*ACTOR.columns, "version")
            .agg(F.min("at").alias("valid_from"), F.max_by("next_at", "nth").alias("valid_to")))


def actor_dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history of the actor dimension: every version of each actor and when it held."""
    return actor_versions(extract_lines(spark, source_dir, "actor_extract"))


# -- quarantine --------------------------------------------------------------------------

def quarantine_lines(warehouse: Warehouse, lines: DataFrame, spec: TableSpec, name: str) -> DataFrame:
    """Type every line and set bad lines aside, in one pass over the lines.

    The result is written once, partitioned by ``quarantined``; table
    ``landing.<name>_typed`` reads the good half and ``landing.<name>_quarantine``
    the bad half, which also keeps the fields as written. Returns every line."""
    raw_names = [f"raw_{c}" for c in spec.columns]
    carried = lines.select("*", *[F.col(c).alias(r) for c, r in zip(spec.columns, raw_names)])
    checked = quarantine(carried, spec, line_columns=[*LINE_META, *raw_names])
    combined = checked.select(*LINE_META, *spec.columns, "reasons",
                              *[F.when(F.col("quarantined"), F.col(r)).alias(r) for r in raw_names],
                              "quarantined")
    location = warehouse.stage(f"landing.{name}_lines", combined, partition_by=["quarantined"])
    for half, flag in (("typed", "false"), ("quarantine", "true")):
        part = f"{location}/quarantined={flag}"
        try:
            warehouse.spark.read.parquet(part).schema
        except AnalysisException:
            empty = warehouse.spark.createDataFrame([], combined.drop("quarantined").schema)
            part = warehouse.stage(f"landing.{name}_{half}", empty)
        warehouse.commit({f"landing.{name}_{half}": part})
    every = warehouse.spark.read.parquet(location)
    return every.select(*LINE_META, *[F.col(c).cast(spec.type_of(c)) for c in spec.columns],
                        F.col("quarantined").cast("boolean"), "reasons")


def payment_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every payment extract line typed or set aside with its reasons."""
    warehouse = Warehouse.fresh(spark, "payment-extract-quarantine")
    return quarantine_lines(warehouse, extract_lines(spark, source_dir, "payment_extract"), PAYMENT, "payment_extract")


def actor_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every actor extract line typed or set aside with its reasons."""
    warehouse = Warehouse.fresh(spark, "actor-extract-quarantine")
    return quarantine_lines(warehouse, extract_lines(spark, source_dir, "actor_extract"), ACTOR, "actor_extract")


# -- batch-by-batch loads ----------------------------------------------------------------

def stage_lines(warehouse: Warehouse, lines: DataFrame, spec: TableSpec, name: str) -> str:
    """Type every line once and write the result partitioned by batch to a fresh folder.

    Each batch's typed rows then sit in their own folder, which a load can point a
    table at without copying; audits read only the key and verdict columns."""
    flagged = (flag_lines(lines, spec, keep=["batch_id", "extracted_at"])
               .withColumnRenamed("extracted_at", "_extracted_at"))
    return warehouse.stage(f"landing.{name}_lines", flagged, partition_by=["batch_id"])


def batch_folder(staged_at: str, batch_id: int) -> str:
    return f"{staged_at}/batch_id={batch_id}"


def staged_verdicts(warehouse: Warehouse, staged_at: str, spec: TableSpec) -> tuple[list[int], dict[int, dict]]:
    """Batch ids in extraction order and the audit row of each (small results)."""
    staged = warehouse.read_version(staged_at)
    order = [int(r["batch_id"]) for r in staged.groupBy("batch_id")
             .agg(F.min("_extracted_at").alias("first_at")).orderBy("first_at", "batch_id").collect()]
    audit = {int(r["batch_id"]): r.asDict()
             for r in audit_flagged(staged.select("batch_id", *spec.keys, "_bad"), spec).collect()}
    return order, audit


def load_batches(warehouse: Warehouse, lines: DataFrame, spec: TableSpec, landing: str,
                 stage: str | None = None) -> list[dict]:
    """Load each batch in extraction order into ``landing`` (and refresh ``stage`` from
    it); a rejected batch leaves both tables as they were. Returns one audit entry per
    batch: rows_before (0, the emptied table) and rows_after."""
    provision(warehouse)
    staged_at = stage_lines(warehouse, lines, spec, landing.split(".", 1)[1])
    order, audit = staged_verdicts(warehouse, staged_at, spec)
    report = []
    for batch_id in order:
        if audit[batch_id]["accepted"]:
            warehouse.commit({landing: batch_folder(staged_at, batch_id)})
            if stage is not None:
                warehouse.publish(stage, conform(warehouse.table(landing), spec))
        report.append({"batch_id": batch_id, "accepted": audit[batch_id]["accepted"], "rows_before": 0,
                       "rows_after": audit[batch_id]["lines"] if audit[batch_id]["accepted"]
                       else warehouse.count(landing)})
    return report


def actor_sequence_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load each actor extract batch into landing and refresh the stage dimension."""
    warehouse = Warehouse.fresh(spark, "actor-extract-sequence-load")
    load_batches(warehouse, extract_lines(spark, source_dir, "actor_extract"), ACTOR, "landing.actor",
                 "stage.actor")
    return warehouse.table("stage.actor")


def payment_landing_from_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load each payment extract batch into landing, keeping the last accepted one."""
    warehouse = Warehouse.fresh(spark, "payment-landing-from-extracts")
    load_batches(warehouse, extract_lines(spark, source_dir, "payment_extract"), PAYMENT, "landing.payment")
    return warehouse.table("landing.payment")


def payment_sequence_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay every accepted payment extract batch through landing, batch-table mirror
    and fact upsert (first-difference rule), from the current warehouse state."""
    warehouse = seeded_fact_warehouse(spark, source_dir, "payment-extract-sequence-load", PAYMENT_BUCKET_WIDTH)
    staged_at = stage_lines(warehouse, extract_lines(spark, source_dir, "payment_extract"), PAYMENT, "payment")
    order, audit = staged_verdicts(warehouse, staged_at, PAYMENT)
    for batch_id in order:
        if audit[batch_id]["accepted"]:
            apply_batch(warehouse, batch_folder(staged_at, batch_id), run_id(f"batch-{batch_id}"), keys_verified=True)
    return fact_rows(warehouse)


def key_bits(rows: DataFrame, key: str) -> DataFrame:
    """The whole-number keys of ``rows`` as bitmaps (bucket, bits): a bit for each key, 32,768
    neighbouring ones to a bitmap."""
    return (rows.groupBy(F.bitmap_bucket_number(F.col(key)).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col(key))).alias("bits")))


def stored_key_bits(warehouse: Warehouse, target: str, key: str, stored: int) -> DataFrame:
    """The key index of ``target``, made anew if it does not cover just the ``stored`` rows, as
    after a run that stopped between appending rows and indexing them."""
    index = f"{target}_{key}_index"
    covered = warehouse.table(index).agg(F.sum(F.bitmap_count("bits"))).first()[0] or 0 if warehouse.exists(index) else -1
    if covered != stored:
        return warehouse.publish(index, key_bits(warehouse.table(target), key))
    return warehouse.table(index)


def append_batches(warehouse: Warehouse, lines: DataFrame, spec: TableSpec, target: str) -> list[dict]:
    """Append accepted batches in extraction order without emptying ``target``; a batch
    whose key is already stored is rejected whole. Returns the stored count after each
    batch.

    Stored keys are looked up in an index of exact bitmaps, so an append never reads the
    table. Two sets of keys share one exactly if their joint bitmaps hold fewer bits than
    both apart. The table has one key column, of whole numbers."""
    schema = T.StructType([T.StructField("batch_id", T.IntegerType()), *spec.schema.fields])
    warehouse.create_table(target, schema)
    (key,) = spec.keys
    staged_at = stage_lines(warehouse, lines, spec, target.split(".", 1)[1])
    order, audit = staged_verdicts(warehouse, staged_at, spec)
    stored = warehouse.count(target)
    index = stored_key_bits(warehouse, target, key, stored)
    report = []
    for batch_id in order:
        ok = audit[batch_id]["accepted"]
        if ok:
            rows = warehouse.read_version(batch_folder(staged_at, batch_id)).select(*spec.columns)
            joint = index.union(key_bits(rows, key)).groupBy("bucket").agg(
                F.bitmap_or_agg("bits").alias("bits"), F.sum(F.bitmap_count("bits")).alias("_apart"))
            joint_at = warehouse.stage(f"{target}_{key}_index", joint)
            ok = warehouse.read_version(joint_at).where(F.bitmap_count("bits") < F.col("_apart")).isEmpty()
            if ok:
                warehouse.append(target, rows.withColumn("batch_id", F.lit(batch_id).cast("int")))
                warehouse.commit({f"{target}_{key}_index": joint_at})
                index = warehouse.table(f"{target}_{key}_index")
                stored += audit[batch_id]["lines"]
        report.append({"batch_id": batch_id, "appended": ok, "stored_rows": stored})
    return report


def payment_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append payment extract batches to a landing table, rejecting batches that fail the
    checks or repeat a stored key."""
    warehouse = Warehouse.fresh(spark, "payment-extract-append")
    append_batches(warehouse, extract_lines(spark, source_dir, "payment_extract"), PAYMENT,
                   "landing.payment_appended")
    return warehouse.table("landing.payment_appended").select("batch_id", *PAYMENT.columns)
