"""Payment fact jobs: window extracts, batch mirror, fact upsert, and their reports.

The fact path keeps three tables current: ``landing.payment`` (the latest typed
extract), ``stage.payment_tmp`` (a permanent batch table that mirrors the landing
month) and ``stage.payment`` (the fact table that accumulates batches by key and never
deletes). Report jobs show what a merge would do before it runs. Every job reads its
inputs from a source folder; jobs that write do so in a fresh warehouse under the
session's shared checkpoint folder and return what they read back from it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.operators import merge
from quayside.operators.checks import require_unique_keys
from quayside.operators.ranks import with_rank
from quayside.operators.windows import month_start_rows, month_windows
from quayside.plans.common import (BACKFILL_FROM, BACKFILL_MONTHS, MARCH_2007, MAY_2007,
                                   PAYMENT_KEYS, PAYMENT_VALUES, payment_window, table)
from quayside.plans.loading import checked_version, conform, extract_csv, provision, read_extract
from quayside.sources.csv import inferred_types, read_csv_inferred, read_csv_text, write_csv
from quayside.session import run_id
from quayside.spec import PAYMENT
from quayside.warehouse import Warehouse

ANALYSIS_COLUMNS = ["payment_id", *PAYMENT_VALUES]


def _bigint_key(df: DataFrame) -> DataFrame:
    return df.withColumn("payment_id", F.col("payment_id").cast("bigint"))


# -- reports over the source and warehouse state (no writes) ------------------------------

def batch_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The March landing month and the batch table lined up by payment id, with presence
    flags and both sides' values (a full outer join)."""
    source = payment_window(table(spark, source_dir, "payment"))
    target = table(spark, source_dir, "payment_tmp")
    return _bigint_key(merge.align(target, source, PAYMENT_KEYS, PAYMENT_VALUES))


def merge_classify(spark: SparkSession, source_dir: str) -> DataFrame:
    """The outcome a mirror of the March month into the batch table gives each key."""
    source = payment_window(table(spark, source_dir, "payment"))
    target = table(spark, source_dir, "payment_tmp")
    return _bigint_key(merge.classify(target, source, PAYMENT_KEYS, PAYMENT_VALUES, deletes=True))


def upsert_classify(spark: SparkSession, source_dir: str) -> DataFrame:
    """The outcome an upsert of the batch table into the fact table gives each key."""
    source = table(spark, source_dir, "payment_tmp")
    target = table(spark, source_dir, "payment_stage")
    return _bigint_key(merge.classify(target, source, PAYMENT_KEYS, PAYMENT_VALUES, deletes=False))


def new_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch-table rows whose key the fact table lacks: what an upsert inserts."""
    source = table(spark, source_dir, "payment_tmp")
    target = table(spark, source_dir, "payment_stage")
    return _bigint_key(merge.merge_inserts(target, source, PAYMENT_KEYS).select(*ANALYSIS_COLUMNS))


def batch_deletes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch-table rows whose key left the March month: what a mirror deletes."""
    source = payment_window(table(spark, source_dir, "payment"))
    target = table(spark, source_dir, "payment_tmp")
    return _bigint_key(merge.merge_deletes(target, source, PAYMENT_KEYS).select(*ANALYSIS_COLUMNS))


def first_diff_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows that differ from the batch table, after one first-difference update."""
    source = table(spark, source_dir, "payment_tmp")
    target = table(spark, source_dir, "payment_stage")
    return _bigint_key(merge.first_diff_updates(target, source, PAYMENT_KEYS, PAYMENT_VALUES))


def changed_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per key in both batch and fact tables: which non-key columns differ."""
    source = table(spark, source_dir, "payment_tmp")
    target = table(spark, source_dir, "payment_stage")
    return _bigint_key(merge.changed_columns(target, source, PAYMENT_KEYS, PAYMENT_VALUES))


def fact_converge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table that repeated first-difference upserts of the batch table reach,
    with the number of passes each row needed."""
    source = table(spark, source_dir, "payment_tmp")
    target = table(spark, source_dir, "payment_stage")
    return _bigint_key(merge.upsert_with_passes(target, source, PAYMENT_KEYS, PAYMENT_VALUES))


def fact_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys per month and status between the source and the fact table: 'missing'
    (source only), 'orphan' (fact only), 'stale' (values differ) or 'same'."""
    aligned = merge.align(table(spark, source_dir, "payment_stage"), table(spark, source_dir, "payment"),
                          PAYMENT_KEYS, PAYMENT_VALUES)
    differs = F.lit(False)
    for c in PAYMENT_VALUES:
        differs = differs | ~F.col(f"s_{c}").eqNullSafe(F.col(f"t_{c}"))
    status = (F.when(~F.col("in_target"), F.lit("missing"))
              .when(~F.col("in_source"), F.lit("orphan"))
              .when(differs, F.lit("stale"))
              .otherwise(F.lit("same")))
    month = F.date_format(F.when(F.col("in_source"), F.col("s_payment_date"))
                          .otherwise(F.col("t_payment_date")), "yyyy-MM")
    return (aligned.select(month.alias("month"), status.alias("status"))
            .groupBy("month", "status").agg(F.count(F.lit(1)).alias("rows")))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source payments missing from the fact table although dated within the period it
    already covers (up to its latest payment_date)."""
    payment = table(spark, source_dir, "payment")
    stage = table(spark, source_dir, "payment_stage")
    covered_until = stage.select(F.max("payment_date")).scalar()
    missing = payment.join(stage.select(*PAYMENT_KEYS), PAYMENT_KEYS, "left_anti")
    return _bigint_key(missing.where(F.col("payment_date") <= covered_until).select(*ANALYSIS_COLUMNS))


def window_boundary_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments dated exactly at a month start, which two inclusive windows share."""
    return _bigint_key(month_start_rows(table(spark, source_dir, "payment"), "payment_date")
                       .select(*ANALYSIS_COLUMNS))


def preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five payment rows for a quick look, in no defined order."""
    return _bigint_key(table(spark, source_dir, "payment").select(*ANALYSIS_COLUMNS).limit(5))


def run_select(spark: SparkSession, select_sql: str, column_names: list[str],
               tables: dict[str, DataFrame]) -> DataFrame:
    """Run a caller's SELECT over named frames and label the result columns by position.

    A failing query raises."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    result = spark.sql(select_sql)
    if len(result.columns) != len(column_names):
        raise ValueError(f"query returns {len(result.columns)} columns, {len(column_names)} names given")
    return result.toDF(*column_names)


def id_customer_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The caller's query of payment ids and customers, columns named by position."""
    return run_select(spark, "SELECT payment_id, customer_id FROM payment",
                      ["payment_id", "customer_id"], {"payment": table(spark, source_dir, "payment")})


# -- merge jobs (write stage tables) -----------------------------------------------------

def _seeded(spark: SparkSession, source_dir: str, label: str, tables: dict[str, str]) -> Warehouse:
    """A fresh warehouse whose tables start as the given source tables (no copy)."""
    warehouse = Warehouse.fresh(spark, label)
    for target, name in tables.items():
        warehouse.adopt(target, f"{source_dir.rstrip('/')}/{name}.parquet")
    return warehouse


def mirror_batch(warehouse: Warehouse, landing: DataFrame, update: str = "first_diff") -> DataFrame:
    """Make ``stage.payment_tmp`` mirror ``landing``; a source with null or repeated keys
    is rejected and the batch table stays as it was."""
    source = conform(landing, PAYMENT)
    require_unique_keys(source, PAYMENT_KEYS, "stage.payment_tmp")
    mirrored = merge.mirror(warehouse.table("stage.payment_tmp"), source, PAYMENT_KEYS,
                            PAYMENT_VALUES, update=update)
    return conform(warehouse.publish("stage.payment_tmp", mirrored), PAYMENT)


def upsert_fact(warehouse: Warehouse, update: str = "first_diff") -> DataFrame:
    """Upsert ``stage.payment_tmp`` into ``stage.payment``; never deletes."""
    source = conform(warehouse.table("stage.payment_tmp"), PAYMENT)
    require_unique_keys(source, PAYMENT_KEYS, "stage.payment")
    upserted = merge.upsert(warehouse.table("stage.payment"), source, PAYMENT_KEYS, PAYMENT_VALUES, update=update)
    return conform(warehouse.publish("stage.payment", upserted), PAYMENT)


def batch_mirror(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mirror the March month into the batch table by the first-difference rule."""
    warehouse = _seeded(spark, source_dir, "payment-batch-mirror", {"stage.payment_tmp": "payment_tmp"})
    return mirror_batch(warehouse, payment_window(table(spark, source_dir, "payment")), "first_diff")


def batch_mirror_converged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mirror the March month into the batch table updating every differing column."""
    warehouse = _seeded(spark, source_dir, "payment-batch-mirror-all", {"stage.payment_tmp": "payment_tmp"})
    return _bigint_key(mirror_batch(warehouse, payment_window(table(spark, source_dir, "payment")), "all"))


def fact_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the batch table into the fact table by the first-difference rule."""
    warehouse = _seeded(spark, source_dir, "payment-fact-upsert",
                        {"stage.payment_tmp": "payment_tmp", "stage.payment": "payment_stage"})
    return upsert_fact(warehouse, "first_diff")


def fact_bucketed_upsert(spark: SparkSession, source_dir: str, bucket_width: int = 65_536) -> DataFrame:
    """Upsert the batch table into a fact table kept in payment-id buckets; buckets without
    a batch key keep their files. The rows are those of :func:`fact_upsert`."""
    warehouse = seeded_fact_warehouse(spark, source_dir, "payment-fact-bucketed-upsert", bucket_width)
    batch = conform(warehouse.table("stage.payment_tmp"), PAYMENT)
    require_unique_keys(batch, PAYMENT_KEYS, "stage.payment")
    column, key, width = warehouse.bucketing("stage.payment")
    changed = merge.upsert_buckets(warehouse.table("stage.payment"), batch, PAYMENT_KEYS, column,
                                   key_bucket(key, width), PAYMENT_VALUES, update="first_diff")
    warehouse.commit_buckets("stage.payment", warehouse.stage_buckets("stage.payment", changed), column)
    return fact_rows(warehouse)


def customer_monthly_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments of each customer and month in the fact table, with the running total and
    the customer's rank in that month."""
    monthly = (table(spark, source_dir, "payment_stage")
               .groupBy("customer_id", F.date_format("payment_date", "yyyy-MM").alias("month"))
               .agg(F.count("*").alias("payments"), F.sum("amount").cast("decimal(15,2)").alias("amount")))
    so_far = Window.partitionBy("customer_id").orderBy("month")
    running = monthly.withColumn("running_amount", F.sum("amount").over(so_far).cast("decimal(15,2)"))
    return with_rank(running, ["month"], "amount", "rank_in_month")


def fact_upsert_converged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the batch table into the fact table updating every differing column."""
    warehouse = _seeded(spark, source_dir, "payment-fact-upsert-all",
                        {"stage.payment_tmp": "payment_tmp", "stage.payment": "payment_stage"})
    return _bigint_key(upsert_fact(warehouse, "all"))


# -- extracts and end-to-end fact loads --------------------------------------------------

def window_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the March month to the payment CSV extract and read it back typed."""
    warehouse = Warehouse.fresh(spark, "payment-window-extract")
    location, _ = extract_csv(warehouse, "payment", payment_window(table(spark, source_dir, "payment")),
                              PAYMENT)
    return read_extract(warehouse, location, PAYMENT)


def copy_window(warehouse: Warehouse, payment: DataFrame, window: tuple[datetime, datetime],
                target: str = "stage.payment2") -> DataFrame:
    """Copy a window of payments into a new table by way of CSV, re-reading the file
    with names from its header and inferred types; the table takes that schema."""
    location = warehouse.path("processed", run_id("payment_window"))
    write_csv(payment_window(payment, window).select(*PAYMENT.columns), location, mode="errorifexists")
    types = inferred_types(PAYMENT.schema)
    reread = read_csv_inferred(warehouse.spark, location, multi_line=False, overrides=types)
    if not reread.columns:  # an empty window leaves no file with a header
        reread = warehouse.spark.createDataFrame([], T.StructType([T.StructField(c, t) for c, t in types.items()]))
    return warehouse.publish(target, reread, replace_schema=True)


def window_copy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy May 2007 payments into table payment2 through a CSV file with inferred types."""
    warehouse = Warehouse.fresh(spark, "payment-window-copy")
    return copy_window(warehouse, table(spark, source_dir, "payment"), MAY_2007)


def apply_batch(warehouse: Warehouse, landing_at: str, name: str, update: str = "first_diff",
                keys_verified: bool = False, record: Callable[[DataFrame], None] | None = None) -> dict[str, str]:
    """One batch of the fact job: the landing version at ``landing_at``, mirrored into
    the batch table, then upserted into the fact table.

    All new versions are written and checked first and committed together at the
    end, so a run stopped part-way changes no table. Each stage is a resumable step
    named after ``name`` (see :meth:`Warehouse.step`), so a rerun continues where the
    stopped run left off. ``keys_verified`` says the landing version came from a
    checked load (keys present and unique); a mirror keeps the source's keys, so the
    batch table needs no second check.

    ``record``, for key-bucketed fact tables, is given the new rows of the touched buckets
    with what became of each (see :func:`merge.upsert_logged`) before anything is committed;
    what it stores therefore belongs to the same, resumable load."""
    landing = conform(warehouse.read_version(landing_at), PAYMENT)
    if not keys_verified:
        require_unique_keys(landing, PAYMENT_KEYS, "stage.payment_tmp")

    def batch() -> DataFrame:
        return conform(merge.mirror(warehouse.table("stage.payment_tmp"), landing, PAYMENT_KEYS,
                                    PAYMENT_VALUES, update=update), PAYMENT)

    batch_at = warehouse.step(name, "stage.payment_tmp", batch)

    def fact() -> DataFrame:
        source = conform(warehouse.read_version(batch_at), PAYMENT)
        return conform(merge.upsert(warehouse.table("stage.payment"), source, PAYMENT_KEYS, PAYMENT_VALUES,
                                    update=update), PAYMENT)

    buckets = warehouse.bucketing("stage.payment")
    if buckets is None and record is not None:
        raise ValueError("changes are recorded for key-bucketed fact tables only")
    if buckets is None:
        fact_at = warehouse.step(name, "stage.payment", fact)
        locations = {"landing.payment": landing_at, "stage.payment_tmp": batch_at, "stage.payment": fact_at}
        warehouse.commit(locations)
        return locations

    bucket_column, key, width = buckets

    def fact_buckets() -> DataFrame:
        source = conform(warehouse.read_version(batch_at), PAYMENT)
        touched = merge.upsert_buckets(warehouse.table("stage.payment"), source, PAYMENT_KEYS, bucket_column,
                                       key_bucket(key, width), PAYMENT_VALUES, update=update, logged=record is not None)
        return touched.select(*[F.col(c).cast(PAYMENT.type_of(c)) for c in PAYMENT.columns],
                              *[c for c in touched.columns if c.startswith("_")], F.col(bucket_column).cast("bigint"))

    fact_at = warehouse.step(name, "stage.payment", fact_buckets, partition_by=[bucket_column])
    if record is not None:
        record(warehouse.read_version(fact_at))
    locations = {"landing.payment": landing_at, "stage.payment_tmp": batch_at}
    warehouse.commit(locations)
    warehouse.commit_buckets("stage.payment", fact_at, bucket_column)
    return {**locations, "stage.payment": fact_at}


# Payment ids per fact-table bucket: about 4 million rows, a few hundred megabytes of
# Parquet, so a monthly batch rewrites a handful of buckets instead of the whole table.
PAYMENT_BUCKET_WIDTH = 4_194_304


def key_bucket(key: str, width: int) -> Column:
    """Bucket of a numeric key: key div width."""
    return F.floor(F.col(key) / F.lit(width)).cast("bigint")


def load_window(warehouse: Warehouse, payment: DataFrame, window: tuple[datetime, datetime],
                step: str | None = None, update: str = "first_diff") -> None:
    """One window of the fact job: extract the window to CSV, load landing with checks,
    then mirror and upsert (see :func:`apply_batch`).

    Every call loads the window as the source holds it now. Only a caller that names the
    ``step`` resumes a stopped run of that name, and leaves a finished one as it is."""
    name = step or run_id(f"window-{window[0]:%Y%m%d}")
    done = warehouse.path("steps", name, "committed")
    if warehouse.path_exists(done):
        return
    extract_at = warehouse.step(name, "extract.payment_window",
                                lambda: payment_window(payment, window).select(*PAYMENT.columns),
                                writer=lambda df, path: write_csv(df, path, mode="errorifexists"))
    warehouse.point_csv("extract.payment", extract_at, PAYMENT.columns)
    text = read_csv_text(warehouse.spark, extract_at, PAYMENT.columns, multi_line=False)  # no column holds text
    landing_at = checked_version(warehouse, "landing.payment", PAYMENT, text, step=name)
    apply_batch(warehouse, landing_at, name, update, keys_verified=True)
    warehouse.spark.range(1).write.parquet(done)


def seeded_fact_warehouse(spark: SparkSession, source_dir: str, label: str,
                          bucket_width: int | None = None) -> Warehouse:
    """A fresh provisioned warehouse holding the current batch and fact tables.

    With ``bucket_width`` the fact table is laid out in payment-id buckets (one
    rewrite of the current fact table), so every later upsert rewrites only the
    buckets its batch touches; otherwise the current tables are used in place."""
    if bucket_width is None:
        warehouse = _seeded(spark, source_dir, label,
                            {"stage.payment_tmp": "payment_tmp", "stage.payment": "payment_stage"})
        provision(warehouse)
        return warehouse
    warehouse = _seeded(spark, source_dir, label, {"stage.payment_tmp": "payment_tmp"})
    warehouse.create_bucketed("stage.payment", PAYMENT.schema, "payment_id", bucket_width)
    provision(warehouse)
    current = conform(table(spark, source_dir, "payment_stage"), PAYMENT)
    location = warehouse.stage_buckets("stage.payment",
                                       current.withColumn("key_bucket", key_bucket("payment_id", bucket_width)))
    warehouse.commit_buckets("stage.payment", location)
    return warehouse


def fact_rows(warehouse: Warehouse) -> DataFrame:
    """The fact table's rows in table column order (without bucket bookkeeping)."""
    return conform(warehouse.table("stage.payment"), PAYMENT)


def window_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact job end to end for March 2007."""
    warehouse = seeded_fact_warehouse(spark, source_dir, "payment-window-fact-load")
    load_window(warehouse, table(spark, source_dir, "payment"), MARCH_2007)
    return fact_rows(warehouse)


def backfill(warehouse: Warehouse, payment: DataFrame, windows: list[tuple[datetime, datetime]],
             update: str = "first_diff", run: str | None = None) -> DataFrame:
    """Run the fact job for each window in turn. A rerun under the same ``run`` name
    continues at the first unfinished window and leaves the finished ones alone; without
    a name every window is loaded afresh."""
    run = run or run_id("backfill")
    for window in windows:
        load_window(warehouse, payment, window, step=f"{run}-{window[0]:%Y%m%d}", update=update)
    return fact_rows(warehouse)


def monthly_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the fact table month by month, January to June 2007."""
    warehouse = seeded_fact_warehouse(spark, source_dir, "payment-monthly-backfill", PAYMENT_BUCKET_WIDTH)
    return backfill(warehouse, table(spark, source_dir, "payment"),
                    month_windows(BACKFILL_FROM, BACKFILL_MONTHS))
