"""Notice an extract batch that looks unlike the accepted ones before it.

Each batch leaves a small profile in a lasting table: its line count, a sketch of its
payment ids for distinct counts and one of its amounts for quantiles. Sketches of several
batches merge into that of all their lines, so a batch is compared with its whole past from
the stored profiles, without reading a line of it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators.checks import audit_flagged, converted, flag_lines
from quayside.plans.extracts import extract_lines
from quayside.spec import PAYMENT
from quayside.warehouse import Warehouse

PROFILES = "stage.payment_profiles"
PROFILES_SCHEMA = "batch_id int, first_at timestamp_ntz, lines bigint, accepted boolean, ids binary, amounts binary"
# Sketch sizes: 2^14 registers count within about 1 %; k = 1000 ranks within about 0.3 %.
ID_SKETCH_BITS = 14
AMOUNT_SKETCH_K = 1000


def batch_profiles(lines: DataFrame) -> DataFrame:
    """One profile per batch. A field counts if it is good by itself, whatever else is wrong
    with its line."""
    flagged = flag_lines(lines, PAYMENT, keep=["batch_id"]).select("batch_id", *PAYMENT.keys, "_bad")
    accepted = audit_flagged(flagged, PAYMENT).select("batch_id", "accepted")
    ids, amounts = (converted(PAYMENT, c).value for c in ("payment_id", "amount"))
    return lines.groupBy("batch_id").agg(
        F.min("extracted_at").cast("timestamp_ntz").alias("first_at"), F.count("*").alias("lines"),
        F.hll_sketch_agg(ids, ID_SKETCH_BITS).alias("ids"),
        F.kll_sketch_agg_double(amounts.cast("double"), AMOUNT_SKETCH_K).alias("amounts")).join(accepted, "batch_id")


def profile_new(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Store a profile of each batch in ``lines`` that has none yet; all stored profiles. A batch
    is profiled once, so hand it over when all of its lines are there."""
    warehouse.create_table(PROFILES, warehouse.spark.createDataFrame([], PROFILES_SCHEMA).schema)
    known = [r.batch_id for r in warehouse.table(PROFILES).select("batch_id").collect()]  # one number per batch
    return warehouse.append(PROFILES, batch_profiles(lines.where(~F.col("batch_id").isin(known))).coalesce(1))


def drift(profiles: DataFrame) -> DataFrame:
    """Each batch beside the accepted ones taken before it. ``drifted`` tells whether its median
    amount lies outside the middle half of theirs; without a base it is null."""
    past = Window.orderBy("first_at", "batch_id").rowsBetween(Window.unboundedPreceding, -1)  # one small row per batch

    def quantile(sketch: str, q: float):
        # an empty sketch has no quantiles
        return F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(q)))

    based = profiles.select("*", *[merge(F.when(F.col("accepted"), F.col(c))).over(past).alias(f"base_{c}")
                                   for c, merge in (("ids", F.hll_union_agg), ("amounts", F.kll_merge_agg_double))],
                            F.count_if("accepted").over(past).alias("bases"))
    measured = based.select(
        "batch_id", "lines", F.hll_sketch_estimate("ids").alias("payments"), quantile("amounts", 0.5).alias("amount_median"),
        F.when(F.col("bases") > 0, F.hll_sketch_estimate("base_ids")).alias("base_payments"),
        *[F.when(F.col("bases") > 0, quantile("base_amounts", q)).alias(name) for name, q in (("base_p25", 0.25), ("base_p75", 0.75))])
    median, low, high = (F.col(c) for c in ("amount_median", "base_p25", "base_p75"))
    known = median.isNotNull() & low.isNotNull() & high.isNotNull()
    return measured.withColumn("drifted", F.when(known, (median < low) | (median > high)))


def payment_batch_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every payment extract batch and compare it with the accepted ones before it."""
    warehouse = Warehouse.fresh(spark, "payment-batch-drift")
    return drift(profile_new(warehouse, extract_lines(spark, source_dir, "payment_extract")))
