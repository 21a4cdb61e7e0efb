"""Order-dependent jobs against a brute-force, row-by-row simulation.

Extract lines are typed and judged by the reference SQL (DuckDB); the batch-by-batch
mirror, upsert and append logic is then replayed in plain Python, one key at a time.
"""

import datetime as dt

import duckdb
from compare import _norm

from quayside.plans import payments
from quayside.plans.reference_sql import reference_sql
from quayside.sources.tables import SOURCE_TABLES

VALUES = ["customer_id", "staff_id", "rental_id", "amount", "payment_date"]


def duck(source_dir):
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def keyed(rows):
    return {r[0]: tuple(_norm(v) for v in r[1:]) for r in rows}


def first_diff(target, source):
    for i, (t, s) in enumerate(zip(target, source)):
        if t != s:
            return target[:i] + (s,) + target[i + 1:]
    return target


def mirror(target, source):
    return {k: first_diff(target[k], v) if k in target else v for k, v in source.items()}


def upsert(target, source):
    out = dict(target)
    for k, v in source.items():
        out[k] = first_diff(target[k], v) if k in target else v
    return out


def batches(con):
    quarantine = reference_sql("payment_extract_quarantine")
    lines = con.sql(quarantine).fetchall()
    order = [r[0] for r in con.sql("SELECT batch_id FROM payment_extract GROUP BY batch_id "
                                   "ORDER BY min(extracted_at), batch_id").fetchall()]
    audit = {r[0]: r[3] for r in con.sql(reference_sql("payment_extract_load_audit")).fetchall()}
    rows = {b: {} for b in order}
    for line in lines:
        if not line[9]:
            rows[line[0]][line[3]] = tuple(_norm(v) for v in line[4:9])
    return order, audit, rows


def table(con, name, where=""):
    return keyed(con.sql(f"SELECT payment_id, {', '.join(VALUES)} FROM {name} {where}").fetchall())


def spark_keyed(df, key="payment_id"):
    return {r[key]: tuple(_norm(r[c]) for c in VALUES) for r in df.collect()}


def test_monthly_backfill(spark, small):
    con = duck(small)
    tmp, fact = table(con, "payment_tmp"), table(con, "payment_stage")
    for month in range(1, 7):
        lo, hi = dt.datetime(2007, month, 1), dt.datetime(2007, month + 1, 1)
        window = table(con, "payment", f"WHERE payment_date BETWEEN TIMESTAMP '{lo}' AND TIMESTAMP '{hi}'")
        tmp = mirror(tmp, window)
        fact = upsert(fact, tmp)
    assert spark_keyed(payments.monthly_backfill(spark, small)) == fact


def test_backfill_on_many_small_buckets(spark, small):
    """The fact table in buckets of 100 ids: each window rewrites only touched buckets."""
    con = duck(small)
    tmp, fact = table(con, "payment_tmp"), table(con, "payment_stage")
    windows = payments.month_windows(payments.BACKFILL_FROM, payments.BACKFILL_MONTHS)
    for lo, hi in windows:
        window = table(con, "payment", f"WHERE payment_date BETWEEN TIMESTAMP '{lo}' AND TIMESTAMP '{hi}'")
        tmp = mirror(tmp, window)
        fact = upsert(fact, tmp)
    warehouse = payments.seeded_fact_warehouse(spark, small, "test-buckets", bucket_width=100)
    assert warehouse.bucketing("stage.payment") == ("key_bucket", "payment_id", 100)
    result = payments.backfill(warehouse, spark.read.parquet(f"{small}/payment.parquet"), windows)
    assert spark_keyed(result) == fact
    buckets = spark.sql(f"SHOW PARTITIONS {warehouse.qualified('stage.payment')}").count()
    assert buckets > 5
