"""An erasure removes a customer from every table and file, and nothing else."""

from collections import Counter

import pytest
from compare import differences
from pyspark.sql import functions as F

from quayside.plans import erasure
from quayside.plans.catch_up import arrived_batches
from quayside.plans.common import table
from quayside.plans.extracts import load_batches
from quayside.plans.payments import seeded_fact_warehouse
from quayside.spec import PAYMENT
from quayside.warehouse import Warehouse


COUNTS = r"""
SELECT place, count(theirs) AS rows_before, count(*) FILTER (WHERE theirs) AS removed,
       count(*) FILTER (WHERE NOT theirs) AS rows_after
FROM (VALUES ('extract.payment'), ('landing.payment'), ('stage.payment_tmp'), ('stage.payment')) AS places(place) LEFT JOIN (
      SELECT 'extract.payment' AS place, coalesce(regexp_full_match(customer_id, '\s*[+]?0*214\s*'), false) AS theirs FROM payment_extract
      UNION ALL SELECT 'landing.payment', customer_id = 214 FROM ({landing})
      UNION ALL SELECT 'stage.payment_tmp', customer_id = 214 FROM payment_tmp
      UNION ALL SELECT 'stage.payment', customer_id = 214 FROM payment_stage) USING (place)
GROUP BY place"""


@pytest.fixture
def filled(spark, small):
    """A warehouse with the customer in all places, and the customer's id."""
    warehouse = seeded_fact_warehouse(spark, small, "erasure", 512)
    lines = warehouse.publish(erasure.EXTRACT, table(spark, small, "payment_extract"), replace_schema=True)
    warehouse.publish(erasure.FILES, table(spark, small, "payment_extract_file"), replace_schema=True)
    warehouse.publish("stage.payment_tmp", table(spark, small, "payment_tmp"))
    load_batches(warehouse, lines, PAYMENT, "landing.payment")
    customer = (warehouse.table("landing.payment").join(warehouse.table("stage.payment_tmp"), "customer_id", "left_semi")
                .join(warehouse.table("stage.payment"), "customer_id", "left_semi").agg(F.min("customer_id")).first()[0])
    return warehouse, customer


def content(warehouse):
    return {place: Counter(tuple(r) for r in warehouse.table(place).collect()) for place in erasure.PLACES}


def without(rows, column, customer):
    def theirs(value):
        return value is not None and str(value).strip().lstrip("+").lstrip("0") == str(customer)
    return Counter({row: n for row, n in rows.items() if not theirs(row[column])})


def stored_rows_of(spark, warehouse, customer):
    """Rows of the customer in any file under the root, read by table or not."""
    files = spark.read.format("text").option("recursiveFileLookup", True).load(warehouse.root).inputFiles()
    frames = [spark.read.parquet(f) for f in files if f.endswith(".parquet")]
    return sum(f.where(erasure.of_customer(f, customer)).count() for f in frames if "customer_id" in f.columns)


def test_the_customer_is_gone_from_all_files_and_the_rest_is_as_it_was(spark, filled):
    warehouse, customer = filled
    before = content(warehouse)
    wanted = {place: without(before[place], warehouse.table(place).columns.index("customer_id"), customer) for place in before}
    complete = set(arrived_batches(warehouse.table(erasure.EXTRACT), warehouse.table(erasure.FILES))
                   .where("complete").select("batch_id").collect())
    switch = warehouse.replace_buckets

    def stop(*_):
        raise InterruptedError

    warehouse.replace_buckets = stop
    with pytest.raises(InterruptedError):
        erasure.erase_customer(warehouse, customer, "first")
    warehouse.replace_buckets = switch
    report = {r.place: r for r in erasure.erase_customer(warehouse, customer, "first").collect()}
    assert content(warehouse) == wanted
    for place in erasure.PLACES:
        sizes = before[place].total(), wanted[place].total()
        assert (report[place].rows_before, report[place].rows_after) == sizes
        assert report[place].removed == sizes[0] - sizes[1] > 0
    assert stored_rows_of(spark, warehouse, customer) == 0
    assert complete == set(arrived_batches(warehouse.table(erasure.EXTRACT), warehouse.table(erasure.FILES))
                           .where("complete").select("batch_id").collect())
    again = erasure.erase_customer(warehouse, customer, "second").collect()
    assert [r.removed for r in again] == [0, 0, 0, 0] and content(warehouse) == wanted


def test_a_bucket_with_no_other_customer_ends_up_empty(spark, filled):
    warehouse, _ = filled
    only = warehouse.table("stage.payment").limit(1).withColumn("customer_id", F.lit(30001).cast("smallint"))
    only = only.withColumn("payment_id", F.lit(51_200_000)).withColumn("key_bucket", F.lit(100_000).cast("bigint"))
    before = content(warehouse)["stage.payment"]
    warehouse.commit_buckets("stage.payment", warehouse.stage_buckets("stage.payment", only))
    report = {r.place: r.removed for r in erasure.erase_customer(warehouse, 30001, "alone").collect()}
    assert report == {place: int(place == "stage.payment") for place in erasure.PLACES}
    assert content(warehouse)["stage.payment"] == before


def test_only_versions_of_the_same_run_are_deleted(spark):
    first = Warehouse.fresh(spark, "versions")
    first.publish("stage.numbers", spark.range(3))
    first.publish("stage.numbers", spark.range(4))
    first.save()
    later = Warehouse.open(spark, first.root)
    later.publish("stage.numbers", spark.range(5))
    later.publish("stage.numbers", spark.range(6))
    assert len(later.unread_folders("stage.numbers")) == 3
    left = later.drop_unread("stage.numbers")
    assert len(left) == 2 and later.unread_folders("stage.numbers") == left
    assert later.count("stage.numbers") == 6 and first.count("stage.numbers") == 4
