"""Ranks counted by intervals equal those of a window over the whole group."""

import pytest
from compare import differences
from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.operators.ranks import with_rank
from quayside.plans import payments

MONTHLY = """
SELECT *, CAST(sum(amount) OVER (PARTITION BY customer_id ORDER BY month) AS DECIMAL(15,2)) AS running_amount,
       CAST(rank() OVER (PARTITION BY month ORDER BY amount DESC) AS INTEGER) AS rank_in_month
FROM (SELECT customer_id, strftime(payment_date, '%Y-%m') AS month, count(*) AS payments, CAST(sum(amount) AS DECIMAL(15,2)) AS amount
      FROM payment_stage GROUP BY ALL)"""


@pytest.mark.parametrize("kind, span", [("decimal(7,2)", 50), ("bigint", 1000)])
def test_ranks_equal_a_window_over_the_group(spark, kind, span):
    value = f"cast(if(id % 3 = 0, 5, (hash(id) % 400000) / 100) as {kind})"  # a third of the rows are tied
    rows = spark.range(3000).selectExpr("if(id % 2 = 0, 'large', concat('small', id % 40)) as team", f"{value} as points", "id")
    wanted = rows.withColumn("place", F.rank().over(Window.partitionBy("team").orderBy(F.desc("points"))))
    assert sorted(with_rank(rows, ["team"], "points", "place", span=span).collect()) == sorted(wanted.collect())


def test_rows_without_a_value_or_group_have_no_rank(spark):
    rows = spark.createDataFrame([("a", 2), ("a", None), ("a", -3), (None, 1)], "team string, points int")
    assert {tuple(r) for r in with_rank(rows, ["team"], "points", "place").collect()} == {
        ("a", 2, 1), ("a", None, None), ("a", -3, 2), (None, 1, None)}
    assert with_rank(rows.limit(0), ["team"], "points", "place").count() == 0


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_monthly_payments_of_customers(spark, folder, request):
    source = request.getfixturevalue(folder)
    assert differences(payments.customer_monthly_payments(spark, source), MONTHLY, source) is None
