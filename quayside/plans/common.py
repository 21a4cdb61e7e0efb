"""Inputs and parameters shared by the jobs."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.windows import time_window
from quayside.sources.tables import read_table
from quayside.spec import PAYMENT

# The monthly fact window the nightly job loads: March 2007, both ends included.
MARCH_2007 = (datetime(2007, 3, 1), datetime(2007, 4, 1))
# The window the copy job moves: May 2007, both ends included.
MAY_2007 = (datetime(2007, 5, 1), datetime(2007, 6, 1))
# First month and number of months of the backfill: January to June 2007.
BACKFILL_FROM = date(2007, 1, 1)
BACKFILL_MONTHS = 6

PAYMENT_KEYS = list(PAYMENT.keys)
PAYMENT_VALUES = PAYMENT.value_columns


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


def payment_window(payment: DataFrame, window: tuple[datetime, datetime] = MARCH_2007) -> DataFrame:
    """Payments dated within ``window``, both ends included."""
    return time_window(payment, "payment_date", window[0], window[1])
