"""Time windows over a timestamp column."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _instant(value: date | datetime | str) -> Column:
    if isinstance(value, datetime):
        return F.lit(value).cast("timestamp_ntz")
    if isinstance(value, date):
        return F.lit(datetime(value.year, value.month, value.day)).cast("timestamp_ntz")
    return F.lit(value).cast("timestamp_ntz")


def time_window(df: DataFrame, column: str, start: date | datetime | str,
                end: date | datetime | str) -> DataFrame:
    """Rows with ``start <= column <= end``, both ends included.

    A date bound means midnight, so a monthly window contains the next month's first
    instant too. The comparison is on ``timestamp_ntz`` and is pushed to the scan.
    """
    return df.where(F.col(column).between(_instant(start), _instant(end)))


def month_windows(first_month: date, months: int) -> list[tuple[datetime, datetime]]:
    """Consecutive inclusive monthly windows ``[first day 00:00, next first day 00:00]``."""
    out = []
    y, m = first_month.year, first_month.month
    for _ in range(months):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append((datetime(y, m, 1), datetime(ny, nm, 1)))
        y, m = ny, nm
    return out


def month_start_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows dated exactly at 00:00:00.000000 on the first day of a month."""
    ts = F.col(column)
    return df.where((F.dayofmonth(ts) == 1) & (ts == F.to_date(ts).cast("timestamp_ntz")))
