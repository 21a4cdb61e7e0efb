"""Booking clean-up functions: mixed-format dates, currency conversion, value replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The booking feed's date layouts, tried in this order: year-month-day with dashes,
# year/month/day with slashes, and month/day/year with slashes (month first).
# Each entry is (pattern, group of the year, group of the month, group of the day).
BOOKING_DATE_FORMATS: tuple[tuple[str, int, int, int], ...] = (
    (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z", 1, 2, 3),
    (r"^([0-9]{4})/([0-9]{2})/([0-9]{2})\z", 1, 2, 3),
    (r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", 3, 1, 2),
)


def parse_date_text(text: Column,
                    formats: Sequence[tuple[str, int, int, int]] = BOOKING_DATE_FORMATS) -> Column:
    """The date named by ``text`` under the first matching layout, else null.

    A layout that matches but names no calendar day (2020-02-30) gives null.
    """
    parsed = F.lit(None).cast("date")
    for pattern, y, m, d in reversed(formats):
        day = F.try_make_timestamp_ntz(
            F.regexp_extract(text, pattern, y).try_cast("int"),
            F.regexp_extract(text, pattern, m).try_cast("int"),
            F.regexp_extract(text, pattern, d).try_cast("int"),
            F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)")).cast("date")
        parsed = F.when(text.rlike(pattern), day).otherwise(parsed)
    return parsed


def normalize_dates(text: Column, column_name: str = "date",
                    formats: Sequence[tuple[str, int, int, int]] = BOOKING_DATE_FORMATS) -> Column:
    """Parse date text into a date; null stays null and any other text fails the job."""
    parsed = parse_date_text(text, formats)
    failure = F.raise_error(F.concat(F.lit(f"unparseable {column_name}: '"), text, F.lit("'")))
    return (F.when(text.isNull(), F.lit(None).cast("date"))
            .when(parsed.isNotNull(), parsed)
            .otherwise(failure.cast("date")))


def convert_currency(df: DataFrame, amount: str = "booking_cost", currency: str = "currency",
                     from_currency: str = "EUR", to_currency: str = "GBP",
                     rate: float = 0.8) -> DataFrame:
    """Multiply ``amount`` by ``rate`` and relabel ``currency`` where it equals
    ``from_currency`` exactly (case and spaces matter). A null amount stays null but is
    still relabelled; other currencies keep amount and label."""
    hit = F.col(currency) == F.lit(from_currency)
    converted = df.withColumn(
        amount, F.when(hit, F.col(amount).cast("double") * F.lit(rate).cast("double"))
                 .otherwise(F.col(amount).cast("double")))
    return replace_value(converted, currency, from_currency, to_currency)


def replace_value(df: DataFrame, column: str, old: str, new: str) -> DataFrame:
    """Replace whole values equal to ``old`` in one column, case-sensitively."""
    return df.withColumn(column, F.when(F.col(column) == F.lit(old), F.lit(new))
                         .otherwise(F.col(column)))
