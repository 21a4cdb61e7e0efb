"""Text-to-type rules of the landing load, and the booking clean-up functions."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.booking import convert_currency, normalize_dates, replace_value
from quayside.functions.parsing import convert


def run(spark, texts, data_type, max_length=None):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    conv = convert(F.col("t"), data_type, max_length)
    return [(r["v"], r["r"]) for r in df.select(conv.value.alias("v"), conv.rule.alias("r")).collect()]


def test_integers(spark):
    got = run(spark, ["17", " 17", "+17 ", "-0", "0017", "32767", "32768", "-32769", "3.0", "12x", "", None,
                      "9" * 40], T.ShortType())
    assert got == [(17, None), (17, None), (17, None), (0, None), (17, None), (32767, None), (None, "range"),
                   (None, "range"), (None, "syntax"), (None, "syntax"), (None, "syntax"), (None, None),
                   (None, "range")]


def test_int_bounds(spark):
    got = run(spark, ["2147483647", "2147483648", "-2147483648"], T.IntegerType())
    assert got == [(2147483647, None), (None, "range"), (-2147483648, None)]


def test_amounts_round_half_away_from_zero(spark):
    got = run(spark, ["1.005", "-1.005", "999.995", "999.994", "2.9949", "1234.50", " 5 ", "12.", ".5", "", "n/a",
                      "0.125"], T.DecimalType(5, 2))
    assert got == [(Decimal("1.01"), None), (Decimal("-1.01"), None), (None, "range"), (Decimal("999.99"), None),
                   (Decimal("2.99"), None), (None, "range"), (Decimal("5.00"), None), (None, "syntax"),
                   (None, "syntax"), (None, "syntax"), (None, "syntax"), (Decimal("0.13"), None)]


def test_timestamps(spark):
    got = run(spark, ["2007-03-01 00:00:00", "2007-03-01 00:00:00.12", "2007-03-01 00:00:00.123456",
                      "2007-02-30 10:15:00", "2007-13-01 00:00:00", "2007-03-01 24:00:00", "2007-03-01",
                      "2007-03-01 00:00:00.1234567", "n/a", ""], T.TimestampNTZType())
    assert got == [(dt.datetime(2007, 3, 1), None), (dt.datetime(2007, 3, 1, 0, 0, 0, 120000), None),
                   (dt.datetime(2007, 3, 1, 0, 0, 0, 123456), None), (None, "range"), (None, "range"),
                   (None, "range"), (None, "syntax"), (None, "syntax"), (None, "syntax"), (None, "syntax")]


def test_name_lengths(spark):
    ok45, bad46, padded = "a" * 45, "b" * 46, "Bob" + " " * 50
    got = run(spark, [ok45, bad46, padded, "", "Łnrovel  "], T.StringType(), 45)
    assert got == [(ok45, None), (None, "length"), ("Bob" + " " * 42, None), ("", None), ("Łnrovel  ", None)]


def test_normalize_dates(spark):
    df = spark.createDataFrame([("01/02/2020",), ("2020-02-03",), ("2020/02/04",), (None,)], "d string")
    got = [r[0] for r in df.select(normalize_dates(F.col("d"))).collect()]
    assert got == [dt.date(2020, 1, 2), dt.date(2020, 2, 3), dt.date(2020, 2, 4), None]


@pytest.mark.parametrize("junk", ["2020-02-30", "2020-2-3", "yesterday", " 2020-02-03"])
def test_normalize_dates_fails_on_junk(spark, junk):
    df = spark.createDataFrame([(junk,)], "d string")
    with pytest.raises(Exception, match="unparseable"):
        df.select(normalize_dates(F.col("d"))).collect()


def test_currency_conversion_and_replace(spark):
    df = spark.createDataFrame([(100.0, "EUR"), (None, "EUR"), (100.0, "USD"), (100.0, "eur"), (100.0, "EUR "),
                                (100.0, None)], "booking_cost double, currency string")
    got = [tuple(r) for r in convert_currency(df).collect()]
    assert got == [(80.0, "GBP"), (None, "GBP"), (100.0, "USD"), (100.0, "eur"), (100.0, "EUR "), (100.0, None)]
    replaced = [r[0] for r in replace_value(df, "currency", "EUR", "GBP").select("currency").collect()]
    assert replaced == ["GBP", "GBP", "USD", "eur", "EUR ", None]
