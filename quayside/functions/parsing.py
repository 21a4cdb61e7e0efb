"""Text-to-type conversion with the warehouse's input rules, as Spark column expressions.

Each converter returns ``Converted(value, rule)``: ``value`` is the typed value (null
when the text is null or breaks a rule) and ``rule`` is null for good text, else
``'syntax'``, ``'range'`` or ``'length'``. Null text is never a type violation; the
not-null check reports it. Everything is built from JVM-side functions and
``try_cast``, so the rules stay inside whole-stage code generation and never throw
under ANSI mode.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whitespace allowed around integers and amounts (Java regex class).
_WS = r"\s*"

INTEGER_TEXT = rf"^{_WS}[+-]?[0-9]+{_WS}$"
AMOUNT_TEXT = rf"^{_WS}[+-]?[0-9]+(\.[0-9]+)?{_WS}$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# Inclusive bounds of the integer types a landing table declares.
INTEGER_BOUNDS = {
    "smallint": (-32768, 32767),
    "int": (-2147483648, 2147483647),
    "bigint": (-9223372036854775808, 9223372036854775807),
}


class Converted(NamedTuple):
    value: Column
    rule: Column


def _rule(syntax_bad: Column, range_bad: Column) -> Column:
    return F.when(syntax_bad, F.lit("syntax")).when(range_bad, F.lit("range"))


def to_integer(text: Column, data_type: T.DataType) -> Converted:
    """Optional sign and digits, whitespace around allowed; 'range' outside the type.

    One pattern test and one cast: Spark's string cast itself trims whitespace and
    reads the sign and leading zeros, and gives null past 38 digits."""
    lo, hi = INTEGER_BOUNDS[data_type.simpleString()]
    matches = text.rlike(INTEGER_TEXT)
    number = text.try_cast("decimal(38,0)")
    in_range = number.isNotNull() & number.between(F.lit(lo), F.lit(hi))
    value = F.when(matches & in_range, number.try_cast(data_type))
    return Converted(value, _rule(text.isNotNull() & ~matches, text.isNotNull() & ~in_range))


# Keeps sign, whole digits and at most three fraction digits of an amount's text.
AMOUNT_CUT = r"^\s*([+-]?[0-9]+)(\.[0-9]{0,3})?[0-9]*\s*$"


def to_decimal(text: Column, data_type: T.DecimalType) -> Converted:
    """Optional sign, digits, optional point and digits; rounded half away from zero.

    'range' when the value rounded to the declared scale does not fit the declared
    precision. Rounding half away from zero to ``s`` places depends only on digit
    ``s + 1`` after the point, so the text is cut after that digit and cast exactly
    before rounding, which keeps the result exact for any length of input.
    """
    precision, scale = data_type.precision, data_type.scale
    matches = text.rlike(AMOUNT_TEXT)
    cut_pattern = AMOUNT_CUT.replace("{0,3}", "{0,%d}" % (scale + 1))
    exact = F.regexp_replace(text, cut_pattern, "$1$2").try_cast(f"decimal(38,{scale + 1})")
    rounded = F.round(exact, scale)
    largest = "9" * (precision - scale) + ("." + "9" * scale if scale else "")
    in_range = rounded.isNotNull() & (F.abs(rounded) <= F.lit(largest).cast(data_type))
    value = F.when(matches & in_range, rounded.try_cast(data_type))
    return Converted(value, _rule(text.isNotNull() & ~matches, text.isNotNull() & ~in_range))


def to_timestamp_ntz(text: Column) -> Converted:
    """'YYYY-MM-DD HH:MM:SS' with an optional point and 1 to 6 fraction digits.

    'range' when the fields name no calendar instant (month 13, 30 February, hour 24,
    second 60): the pattern fixes the layout and the cast, which validates the
    calendar strictly, gives null for those. No time zone is applied.
    """
    matches = text.rlike(TIMESTAMP_TEXT)
    instant = text.try_cast("timestamp_ntz")
    value = F.when(matches, instant)
    return Converted(value, _rule(text.isNotNull() & ~matches, text.isNotNull() & instant.isNull()))


def to_bounded_string(text: Column, max_length: int | None) -> Converted:
    """A varchar(n): 'length' when more than n characters remain after cutting trailing
    spaces. A good value longer than n is stored as its first n characters (only
    trailing spaces are lost)."""
    if max_length is None:
        return Converted(text, F.lit(None).cast("string"))
    too_long = text.isNotNull() & (F.length(F.rtrim(text)) > max_length)
    value = F.when(~too_long, F.when(F.length(text) > max_length, F.substring(text, 1, max_length))
                   .otherwise(text))
    return Converted(value, F.when(too_long, F.lit("length")))


def convert(text: Column, data_type: T.DataType, max_length: int | None = None) -> Converted:
    """Convert one text column to ``data_type`` under the load rules."""
    if isinstance(data_type, (T.ShortType, T.IntegerType, T.LongType)):
        return to_integer(text, data_type)
    if isinstance(data_type, T.DecimalType):
        return to_decimal(text, data_type)
    if isinstance(data_type, T.TimestampNTZType):
        return to_timestamp_ntz(text)
    if isinstance(data_type, T.StringType):
        return to_bounded_string(text, max_length)
    raise TypeError(f"no text conversion rule for {data_type.simpleString()}")
