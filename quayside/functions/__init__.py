"""Column-level functions: text conversion rules, date and currency clean-up, comparison."""

from quayside.functions.booking import (BOOKING_DATE_FORMATS, convert_currency, normalize_dates,
                                        parse_date_text, replace_value)
from quayside.functions.compare import count_true, differs, first_difference
from quayside.functions.parsing import Converted, convert

__all__ = [
    "BOOKING_DATE_FORMATS", "Converted", "convert", "convert_currency", "count_true", "differs",
    "first_difference", "normalize_dates", "parse_date_text", "replace_value",
]
