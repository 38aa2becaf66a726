"""Column-level building blocks: blank tests, text parsers, surrogate keys, calendar fields."""

from kibble.functions.blanks import is_blank, not_blank
from kibble.functions.calendar import with_calendar
from kibble.functions.keys import date_key, surrogate_key
from kibble.functions.parsing import parse_date_mdy, parse_decimal, parse_int

__all__ = [
    "is_blank", "not_blank", "with_calendar", "date_key", "surrogate_key",
    "parse_date_mdy", "parse_decimal", "parse_int",
]
