"""Text parsers for the staging feed, as native Spark expressions.

Each parser trims surrounding spaces and returns NULL for NULL, empty or
unparsable text, whatever the session's ANSI or date-parser settings are: the
accepted shapes are fixed by a regular expression before any cast runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted text shapes; \z, unlike $, doesn't match before a final line end.
INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def _trimmed(c: str | Column) -> Column:
    return F.trim(F.col(c) if isinstance(c, str) else c)


def parse_int(c: str | Column) -> Column:
    """Optional sign and digits within 32-bit range, else NULL ('2.0' and '1e2' are NULL)."""
    t = _trimmed(c)
    return F.when(t.rlike(INT_PATTERN), t.try_cast(T.IntegerType()))


def parse_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """A signed decimal number (exponent allowed) rounded half up to ``scale``.

    NULL when unparsable (commas, currency signs, words, NaN, infinity) or when
    the rounded value does not fit ``precision``.
    """
    t = _trimmed(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(T.DecimalType(precision, scale)))


def parse_date_mdy(c: str | Column) -> Column:
    """month/day/four-digit-year with one or two digit month and day, a real calendar date.

    The text is put in year-month-day order and cast, which no session setting changes. ISO text,
    two-digit years, the year 0000, trailing times and impossible days such as 2/30 give NULL.
    """
    t = _trimmed(c)
    month_day = F.translate(F.substring_index(t, "/", 2), "/", "-")
    iso = F.concat(F.substring_index(t, "/", -1), F.lit("-"), month_day)
    return F.when(t.rlike(MDY_PATTERN), iso.try_cast(T.DateType()))
