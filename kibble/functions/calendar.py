"""Calendar fields of a date column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# English three-letter day and month names, in calendar order (Sunday first).
DAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def day_name(d):
    """Three-letter day name; independent of the session locale and formatter."""
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.dayofweek(d))


def month_name(d):
    """Three-letter month name."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(d))


def with_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Adds day_of_week (Sunday = 1), day_name, day_of_month, month, month_name, quarter, year."""
    d = F.col(date_col)
    return df.withColumns({
        "day_of_week": F.dayofweek(d),
        "day_name": day_name(d),
        "day_of_month": F.dayofmonth(d),
        "month": F.month(d),
        "month_name": month_name(d),
        "quarter": F.quarter(d),
        "year": F.year(d),
    })
