"""Blank tests. A value is blank when it is NULL or the empty string; nothing is trimmed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def not_blank(c: str | Column) -> Column:
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def all_not_blank(*cols: str | Column) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & not_blank(c)
    return out


def any_not_blank(*cols: str | Column) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | not_blank(c)
    return out


def blank_to_null(c: str | Column) -> Column:
    c = _col(c)
    return F.when(not_blank(c), c)


def folded(c: str | Column) -> Column:
    """Text without surrounding spaces and with A-Z in lower case; NULL if nothing is left."""
    text = F.translate(F.trim(_col(c)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(text != "", text)
