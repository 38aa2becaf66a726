"""Text parsing rules of the staging typing (made-up values, including odd ones)."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kibble.functions.parsing import parse_date_mdy, parse_decimal, parse_int

INTS = [("42", 42), (" 42 ", 42), ("+7", 7), ("007", 7), ("-5", -5), ("4.0", None), ("1e2", None),
        ("1_000", None), ("3000000000", None), ("2147483647", 2147483647), ("", None), ("  ", None),
        ("abc", None), ("n/a", None), (None, None)]
MONEY = [("12.345", Decimal("12.35")), ("2.675", Decimal("2.68")), (" 1.5 ", Decimal("1.50")),
         (".5", Decimal("0.50")), ("5.", Decimal("5.00")), ("1e2", Decimal("100.00")),
         ("-3.10", Decimal("-3.10")), ("1_0.5", None), ("NaN", None), ("inf", None),
         ("123456789", None), ("99999999.995", None), ("1,5", None), ("$5", None), ("", None),
         (None, None)]
RATINGS = [("4.0", Decimal("4.0")), ("4.25", Decimal("4.3")), ("1e2", None), ("99.95", None)]
DATES = [("05/14/2021", datetime.date(2021, 5, 14)), ("5/4/2021", datetime.date(2021, 5, 4)),
         (" 5/4/2021 ", datetime.date(2021, 5, 4)), ("2/29/2024", datetime.date(2024, 2, 29)),
         ("2/29/2023", None), ("02/30/2021", None), ("13/01/2021", None), ("0/0/0000", None),
         ("1/1/0000", None), ("5/4/21", None), ("2021-05-14", None), ("05/14/2021 10:00", None),
         ("05/14/2021 junk", None), ("", None), (None, None)]


def _check(spark, cases, expr, sql_type):
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(expr(F.col("t")).cast(sql_type)).collect()]
    assert got == [v for _, v in cases]


def test_integers(spark):
    _check(spark, INTS, parse_int, "int")


def test_money(spark):
    _check(spark, MONEY, lambda c: parse_decimal(c, 10, 2), "decimal(10,2)")


def test_ratings(spark):
    _check(spark, RATINGS, lambda c: parse_decimal(c, 3, 1), "decimal(3,1)")


def test_dates(spark):
    _check(spark, DATES, parse_date_mdy, "date")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rules_do_not_depend_on_ansi_mode(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        _check(spark, INTS, parse_int, "int")
        _check(spark, DATES, parse_date_mdy, "date")
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
