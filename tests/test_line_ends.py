"""Text that ends in a line end is neither a number nor a date."""

from kibble.functions.parsing import parse_date_mdy, parse_decimal, parse_int


def test_trailing_line_end_is_not_parsed(spark):
    rows = spark.createDataFrame([("12\n", "1.5\n", "5/4/2023\n"), ("12", "1.5", "5/4/2023")], "i string, d string, t string")
    bad, good = rows.select(parse_int("i"), parse_decimal("d", 10, 2), parse_date_mdy("t")).collect()
    assert list(bad) == [None] * 3 and None not in list(good)
