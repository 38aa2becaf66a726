"""Customer, product and season jobs on small hand-made tables with known results."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kibble.operators import customers, periods, products
from kibble.operators.running import with_totals_before
from kibble.operators.staging import type_staging
from kibble.schema import STAGING_SCHEMA


def day(text):
    return datetime.date.fromisoformat(text)


def warehouse(spark, sales, emails, names):
    """``sales`` are (date, customer key, product key, amount); the other two map keys to names."""
    dates = sorted({s[0] for s in sales})
    fact = [(dates.index(d), c, p, None if a is None else Decimal(a)) for d, c, p, a in sales]
    rows = spark.createDataFrame(fact, "date_key long, customer_key long, product_key long, sale_total_price decimal(10,2)")
    calendar = [(i, day(d), int(d[:4]), int(d[5:7]), "") for i, d in enumerate(dates)]
    return {
        "fact_sales": rows.withColumns({"sale_quantity": F.lit(1), "product_price_at_sale": F.lit(None).cast("decimal(10,2)")}),
        "dim_date": spark.createDataFrame(calendar, "date_key long, full_date date, year int, month int, month_name string"),
        "dim_customer": spark.createDataFrame(emails, "customer_key long, customer_email string"),
        "dim_product": spark.createDataFrame(names, "product_key long, product_name string"),
    }


@pytest.fixture(scope="module")
def wh(spark):
    sales = [
        ("2024-01-05", 1, 1, "80"), ("2024-01-05", 1, 1, "80"),  # a repeated row counts twice
        ("2024-03-01", 2, 2, "30"),                                # ann's second version
        ("2024-01-20", 3, 2, None), ("2024-03-31", 3, 3, "10"),
        ("2024-03-02", 4, 1, None),
        ("2024-02-01", 9, 1, "500"), ("2024-02-01", 1, 9, "7"),    # keys without a dimension row
    ]
    return warehouse(spark, sales, [(1, "ann"), (2, "ann"), (3, "bob"), (4, "cid")], [(1, "rope"), (2, "ball"), (3, "ball")])


def test_running_totals_equal_a_plain_sum(spark):
    values = [(i * 37 % 101, None if i % 7 == 0 else i) for i in range(101)]
    rows = spark.createDataFrame(values, "at int, amount long")
    found = {r["at"]: r["amount_before"] for r in with_totals_before(rows, [F.col("at")], ["amount"]).collect()}
    assert found == {at: sum(a or 0 for b, a in values if b < at) for at, _ in values}
    halves = rows.withColumn("half", F.when(F.col("at") > 50, 1)).repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that a half fills several ranges
    try:
        found = {r["at"]: r["amount_before"]
                 for r in with_totals_before(halves, [F.col("at").desc()], ["amount"], within=["half"]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == {at: sum(a or 0 for b, a in values if b > at and (b > 50) == (at > 50)) for at, _ in values}
    assert with_totals_before(rows.where("false"), [F.col("at")], ["amount"]).count() == 0


def test_cohorts(wh):
    found = {(str(r[0]), r[1]): tuple(r)[2:] for r in customers.customer_cohort_retention(wh).collect()}
    assert found == {
        ("2024-01-01", 0): (2, 2, 1.0, Decimal("160.00")),
        ("2024-01-01", 1): (2, 1, 0.5, Decimal("7.00")),  # of a product without a row
        ("2024-01-01", 2): (2, 2, 1.0, Decimal("40.00")),
        ("2024-03-01", 0): (1, 1, 1.0, None),
    }


def test_segments_share_scores_for_equal_values(spark, wh):
    found = {r.customer_email: r.segment for r in customers.customer_segments(wh).collect()}
    # Last sales 3-01, 3-31, 3-02; 4, 2 and 1 sales; amounts 197, 10 and none.
    assert found == {"ann": "144", "bob": "422", "cid": "211"}
    same = warehouse(spark, [("2024-01-05", k, 1, "5") for k in range(10)], [(k, f"c{k}") for k in range(10)], [(1, "x")])
    assert {r.segment for r in customers.customer_segments(same).collect()} == {"111"}


def test_abc_classes(spark, wh):
    found = {r.product_name: tuple(r)[1:] for r in products.product_abc_classes(wh).collect()}
    assert found == {"rope": (Decimal("660.00"), 1, pytest.approx(100 * 660 / 700), "A"),
                     "ball": (Decimal("40.00"), 2, 100.0, "B")}
    free = warehouse(spark, [("2024-01-05", 1, 1, None), ("2024-01-05", 1, 2, "0")], [(1, "a")], [(1, "x"), (2, "y")])
    assert [tuple(r)[2:] for r in products.product_abc_classes(free).orderBy("revenue_rank").collect()] == [
        (1, None, "C"), (2, None, "C")]


def test_products_bought_together(spark, wh):
    assert [tuple(r) for r in products.products_bought_together(wh).collect()] == [("ball", "rope", 2, 2, 1, 0.75)]


def test_pairs_of_a_customer_dealt_into_blocks(spark):
    baskets = spark.createDataFrame([(1, p) for p in range(30)] + [(2, 3), (2, 7), (3, 3)], "customer long, product long")
    found = {(r.x, r.y): r.n for r in products.pair_counts(baskets, block=4).collect()}
    assert found == {(a, b): 2 if (a, b) == (3, 7) else 1 for a in range(30) for b in range(a + 1, 30)}


def test_trend_and_season(spark):
    months = [f"{y}-{m:02}-15" for y in (2020, 2021, 2022) for m in range(1, 13)]
    sales = [(d, 1, 1, "200" if d[5:7] == "12" else "100") for d in months if d != "2021-06-15"]
    found = periods.revenue_trend_and_seasonality(warehouse(spark, sales, [(1, "a")], [(1, "x")])).orderBy("month_start").collect()
    assert len(found) == 36 and found[17].revenue == 0
    assert [r.trend is None for r in found] == [True] * 6 + [False] * 24 + [True] * 6
    assert found[6].trend == pytest.approx((100 * 12 + 100) / 12)
    indices = {r.month_start.month: r.seasonal_index for r in found}
    assert sum(indices.values()) / 12 == pytest.approx(1) and indices[12] > 1.5 > indices[1]
    short = periods.revenue_trend_and_seasonality(warehouse(spark, sales[:3], [(1, "a")], [(1, "x")])).collect()
    assert [tuple(r)[2:] for r in short] == [(None, None, None)] * 3


def test_history_joins_equal_days_and_places_late_rows(spark):
    # Made-up customers: (load, email, first name, country, sale date).
    loads = [(1, "a@x", "Ann", "Peru", "1/1/2024"), (2, "a@x", "Ann", "Peru", "1/5/2024"),
             (3, "a@x", "Anna", "Peru", "2/1/2024"), (4, "a@x", "Ann", "Peru", "3/1/2024"),
             (5, "a@x", "Ann", "", "1/3/2024"), (6, "a@x", "Ann", None, "1/3/2024"),  # late, and loaded twice
             (7, "", "No", "Peru", "1/1/2024"), (8, "b@x", "Bob", "", "2/30/2024"), (9, "b@x", None, None, "1/1/2024")]
    rows = [{"staging_id": i, "customer_email": e, "customer_first_name": f, "customer_country": c, "sale_date_text": d}
            for i, e, f, c, d in loads]
    full = [tuple(r.get(n) for n in STAGING_SCHEMA.names) for r in rows]
    found = customers.customer_history(type_staging(spark.createDataFrame(full, STAGING_SCHEMA)))
    periods_found = sorted((r.customer_email, str(r.valid_from), str(r.valid_to), r.first_name, r.customer_country)
                           for r in found.collect())
    assert periods_found == [
        ("a@x", "2024-01-01", "2024-01-02", "Ann", "Peru"), ("a@x", "2024-01-03", "2024-01-04", "Ann", None),
        ("a@x", "2024-01-05", "2024-01-31", "Ann", "Peru"), ("a@x", "2024-02-01", "2024-02-29", "Anna", "Peru"),
        ("a@x", "2024-03-01", "None", "Ann", "Peru"), ("b@x", "2024-01-01", "None", None, None)]
