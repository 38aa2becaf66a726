"""Twelve hand-made staging rows with known warehouse and report results, for both lookup policies.

Rows h1-h6 are admitted; h7-h12 are each rejected by one admission test but
still contribute dimension rows. Values are made up for the test.
"""

from decimal import Decimal

import pytest

from kibble.operators import fact, marts, reports
from kibble.operators.staging import type_staging
from kibble.plans.warehouse import build_warehouse
from kibble.schema import STAGING_COLUMNS
from kibble.sources.tables import Warehouse

BASE = {
    "customer_first_name": "Ann", "customer_last_name": "Lee", "customer_age_text": "30",
    "customer_email": "a@x", "customer_country": "Peru", "customer_postal_code": "100",
    "customer_pet_type": "dog", "customer_pet_name": "Rex", "customer_pet_breed": "Pug",
    "seller_first_name": "Sam", "seller_last_name": "Roy", "seller_email": "s@x",
    "seller_country": "Chile", "seller_postal_code": "200", "product_name": "Bowl",
    "product_category": "Food", "product_price_text": "10.00", "product_quantity_at_source_text": "5",
    "sale_date_text": "1/15/2021", "sale_customer_id_text": "1", "sale_seller_id_text": "1",
    "sale_product_id_text": "1", "sale_quantity_text": "1", "sale_total_price_text": "10.00",
    "store_name": "Alpha", "store_location": "1 Main St", "store_city": "Lima", "store_state": "LM",
    "store_country": "Peru", "store_phone": "111", "store_email": "alpha@x", "pet_category": "Dogs",
    "product_weight_text": "1.50", "product_color": "Red", "product_size": "Small",
    "product_brand": "Acme", "product_material": "Steel", "product_description": "plain",
    "product_rating_text": "4.0", "product_reviews_text": "10",
    "product_release_date_text": "1/1/2020", "product_expiry_date_text": "1/1/2030",
    "supplier_name": "Sup1", "supplier_contact": "Kim", "supplier_email": "sup1@x",
    "supplier_phone": "222", "supplier_address": "2 Dock Rd", "supplier_city": "Quito",
    "supplier_country": "Ecuador",
}

OVERRIDES = [
    {},
    {"sale_date_text": "02/10/2021", "sale_quantity_text": "2", "sale_total_price_text": "20.00"},
    {"customer_email": "b@x", "customer_country": "Chile", "product_color": "Blue",
     "product_rating_text": "2.0", "product_reviews_text": "4", "sale_date_text": "2/11/2021",
     "sale_quantity_text": "3", "sale_total_price_text": "30.00"},
    {"customer_email": "b@x", "customer_country": "Chile", "product_name": "Cage",
     "product_category": "Housing", "product_rating_text": "5.0", "product_reviews_text": "7",
     "product_price_text": "50.00", "sale_date_text": "4/1/2021", "sale_total_price_text": "50.00",
     "store_name": "Beta", "store_city": "Cusco", "store_email": "beta@x", "supplier_name": "Sup2",
     "supplier_email": "sup2@x"},
    {"customer_email": "c@x", "customer_country": None, "customer_pet_type": None,
     "customer_pet_name": None, "customer_pet_breed": None, "product_name": "Toy",
     "product_category": "Play", "product_rating_text": "n/a", "product_reviews_text": None,
     "product_price_text": "12.50", "sale_date_text": "1/20/2022", "sale_quantity_text": "4",
     "sale_total_price_text": "50.00"},
    {"product_name": "Lead", "product_category": "Play", "product_rating_text": "1.0",
     "product_reviews_text": "1", "sale_date_text": "1/21/2022", "sale_quantity_text": "5",
     "sale_total_price_text": "abc", "store_city": "", "supplier_email": ""},
    {"sale_date_text": "02/30/2021"},
    {"customer_email": ""},
    {"seller_email": None},
    {"pet_category": None},
    {"store_city": None},
    {"supplier_email": None},
]


@pytest.fixture(scope="module")
def staging(spark):
    rows = []
    for i, over in enumerate(OVERRIDES, start=1):
        rec = dict(BASE, **over)
        rows.append(tuple([i, i] + [rec[c] for c in STAGING_COLUMNS[2:]]))
    schema = "staging_id bigint, id_source int, " + ", ".join(f"{c} string" for c in STAGING_COLUMNS[2:])
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module", params=["exact", "natural"])
def warehouse(request, staging):
    return request.param, Warehouse(build_warehouse(staging, request.param))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_dimension_sizes(staging):
    wh = build_warehouse(staging)
    sizes = {name: wh[name].count() for name in wh if name != "fact_sales"}
    assert sizes == {
        "dim_date": 8, "dim_country": 3, "dim_customer": 3, "dim_customer_pet": 2, "dim_seller": 1,
        "dim_pet_category": 1, "dim_product_category": 4, "dim_product_brand": 1, "dim_product": 6,
        "dim_store": 4, "dim_supplier": 4,
    }


def test_fact_totals(warehouse):
    policy, wh = warehouse
    row = wh["fact_sales"].selectExpr("count(*)", "sum(sale_total_price)", "sum(sale_quantity)").first()
    expected = {"exact": (6, Decimal("160.00"), 16), "natural": (9, Decimal("220.00"), 22)}[policy]
    assert tuple(row) == expected


def test_rejections(staging):
    got = sorted(_rows(fact.fact_rejected_sales(type_staging(staging))))
    assert got == [(7, "date"), (8, "customer"), (9, "seller"), (10, "product"), (11, "store"),
                   (12, "supplier")]


def test_every_fact_key_resolves(warehouse):
    _, wh = warehouse
    for table, key in [("dim_date", "date_key"), ("dim_customer", "customer_key"),
                       ("dim_seller", "seller_key"), ("dim_product", "product_key"),
                       ("dim_store", "store_key"), ("dim_supplier", "supplier_key")]:
        assert wh["fact_sales"].join(wh[table], key, "left_anti").count() == 0, table


def _r(x):
    return None if x is None else round(float(x), 6)


def test_product_reports(warehouse):
    policy, wh = warehouse
    bowl = (Decimal("120.00"), 12) if policy == "natural" else (Decimal("60.00"), 6)
    assert _rows(reports.top_10_revenue_products(wh)) == [
        ("Bowl", *bowl), ("Cage", Decimal("50.00"), 1), ("Toy", Decimal("50.00"), 4), ("Lead", None, 5)]
    food = Decimal("120.00") if policy == "natural" else Decimal("60.00")
    assert _rows(reports.revenue_by_category(wh)) == [
        ("Food", food), ("Housing", Decimal("50.00")), ("Play", Decimal("50.00"))]
    bowl_rating = (3.0, 42) if policy == "natural" else (3.333333, 24)
    expected = [("Cage", 5.0, 7), ("Bowl", *bowl_rating), ("Lead", 1.0, 1), ("Toy", None, None)]
    for df in (reports.product_ratings_reviews(wh), reports.highest_rated_products(wh)):
        assert [(n, _r(a), t) for n, a, t in _rows(df)] == expected


def test_customer_reports(warehouse):
    policy, wh = warehouse
    top = {"exact": [("b@x", Decimal("80.00")), ("c@x", Decimal("50.00")), ("a@x", Decimal("30.00"))],
           "natural": [("b@x", Decimal("110.00")), ("a@x", Decimal("60.00")),
                       ("c@x", Decimal("50.00"))]}[policy]
    assert _rows(reports.top_10_customers_by_purchase(wh)) == top
    dist = {"exact": [("Peru", 3), ("Chile", 2), (None, 1)],
            "natural": [("Peru", 5), ("Chile", 3), (None, 1)]}[policy]
    assert _rows(reports.customer_distribution_by_country(wh)) == dist
    avg = {"exact": [("c@x", 50.0), ("b@x", 40.0), ("a@x", 15.0)],
           "natural": [("c@x", 50.0), ("b@x", 36.666667), ("a@x", 15.0)]}[policy]
    assert [(e, _r(a)) for e, a in _rows(reports.avg_check_per_customer(wh))] == avg


def test_time_reports(warehouse):
    policy, wh = warehouse
    months = [(2021, 1, "Jan"), (2021, 2, "Feb"), (2021, 4, "Apr"), (2022, 1, "Jan")]
    revenue = {"exact": [10, 50, 50, 50], "natural": [20, 100, 50, 50]}[policy]
    assert _rows(reports.monthly_sales_trend(wh)) == [
        (*m, Decimal(f"{v}.00")) for m, v in zip(months, revenue)]
    yearly = {"exact": [(2021, Decimal("110.00")), (2022, Decimal("50.00"))],
              "natural": [(2021, Decimal("170.00")), (2022, Decimal("50.00"))]}[policy]
    assert _rows(reports.yearly_sales_trend(wh)) == yearly
    assert [_r(v) for *_, v in _rows(reports.avg_order_size_by_month(wh))] == [10.0, 25.0, 50.0, 50.0]


def test_store_reports(warehouse):
    policy, wh = warehouse
    alpha = Decimal("170.00") if policy == "natural" else Decimal("110.00")
    assert _rows(reports.top_5_stores_by_revenue(wh)) == [("Alpha", alpha), ("Beta", Decimal("50.00"))]
    lima = (alpha, 7) if policy == "natural" else (alpha, 4)
    assert _rows(reports.sales_by_store_city_country(wh)) == [
        ("Peru", "Lima", *lima), ("Peru", "Cusco", Decimal("50.00"), 1), ("Peru", "", None, 1)]
    alpha_avg = 24.285714 if policy == "natural" else 27.5
    assert [(n, _r(a)) for n, a in _rows(reports.avg_check_per_store(wh))] == [
        ("Beta", 50.0), ("Alpha", alpha_avg)]


def test_supplier_reports(warehouse):
    policy, wh = warehouse
    sup1 = Decimal("170.00") if policy == "natural" else Decimal("110.00")
    assert _rows(reports.top_5_suppliers_by_revenue(wh)) == [("Sup1", sup1), ("Sup2", Decimal("50.00"))]
    sup1_price = 10.3125 if policy == "natural" else 10.5
    assert [(n, _r(a)) for n, a in _rows(reports.avg_product_price_by_supplier(wh))] == [
        ("Sup2", 50.0), ("Sup1", sup1_price)]
    total = Decimal("220.00") if policy == "natural" else Decimal("160.00")
    assert _rows(reports.sales_by_supplier_country(wh)) == [("Ecuador", total)]


def test_quality_reports(warehouse):
    policy, wh = warehouse
    assert [r[0] for r in _rows(reports.lowest_rated_products(wh))] == ["Lead", "Bowl", "Cage"]
    assert [r[0] for r in _rows(reports.most_reviewed_products(wh))] == ["Bowl", "Cage", "Lead", "Toy"]
    # exact: points (10/3, 6), (5, 1), (1, 5) give r = -7.3333 / sqrt(8.0741 * 14) = -0.6897489...
    corr = _rows(reports.correlation_rating_sales(wh))[0][0]
    assert _r(corr) == {"exact": -0.689749, "natural": -0.359211}[policy]


def test_distinct_customers_mart(warehouse):
    _, wh = warehouse
    got = sorted(_rows(marts.customer_distribution_by_country(wh)), key=lambda r: (r[0] is not None, r[0]))
    assert got == [(None, 1), ("Chile", 1), ("Peru", 1)]


def test_policy_comparison(staging):
    row = fact.policy_comparison(type_staging(staging)).first()
    assert (row.exact_rows, row.natural_rows) == (6, 9)
    assert (row.exact_revenue, row.natural_revenue) == (Decimal("160.00"), Decimal("220.00"))
    assert round(row.overstatement_pct, 6) == 37.5
