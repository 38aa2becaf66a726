"""Customer identities, anonymization, feed audits and demand forecasts on small tables with known results."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from kibble import jobs
from kibble.operators import cube, products, skew
from kibble.operators.identities import PERSONAL, anonymized, customer_identities
from kibble.plans.anonymize import anonymize_inactive
from kibble.schema import STAGING_SCHEMA
from kibble.sources.tables import TableStore

# Every name, email and address here is made up for the tests.
NAMES = ["customer_email", "customer_first_name", "customer_last_name", "customer_postal_code", "customer_country"]


def staging(spark, rows):
    """Staging rows from dicts; columns not given are NULL."""
    return spark.createDataFrame([tuple({"staging_id": i, **r}.get(c) for c in STAGING_SCHEMA.names)
                                  for i, r in enumerate(rows)], STAGING_SCHEMA)


def identities(spark, people):
    rows = customer_identities(staging(spark, [dict(zip(NAMES, p)) for p in people])).collect()
    assert len({r.customer_email for r in rows}) == len(rows)
    return {r.customer_email: r.person_email for r in rows}


def test_identities_follow_chains_and_ignore_blanks(spark):
    ann, bea = ("Ann", "Ray", "1", "Peru"), ("Bea", "Ray", "1", "Peru")
    found = identities(spark, [
        ("c@x", *ann), ("B@x ", "ann ", "RAY", "1", "peru"), ("b@X", *bea), ("a@x", *bea), ("a@x", *bea),
        ("d@x", "Ann", "Ray", " ", "Peru"), ("e@x", "Ann", "Ray", " ", "Peru"), ("f@x", "Ann", "Ray", None, "Peru"),
        ("É@x", None, None, None, None), ("é@x", None, None, None, None), (None, *ann), ("  ", *ann)])
    group = {e: "B@x " for e in ("c@x", "B@x ", "b@X", "a@x")}
    assert found == group | {e: e for e in ("d@x", "e@x", "f@x", "É@x", "é@x")}
    assert identities(spark, []) == {}


def test_identities_equal_a_plain_search(spark):
    draw = random.Random(5)
    people = [(f"{draw.choice('aAbB')}{draw.randrange(60)}", f"n{draw.randrange(40)}", "x", str(draw.randrange(3)), "y")
              for _ in range(150)]
    group = {}
    for email, *name in people:  # merge the sets of everything a row names
        merged = {email}.union(*[group[k] for k in (email.lower(), tuple(name)) if k in group])
        group |= {k: merged for k in (email.lower(), tuple(name))}
        group |= {k: merged for k, g in group.items() if g & merged}
    assert identities(spark, people) == {e: min(group[e.lower()]) for e, *_ in people}


def test_anonymization_keeps_figures_and_removes_people(spark, scratch_dir):
    base = {"customer_first_name": "Ann", "customer_last_name": "Secretname", "customer_age_text": "40",
            "customer_postal_code": "1", "customer_pet_name": "Secretpet", "customer_country": "Peru"}
    rows = staging(spark, [
        base | {"customer_email": "gone@x", "sale_date_text": "5/4/2023"},
        base | {"customer_email": "Gone@X ", "sale_date_text": None},             # the same customer, undated
        base | {"customer_email": "here@x", "sale_date_text": "12/31/2024"},
        base | {"customer_email": "HERE@x", "sale_date_text": "1/1/2025"},        # on the cut-off
        base | {"customer_email": "undated@x", "sale_date_text": "2/30/2023"},
        base | {"customer_email": None, "sale_date_text": "5/4/2023"},
        base | {"customer_email": "", "sale_date_text": "5/4/2023"},
    ])
    store = TableStore(spark, scratch_dir)
    new = {r.staging_id: r for r in anonymize_inactive(rows, store, datetime.date(2025, 1, 1)).collect()}
    old = {r.staging_id: r for r in rows.collect()}
    assert {i for i in old if new[i] != old[i]} == {0, 1}
    for i in (0, 1):
        changed = {c for c in rows.columns if new[i][c] != old[i][c]}
        assert changed == {"customer_email", *PERSONAL} and all(new[i][c] is None for c in PERSONAL)
    assert new[0].customer_email != new[1].customer_email and "@" not in new[0].customer_email
    again = anonymize_inactive(store.read("staging"), store, datetime.date(2025, 1, 1))  # in place
    assert again.count() == 7 and again.where("customer_email = 'here@x'").count() == 1
    assert store.read("dim_customer").where("customer_email like '%one@%'").count() == 0


def test_forecast_by_hand(spark):
    months = [datetime.date(2023 + m // 12, m % 12 + 1, 1) for m in range(27)]
    calendar = spark.createDataFrame(list(enumerate(months)), "date_key long, full_date date")
    # "rope" sells 10 a month, but 40 in each January; "new" sells 6 in November 2024 alone.
    sales = [(m, 1, 40 if m % 12 == 0 else 10) for m in range(25)] + [(22, 2, 6), (22, 2, None), (24, 3, 5), (1, 9, 99)]
    wh = {"dim_date": calendar, "fact_sales": spark.createDataFrame(sales, "date_key long, product_key long, sale_quantity int"),
          "dim_product": spark.createDataFrame([(1, "rope"), (2, "new"), (3, "later")], "product_key long, product_name string")}
    found = {(r[0], str(r[1])): (round(r[2], 6), r[3]) for r in products.product_demand_forecast(
        wh, datetime.date(2025, 1, 1)).collect()}
    everything = 2 * 150 + 6
    january, other = 12 * 80 / everything, 12 * 20 / everything
    assert found == {
        ("rope", "2025-01-01"): (round(12.5 * january, 6), 40), ("rope", "2025-02-01"): (round(12.5 * other, 6), None),
        ("rope", "2025-03-01"): (round(12.5 * other, 6), None), ("new", "2025-01-01"): (round(3 * january, 6), 0),
        ("new", "2025-02-01"): (round(3 * other, 6), None), ("new", "2025-03-01"): (round(3 * other, 6), None)}


def test_forecast_beats_last_years_months(spark):
    tables = str(data_root() / "sf0.01")
    forecast = jobs.product_demand_forecast(spark, tables)
    wh = jobs.snapshot(spark, tables)
    last = (wh["fact_sales"].join(wh["dim_date"], "date_key").join(wh["dim_product"], "product_key")
            .groupBy("product_name", F.add_months(F.trunc("full_date", "month"), 12).alias("month_start"))
            .agg(F.sum("sale_quantity").alias("before")))
    ours, theirs = forecast.join(last, ["product_name", "month_start"], "left").agg(
        F.sum((F.col("forecast_quantity") - F.col("actual_quantity"))**2),
        F.sum((F.coalesce("before", F.lit(0)) - F.col("actual_quantity"))**2)).first()
    assert 0 < ours < theirs


def test_cube_shuffles_no_rows_multiplied_by_its_subsets(spark, capsys, monkeypatch):
    monkeypatch.setattr(cube, "TASK_ROWS", 10)
    jobs.sales_cube(spark, str(data_root() / "sf0.001")).explain()
    plan = capsys.readouterr().out
    assert plan[:plan.index("Generate explode")].count("Exchange") == 1  # the groups' totals only


def test_rows_of_one_customer_are_joined_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(skew.hot_keys, "__defaults__", (skew.DEFAULT_SHARE, 10))
    monkeypatch.setattr(skew.balanced_join, "__defaults__", ("inner", None, 16, skew.DEFAULT_SHARE, 10))
    rows = spark.range(400).select(  # made-up customers: one with half of the rows, and rows without an email
        F.col("id").alias("staging_id"), *[F.lit("x").alias(c) for c in PERSONAL],
        F.when(F.col("id") < 200, "Big@a.test").when(F.col("id") >= 300, "b@a.test").alias("customer_email"),
        F.when(F.col("id") < 300, "1/2/2020").otherwise("1/2/2026").alias("sale_date_text"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = (anonymized(rows, datetime.date(2025, 1, 1), "secret")
               .withColumn("task", F.spark_partition_id()).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(got) == 400
    assert {r.staging_id for r in got if r.customer_first_name is None} == set(range(200))
    for part in (range(200), range(200, 300)):
        assert len({r.task for r in got if r.staging_id in part}) > 3
