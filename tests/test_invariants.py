"""Properties that hold on any data: equal totals across reports, stable keys, round trips."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from kibble import jobs
from kibble.operators import audits, dimensions, fact, marts, reports
from kibble.operators.staging import type_staging
from kibble.sources.tables import TableStore, spread


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revenue_reports_agree_on_the_total(spark, folder):
    wh = jobs.snapshot(spark, str(data_root() / folder))
    totals = {
        "by_category": reports.revenue_by_category(wh).agg(F.sum("total_revenue")).first()[0],
        "monthly": reports.monthly_sales_trend(wh).agg(F.sum("monthly_revenue")).first()[0],
        "yearly": reports.yearly_sales_trend(wh).agg(F.sum("yearly_revenue")).first()[0],
    }
    # reports joined to other dimensions lose different orphan rows, so compare each with
    # the fact rows that resolve in its own dimension
    fact_rows = wh["fact_sales"]
    by_product = fact_rows.join(wh["dim_product"].select("product_key"), "product_key")
    by_date = fact_rows.join(wh["dim_date"].select("date_key"), "date_key")
    assert totals["by_category"] == by_product.agg(F.sum("sale_total_price")).first()[0]
    assert totals["monthly"] == totals["yearly"] == by_date.agg(F.sum("sale_total_price")).first()[0]
    by_store = fact_rows.join(wh["dim_store"].select("store_key"), "store_key")
    assert (reports.sales_by_store_city_country(wh).agg(F.sum("total_revenue")).first()[0]
            == by_store.agg(F.sum("sale_total_price")).first()[0])
    by_supplier = fact_rows.join(wh["dim_supplier"].select("supplier_key"), "supplier_key")
    assert (reports.sales_by_supplier_country(wh).agg(F.sum("total_revenue")).first()[0]
            == by_supplier.agg(F.sum("sale_total_price")).first()[0])


def test_keys_do_not_depend_on_partitioning(spark):
    staging = jobs.read_table(spark, str(data_root() / "sf0.01"), "pet_sale_staging")
    for name in ("dim_customer", "dim_product", "dim_store"):
        a = dimensions.BUILDERS[name](type_staging(staging.repartition(3)))
        b = dimensions.BUILDERS[name](type_staging(staging.repartition(11, "customer_email")))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    a = fact.fact_sales_exact(type_staging(staging.repartition(5)))
    b = fact.fact_sales_exact(type_staging(staging))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_is_within_tolerance(spark, folder):
    wh = jobs.snapshot(spark, str(data_root() / folder))
    exact = {r.customer_country: r.customer_count
             for r in marts.customer_distribution_by_country(wh).collect()}
    approx = {r.customer_country: r.approx_customer_count
              for r in audits.approx_distinct_customers_by_country(wh).collect()}
    assert set(approx) == set(exact)
    for country, n in exact.items():
        assert abs(approx[country] - n) <= max(0.05 * n, 2), country


def test_table_store_round_trip(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    df = jobs.read_table(spark, str(data_root() / "sf0.001"), "wh_dim_store")
    assert store.write("stores", df, sort_by=["store_name"]) == df.count()
    back = store.read("stores")
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    names = [r.store_name for r in back.collect()]
    assert names == sorted(names)


def test_spread_leaves_wide_inputs_alone(spark):
    wide = spark.range(0, 100, numPartitions=spark.sparkContext.defaultParallelism * 2)
    assert spread(wide).rdd.getNumPartitions() == wide.rdd.getNumPartitions()
    narrow = spark.range(0, 100, numPartitions=1)
    assert spread(narrow).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
