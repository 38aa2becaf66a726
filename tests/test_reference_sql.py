"""Each job against its DuckDB reference SQL, on the sf0.01 tables and on the odd tables.

The odd tables carry nulls, repeated rows and repeated keys.
"""

import pytest

from compare import assert_same_rows, duckdb_over
from conftest import data_root
from kibble import jobs
from kibble.operators import (audits_sql, customers_sql, dimensions_sql, marts_sql, products_sql, reports_sql,
                              staging_sql)

CASES = {
    "staging_typed": (jobs.staging_typed, staging_sql.STAGING_TYPED_SQL),
    "typing_failures_by_column": (jobs.typing_failures_by_column,
                                  staging_sql.TYPING_FAILURES_BY_COLUMN_SQL),
    "dim_date_build": (jobs.dim_date_build, dimensions_sql.DIM_DATE_SQL),
    "dim_country_build": (jobs.dim_country_build, dimensions_sql.DIM_COUNTRY_SQL),
    "dim_customer_build": (jobs.dim_customer_build, dimensions_sql.DIM_CUSTOMER_SQL),
    "dim_customer_pet_build": (jobs.dim_customer_pet_build, dimensions_sql.DIM_CUSTOMER_PET_SQL),
    "dim_seller_build": (jobs.dim_seller_build, dimensions_sql.DIM_SELLER_SQL),
    "dim_pet_category_build": (jobs.dim_pet_category_build, dimensions_sql.DIM_PET_CATEGORY_SQL),
    "dim_product_category_build": (jobs.dim_product_category_build,
                                   dimensions_sql.DIM_PRODUCT_CATEGORY_SQL),
    "dim_product_brand_build": (jobs.dim_product_brand_build, dimensions_sql.DIM_PRODUCT_BRAND_SQL),
    "dim_product_build": (jobs.dim_product_build, dimensions_sql.DIM_PRODUCT_SQL),
    "dim_store_build": (jobs.dim_store_build, dimensions_sql.DIM_STORE_SQL),
    "dim_supplier_build": (jobs.dim_supplier_build, dimensions_sql.DIM_SUPPLIER_SQL),
    "fact_sales_exact": (jobs.fact_sales_exact, dimensions_sql.FACT_SALES_EXACT_SQL),
    "fact_sales_natural": (jobs.fact_sales_natural, dimensions_sql.FACT_SALES_NATURAL_SQL),
    "fact_rejected_sales": (jobs.fact_rejected_sales, dimensions_sql.FACT_REJECTED_SALES_SQL),
    "feed_top_10_revenue_products": (jobs.feed_top_10_revenue_products,
                                     dimensions_sql.FEED_TOP_10_REVENUE_PRODUCTS_SQL),
    "fact_policy_comparison": (jobs.fact_policy_comparison, dimensions_sql.FACT_POLICY_COMPARISON_SQL),
    "warehouse_row_counts": (jobs.warehouse_row_counts, audits_sql.WAREHOUSE_ROW_COUNTS_SQL),
    "sales_flat_view": (jobs.sales_flat_view, audits_sql.SALES_FLAT_VIEW_SQL),
    "product_flat": (jobs.product_flat, audits_sql.PRODUCT_FLAT_SQL),
    "fact_orphan_keys": (jobs.fact_orphan_keys, audits_sql.FACT_ORPHAN_KEYS_SQL),
    "fact_repeated_rows": (jobs.fact_repeated_rows, audits_sql.FACT_REPEATED_ROWS_SQL),
    "revenue_month_over_month": (jobs.revenue_month_over_month,
                                 audits_sql.REVENUE_MONTH_OVER_MONTH_SQL),
    "revenue_year_over_year": (jobs.revenue_year_over_year, audits_sql.REVENUE_YEAR_OVER_YEAR_SQL),
    "revenue_quarter_over_quarter": (jobs.revenue_quarter_over_quarter,
                                     audits_sql.REVENUE_QUARTER_OVER_QUARTER_SQL),
    "staging_redelivered_records": (jobs.staging_redelivered_records,
                                    audits_sql.STAGING_REDELIVERED_RECORDS_SQL),
    "customer_versions_by_email": (jobs.customer_versions_by_email,
                                   audits_sql.CUSTOMER_VERSIONS_BY_EMAIL_SQL),
    "customer_history_build": (jobs.customer_history_build, customers_sql.CUSTOMER_HISTORY_SQL),
    "customer_segments": (jobs.customer_segments, customers_sql.CUSTOMER_SEGMENTS_SQL),
    "customer_cohort_retention": (jobs.customer_cohort_retention, customers_sql.CUSTOMER_COHORT_RETENTION_SQL),
    "products_bought_together": (jobs.products_bought_together, products_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "product_abc_classes": (jobs.product_abc_classes, products_sql.PRODUCT_ABC_CLASSES_SQL),
    "revenue_trend_and_seasonality": (jobs.revenue_trend_and_seasonality,
                                      audits_sql.REVENUE_TREND_AND_SEASONALITY_SQL),
    "sales_cube": (jobs.sales_cube, audits_sql.SALES_CUBE_SQL),
    "revenue_change_drivers": (jobs.revenue_change_drivers, audits_sql.REVENUE_CHANGE_DRIVERS_SQL),
}
CASES.update({f"report_{n}": (getattr(jobs, f"report_{n}"), sql)
              for n, sql in reports_sql.REPORTS_SQL.items()})
CASES.update({f"mart_{n}": (getattr(jobs, f"mart_{n}"), sql)
              for n, sql in marts_sql.MARTS_SQL.items()})

# Top-k outputs are compared in order; their ties are broken by the group keys.
ORDERED = {"feed_top_10_revenue_products", "report_top_10_revenue_products",
           "report_top_10_customers_by_purchase", "report_top_5_stores_by_revenue",
           "report_top_5_suppliers_by_revenue", "report_highest_rated_products",
           "report_lowest_rated_products", "report_most_reviewed_products"}

# Outputs too large to fetch whole on the odd tables (repeated keys multiply the
# natural lookups), compared by a full-table summary instead.
SUMMARIZED = {("fact_sales_natural", "odd")}
SUMMARY_SQL = """SELECT count(*), sum(sale_total_price), sum(sale_quantity),
  count(DISTINCT customer_key), count(DISTINCT product_key), count(DISTINCT store_key),
  count(DISTINCT (sale_id_source, date_key, customer_key, seller_key, product_key, store_key,
                  supplier_key)) FROM t"""

_cons = {}


def _con(folder):
    if folder not in _cons:
        _cons[folder] = duckdb_over(data_root() / folder)
    return _cons[folder]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    df = job(spark, str(data_root() / folder))
    if (name, folder) in SUMMARIZED:
        df.createOrReplaceTempView("t")
        actual = spark.sql(SUMMARY_SQL.replace("DISTINCT (", "DISTINCT struct(")).collect()
        expected = _con(folder).execute(f"WITH t AS ({sql}) {SUMMARY_SQL}").fetchall()
        assert_same_rows(actual, expected)
        return
    expected_rel = _con(folder).execute(sql)
    expected_cols = [d[0] for d in expected_rel.description]
    expected = expected_rel.fetchall()
    assert df.columns == expected_cols
    assert_same_rows(df.collect(), expected, ordered=name in ORDERED)
