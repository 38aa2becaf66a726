"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

Input tables are Parquet, one per name, in ``tables_dir``: ``pet_sale_staging``
(the flat staging table), ``feed_csv_files`` (delivered CSV files) and a
warehouse snapshot whose tables carry the ``wh_`` prefix (``wh_fact_sales``,
``wh_dim_product``, ...). Jobs that write tables take ``out_dir``; when it is
omitted they write to a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from kibble.operators import (audits, cube, customers, dimensions, fact, identities, marts, periods, products, reports,
                              staging)
from kibble.plans.anonymize import anonymize_inactive
from kibble.plans.publish import publish_mart, publish_marts, publish_reports, publish_subject_tables
from kibble.plans.refresh import full_refresh, load_staging
from kibble.plans.warehouse import write_warehouse
from kibble.schema import STAGING_COLUMNS
from kibble.session import run_folder
from kibble.sources.feed import delivery_audit
from kibble.sources.tables import TableStore, Warehouse, spread, table_row_counts

SNAPSHOT_PREFIX = "wh_"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``tables_dir`` (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _staging(spark, tables_dir):
    return spread(read_table(spark, tables_dir, "pet_sale_staging"))


def _typed(spark, tables_dir):
    return staging.type_staging(_staging(spark, tables_dir))


def snapshot(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The warehouse snapshot in ``tables_dir`` (``wh_*.parquet``), opened lazily."""
    return Warehouse.open(spark, tables_dir, prefix=SNAPSHOT_PREFIX, suffix=".parquet")


def _out_store(spark, out_dir, label) -> TableStore:
    return TableStore(spark, out_dir or run_folder(spark, label))


# ---- loading and typing --------------------------------------------------------------------

def feed_csv_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replaces the staging table with the rows of every delivered CSV file and returns it.

    Fails on a malformed record, before the old table is touched.
    """
    store = _out_store(spark, out_dir, "staging")
    load_staging(read_table(spark, tables_dir, "feed_csv_files"), store)
    return store.read("staging").select(*STAGING_COLUMNS)


def staging_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """staging_id and the 14 typed columns parsed from the staging text, one row per staging row."""
    return staging.staging_typed(_staging(spark, tables_dir))


def typing_failures_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per typed column: how many staging values are missing, unparsable or parsed."""
    return staging.typing_failures_by_column(_staging(spark, tables_dir))


# ---- dimensions and fact from staging ----------------------------------------------------

def dim_date_build(spark, tables_dir):
    """Date dimension: each distinct sale, release or expiry date with calendar fields."""
    return dimensions.dim_date(_typed(spark, tables_dir))


def dim_country_build(spark, tables_dir):
    """Country dimension: distinct non-blank country texts of customers, sellers, stores, suppliers."""
    return dimensions.dim_country(_typed(spark, tables_dir))


def dim_customer_build(spark, tables_dir):
    """Customer dimension: one row per distinct customer attribute tuple with an email."""
    return dimensions.dim_customer(_typed(spark, tables_dir))


def dim_customer_pet_build(spark, tables_dir):
    """Customer pets: each pet description of an email, on every customer version of it."""
    return dimensions.dim_customer_pet(_typed(spark, tables_dir))


def dim_seller_build(spark, tables_dir):
    """Seller dimension: one row per distinct seller attribute tuple with an email."""
    return dimensions.dim_seller(_typed(spark, tables_dir))


def dim_pet_category_build(spark, tables_dir):
    """Pet category dimension: distinct non-blank pet categories."""
    return dimensions.dim_pet_category(_typed(spark, tables_dir))


def dim_product_category_build(spark, tables_dir):
    """Product category dimension: distinct category names per pet category."""
    return dimensions.dim_product_category(_typed(spark, tables_dir))


def dim_product_brand_build(spark, tables_dir):
    """Brand dimension: distinct non-blank brands."""
    return dimensions.dim_product_brand(_typed(spark, tables_dir))


def dim_product_build(spark, tables_dir):
    """Product dimension: one row per distinct resolved product attribute tuple with a name."""
    return dimensions.dim_product(_typed(spark, tables_dir))


def dim_store_build(spark, tables_dir):
    """Store dimension: one row per distinct store attribute tuple with a name."""
    return dimensions.dim_store(_typed(spark, tables_dir))


def dim_supplier_build(spark, tables_dir):
    """Supplier dimension: one row per distinct supplier attribute tuple with a name."""
    return dimensions.dim_supplier(_typed(spark, tables_dir))


def fact_sales_exact(spark, tables_dir):
    """Sales fact, one row per admitted sale, keyed to the versions the sale describes."""
    return fact.fact_sales_exact(_typed(spark, tables_dir))


def fact_sales_natural(spark, tables_dir):
    """Sales fact with the original lookups: a sale once per combination of matching versions."""
    return fact.fact_sales(_typed(spark, tables_dir), lookup="natural")


def fact_rejected_sales(spark, tables_dir):
    """Staging rows the fact leaves out, with the first admission test each fails."""
    return fact.fact_rejected_sales(_typed(spark, tables_dir))


def feed_top_10_revenue_products(spark, tables_dir):
    """End to end from staging: the ten product names with the highest revenue."""
    return fact.top_revenue_products_from_staging(_typed(spark, tables_dir), 10)


def fact_policy_comparison(spark, tables_dir):
    """Rows and revenue under both lookup policies, and how much the natural one overstates."""
    return fact.policy_comparison(_typed(spark, tables_dir))


# ---- over the warehouse snapshot ---------------------------------------------------------

def warehouse_row_counts(spark, tables_dir):
    """Row count of each table of the warehouse snapshot."""
    wh = snapshot(spark, tables_dir)
    names = ["fact_sales", "dim_date", "dim_customer", "dim_country", "dim_product",
             "dim_product_category", "dim_store", "dim_supplier"]
    return table_row_counts({f"{SNAPSHOT_PREFIX}{n}": wh[n] for n in names})


def sales_flat_view(spark, tables_dir):
    """Every sale with the names of its date, customer, product, category, store and supplier."""
    return audits.sales_flat_view(snapshot(spark, tables_dir))


def product_flat(spark, tables_dir):
    """Products expanded to their category name and release and expiry dates."""
    return audits.product_flat(snapshot(spark, tables_dir))


def fact_orphan_keys(spark, tables_dir):
    """Referential integrity: fact rows and keys without a dimension row, per dimension."""
    return audits.fact_orphan_keys(snapshot(spark, tables_dir))


def fact_repeated_rows(spark, tables_dir):
    """Fact rows that occur more than once, with how often."""
    return audits.fact_repeated_rows(snapshot(spark, tables_dir))


def customer_versions_by_email(spark, tables_dir):
    """Emails with several customer versions in the snapshot, and which attributes changed."""
    return audits.customer_versions_by_email(snapshot(spark, tables_dir))


def approx_distinct_customers_by_country(spark, tables_dir):
    """Estimated distinct customer emails with sales per customer country."""
    return audits.approx_distinct_customers_by_country(snapshot(spark, tables_dir))


def revenue_month_over_month(spark, tables_dir):
    """Each month's revenue against the calendar month before it."""
    return periods.revenue_month_over_month(snapshot(spark, tables_dir))


def revenue_quarter_over_quarter(spark, tables_dir):
    """Each quarter's revenue against the calendar quarter before it."""
    return periods.revenue_quarter_over_quarter(snapshot(spark, tables_dir))


def staging_redelivered_records(spark, tables_dir):
    """Staging records delivered more than once, with their count and first load id."""
    return staging.redelivered_records(_staging(spark, tables_dir))


def revenue_year_over_year(spark, tables_dir):
    """Each year's revenue against the calendar year before it."""
    return periods.revenue_year_over_year(snapshot(spark, tables_dir))


def report(name: str):
    """A job computing report ``name`` over the snapshot."""
    def job(spark, tables_dir):
        return reports.REPORTS[name](snapshot(spark, tables_dir))
    job.__name__ = f"report_{name}"
    job.__doc__ = reports.REPORTS[name].__doc__ or f"Report {name.replace('_', ' ')} over the snapshot."
    return job


def mart(name: str):
    """A job replacing mart ``name`` from the snapshot and returning it in its declared order."""
    def job(spark, tables_dir, out_dir: str | None = None):
        store = _out_store(spark, out_dir, f"mart-{name}")
        publish_mart(snapshot(spark, tables_dir), name, store)
        return store.read(name).orderBy(*marts.MARTS[name][1])
    job.__name__ = f"mart_{name}"
    job.__doc__ = f"Mart {name.replace('_', ' ')} over the snapshot, in its declared columns and order."
    return job


report_top_10_revenue_products = report("top_10_revenue_products")
report_revenue_by_category = report("revenue_by_category")
report_product_ratings_reviews = report("product_ratings_reviews")
report_top_10_customers_by_purchase = report("top_10_customers_by_purchase")
report_customer_distribution_by_country = report("customer_distribution_by_country")
report_avg_check_per_customer = report("avg_check_per_customer")
report_monthly_sales_trend = report("monthly_sales_trend")
report_yearly_sales_trend = report("yearly_sales_trend")
report_avg_order_size_by_month = report("avg_order_size_by_month")
report_top_5_stores_by_revenue = report("top_5_stores_by_revenue")
report_sales_by_store_city_country = report("sales_by_store_city_country")
report_avg_check_per_store = report("avg_check_per_store")
report_top_5_suppliers_by_revenue = report("top_5_suppliers_by_revenue")
report_avg_product_price_by_supplier = report("avg_product_price_by_supplier")
report_sales_by_supplier_country = report("sales_by_supplier_country")
report_highest_rated_products = report("highest_rated_products")
report_lowest_rated_products = report("lowest_rated_products")
report_correlation_rating_sales = report("correlation_rating_sales")
report_most_reviewed_products = report("most_reviewed_products")

mart_product_sales_summary = mart("product_sales_summary")
mart_category_revenue_summary = mart("category_revenue_summary")
mart_product_quality_summary = mart("product_quality_summary")
mart_customer_purchase_summary = mart("customer_purchase_summary")
mart_customer_distribution_by_country = mart("customer_distribution_by_country")
mart_monthly_sales_trends = mart("monthly_sales_trends")
mart_yearly_sales_trends = mart("yearly_sales_trends")
mart_store_sales_summary = mart("store_sales_summary")
mart_store_sales_distribution = mart("store_sales_distribution")
mart_supplier_revenue_summary = mart("supplier_revenue_summary")
mart_supplier_product_avg_price = mart("supplier_product_avg_price")
mart_supplier_sales_distribution_by_country = mart("supplier_sales_distribution_by_country")
mart_product_rating_sales_correlation = mart("product_rating_sales_correlation")


# ---- customers, products and seasons -------------------------------------------------------

def customer_history_build(spark, tables_dir):
    """Dated periods of each customer's attributes, from staging."""
    return customers.customer_history(_typed(spark, tables_dir))


def customer_segments(spark, tables_dir):
    """Customers scored by how recently, how often and for how much they bought."""
    return customers.customer_segments(snapshot(spark, tables_dir))


def customer_cohort_retention(spark, tables_dir):
    """How many customers of each first-purchase month come back in later months."""
    return customers.customer_cohort_retention(snapshot(spark, tables_dir))


def products_bought_together(spark, tables_dir):
    """Pairs of products that the same customers buy, with their lift."""
    return products.products_bought_together(snapshot(spark, tables_dir))


def product_abc_classes(spark, tables_dir):
    """Products classed by their share of revenue."""
    return products.product_abc_classes(snapshot(spark, tables_dir))


def revenue_trend_and_seasonality(spark, tables_dir):
    """Monthly revenue split into trend and season."""
    return periods.revenue_trend_and_seasonality(snapshot(spark, tables_dir))


def product_demand_forecast(spark, tables_dir):
    """Units that each product is expected to sell in three months, beside what was sold."""
    return products.product_demand_forecast(snapshot(spark, tables_dir))


def revenue_change_drivers(spark, tables_dir):
    """Each category's yearly change of revenue, split into volume, price and assortment."""
    return periods.revenue_change_drivers(snapshot(spark, tables_dir))


def sales_cube(spark, tables_dir):
    """Sales totalled by every combination of year, product category and countries."""
    return cube.sales_cube(snapshot(spark, tables_dir))


def customer_identities(spark, tables_dir):
    """Customer emails that belong to the same person, from staging."""
    return identities.customer_identities(_staging(spark, tables_dir))


def feed_delivery_audit(spark, tables_dir):
    """Delivered files with their malformed and repeated records, before any load."""
    return delivery_audit(read_table(spark, tables_dir, "feed_csv_files"))


# ---- pipelines that write tables ---------------------------------------------------------

def warehouse_build(spark, tables_dir, out_dir: str | None = None, lookup: str = "exact"):
    """Rebuilds the twelve warehouse tables from staging; returns (table_name, row_count)."""
    return write_warehouse(_staging(spark, tables_dir), _out_store(spark, out_dir, "warehouse"), lookup)


def report_build(spark, tables_dir, out_dir: str | None = None):
    """Publishes the nineteen reports over the snapshot; returns (table_name, row_count)."""
    return publish_reports(snapshot(spark, tables_dir), _out_store(spark, out_dir, "reports"))


def subject_report_tables(spark, tables_dir, out_dir: str | None = None):
    """Publishes the six subject tables over the snapshot; returns (table_name, row_count)."""
    return publish_subject_tables(snapshot(spark, tables_dir), _out_store(spark, out_dir, "subjects"))


def mart_publish(spark, tables_dir, out_dir: str | None = None):
    """Publishes the thirteen marts over the snapshot; returns (table_name, row_count)."""
    return publish_marts(snapshot(spark, tables_dir), _out_store(spark, out_dir, "marts"))


def full_refresh_run(spark, tables_dir, out_dir: str | None = None, lookup: str = "exact"):
    """Delivered files -> staging -> warehouse -> reports and marts; returns 45 row counts."""
    return full_refresh(read_table(spark, tables_dir, "feed_csv_files"),
                        _out_store(spark, out_dir, "refresh"), lookup)


def inactive_customer_anonymization(spark, tables_dir, out_dir: str | None = None,
                                    cutoff: datetime.date = datetime.date(2025, 1, 1)):
    """Rebuilds all tables without the personal data of customers who last bought before ``cutoff``.

    Returns the new staging rows.
    """
    return anonymize_inactive(_staging(spark, tables_dir), _out_store(spark, out_dir, "anonymized"), cutoff)
