"""The nineteen reports over the warehouse, in six subjects.

Each report is ``name(wh) -> DataFrame`` over a warehouse with fact_sales and
its dimensions. Sales are fact rows, each occurrence counted; a sale whose key
has no row in the subject's dimension is left out (inner join), while a NULL
or unknown country or category forms its own NULL group (left join).
Products, stores and suppliers are grouped by name, so namesakes merge, and
ratings, reviews and prices are weighted by sale rows. Every report starts
from ``rollups.sales_by``: the fact is aggregated by the dimension key before
any join (or taken from the warehouse's shared one-pass rollup). Money sums stay exact decimal(20,2); averages are doubles computed from
the exact sum and the non-NULL count. Top-k reports break ties by the group
keys ascending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.operators import rollups as R


# ---- subject views: per-key partial sums joined to their dimension ----------------------

def product_sales(wh) -> DataFrame:
    """Per product key: partial sums, product name, category key, rating and reviews."""
    dim = wh["dim_product"].select("product_key", "product_name", "category_key", "rating", "reviews")
    return R.sales_by(wh, "product_key").join(dim, "product_key", "inner")


def category_sales(wh) -> DataFrame:
    cats = wh["dim_product_category"].select("category_key", F.col("category_name"))
    return product_sales(wh).join(cats, "category_key", "left")


def customer_sales(wh) -> DataFrame:
    dim = wh["dim_customer"].select("customer_key", "customer_email", "first_name", "last_name",
                                    "country_key")
    countries = wh["dim_country"].select("country_key", "country_name")
    return (R.sales_by(wh, "customer_key").join(dim, "customer_key", "inner")
            .join(countries, "country_key", "left"))


def date_sales(wh) -> DataFrame:
    dim = wh["dim_date"].select("date_key", "full_date", "year", "month", "month_name")
    return R.sales_by(wh, "date_key").join(dim, "date_key", "inner")


def store_sales(wh) -> DataFrame:
    dim = wh["dim_store"].select("store_key", "store_name", "store_email", "city", "country_key")
    countries = wh["dim_country"].select("country_key", "country_name")
    return (R.sales_by(wh, "store_key").join(dim, "store_key", "inner")
            .join(countries, "country_key", "left"))


def supplier_sales(wh) -> DataFrame:
    dim = wh["dim_supplier"].select("supplier_key", "supplier_name", "country_key")
    countries = wh["dim_country"].select("country_key", "country_name")
    return (R.sales_by(wh, "supplier_key").join(dim, "supplier_key", "inner")
            .join(countries, "country_key", "left"))


def _ratings_by_name(wh) -> DataFrame:
    return product_sales(wh).groupBy("product_name").agg(
        R.mean_rating().alias("average_rating"), R.review_total().alias("total_reviews"))


# ---- product subject ---------------------------------------------------------------------

def top_10_revenue_products(wh, k: int = 10) -> DataFrame:
    agg = product_sales(wh).groupBy("product_name").agg(
        R.revenue().alias("total_revenue"), R.quantity().alias("total_quantity_sold"))
    return R.top(agg, k, F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc())


def revenue_by_category(wh) -> DataFrame:
    return (category_sales(wh).groupBy(F.col("category_name").alias("product_category_name"))
            .agg(R.revenue().alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_category_name").asc()))


def product_ratings_reviews(wh) -> DataFrame:
    return _ratings_by_name(wh).orderBy(
        F.col("average_rating").desc_nulls_last(), F.col("total_reviews").desc_nulls_last(),
        F.col("product_name").asc())


# ---- customer subject --------------------------------------------------------------------

def top_10_customers_by_purchase(wh, k: int = 10) -> DataFrame:
    agg = customer_sales(wh).groupBy("customer_email").agg(R.revenue().alias("total_purchase_amount"))
    return R.top(agg, k, F.col("total_purchase_amount").desc_nulls_last(),
                 F.col("customer_email").asc())


def customer_distribution_by_country(wh) -> DataFrame:
    return (customer_sales(wh).groupBy(F.col("country_name").alias("customer_country_name"))
            .agg(R.sales_count().alias("customer_count"))
            .orderBy(F.col("customer_count").desc(), F.col("customer_country_name").asc()))


def avg_check_per_customer(wh) -> DataFrame:
    return (customer_sales(wh).groupBy("customer_email")
            .agg(R.mean_revenue().alias("average_check_amount"))
            .orderBy(F.col("average_check_amount").desc_nulls_last(), F.col("customer_email").asc()))


# ---- time subject ------------------------------------------------------------------------

def monthly_sales_trend(wh) -> DataFrame:
    return (date_sales(wh).groupBy("year", "month", "month_name")
            .agg(R.revenue().alias("monthly_revenue")).orderBy("year", "month"))


def yearly_sales_trend(wh) -> DataFrame:
    return date_sales(wh).groupBy("year").agg(R.revenue().alias("yearly_revenue")).orderBy("year")


def avg_order_size_by_month(wh) -> DataFrame:
    return (date_sales(wh).groupBy("year", "month", "month_name")
            .agg(R.mean_revenue().alias("average_order_size")).orderBy("year", "month"))


# ---- store subject -----------------------------------------------------------------------

def top_5_stores_by_revenue(wh, k: int = 5) -> DataFrame:
    agg = store_sales(wh).groupBy("store_name").agg(R.revenue().alias("total_revenue"))
    return R.top(agg, k, F.col("total_revenue").desc_nulls_last(), F.col("store_name").asc())


def sales_by_store_city_country(wh) -> DataFrame:
    return (store_sales(wh)
            .groupBy(F.col("country_name").alias("store_country_name"), F.col("city").alias("store_city"))
            .agg(R.revenue().alias("total_revenue"), R.sales_count().alias("number_of_sales"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), "store_country_name", "store_city"))


def avg_check_per_store(wh) -> DataFrame:
    return (store_sales(wh).groupBy("store_name").agg(R.mean_revenue().alias("average_check_amount"))
            .orderBy(F.col("average_check_amount").desc_nulls_last(), F.col("store_name").asc()))


# ---- supplier subject --------------------------------------------------------------------

def top_5_suppliers_by_revenue(wh, k: int = 5) -> DataFrame:
    agg = supplier_sales(wh).groupBy("supplier_name").agg(
        R.revenue().alias("total_revenue_from_supplier_products"))
    return R.top(agg, k, F.col("total_revenue_from_supplier_products").desc_nulls_last(),
                 F.col("supplier_name").asc())


def avg_product_price_by_supplier(wh) -> DataFrame:
    return (supplier_sales(wh).groupBy("supplier_name")
            .agg(R.mean_price().alias("average_product_sale_price"))
            .orderBy(F.col("average_product_sale_price").desc_nulls_last(), F.col("supplier_name").asc()))


def sales_by_supplier_country(wh) -> DataFrame:
    return (supplier_sales(wh).groupBy(F.col("country_name").alias("supplier_country_name"))
            .agg(R.revenue().alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("supplier_country_name").asc()))


# ---- quality subject ---------------------------------------------------------------------

def highest_rated_products(wh, k: int = 5) -> DataFrame:
    return R.top(_ratings_by_name(wh), k, F.col("average_rating").desc_nulls_last(),
                 F.col("total_reviews").desc_nulls_last(), F.col("product_name").asc())


def lowest_rated_products(wh, k: int = 5) -> DataFrame:
    rated = _ratings_by_name(wh).where(F.col("average_rating").isNotNull())
    return R.top(rated, k, F.col("average_rating").asc(), F.col("total_reviews").desc_nulls_last(),
                 F.col("product_name").asc())


def correlation_rating_sales(wh) -> DataFrame:
    """Sample Pearson coefficient of (mean rating, units sold) over product names.

    NULL when fewer than two names have both values or either is constant;
    written with ``try_divide`` so ANSI mode never raises on a zero deviation.
    """
    points = (product_sales(wh).groupBy("product_name")
              .agg(R.mean_rating().alias("x"), R.quantity().cast("double").alias("y"))
              .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    coef = F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y"))
    return points.agg(F.when(F.count(F.lit(1)) >= 2, coef).alias("correlation_rating_sales_qty"))


def most_reviewed_products(wh, k: int = 10) -> DataFrame:
    return R.top(_ratings_by_name(wh), k, F.col("total_reviews").desc_nulls_last(),
                 F.col("product_name").asc())


REPORTS = {
    "top_10_revenue_products": top_10_revenue_products,
    "revenue_by_category": revenue_by_category,
    "product_ratings_reviews": product_ratings_reviews,
    "top_10_customers_by_purchase": top_10_customers_by_purchase,
    "customer_distribution_by_country": customer_distribution_by_country,
    "avg_check_per_customer": avg_check_per_customer,
    "monthly_sales_trend": monthly_sales_trend,
    "yearly_sales_trend": yearly_sales_trend,
    "avg_order_size_by_month": avg_order_size_by_month,
    "top_5_stores_by_revenue": top_5_stores_by_revenue,
    "sales_by_store_city_country": sales_by_store_city_country,
    "avg_check_per_store": avg_check_per_store,
    "top_5_suppliers_by_revenue": top_5_suppliers_by_revenue,
    "avg_product_price_by_supplier": avg_product_price_by_supplier,
    "sales_by_supplier_country": sales_by_supplier_country,
    "highest_rated_products": highest_rated_products,
    "lowest_rated_products": lowest_rated_products,
    "correlation_rating_sales": correlation_rating_sales,
    "most_reviewed_products": most_reviewed_products,
}

# Reports grouped by the subject they answer.
SUBJECTS = {
    "product": ["top_10_revenue_products", "revenue_by_category", "product_ratings_reviews"],
    "customer": ["top_10_customers_by_purchase", "customer_distribution_by_country",
                 "avg_check_per_customer"],
    "time": ["monthly_sales_trend", "yearly_sales_trend", "avg_order_size_by_month"],
    "store": ["top_5_stores_by_revenue", "sales_by_store_city_country", "avg_check_per_store"],
    "supplier": ["top_5_suppliers_by_revenue", "avg_product_price_by_supplier",
                 "sales_by_supplier_country"],
    "quality": ["highest_rated_products", "lowest_rated_products", "correlation_rating_sales",
                "most_reviewed_products"],
}


def build_reports(wh) -> dict[str, DataFrame]:
    """All nineteen reports as lazy DataFrames, by name."""
    return {name: build(wh) for name, build in REPORTS.items()}


def subject_table(wh, subject: str) -> DataFrame:
    """One table per subject: its reports stacked, with a ``report`` column naming each row's report."""
    parts = [REPORTS[n](wh).withColumn("report", F.lit(n)) for n in SUBJECTS[subject]]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select("report", *[c for c in out.columns if c != "report"])
