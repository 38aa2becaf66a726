"""The thirteen declared summary marts: fixed columns, types and sort keys.

A mart is a report conformed to a declared table: money as double, counts as
bigint, entity ids as the surrogate keys. ``MARTS`` maps each mart name to
(builder, sort key); ``conform`` casts a builder's output to the declared
columns in order, and the publisher writes it sorted by the key so Parquet
min/max statistics index it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kibble.operators import rollups as R
from kibble.operators import reports as P

L, D, S, I = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType()

# Declared columns of each mart, in order.
MART_SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "product_sales_summary": [("product_id", L), ("product_name", S), ("product_category", S),
                              ("total_revenue", D), ("total_quantity_sold", L),
                              ("number_of_sales", L)],
    "category_revenue_summary": [("product_category", S), ("total_revenue", D)],
    "product_quality_summary": [("product_id", L), ("product_name", S), ("average_rating", D),
                                ("reviews_count", L)],
    "customer_purchase_summary": [("customer_id", L), ("customer_full_name", S),
                                  ("total_purchase_amount", D), ("number_of_purchases", L)],
    "customer_distribution_by_country": [("customer_country", S), ("customer_count", L)],
    "monthly_sales_trends": [("sale_year", I), ("sale_month", I), ("total_revenue", D),
                             ("total_orders", L), ("average_order_value", D)],
    "yearly_sales_trends": [("sale_year", I), ("total_revenue", D), ("total_orders", L)],
    "store_sales_summary": [("store_email", S), ("store_name", S), ("total_revenue", D),
                            ("total_orders", L), ("average_order_value", D)],
    "store_sales_distribution": [("store_city", S), ("store_country", S), ("total_revenue", D),
                                 ("total_orders", L)],
    "supplier_revenue_summary": [("supplier_name", S), ("total_revenue_from_supplier_products", D)],
    "supplier_product_avg_price": [("supplier_name", S), ("average_product_price", D)],
    "supplier_sales_distribution_by_country": [("supplier_country", S), ("total_revenue", D),
                                               ("total_orders", L)],
    "product_rating_sales_correlation": [("product_id", L), ("product_name", S),
                                         ("average_rating", D), ("total_quantity_sold", L),
                                         ("total_revenue", D)],
}


def conform(df: DataFrame, mart: str) -> DataFrame:
    """Casts to the declared columns, in declared order; NULLs are kept."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in MART_SCHEMAS[mart]])


def product_sales_summary(wh) -> DataFrame:
    cats = wh["dim_product_category"].select("category_key", "category_name")
    return conform(
        P.product_sales(wh).join(cats, "category_key", "left").select(
            F.col("product_key").alias("product_id"), "product_name",
            F.col("category_name").alias("product_category"),
            F.col("revenue_sum").alias("total_revenue"),
            F.col("quantity_sum").alias("total_quantity_sold"),
            F.col("n_sales").alias("number_of_sales")),
        "product_sales_summary")


def category_revenue_summary(wh) -> DataFrame:
    return conform(P.category_sales(wh).groupBy(F.col("category_name").alias("product_category"))
                   .agg(R.revenue_double().alias("total_revenue")), "category_revenue_summary")


def product_quality_summary(wh) -> DataFrame:
    """Each product's own rating and review count, sold or not (no sales weighting)."""
    return conform(wh["dim_product"].select(
        F.col("product_key").alias("product_id"), "product_name",
        F.col("rating").alias("average_rating"), F.col("reviews").alias("reviews_count")),
        "product_quality_summary")


def customer_purchase_summary(wh) -> DataFrame:
    return conform(P.customer_sales(wh).select(
        F.col("customer_key").alias("customer_id"),
        F.concat_ws(" ", "first_name", "last_name").alias("customer_full_name"),
        F.col("revenue_sum").alias("total_purchase_amount"),
        F.col("n_sales").alias("number_of_purchases")),
        "customer_purchase_summary")


def customer_distribution_by_country(wh) -> DataFrame:
    """Distinct customer emails with sales per country; versions of an email count once."""
    pairs = P.customer_sales(wh).select(F.col("country_name").alias("customer_country"),
                                        "customer_email").distinct()
    return conform(pairs.groupBy("customer_country").agg(F.count(F.lit(1)).alias("customer_count")),
                   "customer_distribution_by_country")


def monthly_sales_trends(wh) -> DataFrame:
    return conform(P.date_sales(wh).groupBy(F.col("year").alias("sale_year"),
                                            F.col("month").alias("sale_month"))
                   .agg(R.revenue_double().alias("total_revenue"),
                        R.sales_count().alias("total_orders"),
                        R.mean_revenue().alias("average_order_value")),
                   "monthly_sales_trends")


def yearly_sales_trends(wh) -> DataFrame:
    return conform(P.date_sales(wh).groupBy(F.col("year").alias("sale_year"))
                   .agg(R.revenue_double().alias("total_revenue"),
                        R.sales_count().alias("total_orders")),
                   "yearly_sales_trends")


def store_sales_summary(wh) -> DataFrame:
    return conform(P.store_sales(wh).groupBy("store_email", "store_name")
                   .agg(R.revenue_double().alias("total_revenue"),
                        R.sales_count().alias("total_orders"),
                        R.mean_revenue().alias("average_order_value")),
                   "store_sales_summary")


def store_sales_distribution(wh) -> DataFrame:
    return conform(P.store_sales(wh).groupBy(F.col("city").alias("store_city"),
                                             F.col("country_name").alias("store_country"))
                   .agg(R.revenue_double().alias("total_revenue"),
                        R.sales_count().alias("total_orders")),
                   "store_sales_distribution")


def supplier_revenue_summary(wh) -> DataFrame:
    return conform(P.supplier_sales(wh).groupBy("supplier_name")
                   .agg(R.revenue_double().alias("total_revenue_from_supplier_products")),
                   "supplier_revenue_summary")


def supplier_product_avg_price(wh) -> DataFrame:
    return conform(P.supplier_sales(wh).groupBy("supplier_name")
                   .agg(R.mean_price().alias("average_product_price")),
                   "supplier_product_avg_price")


def supplier_sales_distribution_by_country(wh) -> DataFrame:
    return conform(P.supplier_sales(wh).groupBy(F.col("country_name").alias("supplier_country"))
                   .agg(R.revenue_double().alias("total_revenue"),
                        R.sales_count().alias("total_orders")),
                   "supplier_sales_distribution_by_country")


def product_rating_sales_correlation(wh) -> DataFrame:
    """Per product key, the points behind the rating-sales correlation."""
    return conform(P.product_sales(wh).select(
        F.col("product_key").alias("product_id"), "product_name",
        F.col("rating").alias("average_rating"),
        F.col("quantity_sum").alias("total_quantity_sold"),
        F.col("revenue_sum").alias("total_revenue")),
        "product_rating_sales_correlation")


# mart name -> (builder, declared sort key)
MARTS = {
    "product_sales_summary": (product_sales_summary, ["product_id", "product_name"]),
    "category_revenue_summary": (category_revenue_summary, ["product_category"]),
    "product_quality_summary": (product_quality_summary, ["product_id", "product_name"]),
    "customer_purchase_summary": (customer_purchase_summary, ["customer_id", "customer_full_name"]),
    "customer_distribution_by_country": (customer_distribution_by_country, ["customer_country"]),
    "monthly_sales_trends": (monthly_sales_trends, ["sale_year", "sale_month"]),
    "yearly_sales_trends": (yearly_sales_trends, ["sale_year"]),
    "store_sales_summary": (store_sales_summary, ["store_email", "store_name"]),
    "store_sales_distribution": (store_sales_distribution, ["store_country", "store_city"]),
    "supplier_revenue_summary": (supplier_revenue_summary, ["supplier_name"]),
    "supplier_product_avg_price": (supplier_product_avg_price, ["supplier_name"]),
    "supplier_sales_distribution_by_country": (supplier_sales_distribution_by_country,
                                               ["supplier_country"]),
    "product_rating_sales_correlation": (product_rating_sales_correlation, ["product_id"]),
}
