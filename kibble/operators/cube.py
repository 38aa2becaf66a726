"""Sales totalled by every combination of year, category and countries, for dashboards to read."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.schema import MONEY_SUM
from kibble.sources.tables import written

ATTRIBUTES = ["sale_year", "product_category", "customer_country", "store_country"]
#: Rows that one task multiplies by the 16 subsets; their groups fit in its memory.
TASK_ROWS = 1 << 16


def sales_cube(wh) -> DataFrame:
    """Revenue, units, sales and distinct customers by each of the 16 subsets of ``ATTRIBUTES``.

    ``grouped_by`` names the subset ('' is the grand total); the other attributes are NULL. Every sale
    counts once in each subset, a missing attribute being a group of its own. Customers are distinct
    emails; a sale whose customer isn't known counts for none.

    Sales are summed by customer before they meet the customer table and once more by email before
    they are multiplied by 16, so neither step handles single sales. All rows of an email meet in one
    task first, which then counts the email once per group by itself: the 16-fold rows are never shuffled.
    """
    countries = wh["dim_country"].select("country_key", "country_name")
    products = (wh["dim_product"].select("product_key", "category_key")
                .join(wh["dim_product_category"].select("category_key", F.col("category_name").alias("product_category")),
                      "category_key", "left").drop("category_key"))
    stores = (wh["dim_store"].select("store_key", "country_key").join(countries, "country_key", "left")
              .select("store_key", F.col("country_name").alias("store_country")))
    customers = (wh["dim_customer"].select("customer_key", "customer_email", "country_key")
                 .join(countries, "country_key", "left")
                 .select("customer_key", "customer_email", F.col("country_name").alias("customer_country")))
    by_key = (wh["fact_sales"]
              .join(wh["dim_date"].select("date_key", F.col("year").alias("sale_year")), "date_key", "left")
              .join(products, "product_key", "left").join(stores, "store_key", "left")
              .groupBy("sale_year", "product_category", "store_country", "customer_key")
              .agg(F.sum("sale_total_price").alias("revenue"), F.sum("sale_quantity").alias("quantity"),
                   F.count("*").alias("sales")))
    totals = ["revenue", "quantity", "sales"]
    by_email = written(by_key.join(customers, "customer_key", "left").groupBy(*ATTRIBUTES, "customer_email").agg(
        *[F.sum(c).alias(c) for c in totals]), "sales-cube")
    subsets = [F.struct(F.lit(",".join(c for c, kept in zip(ATTRIBUTES, keep, strict=True) if kept)).alias("grouped_by"),
                        *[F.when(F.lit(kept), F.col(c)).alias(c) for c, kept in zip(ATTRIBUTES, keep, strict=True)])
               for keep in product([True, False], repeat=len(ATTRIBUTES))]
    groups = ["grouped_by", *ATTRIBUTES]
    by_group_and_email = (by_email.repartition(by_email.count() // TASK_ROWS + 1, "customer_email")
                          .select(F.explode(F.array(*subsets)).alias("x"), "customer_email", *totals)
                          .select("x.*", "customer_email", *totals)
                          .groupBy(*groups, "customer_email").agg(*[F.sum(c).alias(c) for c in totals]))
    return by_group_and_email.groupBy(*groups).agg(
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"), F.sum("quantity").alias("total_quantity"),
        F.sum("sales").alias("number_of_sales"), F.count("customer_email").alias("number_of_customers"))
