"""DuckDB reference SQL for the nineteen reports, over the ``wh_*`` warehouse views.

Written row-level (fact joined to its dimension, then grouped), not in the
pre-aggregated form the Spark reports use, so the two check each other.
"""

from __future__ import annotations

PRODUCT_SALES = "wh_fact_sales f JOIN wh_dim_product p ON p.product_key = f.product_key"
CUSTOMER_SALES = ("wh_fact_sales f JOIN wh_dim_customer c ON c.customer_key = f.customer_key "
                  "LEFT JOIN wh_dim_country n ON n.country_key = c.country_key")
DATE_SALES = "wh_fact_sales f JOIN wh_dim_date d ON d.date_key = f.date_key"
STORE_SALES = ("wh_fact_sales f JOIN wh_dim_store s ON s.store_key = f.store_key "
               "LEFT JOIN wh_dim_country n ON n.country_key = s.country_key")
SUPPLIER_SALES = ("wh_fact_sales f JOIN wh_dim_supplier s ON s.supplier_key = f.supplier_key "
                  "LEFT JOIN wh_dim_country n ON n.country_key = s.country_key")

REVENUE = "CAST(sum(f.sale_total_price) AS DECIMAL(20,2))"
MEAN_REVENUE = "CAST(sum(f.sale_total_price) AS DOUBLE) / count(f.sale_total_price)"
RATINGS = ("SELECT p.product_name, CAST(sum(p.rating) AS DOUBLE) / count(p.rating) AS average_rating, "
           f"CAST(sum(p.reviews) AS BIGINT) AS total_reviews FROM {PRODUCT_SALES} GROUP BY p.product_name")

TOP_10_REVENUE_PRODUCTS_SQL = f"""
SELECT p.product_name, {REVENUE} AS total_revenue, CAST(sum(f.sale_quantity) AS BIGINT) AS total_quantity_sold
FROM {PRODUCT_SALES} GROUP BY p.product_name
ORDER BY total_revenue DESC NULLS LAST, p.product_name ASC NULLS FIRST LIMIT 10
"""

REVENUE_BY_CATEGORY_SQL = f"""
SELECT pc.category_name AS product_category_name, {REVENUE} AS total_revenue
FROM {PRODUCT_SALES} LEFT JOIN wh_dim_product_category pc ON pc.category_key = p.category_key
GROUP BY pc.category_name
"""

PRODUCT_RATINGS_REVIEWS_SQL = RATINGS

TOP_10_CUSTOMERS_BY_PURCHASE_SQL = f"""
SELECT c.customer_email, {REVENUE} AS total_purchase_amount FROM {CUSTOMER_SALES}
GROUP BY c.customer_email ORDER BY total_purchase_amount DESC NULLS LAST, c.customer_email ASC NULLS FIRST
LIMIT 10
"""

CUSTOMER_DISTRIBUTION_BY_COUNTRY_SQL = f"""
SELECT n.country_name AS customer_country_name, CAST(count(*) AS BIGINT) AS customer_count
FROM {CUSTOMER_SALES} GROUP BY n.country_name
"""

AVG_CHECK_PER_CUSTOMER_SQL = f"""
SELECT c.customer_email, {MEAN_REVENUE} AS average_check_amount FROM {CUSTOMER_SALES}
GROUP BY c.customer_email
"""

MONTHLY_SALES_TREND_SQL = f"""
SELECT d.year, d.month, d.month_name, {REVENUE} AS monthly_revenue FROM {DATE_SALES}
GROUP BY d.year, d.month, d.month_name
"""

YEARLY_SALES_TREND_SQL = f"""
SELECT d.year, {REVENUE} AS yearly_revenue FROM {DATE_SALES} GROUP BY d.year
"""

AVG_ORDER_SIZE_BY_MONTH_SQL = f"""
SELECT d.year, d.month, d.month_name, {MEAN_REVENUE} AS average_order_size FROM {DATE_SALES}
GROUP BY d.year, d.month, d.month_name
"""

TOP_5_STORES_BY_REVENUE_SQL = f"""
SELECT s.store_name, {REVENUE} AS total_revenue FROM {STORE_SALES} GROUP BY s.store_name
ORDER BY total_revenue DESC NULLS LAST, s.store_name ASC NULLS FIRST LIMIT 5
"""

SALES_BY_STORE_CITY_COUNTRY_SQL = f"""
SELECT n.country_name AS store_country_name, s.city AS store_city, {REVENUE} AS total_revenue,
       CAST(count(*) AS BIGINT) AS number_of_sales
FROM {STORE_SALES} GROUP BY n.country_name, s.city
"""

AVG_CHECK_PER_STORE_SQL = f"""
SELECT s.store_name, {MEAN_REVENUE} AS average_check_amount FROM {STORE_SALES} GROUP BY s.store_name
"""

TOP_5_SUPPLIERS_BY_REVENUE_SQL = f"""
SELECT s.supplier_name, {REVENUE} AS total_revenue_from_supplier_products FROM {SUPPLIER_SALES}
GROUP BY s.supplier_name
ORDER BY total_revenue_from_supplier_products DESC NULLS LAST, s.supplier_name ASC NULLS FIRST LIMIT 5
"""

AVG_PRODUCT_PRICE_BY_SUPPLIER_SQL = f"""
SELECT s.supplier_name,
       CAST(sum(f.product_price_at_sale) AS DOUBLE) / count(f.product_price_at_sale) AS average_product_sale_price
FROM {SUPPLIER_SALES} GROUP BY s.supplier_name
"""

SALES_BY_SUPPLIER_COUNTRY_SQL = f"""
SELECT n.country_name AS supplier_country_name, {REVENUE} AS total_revenue FROM {SUPPLIER_SALES}
GROUP BY n.country_name
"""

HIGHEST_RATED_PRODUCTS_SQL = f"""
SELECT * FROM ({RATINGS})
ORDER BY average_rating DESC NULLS LAST, total_reviews DESC NULLS LAST, product_name ASC LIMIT 5
"""

LOWEST_RATED_PRODUCTS_SQL = f"""
SELECT * FROM ({RATINGS}) WHERE average_rating IS NOT NULL
ORDER BY average_rating ASC, total_reviews DESC NULLS LAST, product_name ASC LIMIT 5
"""

CORRELATION_RATING_SALES_SQL = f"""
WITH pts AS (
  SELECT CAST(sum(p.rating) AS DOUBLE) / count(p.rating) AS x, CAST(sum(f.sale_quantity) AS DOUBLE) AS y
  FROM {PRODUCT_SALES} GROUP BY p.product_name)
SELECT CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation_rating_sales_qty
FROM pts WHERE x IS NOT NULL AND y IS NOT NULL
"""

MOST_REVIEWED_PRODUCTS_SQL = f"""
SELECT * FROM ({RATINGS}) ORDER BY total_reviews DESC NULLS LAST, product_name ASC LIMIT 10
"""

REPORTS_SQL = {
    "top_10_revenue_products": TOP_10_REVENUE_PRODUCTS_SQL,
    "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
    "product_ratings_reviews": PRODUCT_RATINGS_REVIEWS_SQL,
    "top_10_customers_by_purchase": TOP_10_CUSTOMERS_BY_PURCHASE_SQL,
    "customer_distribution_by_country": CUSTOMER_DISTRIBUTION_BY_COUNTRY_SQL,
    "avg_check_per_customer": AVG_CHECK_PER_CUSTOMER_SQL,
    "monthly_sales_trend": MONTHLY_SALES_TREND_SQL,
    "yearly_sales_trend": YEARLY_SALES_TREND_SQL,
    "avg_order_size_by_month": AVG_ORDER_SIZE_BY_MONTH_SQL,
    "top_5_stores_by_revenue": TOP_5_STORES_BY_REVENUE_SQL,
    "sales_by_store_city_country": SALES_BY_STORE_CITY_COUNTRY_SQL,
    "avg_check_per_store": AVG_CHECK_PER_STORE_SQL,
    "top_5_suppliers_by_revenue": TOP_5_SUPPLIERS_BY_REVENUE_SQL,
    "avg_product_price_by_supplier": AVG_PRODUCT_PRICE_BY_SUPPLIER_SQL,
    "sales_by_supplier_country": SALES_BY_SUPPLIER_COUNTRY_SQL,
    "highest_rated_products": HIGHEST_RATED_PRODUCTS_SQL,
    "lowest_rated_products": LOWEST_RATED_PRODUCTS_SQL,
    "correlation_rating_sales": CORRELATION_RATING_SALES_SQL,
    "most_reviewed_products": MOST_REVIEWED_PRODUCTS_SQL,
}
