"""DuckDB reference SQL for the thirteen marts, over the ``wh_*`` warehouse views."""

from __future__ import annotations

from kibble.operators.reports_sql import (
    CUSTOMER_SALES, DATE_SALES, MEAN_REVENUE, PRODUCT_SALES, STORE_SALES, SUPPLIER_SALES,
)

REV = "CAST(sum(f.sale_total_price) AS DOUBLE)"
N = "CAST(count(*) AS BIGINT)"

MARTS_SQL = {
    "product_sales_summary": f"""
SELECT p.product_key AS product_id, p.product_name, pc.category_name AS product_category,
       {REV} AS total_revenue, CAST(sum(f.sale_quantity) AS BIGINT) AS total_quantity_sold,
       {N} AS number_of_sales
FROM {PRODUCT_SALES} LEFT JOIN wh_dim_product_category pc ON pc.category_key = p.category_key
GROUP BY p.product_key, p.product_name, pc.category_name""",
    "category_revenue_summary": f"""
SELECT pc.category_name AS product_category, {REV} AS total_revenue
FROM {PRODUCT_SALES} LEFT JOIN wh_dim_product_category pc ON pc.category_key = p.category_key
GROUP BY pc.category_name""",
    "product_quality_summary": """
SELECT product_key AS product_id, product_name, CAST(rating AS DOUBLE) AS average_rating,
       CAST(reviews AS BIGINT) AS reviews_count FROM wh_dim_product""",
    "customer_purchase_summary": f"""
SELECT c.customer_key AS customer_id, concat_ws(' ', c.first_name, c.last_name) AS customer_full_name,
       {REV} AS total_purchase_amount, {N} AS number_of_purchases
FROM {CUSTOMER_SALES} GROUP BY c.customer_key, c.first_name, c.last_name""",
    "customer_distribution_by_country": f"""
SELECT n.country_name AS customer_country, CAST(count(DISTINCT c.customer_email) AS BIGINT) AS customer_count
FROM {CUSTOMER_SALES} GROUP BY n.country_name""",
    "monthly_sales_trends": f"""
SELECT d.year AS sale_year, d.month AS sale_month, {REV} AS total_revenue, {N} AS total_orders,
       {MEAN_REVENUE} AS average_order_value
FROM {DATE_SALES} GROUP BY d.year, d.month""",
    "yearly_sales_trends": f"""
SELECT d.year AS sale_year, {REV} AS total_revenue, {N} AS total_orders
FROM {DATE_SALES} GROUP BY d.year""",
    "store_sales_summary": f"""
SELECT s.store_email, s.store_name, {REV} AS total_revenue, {N} AS total_orders,
       {MEAN_REVENUE} AS average_order_value
FROM {STORE_SALES} GROUP BY s.store_email, s.store_name""",
    "store_sales_distribution": f"""
SELECT s.city AS store_city, n.country_name AS store_country, {REV} AS total_revenue, {N} AS total_orders
FROM {STORE_SALES} GROUP BY s.city, n.country_name""",
    "supplier_revenue_summary": f"""
SELECT s.supplier_name, {REV} AS total_revenue_from_supplier_products
FROM {SUPPLIER_SALES} GROUP BY s.supplier_name""",
    "supplier_product_avg_price": f"""
SELECT s.supplier_name,
       CAST(sum(f.product_price_at_sale) AS DOUBLE) / count(f.product_price_at_sale) AS average_product_price
FROM {SUPPLIER_SALES} GROUP BY s.supplier_name""",
    "supplier_sales_distribution_by_country": f"""
SELECT n.country_name AS supplier_country, {REV} AS total_revenue, {N} AS total_orders
FROM {SUPPLIER_SALES} GROUP BY n.country_name""",
    "product_rating_sales_correlation": f"""
SELECT p.product_key AS product_id, p.product_name,
       CAST(sum(p.rating) AS DOUBLE) / count(p.rating) AS average_rating,
       CAST(sum(f.sale_quantity) AS BIGINT) AS total_quantity_sold, {REV} AS total_revenue
FROM {PRODUCT_SALES} GROUP BY p.product_key, p.product_name""",
}
