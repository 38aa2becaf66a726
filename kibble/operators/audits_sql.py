"""DuckDB reference SQL for the warehouse audits, views and period comparisons (``wh_*`` views)."""

from __future__ import annotations

from kibble.operators.reports_sql import DATE_SALES
from kibble.schema import FEED_COLUMNS

WAREHOUSE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in ["wh_fact_sales", "wh_dim_date", "wh_dim_customer", "wh_dim_country", "wh_dim_product",
              "wh_dim_product_category", "wh_dim_store", "wh_dim_supplier"]
)

FACT_ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS dimension, CAST(count(*) AS BIGINT) AS orphan_rows, "
    f"CAST(count(DISTINCT f.{key}) AS BIGINT) AS orphan_keys "
    f"FROM wh_fact_sales f WHERE f.{key} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL)"
    for label, table, key in [("date", "wh_dim_date", "date_key"),
                              ("customer", "wh_dim_customer", "customer_key"),
                              ("product", "wh_dim_product", "product_key"),
                              ("store", "wh_dim_store", "store_key"),
                              ("supplier", "wh_dim_supplier", "supplier_key")]
)

_FACT_COLS = ("sale_id_source, date_key, customer_key, seller_key, product_key, store_key, "
              "supplier_key, sale_quantity, product_price_at_sale, sale_total_price")

FACT_REPEATED_ROWS_SQL = f"""
SELECT {_FACT_COLS}, CAST(count(*) AS BIGINT) AS occurrences FROM wh_fact_sales
GROUP BY ALL HAVING count(*) > 1
"""

PRODUCT_FLAT_SQL = """
SELECT p.product_key, p.product_name, c.category_name, c.pet_category_key,
       r.full_date AS release_date, e.full_date AS expiry_date, p.rating, p.reviews
FROM wh_dim_product p
LEFT JOIN wh_dim_product_category c ON c.category_key = p.category_key
LEFT JOIN wh_dim_date r ON r.date_key = p.release_date_key
LEFT JOIN wh_dim_date e ON e.date_key = p.expiry_date_key
"""

SALES_FLAT_VIEW_SQL = """
SELECT f.sale_id_source, d.full_date, cu.customer_email, cn.country_name AS customer_country_name,
       p.product_name, pc.category_name AS product_category_name, p.rating, p.reviews,
       st.store_name, st.city AS store_city, sn.country_name AS store_country_name,
       su.supplier_name, un.country_name AS supplier_country_name,
       f.sale_quantity, f.product_price_at_sale, f.sale_total_price
FROM wh_fact_sales f
LEFT JOIN wh_dim_date d ON d.date_key = f.date_key
LEFT JOIN wh_dim_customer cu ON cu.customer_key = f.customer_key
LEFT JOIN wh_dim_country cn ON cn.country_key = cu.country_key
LEFT JOIN wh_dim_product p ON p.product_key = f.product_key
LEFT JOIN wh_dim_product_category pc ON pc.category_key = p.category_key
LEFT JOIN wh_dim_store st ON st.store_key = f.store_key
LEFT JOIN wh_dim_country sn ON sn.country_key = st.country_key
LEFT JOIN wh_dim_supplier su ON su.supplier_key = f.supplier_key
LEFT JOIN wh_dim_country un ON un.country_key = su.country_key
"""


def _period_sql(unit: str, step: str | None = None) -> str:
    return f"""
WITH p AS (
  SELECT CAST(date_trunc('{unit}', d.full_date) AS DATE) AS period_start,
         CAST(sum(f.sale_total_price) AS DECIMAL(20,2)) AS revenue
  FROM {DATE_SALES} GROUP BY 1)
SELECT p.period_start, p.revenue, q.revenue AS prior_revenue,
       CAST(p.revenue - q.revenue AS DECIMAL(21,2)) AS change,
       CASE WHEN q.revenue <> 0 THEN 100.0 * CAST(p.revenue - q.revenue AS DOUBLE) / CAST(q.revenue AS DOUBLE) END
         AS change_pct
FROM p LEFT JOIN p q ON q.period_start = CAST(p.period_start - INTERVAL {step or "1 " + unit} AS DATE)
"""


REVENUE_MONTH_OVER_MONTH_SQL = _period_sql("month")
REVENUE_QUARTER_OVER_QUARTER_SQL = _period_sql("quarter", "3 month")
REVENUE_YEAR_OVER_YEAR_SQL = _period_sql("year")

# Staging records delivered more than once: equal on all 50 feed columns (NULLs equal).
STAGING_REDELIVERED_RECORDS_SQL = f"""
SELECT {", ".join(FEED_COLUMNS)}, CAST(count(*) AS BIGINT) AS occurrences,
       min(staging_id) AS first_staging_id
FROM pet_sale_staging GROUP BY ALL HAVING count(*) > 1
"""

# Emails with several customer versions and the attributes that differ (NULL counts as a value).
CUSTOMER_VERSIONS_BY_EMAIL_SQL = """
SELECT customer_email, CAST(count(*) AS BIGINT) AS versions,
       list_filter([""" + ", ".join(
    f"CASE WHEN count(DISTINCT {{'v': {a}}}) > 1 THEN '{a}' END"
    for a in ["first_name", "last_name", "age", "country_key", "postal_code"]) + """], lambda x: x IS NOT NULL)
         AS changed_attributes
FROM wh_dim_customer GROUP BY customer_email HAVING count(*) > 1
"""

REVENUE_TREND_AND_SEASONALITY_SQL = """
WITH sold AS (
  SELECT date_trunc('month', full_date) AS month_start, sum(sale_total_price) AS revenue
  FROM wh_fact_sales JOIN wh_dim_date USING (date_key) GROUP BY ALL
), series AS (
  SELECT CAST(m AS DATE) AS month_start, CAST(coalesce(revenue, 0) AS DECIMAL(20,2)) AS revenue
  FROM (SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS m FROM sold)
  LEFT JOIN sold ON month_start = m
), trends AS (
  SELECT a.month_start, a.revenue, CASE WHEN count(*) = 13 THEN
    CAST(sum(b.revenue * CASE WHEN abs(date_diff('month', a.month_start, b.month_start)) = 6 THEN 1 ELSE 2 END)
         AS DOUBLE) / 24 END AS trend
  FROM series a JOIN series b ON abs(date_diff('month', a.month_start, b.month_start)) <= 6 GROUP BY ALL
), shares AS (
  SELECT month(month_start) AS m, avg(CAST(revenue AS DOUBLE) / trend) AS share FROM trends WHERE trend <> 0 GROUP BY ALL
), indices AS (SELECT m, share / nullif(avg(share) OVER (), 0) AS seasonal_index FROM shares)
SELECT month_start, revenue, trend, seasonal_index,
       CAST(revenue AS DOUBLE) / nullif(seasonal_index, 0) AS adjusted_revenue
FROM trends LEFT JOIN indices ON m = month(month_start)
"""

SALES_CUBE_SQL = """
WITH sales AS (
  SELECT d.year AS sale_year, pc.category_name AS product_category, cc.country_name AS customer_country,
         sc.country_name AS store_country, sale_total_price, sale_quantity, customer_email
  FROM wh_fact_sales f LEFT JOIN wh_dim_date d USING (date_key)
  LEFT JOIN wh_dim_product p USING (product_key) LEFT JOIN wh_dim_product_category pc USING (category_key)
  LEFT JOIN wh_dim_customer c USING (customer_key) LEFT JOIN wh_dim_country cc ON cc.country_key = c.country_key
  LEFT JOIN wh_dim_store s USING (store_key) LEFT JOIN wh_dim_country sc ON sc.country_key = s.country_key
)
SELECT concat_ws(',', CASE WHEN grouping(sale_year) = 0 THEN 'sale_year' END,
                 CASE WHEN grouping(product_category) = 0 THEN 'product_category' END,
                 CASE WHEN grouping(customer_country) = 0 THEN 'customer_country' END,
                 CASE WHEN grouping(store_country) = 0 THEN 'store_country' END) AS grouped_by,
       sale_year, product_category, customer_country, store_country,
       CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(sale_quantity) AS BIGINT) AS total_quantity, count(*) AS number_of_sales,
       count(DISTINCT customer_email) AS number_of_customers
FROM sales GROUP BY CUBE (sale_year, product_category, customer_country, store_country)
HAVING count(*) > 0
"""

REVENUE_CHANGE_DRIVERS_SQL = """
WITH sold AS (
  SELECT product_key, category_name AS product_category, d.year AS sale_year, sum(sale_quantity) AS q, sum(sale_total_price) AS r
  FROM wh_fact_sales JOIN wh_dim_date d USING (date_key) JOIN wh_dim_product USING (product_key)
  LEFT JOIN wh_dim_product_category USING (category_key)
  WHERE sale_quantity IS NOT NULL AND sale_total_price IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT coalesce(a.sale_year, b.sale_year + 1) AS sale_year, coalesce(a.product_category, b.product_category) AS product_category,
         coalesce(a.q, 0) AS q, coalesce(b.q, 0) AS q0, coalesce(a.r, 0) AS r, coalesce(b.r, 0) AS r0
  FROM sold a FULL JOIN sold b ON a.product_key = b.product_key AND a.sale_year = b.sale_year + 1
    AND coalesce(a.product_category, chr(1)) = coalesce(b.product_category, chr(1))
)
SELECT sale_year, product_category, CAST(sum(r - r0) AS DECIMAL(21,2)) AS revenue_change,
       coalesce(sum((q - q0) * r0::DOUBLE / q0) FILTER (q > 0 AND q0 > 0), 0) AS volume_effect,
       coalesce(sum(r::DOUBLE - q * r0::DOUBLE / q0) FILTER (q > 0 AND q0 > 0), 0) AS price_effect,
       coalesce(sum((r - r0)::DOUBLE) FILTER (NOT (q > 0 AND q0 > 0)), 0) AS assortment_effect
FROM pairs
WHERE sale_year IN (SELECT sale_year FROM sold) AND sale_year - 1 IN (SELECT sale_year FROM sold)
GROUP BY ALL
"""
