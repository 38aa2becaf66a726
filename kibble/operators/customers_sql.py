"""DuckDB reference SQL for customer history, cohorts and segments."""

from __future__ import annotations

from kibble.functions.keys import key_sql
from kibble.operators.dimensions_sql import CUSTOMER, WITH_TYPED
from kibble.operators.staging_sql import not_blank_sql

_KEY = key_sql(*[f"({expression})" for _, expression in CUSTOMER])

CUSTOMER_HISTORY_SQL = f"""{WITH_TYPED}, days AS (
  SELECT {_KEY} AS customer_key, customer_email, customer_first_name AS first_name,
         customer_last_name AS last_name, customer_age AS age,
         CASE WHEN customer_country <> '' THEN customer_country END AS customer_country,
         customer_postal_code AS postal_code, sale_date
  FROM typed WHERE {not_blank_sql('customer_email')} AND sale_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_email, sale_date ORDER BY staging_id DESC) = 1
), marked AS (
  SELECT *, row_number() OVER w = 1 OR first_name IS DISTINCT FROM lag(first_name) OVER w
    OR last_name IS DISTINCT FROM lag(last_name) OVER w OR age IS DISTINCT FROM lag(age) OVER w
    OR customer_country IS DISTINCT FROM lag(customer_country) OVER w
    OR postal_code IS DISTINCT FROM lag(postal_code) OVER w AS starts
  FROM days WINDOW w AS (PARTITION BY customer_email ORDER BY sale_date)
)
SELECT customer_key, customer_email, first_name, last_name, age, customer_country, postal_code,
       sale_date AS valid_from,
       CAST(lead(sale_date) OVER (PARTITION BY customer_email ORDER BY sale_date) - 1 AS DATE) AS valid_to
FROM marked WHERE starts
"""

_SALES = """wh_fact_sales JOIN wh_dim_customer USING (customer_key) JOIN wh_dim_date USING (date_key)"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH months AS (
  SELECT customer_email, CAST(date_trunc('month', full_date) AS DATE) AS month, sum(sale_total_price) AS revenue
  FROM {_SALES} GROUP BY ALL
), cohorts AS (SELECT customer_email, min(month) AS cohort_month FROM months GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       max(cohort_size) AS cohort_size, count(*) AS active_customers, count(*) / max(cohort_size) AS retention,
       CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue
FROM months JOIN cohorts USING (customer_email) JOIN sizes USING (cohort_month) GROUP BY ALL
"""

_RANK = "CAST(1 + (5 * (rank() OVER (ORDER BY {0} NULLS FIRST) - 1)) // count(*) OVER () AS INTEGER)"

CUSTOMER_SEGMENTS_SQL = f"""
WITH customers AS (
  SELECT customer_email, max(full_date) AS last_sale_date, count(*) AS number_of_sales,
         CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total_purchase_amount
  FROM {_SALES} GROUP BY ALL
), scored AS (
  SELECT *, {_RANK.format('last_sale_date')} AS recency_score, {_RANK.format('number_of_sales')} AS frequency_score,
         {_RANK.format('total_purchase_amount')} AS monetary_score FROM customers
)
SELECT *, recency_score::VARCHAR || frequency_score::VARCHAR || monetary_score::VARCHAR AS segment FROM scored
"""
