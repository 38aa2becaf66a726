"""DuckDB reference SQL for product classes and products bought together."""

from __future__ import annotations

PRODUCT_ABC_CLASSES_SQL = """
WITH names AS (
  SELECT product_name, CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total_revenue
  FROM wh_fact_sales JOIN wh_dim_product USING (product_key) GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER w AS revenue_rank, sum(coalesce(total_revenue, 0)) OVER w AS upto,
         sum(coalesce(total_revenue, 0)) OVER () AS everything
  FROM names WINDOW w AS (ORDER BY total_revenue DESC NULLS LAST, product_name)
)
SELECT product_name, total_revenue, revenue_rank,
       CASE WHEN everything > 0 THEN 100 * CAST(upto AS DOUBLE) / CAST(everything AS DOUBLE) END AS cumulative_pct,
       CASE WHEN everything <= 0 THEN 'C'
            WHEN 100 * (upto - coalesce(total_revenue, 0)) < 80 * everything THEN 'A'
            WHEN 100 * (upto - coalesce(total_revenue, 0)) < 95 * everything THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT customer_email, product_name
  FROM wh_fact_sales JOIN wh_dim_customer USING (customer_key) JOIN wh_dim_product USING (product_key)
), buyers AS (SELECT product_name, count(*) AS n FROM baskets GROUP BY ALL),
pairs AS (
  SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS customers_both
  FROM baskets a JOIN baskets b ON a.customer_email = b.customer_email AND a.product_name < b.product_name GROUP BY ALL
)
SELECT product_a, product_b, x.n AS customers_a, y.n AS customers_b, customers_both,
       CAST(customers_both AS DOUBLE) * (SELECT count(DISTINCT customer_email) FROM baskets) / (x.n * y.n) AS lift
FROM pairs JOIN buyers x ON x.product_name = product_a JOIN buyers y ON y.product_name = product_b
"""
