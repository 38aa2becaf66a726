"""DuckDB reference SQL for the dimension builders and the sales fact, over ``pet_sale_staging``."""

from __future__ import annotations

from kibble.functions.keys import date_key_sql, key_sql
from kibble.operators.staging_sql import TYPED_STAGING_SQL, not_blank_sql as nb

WITH_TYPED = f"WITH typed AS ({TYPED_STAGING_SQL}) "


def country_key_sql(c: str) -> str:
    return f"CASE WHEN {nb(c)} THEN {key_sql(c)} END"


PET_CATEGORY_KEY = f"CASE WHEN {nb('pet_category')} THEN {key_sql('pet_category')} END"
BRAND_KEY = f"CASE WHEN {nb('product_brand')} THEN {key_sql('product_brand')} END"
CATEGORY_KEY = (f"CASE WHEN {nb('product_category')} AND {nb('pet_category')} "
                f"THEN {key_sql('product_category', PET_CATEGORY_KEY)} END")

# (dimension column, expression over a typed staging row)
CUSTOMER = [("customer_email", "customer_email"), ("first_name", "customer_first_name"),
            ("last_name", "customer_last_name"), ("age", "customer_age"),
            ("country_key", country_key_sql("customer_country")),
            ("postal_code", "customer_postal_code")]
SELLER = [("seller_email", "seller_email"), ("first_name", "seller_first_name"),
          ("last_name", "seller_last_name"), ("country_key", country_key_sql("seller_country")),
          ("postal_code", "seller_postal_code")]
PRODUCT = [("product_name", "product_name"), ("category_key", CATEGORY_KEY),
           ("brand_key", BRAND_KEY), ("color", "product_color"), ("size_", "product_size"),
           ("material", "product_material"), ("weight", "product_weight"),
           ("description", "product_description"), ("rating", "product_rating"),
           ("reviews", "product_reviews"),
           ("release_date_key", date_key_sql("product_release_date")),
           ("expiry_date_key", date_key_sql("product_expiry_date"))]
STORE = [("store_name", "store_name"), ("store_email", "store_email"),
         ("location_address", "store_location"), ("city", "store_city"), ("state", "store_state"),
         ("country_key", country_key_sql("store_country")), ("phone", "store_phone")]
SUPPLIER = [("supplier_name", "supplier_name"), ("supplier_email", "supplier_email"),
            ("contact_person", "supplier_contact"), ("phone", "supplier_phone"),
            ("address", "supplier_address"), ("city", "supplier_city"),
            ("country_key", country_key_sql("supplier_country"))]


def versions_sql(attrs, required: str, key: str) -> str:
    cols = [n for n, _ in attrs]
    inner = ", ".join(f"{e} AS {n}" for n, e in attrs)
    return (f"SELECT {key_sql(*cols)} AS {key}, {', '.join(cols)} FROM "
            f"(SELECT DISTINCT {inner} FROM typed WHERE {nb(required)})")


DIM_DATE_SQL = WITH_TYPED + f"""
SELECT {date_key_sql('full_date')} AS date_key, full_date,
       CAST(dayofweek(full_date) + 1 AS INTEGER) AS day_of_week,
       strftime(full_date, '%a') AS day_name,
       CAST(day(full_date) AS INTEGER) AS day_of_month,
       CAST(month(full_date) AS INTEGER) AS month,
       strftime(full_date, '%b') AS month_name,
       CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(year(full_date) AS INTEGER) AS year
FROM (SELECT DISTINCT full_date FROM (
        SELECT sale_date AS full_date FROM typed
        UNION ALL SELECT product_release_date FROM typed
        UNION ALL SELECT product_expiry_date FROM typed) WHERE full_date IS NOT NULL)
"""

DIM_COUNTRY_SQL = WITH_TYPED + f"""
SELECT {key_sql('country_name')} AS country_key, country_name
FROM (SELECT DISTINCT country_name FROM (
        SELECT customer_country AS country_name FROM typed
        UNION ALL SELECT seller_country FROM typed
        UNION ALL SELECT store_country FROM typed
        UNION ALL SELECT supplier_country FROM typed) WHERE {nb('country_name')})
"""

DIM_CUSTOMER_SQL = WITH_TYPED + versions_sql(CUSTOMER, "customer_email", "customer_key")

DIM_CUSTOMER_PET_SQL = WITH_TYPED + f"""
, customers AS ({versions_sql(CUSTOMER, "customer_email", "customer_key")})
SELECT c.customer_key, p.customer_pet_type, p.customer_pet_name, p.customer_pet_breed
FROM (SELECT DISTINCT customer_email, customer_pet_type, customer_pet_name, customer_pet_breed
      FROM typed WHERE {nb('customer_email')}
        AND ({nb('customer_pet_type')} OR {nb('customer_pet_name')} OR {nb('customer_pet_breed')})) p
JOIN customers c ON c.customer_email = p.customer_email
"""

DIM_SELLER_SQL = WITH_TYPED + versions_sql(SELLER, "seller_email", "seller_key")

DIM_PET_CATEGORY_SQL = WITH_TYPED + f"""
SELECT {key_sql('pet_category_name')} AS pet_category_key, pet_category_name
FROM (SELECT DISTINCT pet_category AS pet_category_name FROM typed WHERE {nb('pet_category')})
"""

DIM_PRODUCT_CATEGORY_SQL = WITH_TYPED + f"""
SELECT {key_sql('category_name', 'pet_category_key')} AS category_key, category_name, pet_category_key
FROM (SELECT DISTINCT product_category AS category_name, {PET_CATEGORY_KEY} AS pet_category_key
      FROM typed WHERE {nb('product_category')})
"""

DIM_PRODUCT_BRAND_SQL = WITH_TYPED + f"""
SELECT {key_sql('brand_name')} AS brand_key, brand_name
FROM (SELECT DISTINCT product_brand AS brand_name FROM typed WHERE {nb('product_brand')})
"""

DIM_PRODUCT_SQL = WITH_TYPED + versions_sql(PRODUCT, "product_name", "product_key")
DIM_STORE_SQL = WITH_TYPED + versions_sql(STORE, "store_name", "store_key")
DIM_SUPPLIER_SQL = WITH_TYPED + versions_sql(SUPPLIER, "supplier_name", "supplier_key")

# Admission of a typed staging row into the fact.
ADMITTED = (f"sale_date IS NOT NULL AND {nb('customer_email')} AND {nb('seller_email')} "
            f"AND {nb('product_name')} AND {nb('product_brand')} AND {nb('product_category')} "
            f"AND {nb('pet_category')} AND {nb('store_name')} AND {nb('store_country')} "
            f"AND store_city IS NOT NULL AND {nb('supplier_name')} AND supplier_email IS NOT NULL")


def _row_key(attrs) -> str:
    return key_sql(*[e for _, e in attrs])


FACT_SALES_EXACT_SQL = WITH_TYPED + f"""
SELECT id_source AS sale_id_source, {date_key_sql('sale_date')} AS date_key,
       {_row_key(CUSTOMER)} AS customer_key, {_row_key(SELLER)} AS seller_key,
       {_row_key(PRODUCT)} AS product_key, {_row_key(STORE)} AS store_key,
       {_row_key(SUPPLIER)} AS supplier_key,
       sale_quantity, product_price AS product_price_at_sale, sale_total_price
FROM typed WHERE {ADMITTED}
"""

FACT_SALES_NATURAL_SQL = WITH_TYPED + f"""
, customers AS ({versions_sql(CUSTOMER, "customer_email", "customer_key")})
, sellers AS ({versions_sql(SELLER, "seller_email", "seller_key")})
, pet_categories AS (SELECT DISTINCT pet_category AS pet_category_name, {PET_CATEGORY_KEY} AS pet_category_key
                     FROM typed WHERE {nb('pet_category')})
, categories AS (SELECT DISTINCT product_category AS category_name, {PET_CATEGORY_KEY} AS pet_category_key
                 FROM typed WHERE {nb('product_category')})
, brands AS (SELECT DISTINCT product_brand AS brand_name, {BRAND_KEY} AS brand_key
             FROM typed WHERE {nb('product_brand')})
, products AS ({versions_sql(PRODUCT, "product_name", "product_key")})
, product_names AS (
    SELECT p.product_key, p.product_name, b.brand_name, c.category_name, pc.pet_category_name
    FROM products p
    LEFT JOIN brands b ON b.brand_key = p.brand_key
    LEFT JOIN (SELECT {key_sql('category_name', 'pet_category_key')} AS category_key, category_name,
                      pet_category_key FROM categories) c ON c.category_key = p.category_key
    LEFT JOIN pet_categories pc ON pc.pet_category_key = c.pet_category_key)
, countries AS (SELECT DISTINCT c AS country_name, {key_sql('c')} AS country_key FROM (
      SELECT store_country AS c FROM typed) WHERE {nb('c')})
, stores AS ({versions_sql(STORE, "store_name", "store_key")})
, store_names AS (SELECT s.store_key, s.store_name, s.city, n.country_name FROM stores s
                  LEFT JOIN countries n ON n.country_key = s.country_key)
, suppliers AS ({versions_sql(SUPPLIER, "supplier_name", "supplier_key")})
SELECT t.id_source AS sale_id_source, {date_key_sql('t.sale_date')} AS date_key,
       cu.customer_key, se.seller_key, pr.product_key, st.store_key, su.supplier_key,
       t.sale_quantity, t.product_price AS product_price_at_sale, t.sale_total_price
FROM (SELECT * FROM typed WHERE {ADMITTED}) t
JOIN customers cu ON cu.customer_email = t.customer_email
JOIN sellers se ON se.seller_email = t.seller_email
JOIN product_names pr ON pr.product_name = t.product_name AND pr.brand_name = t.product_brand
     AND pr.category_name = t.product_category AND pr.pet_category_name = t.pet_category
JOIN store_names st ON st.store_name = t.store_name AND st.city = t.store_city
     AND st.country_name = t.store_country
JOIN suppliers su ON su.supplier_name = t.supplier_name AND su.supplier_email = t.supplier_email
"""

FACT_REJECTED_SALES_SQL = WITH_TYPED + f"""
SELECT staging_id, CASE
    WHEN sale_date IS NULL THEN 'date'
    WHEN NOT {nb('customer_email')} THEN 'customer'
    WHEN NOT {nb('seller_email')} THEN 'seller'
    WHEN NOT ({nb('product_name')} AND {nb('product_brand')} AND {nb('product_category')}
              AND {nb('pet_category')}) THEN 'product'
    WHEN NOT ({nb('store_name')} AND {nb('store_country')} AND store_city IS NOT NULL) THEN 'store'
    WHEN NOT ({nb('supplier_name')} AND supplier_email IS NOT NULL) THEN 'supplier'
  END AS reason
FROM typed WHERE NOT ({ADMITTED})
"""

FEED_TOP_10_REVENUE_PRODUCTS_SQL = WITH_TYPED + f"""
SELECT product_name, CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(sale_quantity) AS BIGINT) AS total_quantity_sold
FROM typed WHERE {ADMITTED}
GROUP BY product_name
ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS FIRST
LIMIT 10
"""

FACT_POLICY_COMPARISON_SQL = f"""
WITH e AS ({FACT_SALES_EXACT_SQL}), n AS ({FACT_SALES_NATURAL_SQL}),
ea AS (SELECT CAST(count(*) AS BIGINT) AS r, CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS v FROM e),
na AS (SELECT CAST(count(*) AS BIGINT) AS r, CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS v FROM n)
SELECT ea.r AS exact_rows, na.r AS natural_rows, ea.v AS exact_revenue, na.v AS natural_revenue,
       CASE WHEN ea.v <> 0 THEN 100.0 * CAST(na.v - ea.v AS DOUBLE) / CAST(ea.v AS DOUBLE) END
         AS overstatement_pct
FROM ea, na
"""
