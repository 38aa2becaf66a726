"""Column lists and schemas of the feed, the staging table and the warehouse.

The flat sales feed has 50 positional columns; staging adds a load id. Every
feed column is text, so typing is a separate, explicit step (see
``kibble.operators.staging``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 50 feed columns, in file order (fields bind by position, not header name).
FEED_COLUMNS = [
    "id_source",
    "customer_first_name", "customer_last_name", "customer_age_text", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed",
    "seller_first_name", "seller_last_name", "seller_email", "seller_country",
    "seller_postal_code",
    "product_name", "product_category", "product_price_text",
    "product_quantity_at_source_text",
    "sale_date_text", "sale_customer_id_text", "sale_seller_id_text", "sale_product_id_text",
    "sale_quantity_text", "sale_total_price_text",
    "store_name", "store_location", "store_city", "store_state", "store_country",
    "store_phone", "store_email",
    "pet_category", "product_weight_text", "product_color", "product_size", "product_brand",
    "product_material", "product_description", "product_rating_text", "product_reviews_text",
    "product_release_date_text", "product_expiry_date_text",
    "supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
    "supplier_address", "supplier_city", "supplier_country",
]

FEED_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FEED_COLUMNS])

STAGING_SCHEMA = T.StructType(
    [T.StructField("staging_id", T.LongType()), T.StructField("id_source", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in FEED_COLUMNS[1:]]
)

STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]

MONEY = T.DecimalType(10, 2)
RATING = T.DecimalType(3, 1)
MONEY_SUM = T.DecimalType(20, 2)

# typed column -> (source text column, kind)
TYPED_COLUMNS = {
    "customer_age": ("customer_age_text", "int"),
    "product_price": ("product_price_text", "money"),
    "product_quantity_at_source": ("product_quantity_at_source_text", "int"),
    "sale_date": ("sale_date_text", "date"),
    "sale_customer_id_val": ("sale_customer_id_text", "int"),
    "sale_seller_id_val": ("sale_seller_id_text", "int"),
    "sale_product_id_val": ("sale_product_id_text", "int"),
    "sale_quantity": ("sale_quantity_text", "int"),
    "sale_total_price": ("sale_total_price_text", "money"),
    "product_weight": ("product_weight_text", "money"),
    "product_rating": ("product_rating_text", "rating"),
    "product_reviews": ("product_reviews_text", "int"),
    "product_release_date": ("product_release_date_text", "date"),
    "product_expiry_date": ("product_expiry_date_text", "date"),
}

FACT_SCHEMA = T.StructType([
    T.StructField("sale_id_source", T.IntegerType()),
    T.StructField("date_key", T.LongType()),
    T.StructField("customer_key", T.LongType()),
    T.StructField("seller_key", T.LongType()),
    T.StructField("product_key", T.LongType()),
    T.StructField("store_key", T.LongType()),
    T.StructField("supplier_key", T.LongType()),
    T.StructField("sale_quantity", T.IntegerType()),
    T.StructField("product_price_at_sale", MONEY),
    T.StructField("sale_total_price", MONEY),
])

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# Warehouse table names, parents before children.
DIMENSION_TABLES = [
    "dim_date", "dim_country", "dim_customer", "dim_customer_pet", "dim_seller",
    "dim_pet_category", "dim_product_category", "dim_product_brand", "dim_product",
    "dim_store", "dim_supplier",
]
WAREHOUSE_TABLES = DIMENSION_TABLES + ["fact_sales"]

# The surrogate key column of each keyed dimension (the pet table has none).
DIMENSION_KEYS = {
    "dim_date": "date_key",
    "dim_country": "country_key",
    "dim_customer": "customer_key",
    "dim_seller": "seller_key",
    "dim_pet_category": "pet_category_key",
    "dim_product_category": "category_key",
    "dim_product_brand": "brand_key",
    "dim_product": "product_key",
    "dim_store": "store_key",
    "dim_supplier": "supplier_key",
}
