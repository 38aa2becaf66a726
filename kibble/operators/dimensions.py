"""Dimension builders: typed staging -> one snowflake dimension each.

Every dimension is the set of distinct attribute tuples that staging rows
describe (NULLs equal, text compared exactly), keyed by a hash of the tuple.
Parent keys (country, pet category, brand, category, dates) are hash
expressions over the staging row's own text, so no builder joins its parent
and the fact can compute every key without a lookup. The same expressions are
exported here for the fact builder, so dimension and fact always agree.

Deduplication runs before the key is hashed: Spark combines duplicates
map-side, so a hot customer email collapses to a few rows per task before the
shuffle, and MD5 is computed once per distinct tuple instead of once per sale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibble.functions.blanks import any_not_blank, not_blank
from kibble.functions.calendar import with_calendar
from kibble.functions.keys import date_key, surrogate_key


# ---- key expressions over a typed staging row -------------------------------------------

def country_key_of(country: str | Column) -> Column:
    """Key of a country text, NULL when blank."""
    c = F.col(country) if isinstance(country, str) else country
    return F.when(not_blank(c), surrogate_key(c))


def pet_category_key_expr() -> Column:
    return F.when(not_blank("pet_category"), surrogate_key("pet_category"))


def brand_key_expr() -> Column:
    return F.when(not_blank("product_brand"), surrogate_key("product_brand"))


def category_row_key(category: Column, pet_category_key: Column) -> Column:
    return surrogate_key(category, pet_category_key)


def product_category_key_expr() -> Column:
    """A product's category key: NULL when its category or its pet category is blank."""
    return F.when(
        not_blank("product_category") & not_blank("pet_category"),
        category_row_key(F.col("product_category"), pet_category_key_expr()),
    )


# Attribute tuples: (dimension column, expression over a typed staging row), in the
# dimension's column order. The key hashes exactly these values.
def customer_attributes() -> list[tuple[str, Column]]:
    return [
        ("customer_email", F.col("customer_email")),
        ("first_name", F.col("customer_first_name")),
        ("last_name", F.col("customer_last_name")),
        ("age", F.col("customer_age")),
        ("country_key", country_key_of("customer_country")),
        ("postal_code", F.col("customer_postal_code")),
    ]


def seller_attributes() -> list[tuple[str, Column]]:
    return [
        ("seller_email", F.col("seller_email")),
        ("first_name", F.col("seller_first_name")),
        ("last_name", F.col("seller_last_name")),
        ("country_key", country_key_of("seller_country")),
        ("postal_code", F.col("seller_postal_code")),
    ]


def product_attributes() -> list[tuple[str, Column]]:
    return [
        ("product_name", F.col("product_name")),
        ("category_key", product_category_key_expr()),
        ("brand_key", brand_key_expr()),
        ("color", F.col("product_color")),
        ("size_", F.col("product_size")),
        ("material", F.col("product_material")),
        ("weight", F.col("product_weight")),
        ("description", F.col("product_description")),
        ("rating", F.col("product_rating")),
        ("reviews", F.col("product_reviews")),
        ("release_date_key", date_key("product_release_date")),
        ("expiry_date_key", date_key("product_expiry_date")),
    ]


def store_attributes() -> list[tuple[str, Column]]:
    return [
        ("store_name", F.col("store_name")),
        ("store_email", F.col("store_email")),
        ("location_address", F.col("store_location")),
        ("city", F.col("store_city")),
        ("state", F.col("store_state")),
        ("country_key", country_key_of("store_country")),
        ("phone", F.col("store_phone")),
    ]


def supplier_attributes() -> list[tuple[str, Column]]:
    return [
        ("supplier_name", F.col("supplier_name")),
        ("supplier_email", F.col("supplier_email")),
        ("contact_person", F.col("supplier_contact")),
        ("phone", F.col("supplier_phone")),
        ("address", F.col("supplier_address")),
        ("city", F.col("supplier_city")),
        ("country_key", country_key_of("supplier_country")),
    ]


def row_key(attributes: list[tuple[str, Column]]) -> Column:
    """The dimension key of the version a staging row describes."""
    return surrogate_key(*[e for _, e in attributes])


def _keyed_distinct(rows: DataFrame, key: str) -> DataFrame:
    cols = rows.columns
    return rows.distinct().select(surrogate_key(*cols).alias(key), *cols)


# ---- builders ---------------------------------------------------------------------------

def dim_date(typed: DataFrame) -> DataFrame:
    """Distinct non-NULL sale, release and expiry dates with calendar fields."""
    dates = (
        typed.select(F.explode(F.array("sale_date", "product_release_date", "product_expiry_date"))
                     .alias("full_date"))
        .where(F.col("full_date").isNotNull())
        .distinct()
    )
    out = with_calendar(dates, "full_date").withColumn("date_key", date_key("full_date"))
    return out.select("date_key", "full_date", "day_of_week", "day_name", "day_of_month",
                      "month", "month_name", "quarter", "year")


def dim_country(typed: DataFrame) -> DataFrame:
    """Distinct non-blank country texts of customers, sellers, stores and suppliers."""
    names = (
        typed.select(F.explode(F.array("customer_country", "seller_country", "store_country",
                                       "supplier_country")).alias("country_name"))
        .where(not_blank("country_name"))
    )
    return _keyed_distinct(names, "country_key")


def _versions(typed: DataFrame, required: str, attributes, key: str) -> DataFrame:
    rows = typed.where(not_blank(required)).select(*[e.alias(n) for n, e in attributes])
    return _keyed_distinct(rows, key)


def dim_customer(typed: DataFrame) -> DataFrame:
    """One row per distinct customer tuple with a non-blank email."""
    return _versions(typed, "customer_email", customer_attributes(), "customer_key")


def dim_customer_pet(typed: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Each distinct pet description of an email, attached to every customer version of it.

    ``customers`` is the customer dimension; when omitted it is derived from
    ``typed``. Both sides are deduplicated before the join on email, so a hot
    email joins a handful of rows, not its sales.
    """
    return attach_pets(customer_pets(typed), dim_customer(typed) if customers is None else customers)


def customer_pets(typed: DataFrame) -> DataFrame:
    """Each distinct pet description of an email."""
    return (
        typed.where(not_blank("customer_email")
                    & any_not_blank("customer_pet_type", "customer_pet_name", "customer_pet_breed"))
        .select("customer_email", "customer_pet_type", "customer_pet_name", "customer_pet_breed")
        .distinct()
    )


def attach_pets(pets: DataFrame, customers: DataFrame) -> DataFrame:
    """``pets`` with the key of every customer version of their email instead of the email."""
    return (
        pets.join(customers.select("customer_email", "customer_key"), "customer_email", "inner")
        .select("customer_key", "customer_pet_type", "customer_pet_name", "customer_pet_breed")
    )


def dim_seller(typed: DataFrame) -> DataFrame:
    """One row per distinct seller tuple with a non-blank seller email."""
    return _versions(typed, "seller_email", seller_attributes(), "seller_key")


def dim_pet_category(typed: DataFrame) -> DataFrame:
    """Distinct non-blank pet categories."""
    names = typed.where(not_blank("pet_category")).select(
        F.col("pet_category").alias("pet_category_name"))
    return _keyed_distinct(names, "pet_category_key")


def dim_product_category(typed: DataFrame) -> DataFrame:
    """Distinct (category name, pet category key) for rows with a non-blank category."""
    rows = typed.where(not_blank("product_category")).select(
        F.col("product_category").alias("category_name"),
        pet_category_key_expr().alias("pet_category_key"),
    )
    return _keyed_distinct(rows, "category_key")


def dim_product_brand(typed: DataFrame) -> DataFrame:
    """Distinct non-blank brands."""
    names = typed.where(not_blank("product_brand")).select(F.col("product_brand").alias("brand_name"))
    return _keyed_distinct(names, "brand_key")


def dim_product(typed: DataFrame) -> DataFrame:
    """One row per distinct resolved product tuple with a non-blank name."""
    return _versions(typed, "product_name", product_attributes(), "product_key")


def dim_store(typed: DataFrame) -> DataFrame:
    """One row per distinct store tuple with a non-blank store name."""
    return _versions(typed, "store_name", store_attributes(), "store_key")


def dim_supplier(typed: DataFrame) -> DataFrame:
    """One row per distinct supplier tuple with a non-blank supplier name."""
    return _versions(typed, "supplier_name", supplier_attributes(), "supplier_key")


BUILDERS = {
    "dim_date": dim_date,
    "dim_country": dim_country,
    "dim_customer": dim_customer,
    "dim_customer_pet": dim_customer_pet,
    "dim_seller": dim_seller,
    "dim_pet_category": dim_pet_category,
    "dim_product_category": dim_product_category,
    "dim_product_brand": dim_product_brand,
    "dim_product": dim_product,
    "dim_store": dim_store,
    "dim_supplier": dim_supplier,
}

__all__ = ["BUILDERS"] + list(BUILDERS)
