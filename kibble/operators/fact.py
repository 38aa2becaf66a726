"""The sales fact, its admission rules and its two lookup policies.

``exact`` (the default) links each admitted sale to the dimension versions its
own row describes. Because keys are hashes of the row's attributes, this is a
single projection over staging: no join, no shuffle, and row count and revenue
are conserved by construction.

``natural`` reproduces the original lookups, which match on fewer columns than
the dimensions are distinct on (customer and seller on email only, product on
name, brand, category and pet category, store on name, city and country,
supplier on name and email), so a sale is emitted once per combination of
matching versions. It is kept for comparison; see ``policy_comparison``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibble.functions.blanks import is_blank
from kibble.functions.keys import date_key
from kibble.operators import dimensions as D
from kibble.operators.skew import balanced_join, hot_key_sets
from kibble.schema import FACT_COLUMNS, MONEY_SUM


def admission_tests() -> list[tuple[str, Column]]:
    """(reason, failing condition) pairs; a row is admitted when none holds."""
    return [
        ("date", F.col("sale_date").isNull()),
        ("customer", is_blank("customer_email")),
        ("seller", is_blank("seller_email")),
        ("product", is_blank("product_name") | is_blank("product_brand")
         | is_blank("product_category") | is_blank("pet_category")),
        ("store", is_blank("store_name") | is_blank("store_country") | F.col("store_city").isNull()),
        ("supplier", is_blank("supplier_name") | F.col("supplier_email").isNull()),
    ]


def is_admitted() -> Column:
    ok = F.lit(True)
    for _, failing in admission_tests():
        ok = ok & ~failing
    return ok


def admitted_sales(typed: DataFrame) -> DataFrame:
    """Typed staging rows the fact keeps."""
    return typed.where(is_admitted())


def _measures() -> list[Column]:
    return [
        F.col("sale_quantity").alias("sale_quantity"),
        F.col("product_price").alias("product_price_at_sale"),
        F.col("sale_total_price").alias("sale_total_price"),
    ]


def fact_sales_exact(typed: DataFrame) -> DataFrame:
    """One fact row per admitted staging row, keyed to the versions it describes."""
    return admitted_sales(typed).select(
        F.col("id_source").alias("sale_id_source"),
        date_key("sale_date").alias("date_key"),
        D.row_key(D.customer_attributes()).alias("customer_key"),
        D.row_key(D.seller_attributes()).alias("seller_key"),
        D.row_key(D.product_attributes()).alias("product_key"),
        D.row_key(D.store_attributes()).alias("store_key"),
        D.row_key(D.supplier_attributes()).alias("supplier_key"),
        *_measures(),
    )


def fact_sales_natural(typed: DataFrame, dims: dict[str, DataFrame], balance: bool = True) -> DataFrame:
    """The original lookups: one row per admitted sale and combination of matching versions.

    ``dims`` holds dim_customer, dim_seller, dim_product, dim_store and
    dim_supplier. Parent keys on the sale side are the same hash expressions
    the dimensions use, so a product matches on (name, brand key, category
    key), which is the same as matching the four texts of an admitted row.
    Joins are equi-joins: adaptive execution broadcasts a dimension whose
    materialized size is under its threshold. Any lookup value (an email, a
    best-selling product, a large store) can hold a large share of the sales,
    so every lookup salts its hot values (``skew.balanced_join``), found for
    all five in one job, unless ``balance`` is off.
    """
    lookups = _natural_lookups(dims)
    hot = _hot_lookup_keys(typed, lookups) if balance else {}
    out = _sales_with_lookup_values(typed)
    for dim, on, key, _, _ in lookups:
        side = dim.select(*[F.col(d).alias(s) for d, s in on.items()], key)
        cols = list(on.values())
        if hot.get(key) is not None:
            out = balanced_join(out, side, cols, "inner", hot=hot[key])
        else:
            out = out.join(side, cols, "inner")
    return out.select(*FACT_COLUMNS)


def natural_matches(typed: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """``sale_total_price`` and ``matches`` of each sale that the original lookups keep.

    ``matches`` is the number of rows that ``fact_sales_natural`` has for the sale: the product of
    the versions that each lookup finds. Versions are counted per lookup value before they are
    joined, so no join adds rows.
    """
    out = _sales_with_lookup_values(typed).withColumn("matches", F.lit(1).cast("bigint"))
    for dim, on, _, _, _ in _natural_lookups(dims):
        versions = dim.groupBy(*[F.col(d).alias(s) for d, s in on.items()]).agg(
            F.count(F.lit(1)).alias("_versions"))
        out = out.join(versions, list(on.values())).withColumn(
            "matches", F.col("matches") * F.col("_versions")).drop("_versions", *on.values())
    return out.select("sale_total_price", "matches")


def _sales_with_lookup_values(typed: DataFrame) -> DataFrame:
    """Admitted sales with the values by which the original lookups find their versions."""
    return admitted_sales(typed).select(
        F.col("id_source").alias("sale_id_source"),
        date_key("sale_date").alias("date_key"),
        F.col("customer_email").alias("_customer_email"),
        F.col("seller_email").alias("_seller_email"),
        F.col("product_name").alias("_product_name"),
        D.brand_key_expr().alias("_brand_key"),
        D.product_category_key_expr().alias("_category_key"),
        F.col("store_name").alias("_store_name"),
        F.col("store_city").alias("_store_city"),
        D.country_key_of("store_country").alias("_store_country_key"),
        F.col("supplier_name").alias("_supplier_name"),
        F.col("supplier_email").alias("_supplier_email"),
        *_measures(),
    )


def _natural_lookups(dims: dict[str, DataFrame]) -> list[tuple]:
    """The five lookups, each as a tuple of: dimension, {dimension column: sale column}, key,
    {sale column: expression over staging}, and the staging columns those expressions read.
    """
    return [
        (dims["dim_customer"], {"customer_email": "_customer_email"}, "customer_key",
         {"_customer_email": F.col("customer_email")}, ["customer_email"]),
        (dims["dim_seller"], {"seller_email": "_seller_email"}, "seller_key",
         {"_seller_email": F.col("seller_email")}, ["seller_email"]),
        (dims["dim_product"], {"product_name": "_product_name", "brand_key": "_brand_key",
                               "category_key": "_category_key"}, "product_key",
         {"_product_name": F.col("product_name"), "_brand_key": D.brand_key_expr(),
          "_category_key": D.product_category_key_expr()},
         ["product_name", "product_brand", "product_category", "pet_category"]),
        (dims["dim_store"], {"store_name": "_store_name", "city": "_store_city",
                             "country_key": "_store_country_key"}, "store_key",
         {"_store_name": F.col("store_name"), "_store_city": F.col("store_city"),
          "_store_country_key": D.country_key_of("store_country")},
         ["store_name", "store_city", "store_country"]),
        (dims["dim_supplier"], {"supplier_name": "_supplier_name",
                                "supplier_email": "_supplier_email"}, "supplier_key",
         {"_supplier_name": F.col("supplier_name"), "_supplier_email": F.col("supplier_email")},
         ["supplier_name", "supplier_email"]),
    ]


def _hot_lookup_keys(typed: DataFrame, lookups) -> dict:
    """Hot lookup values per lookup, found on the raw staging text in one job.

    A lookup value is a function of a few raw columns, so hot raw tuples are
    found first (pruned columns, no hashing per row) and only those few
    tuples are turned into lookup values.
    """
    found = hot_key_sets(typed, {key: raw for _, _, key, _, raw in lookups})
    return {key: None if found[key] is None else found[key].select(
                *[e.alias(name) for name, e in exprs.items()])
            for _, _, key, exprs, _ in lookups}


def fact_rejected_sales(typed: DataFrame) -> DataFrame:
    """Staging rows the fact leaves out, with the first admission test each fails."""
    reason = None
    for name, failing in admission_tests():
        reason = F.when(failing, F.lit(name)) if reason is None else reason.when(failing, F.lit(name))
    return typed.select("staging_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def _lookup_dimensions(typed: DataFrame) -> dict[str, DataFrame]:
    return {n: D.BUILDERS[n](typed) for n in
            ("dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier")}


def fact_sales(typed: DataFrame, dims: dict[str, DataFrame] | None = None,
               lookup: str = "exact") -> DataFrame:
    if lookup == "exact":
        return fact_sales_exact(typed)
    if lookup == "natural":
        return fact_sales_natural(typed, dims or _lookup_dimensions(typed))
    raise ValueError(f"lookup must be 'exact' or 'natural', not {lookup!r}")


def top_revenue_products_from_staging(typed: DataFrame, k: int = 10) -> DataFrame:
    """The k product names with the highest revenue over the admitted sales."""
    return (
        admitted_sales(typed)
        .groupBy("product_name")
        .agg(F.sum("sale_total_price").cast(MONEY_SUM).alias("total_revenue"),
             F.sum("sale_quantity").cast("bigint").alias("total_quantity_sold"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first())
        .limit(k)
    )


def policy_comparison(typed: DataFrame, dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rows and revenue of both lookup policies, and how much ``natural`` overstates revenue."""
    def totals(df: DataFrame, policy: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum("matches"), F.lit(0)).alias("rows"),
                      F.sum(F.col("sale_total_price") * F.col("matches")).cast(MONEY_SUM).alias("revenue")
                      ).withColumn("policy", F.lit(policy))

    def pick(policy: str, measure: str) -> Column:
        return F.max(F.when(F.col("policy") == policy, F.col(measure)))

    both = (
        totals(admitted_sales(typed).withColumn("matches", F.lit(1).cast("bigint")), "exact")
        .unionByName(totals(natural_matches(typed, dims or _lookup_dimensions(typed)), "natural"))
        .agg(pick("exact", "rows").alias("exact_rows"),
             pick("natural", "rows").alias("natural_rows"),
             pick("exact", "revenue").alias("exact_revenue"),
             pick("natural", "revenue").alias("natural_revenue"))
    )
    pct = F.when(
        F.col("exact_revenue") != 0,
        F.lit(100.0) * (F.col("natural_revenue") - F.col("exact_revenue")).cast("double")
        / F.col("exact_revenue").cast("double"),
    )
    return both.select("exact_rows", "natural_rows", "exact_revenue", "natural_revenue",
                       pct.alias("overstatement_pct"))


__all__ = [
    "admission_tests", "is_admitted", "admitted_sales", "fact_sales_exact", "fact_sales_natural",
    "natural_matches", "fact_rejected_sales", "fact_sales", "top_revenue_products_from_staging", "policy_comparison",
]
