"""Warehouse checks and denormalized views: orphan keys, repeated rows, flat sales, flat products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.operators import reports as P
from kibble.operators.skew import balanced_join, hot_key_sets, hot_keys
from kibble.schema import FACT_COLUMNS

# dimension label -> (dimension table, key column)
FACT_REFERENCES = {
    "date": ("dim_date", "date_key"),
    "customer": ("dim_customer", "customer_key"),
    "product": ("dim_product", "product_key"),
    "store": ("dim_store", "store_key"),
    "supplier": ("dim_supplier", "supplier_key"),
}


def fact_orphan_keys(wh) -> DataFrame:
    """Per dimension: fact rows and distinct key values with no dimension row (zeros reported).

    One scan of the fact emits (dimension, key) for its five keys, aggregated
    map-side to one row per distinct key (a skewed key collapses before the
    shuffle); one join against the five dimensions' keys, tagged the same way,
    marks the orphans.
    """
    fact_keys = (wh["fact_sales"]
                 .select(F.explode(F.array(*[
                     F.struct(F.lit(label).alias("dimension"), F.col(key).alias("key"))
                     for label, (_, key) in FACT_REFERENCES.items()])).alias("r"))
                 .select("r.*")
                 .groupBy("dimension", "key").agg(F.count(F.lit(1)).alias("n")))
    known = None
    for label, (table, key) in FACT_REFERENCES.items():
        part = wh[table].select(F.lit(label).alias("dimension"), F.col(key).alias("key"),
                                F.lit(True).alias("known"))
        known = part if known is None else known.unionByName(part)
    orphan = F.col("known").isNull()
    found = (fact_keys.join(known.distinct(), ["dimension", "key"], "left")
             .groupBy("dimension")
             .agg(F.sum(F.when(orphan, F.col("n")).otherwise(0)).alias("orphan_rows"),
                  F.count(F.when(orphan, 1)).alias("orphan_keys")))
    labels = wh["fact_sales"].sparkSession.createDataFrame(
        [(label,) for label in FACT_REFERENCES], "dimension string")
    return labels.join(found, "dimension", "left").select(
        "dimension",
        F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce("orphan_keys", F.lit(0)).cast("bigint").alias("orphan_keys"))


def repeated_rows(df: DataFrame, cols: list[str], *extra) -> DataFrame:
    """Rows of ``df`` equal on ``cols`` (NULLs equal) that occur more than once, with ``occurrences``.

    Most rows are unique, so grouping the full rows would shuffle nearly all
    of them. Instead a 64-bit hash of each row is counted first (8 bytes per
    row shuffled, combined map-side), and only rows whose hash repeats are
    grouped on their real values; a hash collision only adds a candidate that
    this exact grouping then drops. A group of copies holding a large share
    of the rows is salted when its rows are picked out, and its copies are
    combined map-side before the final shuffle. ``extra`` adds aggregates.
    """
    row_hash = F.xxhash64(*cols).alias("_row_hash")
    hashed = df.select(row_hash, *df.columns)
    repeated = hashed.groupBy("_row_hash").count().where(F.col("count") > 1)
    hot = hot_keys(hashed, ["_row_hash"])
    if hot is not None:
        candidates = balanced_join(hashed, repeated.select("_row_hash"), ["_row_hash"], "left_semi",
                                   hot=hot)
    else:
        candidates = hashed.join(repeated.select("_row_hash"), "_row_hash", "left_semi")
    return (candidates.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("occurrences"), *extra)
            .where(F.col("occurrences") > 1))


def fact_repeated_rows(wh) -> DataFrame:
    """Distinct fact rows occurring at least twice (all ten columns, NULLs equal), with counts."""
    return repeated_rows(wh["fact_sales"], FACT_COLUMNS)


def product_flat(wh) -> DataFrame:
    """Product dimension expanded to its category and its release and expiry dates."""
    cats = wh["dim_product_category"].select("category_key", "category_name", "pet_category_key")
    dates = wh["dim_date"].select("date_key", "full_date")
    release = dates.select(F.col("date_key").alias("release_date_key"),
                           F.col("full_date").alias("release_date"))
    expiry = dates.select(F.col("date_key").alias("expiry_date_key"),
                          F.col("full_date").alias("expiry_date"))
    return (wh["dim_product"]
            .join(cats, "category_key", "left")
            .join(release, "release_date_key", "left")
            .join(expiry, "expiry_date_key", "left")
            .select("product_key", "product_name", "category_name", "pet_category_key",
                    "release_date", "expiry_date", "rating", "reviews"))


def sales_flat_view(wh, balance: bool = True) -> DataFrame:
    """Every fact row with the names of its date, customer, product, category, store and supplier.

    Snowflaked parents are folded into their dimension first (customer, store
    and supplier get their country name, product its category name), so the
    fact meets five left joins against dimension-sized inputs. Adaptive
    execution broadcasts those under its size threshold; each of the four
    full-row joins salts the keys holding a large share of the sales
    (``skew.balanced_join``) unless ``balance`` is off.
    """
    countries = wh["dim_country"].select("country_key", "country_name")

    def with_country(df: DataFrame, alias: str) -> DataFrame:
        return (df.join(countries, "country_key", "left")
                .withColumnRenamed("country_name", alias).drop("country_key"))

    dates = wh["dim_date"].select("date_key", "full_date")
    customers = with_country(wh["dim_customer"].select("customer_key", "customer_email", "country_key"),
                             "customer_country_name")
    cats = wh["dim_product_category"].select("category_key",
                                             F.col("category_name").alias("product_category_name"))
    products = (wh["dim_product"].select("product_key", "product_name", "category_key", "rating",
                                         "reviews")
                .join(cats, "category_key", "left").drop("category_key"))
    stores = with_country(wh["dim_store"].select("store_key", "store_name",
                                                 F.col("city").alias("store_city"), "country_key"),
                          "store_country_name")
    suppliers = with_country(wh["dim_supplier"].select("supplier_key", "supplier_name", "country_key"),
                             "supplier_country_name")
    fact = wh["fact_sales"]
    lookups = [(customers, "customer_key"), (products, "product_key"), (stores, "store_key"),
               (suppliers, "supplier_key")]
    # Any of these keys can hold a large share of the sales; their hot values (one job for all
    # four) are spread over several tasks. The date dimension is a calendar and always small.
    hot = hot_key_sets(fact, {key: [key] for _, key in lookups}) if balance else {}
    out = fact.join(dates, "date_key", "left")
    for dim, key in lookups:
        if hot.get(key) is not None:
            out = balanced_join(out, dim, [key], "left", hot=hot[key])
        else:
            out = out.join(dim, key, "left")
    return out.select(
        "sale_id_source", "full_date", "customer_email", "customer_country_name", "product_name",
        "product_category_name", "rating", "reviews", "store_name", "store_city", "store_country_name",
        "supplier_name", "supplier_country_name", "sale_quantity", "product_price_at_sale",
        "sale_total_price")


def approx_distinct_customers_by_country(wh, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customer emails with sales, per customer country.

    The sketch merges map-side, so no (country, email) pair set is shuffled;
    ``rsd`` 0.01 keeps the estimate well inside 5% of the exact count.
    """
    return (P.customer_sales(wh)
            .groupBy(F.col("country_name").alias("customer_country"))
            .agg(F.approx_count_distinct("customer_email", rsd).cast("bigint")
                 .alias("approx_customer_count")))


# Customer attributes that can change between versions of one email, in column order.
CUSTOMER_VERSION_ATTRIBUTES = ["first_name", "last_name", "age", "country_key", "postal_code"]


def customer_versions_by_email(wh) -> DataFrame:
    """Emails with more than one customer version: how many, and which attributes differ.

    An attribute differs when it takes more than one value among the email's
    versions, NULL counting as a value. One aggregation over the customer
    dimension; a hot email has only its few versions, not its sales.
    """
    attrs = CUSTOMER_VERSION_ATTRIBUTES
    per_email = (wh["dim_customer"].groupBy("customer_email")
                 .agg(F.count(F.lit(1)).alias("versions"),
                      *[F.count_distinct(F.struct(F.col(a))).alias(f"_values_{a}") for a in attrs])
                 .where(F.col("versions") > 1))
    changed = F.filter(F.array(*[F.when(F.col(f"_values_{a}") > 1, F.lit(a)) for a in attrs]),
                       lambda name: name.isNotNull())
    return per_email.select("customer_email", F.col("versions").cast("bigint").alias("versions"),
                            changed.alias("changed_attributes"))
