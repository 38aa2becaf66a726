"""What customers did over time: dated versions of their attributes, cohorts and segments.

A customer is one email, compared exactly. Sales are first summed by customer key (combined map-side),
so a customer with a tenth of all sales is a few rows per task before anything is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibble.functions.blanks import blank_to_null, not_blank
from kibble.operators.dimensions import customer_attributes, row_key
from kibble.operators.running import with_totals_before
from kibble.schema import MONEY_SUM
from kibble.sources.tables import written

SCORES = 5

_ATTRIBUTES = ["customer_key", "first_name", "last_name", "age", "customer_country", "postal_code"]


def customer_history(typed: DataFrame) -> DataFrame:
    """Periods in which a customer's attributes stayed the same, from the typed staging rows.

    The latest load of a sale date gives that day's attributes, however late it arrived. A period
    starts on the first sale date with attributes that differ from those of the sale date before, and
    lasts until the next one starts; the last has no end. NULLs are equal, and an empty country counts
    as NULL. ``customer_key`` is the key of that version in the customer dimension. Rows without an
    email or a sale date have no place in the history.
    """
    row = F.struct(
        "staging_id", row_key(customer_attributes()).alias("customer_key"),
        F.col("customer_first_name").alias("first_name"), F.col("customer_last_name").alias("last_name"),
        F.col("customer_age").alias("age"), blank_to_null("customer_country").alias("customer_country"),
        F.col("customer_postal_code").alias("postal_code"))
    days = (typed.where(not_blank("customer_email") & F.col("sale_date").isNotNull())
            .groupBy("customer_email", "sale_date").agg(F.max(row).alias("latest"))
            .select("customer_email", "sale_date", *[F.col(f"latest.{c}").alias(c) for c in _ATTRIBUTES]))
    by_day = Window.partitionBy("customer_email").orderBy("sale_date")  # at most a row per calendar day
    version = F.struct(*_ATTRIBUTES)
    starts = days.withColumn("same", version.eqNullSafe(F.lag(version).over(by_day))).where("not same")
    return starts.select(
        "customer_key", "customer_email", *_ATTRIBUTES[1:], F.col("sale_date").alias("valid_from"),
        F.date_sub(F.lead("sale_date").over(by_day), 1).alias("valid_to"))


def _dated_sales(wh) -> DataFrame:
    return wh["fact_sales"].select("customer_key", "date_key", "sale_total_price").join(
        wh["dim_date"].select("date_key", "full_date"), "date_key")


def customer_cohort_retention(wh) -> DataFrame:
    """Per month of first purchase: how many of its customers bought in each later month, and for how much.

    Months in which nobody of a cohort bought have no row.
    """
    month = F.trunc("full_date", "month").alias("month")
    by_key = _dated_sales(wh).groupBy("customer_key", month).agg(F.sum("sale_total_price").alias("revenue"))
    months = (by_key.join(wh["dim_customer"].select("customer_key", "customer_email"), "customer_key")
              .groupBy("customer_email", "month").agg(F.sum("revenue").alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_email"))  # at most a row per calendar month
    since = F.months_between("month", "cohort_month").cast("int")
    active = (months.withColumn("cohort_month", first)
              .groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count("*").alias("active_customers"), F.sum("revenue").cast(MONEY_SUM).alias("revenue")))
    # Every customer of a cohort bought in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue")


def score_limits(customers: DataFrame, values: dict[str, Column]) -> dict[str, dict[int, object]]:
    """For each value the lowest amount that earns each score above 1.

    A customer's score is ``1 + floor(SCORES * lower / n)``, ``lower`` of the ``n`` customers having
    a strictly lower value. Equal values are counted together first, and the running count over the
    distinct values gives ``lower``; only the limits, ``SCORES - 1`` per value, reach the driver.
    """
    amounts = [F.struct(F.lit(name).alias("value_name"), amount.cast("decimal(38,2)").alias("amount"))
               for name, amount in values.items()]
    counts = (customers.select(F.explode(F.array(*amounts)).alias("v")).select("v.*")
              .groupBy("value_name", "amount").agg(F.count("*").alias("n")))
    n = customers.count()
    ranked = with_totals_before(counts, [F.col("value_name").asc(), F.col("amount").asc_nulls_first()], ["n"])
    # Every value has n customers, so the count of all rows before, modulo n, is the count within its value.
    score = F.floor(F.lit(SCORES) * (F.col("n_before") % F.lit(n)) / F.lit(n)).cast("int") + 1
    found = (ranked.groupBy("value_name", score.alias("score")).agg(F.min("amount").alias("amount"))
             .where("score > 1").collect()) if n else []
    return {name: {r["score"]: r["amount"] for r in found if r["value_name"] == name} for name in values}


def _score(amount: Column, limits: dict[int, object]) -> Column:
    reached = [F.when(amount.cast("decimal(38,2)") >= F.lit(limits[s]), F.lit(s)) for s in sorted(limits, reverse=True)]
    return F.coalesce(*reached, F.lit(1))


def customer_segments(wh) -> DataFrame:
    """Customers scored from 1 to 5 by last purchase, number of purchases and amount spent.

    Equal values share a score. ``segment`` joins the three digits, so '555' are the best customers.
    """
    by_key = _dated_sales(wh).groupBy("customer_key").agg(
        F.max("full_date").alias("last"), F.count("*").alias("n"), F.sum("sale_total_price").alias("amount"))
    customers = written(
        by_key.join(wh["dim_customer"].select("customer_key", "customer_email"), "customer_key")
        .groupBy("customer_email").agg(F.max("last").alias("last_sale_date"), F.sum("n").alias("number_of_sales"),
                                       F.sum("amount").cast(MONEY_SUM).alias("total_purchase_amount")), "customers")
    values = {"recency_score": F.unix_date("last_sale_date"), "frequency_score": F.col("number_of_sales"),
              "monetary_score": F.col("total_purchase_amount")}
    limits = score_limits(customers, values)
    scored = customers.withColumns({name: _score(amount, limits[name]) for name, amount in values.items()})
    digits = reduce(F.concat, [F.col(name).cast("string") for name in values])
    return scored.withColumn("segment", digits)
