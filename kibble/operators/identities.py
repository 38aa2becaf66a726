"""Which customers are the same person, and which have stopped buying."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.functions.blanks import folded
from kibble.functions.parsing import parse_date_mdy
from kibble.operators.components import connected_components
from kibble.operators.skew import balanced_join
from kibble.sources.tables import written

#: What an inactive customer's rows lose altogether.
PERSONAL = ["customer_first_name", "customer_last_name", "customer_age_text", "customer_postal_code", "customer_pet_name"]


def customer_identities(staging: DataFrame) -> DataFrame:
    """``person_email`` of every distinct ``customer_email``: the first email of the same person.

    Emails belong to one person if they differ only in A-Z case and surrounding spaces, or if both occur
    with the same full name, postal code and country, none of them blank; and so do all that are joined
    by a chain of such links. Rows without an email have no place here.

    The emails of one name are linked to the smallest of them only, so a name that very many share adds
    a link per email.
    """
    name = [folded(c) for c in ("customer_first_name", "customer_last_name", "customer_postal_code", "customer_country")]
    complete = F.when(~F.exists(F.array(*name), F.isnull), F.struct(*name))
    seen = written(staging.select("customer_email", folded("customer_email").alias("a"), complete.alias("name"))
                   .where("a is not null").distinct(), "identities")
    named = seen.where("name is not null").select("a", "name").distinct()
    links = named.join(named.groupBy("name").agg(F.min("a").alias("b")), "name").select("a", "b")
    people = connected_components(links).withColumnRenamed("node", "a")
    emails = seen.select("customer_email", "a").distinct().join(people, "a", "left").select(
        "customer_email", F.coalesce("component", "a").alias("person"))
    first = emails.groupBy("person").agg(F.min("customer_email").alias("person_email"))
    return emails.join(first, "person").select("customer_email", "person_email")


def anonymized(staging: DataFrame, cutoff: datetime.date, secret: str) -> DataFrame:
    """Staging rows without the personal data of customers whose last dated sale was before ``cutoff``.

    Emails that differ only in A-Z case and surrounding spaces are one customer. All rows of an inactive
    customer lose the ``PERSONAL`` columns, and their email becomes a pseudonym: the same for equal
    emails, and only to be computed by who knows ``secret``. Customers without any dated sale, rows
    without an email and all other columns stay as they are.

    A customer with a large share of the rows is spread over many tasks, and so are rows without an email.
    """
    # An email of spaces is not empty, so it is a customer's too.
    customer = F.when(F.col("customer_email") != "", F.coalesce(folded("customer_email"), F.lit("")))
    inactive = (staging.select(customer.alias("_customer"), parse_date_mdy("sale_date_text").alias("sold"))
                .where("_customer is not null").groupBy("_customer").agg(F.max("sold").alias("last"))
                .where(F.col("last") < F.lit(cutoff)).select("_customer", F.lit(True).alias("_inactive")))
    gone = F.col("_inactive").isNotNull()
    pseudonym = F.concat(F.lit("anonymous-"), F.sha2(F.concat(F.lit(secret), "customer_email"), 256))
    changed = {c: F.when(~gone, F.col(c)) for c in PERSONAL}
    changed["customer_email"] = F.when(gone, pseudonym).otherwise(F.col("customer_email"))
    # Folded emails hold no capitals, so a key of this form is nobody's.
    nobody = F.concat(F.lit("N"), "staging_id")
    marked = balanced_join(staging.withColumn("_customer", F.coalesce(customer, nobody)), inactive, ["_customer"], "left")
    return marked.select(*[changed[c].alias(c) if c in changed else c for c in staging.columns])
