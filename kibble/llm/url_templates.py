"""Accept or reject web addresses by host rules and by what is known of similar paths.

Rules decide the addresses that they match. For all others, each host's paths form a tree. A place in
the tree with more than ``MAX_BRANCHES`` different segments is a variable, such as an article number,
and becomes a wildcard. Sibling branches whose share of good pages doesn't differ significantly are
merged; one without labelled pages shares the evidence of its siblings, or else of its host. A template
is rejected if its smoothed share of good pages among labelled ones is low.

NULL addresses and those without ``://`` have an empty host and path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibble.llm.scratch import stored
from kibble.llm.text import lower_ascii

MAX_BRANCHES = 16
#: Levels of the tree; all that lies deeper counts as one variable part.
DEPTH = 4
#: Standard errors by which a branch must differ from its siblings to stand alone.
DIFFERENCE = 2.0
#: Labelled pages that the overall share of good pages weighs as much as.
PRIOR_PAGES = 5.0
MIN_PURITY = 0.5


@dataclass(frozen=True)
class UrlRule:
    """Decides every address on ``host`` or a subdomain whose path starts with ``path``."""

    allow: bool
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, its A to Z lower-cased, and path, up to a query or fragment."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return (lower_ascii(F.coalesce(F.regexp_extract(url, parts, 1), F.lit(""))),
            F.coalesce(F.regexp_extract(url, parts, 2), F.lit("")))


def matching_rule(rules: list[UrlRule], host: Column, path: Column, value) -> Column:
    """``value`` of the longest rule that fits, NULL if none does."""
    found = F.when(F.lit(False), F.lit(value(rules[0])))
    for rule in sorted(rules, key=lambda r: -len(r.name)):
        on_host = (host == rule.host) | host.endswith(f".{rule.host}")
        found = found.when(on_host & path.startswith(rule.path), F.lit(value(rule)))
    return found


def path_templates(paths: DataFrame) -> DataFrame:
    """Add ``template`` to rows of ``host`` and ``path``; equal paths should come once.

    Each level needs the level before twice, so every level is written: otherwise the plan would
    double with each.
    """
    rows = stored(paths.withColumn("parts", F.filter(F.split("path", "/"), lambda part: part != "")).withColumn(
        "template", F.lit("")), "path-templates")
    for level in range(DEPTH):
        part = F.get("parts", F.lit(level))
        ways = rows.groupBy("host", "template").agg(F.approx_count_distinct(part).alias("ways"))
        rows = stored(rows.join(ways, ["host", "template"]).withColumn("template", F.when(part.isNull(), F.col(
            "template")).otherwise(F.concat("template", F.lit("/"), F.when(
                F.col("ways") > MAX_BRANCHES, F.lit("*")).otherwise(part)))).drop("ways"), "path-templates")
    deeper = F.when(F.size("parts") > DEPTH, F.lit("/**")).otherwise(F.lit(""))
    return rows.withColumn("template", F.concat("template", deeper)).drop("parts")


def template_purity(labelled: DataFrame) -> DataFrame:
    """``host``, ``template`` and ``purity`` from ``host``, ``template``, ``good`` and ``bad`` page counts."""
    sums = labelled.groupBy("host", "template").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    total = labelled.agg(F.sum("good"), F.sum("bad")).first()
    good, bad = total[0] or 0, total[1] or 0
    overall = F.lit((good + 1) / (good + bad + 1))  # unlabelled tables reject nothing

    def share(g: str, b: str, prior: Column) -> Column:
        return (F.col(g) + PRIOR_PAGES * prior) / (F.col(g) + F.col(b) + PRIOR_PAGES)

    hosts = sums.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("bad").alias("host_bad")).select(
        "host", share("host_good", "host_bad", overall).alias("host_share"))
    # Siblings differ in their first fixed segment only.
    siblings = F.regexp_replace("template", r"^((?:/\*)*)/(?!\*)[^/]+", "$1/*")
    branches = sums.withColumn("siblings", siblings)
    pools = branches.groupBy("host", "siblings").agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
    joined = branches.join(pools.join(hosts, "host"), ["host", "siblings"]).withColumn(
        "pool", share("all_good", "all_bad", F.col("host_share")))
    n = F.col("good") + F.col("bad")
    error = F.sqrt(F.col("pool") * (1 - F.col("pool")) / F.greatest(n, F.lit(1)))
    # Nothing sets a branch without labelled pages apart from its siblings.
    differs = (n > 0) & (F.abs(F.col("good") / F.greatest(n, F.lit(1)) - F.col("pool")) > DIFFERENCE * error)
    joined = joined.withColumn("alone", differs)
    merged = joined.where(~F.col("alone")).groupBy("host", "siblings").agg(
        F.sum("good").alias("like_good"), F.sum("bad").alias("like_bad"))
    # If every labelled sibling stands alone, all of them together are the evidence for the others.
    purity = F.when(F.col("alone"), share("good", "bad", F.col("host_share"))).when(
        F.col("like_good") + F.col("like_bad") > 0, share("like_good", "like_bad", F.col("host_share"))).otherwise(
        F.col("pool"))
    return joined.join(merged, ["host", "siblings"], "left").select("host", "template", purity.alias("purity"))


def judge_urls(pages: DataFrame, rules: list[UrlRule], page_id: str = "page_id", url: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` of each row.

    Pages that a rule decides are the labelled examples: allowed ones are good, blocked ones bad.
    ``rule`` is NULL where the tree decides.
    """
    host, path = host_and_path(F.col(url))
    rows = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    allowed = matching_rule(rules, F.col("host"), F.col("path"), lambda r: r.allow)
    counts = rows.groupBy("host", "path").agg(F.count("*").alias("n"))
    known = path_templates(counts).withColumn("good", F.when(allowed, F.col("n")).otherwise(0)).withColumn(
        "bad", F.when(~allowed, F.col("n")).otherwise(0))
    judged = known.join(template_purity(known), ["host", "template"]).select("host", "path", "template", "purity")
    verdict = F.coalesce(allowed, F.col("purity") >= MIN_PURITY)
    return rows.join(judged, ["host", "path"]).select(
        "page_id", "host", "path",
        matching_rule(rules, F.col("host"), F.col("path"), lambda r: r.name).alias("rule"),
        F.when(verdict, F.lit("allow")).otherwise(F.lit("block")).alias("verdict"), "template", "purity")
