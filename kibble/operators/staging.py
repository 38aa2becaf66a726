"""Typing of the staging table (text columns to 14 typed columns) and its profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.functions.blanks import is_blank
from kibble.operators.audits import repeated_rows
from kibble.functions.parsing import parse_date_mdy, parse_decimal, parse_int
from kibble.schema import FEED_COLUMNS, TYPED_COLUMNS


def typed_expression(kind: str, source: str):
    if kind == "int":
        return parse_int(source)
    if kind == "money":
        return parse_decimal(source, 10, 2)
    if kind == "rating":
        return parse_decimal(source, 3, 1)
    if kind == "date":
        return parse_date_mdy(source)
    raise ValueError(f"unknown column kind {kind!r}")


def type_staging(staging: DataFrame) -> DataFrame:
    """Adds the 14 typed columns to every staging row; no row is dropped.

    One projection of native expressions, so Catalyst prunes the typed columns
    a consumer does not use and the parsers stay inside whole-stage codegen.
    """
    return staging.withColumns(
        {name: typed_expression(kind, src) for name, (src, kind) in TYPED_COLUMNS.items()}
    )


def staging_typed(staging: DataFrame) -> DataFrame:
    """staging_id and the 14 typed columns, one row per staging row."""
    return type_staging(staging).select("staging_id", *TYPED_COLUMNS)


def typing_failures_by_column(staging: DataFrame) -> DataFrame:
    """Per typed column: how many source values are missing, unparsable or parsed.

    One scan with 42 conditional counts (combined map-side), then an unpivot of
    the single result row to 14 rows.
    """
    typed = type_staging(staging)
    aggs = []
    for name, (src, _) in TYPED_COLUMNS.items():
        missing = is_blank(src)
        parsed = F.col(name).isNotNull()
        aggs += [
            F.count(F.when(missing, 1)).alias(f"{name}__missing"),
            F.count(F.when(~missing & ~parsed, 1)).alias(f"{name}__unparsable"),
            F.count(F.when(parsed, 1)).alias(f"{name}__parsed"),
        ]
    wide = typed.agg(*aggs)
    rows = ", ".join(
        f"'{n}', `{n}__missing`, `{n}__unparsable`, `{n}__parsed`" for n in TYPED_COLUMNS
    )
    return wide.selectExpr(
        f"stack({len(TYPED_COLUMNS)}, {rows}) AS (column_name, missing, unparsable, parsed)"
    )


def redelivered_records(staging: DataFrame) -> DataFrame:
    """Records delivered more than once: equal on all 50 feed columns, NULLs equal.

    One row per repeated record with how often it occurs and its first load
    id; the extra copies are what a deduplicating load would drop. Only row
    hashes are shuffled for the unique records (see ``audits.repeated_rows``),
    and copies are combined map-side, so a record repeated many times never
    gathers its copies in one task.
    """
    return repeated_rows(staging, FEED_COLUMNS, F.min("staging_id").alias("first_staging_id"))
