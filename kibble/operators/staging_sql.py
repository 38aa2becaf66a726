"""DuckDB reference SQL for staging typing, over a view named ``pet_sale_staging``.

Written independently of the Spark expressions (regular-expression guard,
then DuckDB's own casts and date parser), so the two can check each other.
"""

from __future__ import annotations

from kibble.schema import STAGING_COLUMNS, TYPED_COLUMNS

INT_RE = "[+-]?[0-9]+"
DECIMAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
MDY_RE = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"


def int_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '{INT_RE}') THEN TRY_CAST(trim({c}) AS INTEGER) END"


def decimal_sql(c: str, p: int, s: int) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '{DECIMAL_RE}') "
            f"THEN TRY_CAST(trim({c}) AS DECIMAL({p},{s})) END")


def date_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '{MDY_RE}') "
            f"AND CAST(split_part(trim({c}), '/', 3) AS INTEGER) >= 1 "
            f"THEN CAST(try_strptime(trim({c}), '%m/%d/%Y') AS DATE) END")


def not_blank_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '')"


def _typed(kind: str, src: str) -> str:
    return {"int": lambda: int_sql(src), "money": lambda: decimal_sql(src, 10, 2),
            "rating": lambda: decimal_sql(src, 3, 1), "date": lambda: date_sql(src)}[kind]()


# Every staging column plus the 14 typed columns.
TYPED_STAGING_SQL = (
    "SELECT " + ", ".join(STAGING_COLUMNS) + ", "
    + ", ".join(f"{_typed(kind, src)} AS {name}" for name, (src, kind) in TYPED_COLUMNS.items())
    + " FROM pet_sale_staging"
)

STAGING_TYPED_SQL = (
    f"WITH typed AS ({TYPED_STAGING_SQL}) SELECT staging_id, "
    + ", ".join(TYPED_COLUMNS) + " FROM typed"
)

TYPING_FAILURES_BY_COLUMN_SQL = (
    f"WITH typed AS ({TYPED_STAGING_SQL}) "
    + " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE NOT {not_blank_sql(src)}) AS BIGINT) AS missing, "
        f"CAST(count(*) FILTER (WHERE {not_blank_sql(src)} AND {name} IS NULL) AS BIGINT) AS unparsable, "
        f"CAST(count({name}) AS BIGINT) AS parsed FROM typed"
        for name, (src, _) in TYPED_COLUMNS.items()
    )
)
