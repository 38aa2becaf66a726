"""Column expressions shared by the text operators.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return, in every operator of this package.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL, empty and blank texts."""
    inner = F.btrim(text, F.lit(BLANKS))
    return F.when(F.coalesce(inner, F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(inner, GAP))


def word_count(text: Column) -> Column:
    """Number of words (long); 0 for NULL."""
    return F.size(words(text)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter alone."""
    return F.translate(text, UPPER, LOWER)


def byte_length(text: Column) -> Column:
    """UTF-8 bytes (long); 0 for NULL."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def free_names(taken: list[str], *names: str) -> list[str]:
    """``names``, each prefixed with underscores until no column in ``taken`` has it.

    Operators add working columns to rows that may already have columns of any name.
    """
    used = {name.lower() for name in taken}
    free = []
    for name in names:
        while name.lower() in used:
            name = f"_{name}"
        used.add(name.lower())
        free.append(name)
    return free
