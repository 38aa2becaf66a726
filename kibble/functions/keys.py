"""Deterministic surrogate keys.

A dimension row's key is a hash of the row's own attribute values, so the key
is the same on every run, on any partitioning, and can be computed from a sale
row without looking the dimension up. Each value is encoded as
``<byte length>:<text>`` (NULL as ``~``) and the parts are joined with ``|``;
the length prefix keeps ``('a', NULL)`` and ``(NULL, 'a')`` apart. The first 15
hex digits of the MD5 of that string (60 bits) become a non-negative bigint.
With 60 bits two rows of a large dimension can share a key. ``row_check`` holds 60 further bits, which tell
such rows apart, and within ``moved_keys`` every row that had to give way gets its other key, in the
dimension and in all that refer to it.

``key_sql`` writes the same expression in DuckDB SQL, for the reference
queries that check these jobs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _encode(c: str | Column) -> Column:
    s = _col(c).cast(T.StringType())
    return F.coalesce(F.concat(F.octet_length(s).cast(T.StringType()), F.lit(":"), s), F.lit("~"))


#: Hex digits of a key.
KEY_DIGITS = 15

#: (key, row check) of a row whose key another row has -> the key it gets instead.
_moves: ContextVar[Mapping[tuple[int, int], int]] = ContextVar("moved_keys", default={})


@contextmanager
def moved_keys(moves: Mapping[tuple[int, int], int]) -> Iterator[None]:
    """Within this block ``surrogate_key`` gives the rows named in ``moves`` their other keys."""
    token = _moves.set(moves)
    try:
        yield
    finally:
        _moves.reset(token)


def other_key(key: int, check: int, attempt: int) -> int:
    """The key for a row that has to give way, the same on every run."""
    return int(hashlib.md5(f"{key}:{check}:{attempt}".encode()).hexdigest()[:15], 16)


def _digest(cols: tuple[str | Column, ...]) -> Column:
    return F.md5(F.concat_ws("|", *[_encode(c) for c in cols]))


def _number(digits: Column) -> Column:
    return F.conv(digits, 16, 10).cast(T.LongType())


def surrogate_key(*cols: str | Column) -> Column:
    """60-bit hash key of the given values, NULLs and empty strings kept distinct."""
    key = _number(F.substring(_digest(cols), 1, KEY_DIGITS))
    others = [F.when((key == F.lit(old)) & (row_check(*cols) == F.lit(check)), F.lit(new))
              for (old, check), new in _moves.get().items()]
    return F.coalesce(*others, key) if others else key


def row_check(*cols: str | Column) -> Column:
    """60 bits of the same hash that are not in the key."""
    return _number(F.substring(_digest(cols), 17, 15))


def date_key(c: str | Column) -> Column:
    """yyyymmdd as a bigint: readable, unique per date, NULL for a NULL date."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast(T.LongType())


def key_sql(*exprs: str) -> str:
    """The DuckDB form of ``surrogate_key`` over SQL expressions."""
    parts = [
        f"coalesce(CAST(strlen(CAST({e} AS VARCHAR)) AS VARCHAR) || ':' || CAST({e} AS VARCHAR), '~')"
        for e in exprs
    ]
    return f"CAST(('0x' || substr(md5(concat_ws('|', {', '.join(parts)})), 1, 15)) AS BIGINT)"


def date_key_sql(e: str) -> str:
    """The DuckDB form of ``date_key``."""
    return f"CAST(year({e}) * 10000 + month({e}) * 100 + day({e}) AS BIGINT)"
