"""Scalar column functions: token lists, integer readings of ids, epoch times, hashing.

All of them are built from ``pyspark.sql.functions`` so that they stay inside
whole-stage code generation.  Time functions work on absolute instants and never
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from relfeat import roles

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# A base-10 integer with optional sign, surrounded by optional white space.
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(c) -> Column:
    """Multi-category text to its token list: split at every comma, null gives ``["0"]``."""
    return F.split(F.coalesce(col(c), F.lit(roles.MULTI_CAT_SENTINEL)), roles.MULTI_CAT_DELIMITER, -1)


def parse_int(c, bits: int = 64) -> Column:
    """Text read as a base-10 integer after trimming white space; null when it is not one.

    ``bits`` is 32 or 64; values outside the range give null.
    """
    text = col(c).cast("string")
    target = "int" if bits == 32 else "bigint"
    return F.when(text.rlike(_INTEGER_TEXT), F.trim(text).try_cast(target))


def first_token(c) -> Column:
    """First token of a multi-category value as an integer; null when it is not one."""
    return parse_int(F.element_at(split_tokens(c), 1))


def token_count(c) -> Column:
    return F.size(split_tokens(c))


def epoch_micros(c) -> Column:
    return F.unix_micros(col(c))


def epoch_nanos(c) -> Column:
    return F.unix_micros(col(c)) * F.lit(1000)


def epoch_seconds_floor(c) -> Column:
    return F.floor(F.unix_micros(col(c)) / F.lit(MICROS_PER_SECOND)).cast("bigint")


def hour_bucket(c) -> Column:
    """Whole hours since 1970-01-01 UTC, rounded down."""
    return F.floor(F.unix_micros(col(c)) / F.lit(MICROS_PER_HOUR)).cast("bigint")


def time_bucket(c, width_micros: int) -> Column:
    return F.floor(F.unix_micros(col(c)) / F.lit(width_micros)).cast("bigint")


def utc_date(c) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(later, earlier) -> Column:
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def seeded_hash(seed: int, *cols) -> Column:
    """A non-negative 63-bit hash of ``cols`` under ``seed``.

    It depends only on the values, never on row order or partitioning, so samples
    drawn by hash rank are repeatable.
    """
    return F.xxhash64(F.lit(int(seed)), *[col(c) for c in cols]).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def nan_to_null(c) -> Column:
    x = col(c)
    return F.when(~F.isnan(x), x)


def fill_num(c) -> Column:
    """Number with null and NaN replaced by the numeric sentinel."""
    x = col(c)
    return F.when(x.isNull() | F.isnan(x), F.lit(roles.NUM_SENTINEL)).otherwise(x)
