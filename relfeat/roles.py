"""Column roles and the sentinels that stand in for missing values.

A column's role decides how it is cleaned, aggregated and encoded.  Roles are bound
explicitly per table; the name prefix is only a convenience for tables that follow
the ``n_`` / ``c_`` / ``t_`` / ``m_`` naming convention.
"""

from __future__ import annotations

NUM = "num"
CAT = "cat"
TIME = "time"
MULTI_CAT = "multi_cat"
OTHER = "other"

# Name prefixes of the four roles, in the order they are checked.
ROLE_PREFIXES = (("n_", NUM), ("c_", CAT), ("t_", TIME), ("m_", MULTI_CAT))

# Values that replace nulls, per role: numbers -1, categories and multi-categories
# the text "0", times the epoch start (1970-01-01 00:00:00 UTC).
NUM_SENTINEL = -1.0
CAT_SENTINEL = "0"
MULTI_CAT_SENTINEL = "0"
TIME_SENTINEL_MICROS = 0

# Separator of the ids inside a multi-category value.
MULTI_CAT_DELIMITER = ","


def role_of(column_name: str) -> str:
    """Role implied by a column name's prefix, or ``other``."""
    for prefix, role in ROLE_PREFIXES:
        if column_name.startswith(prefix):
            return role
    return OTHER


def columns_with_role(columns, role: str) -> list[str]:
    return [c for c in columns if role_of(c) == role]
