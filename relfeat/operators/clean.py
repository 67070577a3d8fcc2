"""Cleaning: sentinel filling, model-type casts and removal of uninformative columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relfeat import roles
from relfeat.functions import scalars


def _role_map(df: DataFrame, role_map: dict[str, str] | None) -> dict[str, str]:
    return role_map if role_map is not None else {c: roles.role_of(c) for c in df.columns}


def fill_missing(df: DataFrame, role_map: dict[str, str] | None = None) -> DataFrame:
    """Replace nulls with each role's sentinel in one projection.

    Numbers: null and NaN become -1.  Categories and multi-categories: the text "0".
    Times: 1970-01-01 00:00:00 UTC.  Columns of role ``other`` are left alone.
    """
    rm = _role_map(df, role_map)
    out = []
    for c in df.columns:
        role = rm.get(c, roles.OTHER)
        if role == roles.NUM:
            out.append(scalars.fill_num(c).alias(c))
        elif role == roles.CAT:
            out.append(F.coalesce(F.col(c), F.lit(roles.CAT_SENTINEL)).alias(c))
        elif role == roles.MULTI_CAT:
            out.append(F.coalesce(F.col(c), F.lit(roles.MULTI_CAT_SENTINEL)).alias(c))
        elif role == roles.TIME:
            out.append(F.coalesce(F.col(c), F.timestamp_micros(F.lit(roles.TIME_SENTINEL_MICROS))).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def cast_features(df: DataFrame, role_map: dict[str, str] | None = None,
                  drop=("t_01",)) -> DataFrame:
    """Cast filled features to model types.

    Categories become 32-bit integers (text that is no integer, or out of range, gives
    null); numbers single floats; times single-float epoch nanoseconds.  Multi-category
    columns and the columns in ``drop`` (the main event time) are left out.
    """
    rm = _role_map(df, role_map)
    out = []
    for c in df.columns:
        role = rm.get(c, roles.OTHER)
        if c in drop or role == roles.MULTI_CAT:
            continue
        if role == roles.CAT:
            out.append(scalars.parse_int(c, bits=32).alias(c))
        elif role == roles.NUM:
            out.append(F.col(c).cast("float").alias(c))
        elif role == roles.TIME:
            out.append(scalars.epoch_nanos(c).cast("float").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def constant_columns(df: DataFrame, skip_roles=(roles.MULTI_CAT,), table_name: str = "") -> DataFrame:
    """Columns holding exactly one distinct value, null counting as a value.

    All columns are profiled in one partially aggregated pass of ``min``, ``max`` and
    ``count``: a column is constant when it is all null, or has no null and its
    minimum equals its maximum.  NaN equals NaN in Spark's ordering, so it counts as
    one value.
    """
    cols = [c for c in df.columns if roles.role_of(c) not in skip_roles]
    spark = df.sparkSession
    if not cols:
        return spark.createDataFrame([], "table_name string, column_name string")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        x = F.col(c)
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"), F.count(x).alias(f"n{i}")]
    stats = df.agg(*aggs)
    checks = []
    for i, c in enumerate(cols):
        all_null = (F.col(f"n{i}") == 0) & (F.col("rows") > 0)
        one_value = (F.col(f"n{i}") == F.col("rows")) & (F.col(f"lo{i}") == F.col(f"hi{i}"))
        checks.append(F.when(all_null | one_value, F.lit(c)))
    names = stats.select(F.explode(F.array(*checks)).alias("column_name")).where(
        F.col("column_name").isNotNull())
    return names.select(F.lit(table_name).alias("table_name"), "column_name")


def drop_constant_columns(df: DataFrame) -> DataFrame:
    """``df`` without its constant columns (one statistics pass, then a projection)."""
    constant = {r.column_name for r in constant_columns(df).collect()}
    return df.select(*[c for c in df.columns if c not in constant])


def numeric_ranges(df: DataFrame, columns, table_name: str = "", tolerance: float = 1e-6) -> DataFrame:
    """Range of each numeric column over values that are neither null nor NaN, and a keep flag."""
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], "table_name string, column_name string, value_range double, keep boolean")
    aggs = []
    for i, c in enumerate(columns):
        x = scalars.nan_to_null(F.col(c).cast("double"))
        aggs.append((F.max(x) - F.min(x)).alias(f"r{i}"))
    stats = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"r{i}").alias("value_range"))
                     for i, c in enumerate(columns)])
    out = stats.select(F.inline(rows))
    return out.select(F.lit(table_name).alias("table_name"), "column_name", "value_range",
                      F.coalesce(F.col("value_range") > F.lit(tolerance), F.lit(False)).alias("keep"))


def drop_low_range_columns(df: DataFrame, columns, tolerance: float = 1e-6) -> DataFrame:
    ranges = numeric_ranges(df, columns, tolerance=tolerance).where(~F.col("keep")).collect()
    low = {r.column_name for r in ranges}
    return df.select(*[c for c in df.columns if c not in low])


def union_all(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
