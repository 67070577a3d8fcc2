"""Group-by and whole-table aggregates: statistics, counts, frequency tables and profiles.

Every aggregate here is expressed with built-in functions, so Spark computes it with
a partial (map-side) aggregation before the shuffle; a hot key costs one small
partial row per task, not a skewed partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relfeat import roles
from relfeat.functions import scalars


def distinct_actions(actions: DataFrame) -> DataFrame:
    """Actions with re-delivered copies removed; copies share ``action_id`` and all columns."""
    return actions.dropDuplicates(["action_id"])


def numeric_stats(x) -> list:
    """Mean, sample standard deviation and sum of a numeric column, named after it."""
    name = x
    c = F.col(x)
    return [F.avg(c).alias(f"{name}_mean"), F.stddev_samp(c).alias(f"{name}_std"),
            F.sum(c).alias(f"{name}_sum")]


def category_stats(x, with_count: bool = True) -> list:
    """Count, mean, sum and sample variance of a category column read as integers."""
    v = scalars.parse_int(x).cast("double")
    out = [F.count(v).alias(f"{x}_count")] if with_count else []
    return out + [F.avg(v).alias(f"{x}_mean"), F.sum(v).alias(f"{x}_sum"),
                  F.var_samp(v).alias(f"{x}_var")]


def numeric_group_stats(df: DataFrame, key: str, columns) -> DataFrame:
    """Per non-null ``key``: mean, sample std and sum of each numeric column, nulls skipped."""
    aggs = [a for c in columns for a in numeric_stats(c)]
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def category_group_stats(df: DataFrame, key: str, columns) -> DataFrame:
    """Per ``key``: count, mean, sum and sample variance of each category's integer ids."""
    aggs = [a for c in columns for a in category_stats(c)]
    return df.groupBy(key).agg(*aggs)


def group_distinct_count(df: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Per non-null ``key``: distinct non-null values of each column (``{output: column}``)."""
    aggs = [F.count_distinct(F.col(c)).alias(out) for out, c in columns.items()]
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def approx_group_distinct(df: DataFrame, key: str, column: str, out: str, rsd: float = 0.01) -> DataFrame:
    """Per non-null ``key``: HyperLogLog++ estimate of the distinct non-null ``column`` values."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.approx_count_distinct(column, rsd).alias(out)))


def group_collect_nonzero(df: DataFrame, key: str, value: str, order=("t_01", "action_id"),
                          out: str = "amounts") -> DataFrame:
    """Per non-null ``key``: the non-null, non-zero ``value``s in ``order``, duplicates kept.

    Only the qualifying values are collected (with their sort keys), so each group's
    buffer holds its non-zero entries and nothing else; the list is sorted once per
    group by the JVM.
    """
    v = F.col(value)
    keep = v.isNotNull() & (v != 0) & ~F.isnan(v)
    entry = F.when(keep, F.struct(*[F.col(o) for o in order], v.alias("v")))
    grouped = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_list(entry).alias("_e"))
    return grouped.select(key, F.transform(F.array_sort("_e"), lambda e: e["v"]).alias(out))


def value_counts(df: DataFrame, column: str, count_name: str | None = None) -> DataFrame:
    """Rows per value of a category column, null counted as the value "0"."""
    v = F.coalesce(F.col(column), F.lit(roles.CAT_SENTINEL))
    return df.groupBy(v.alias(column)).agg(F.count(F.lit(1)).alias(count_name or f"{column}_cnt"))


def column_counts(df: DataFrame, columns) -> DataFrame:
    """``(column_name, value, cnt)``: rows per value of every column, in one pass; null counts as the value "0"."""
    held = df.select(*[F.coalesce(F.col(c), F.lit(roles.CAT_SENTINEL)).alias(c) for c in columns])
    return held.unpivot([], list(columns), "column_name", "value").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))


def frequency_apply(df: DataFrame, count_tables: dict[str, DataFrame], id_col: str = "imp_id") -> DataFrame:
    """Look up stored counts for new rows; a value never counted gives null."""
    cols = list(count_tables)
    out = df.select(id_col, *[F.coalesce(F.col(c), F.lit(roles.CAT_SENTINEL)).alias(c) for c in cols])
    for c in cols:
        out = out.join(count_tables[c], c, "left")
    return out.select(id_col, *[F.col(f"{c}_cnt") for c in cols])


def class_balance(labelled: DataFrame, label: str = "label") -> DataFrame:
    """Positive and negative counts and their ratio (null without negatives)."""
    agg = labelled.agg(F.count_if(F.col(label) == 1).alias("positives"),
                       F.count_if(F.col(label) == 0).alias("negatives"))
    return agg.select("positives", "negatives",
                      F.try_divide(F.col("positives").cast("double"),
                                   F.when(F.col("negatives") > 0, F.col("negatives").cast("double"))
                                   ).alias("ratio"))


def nonzero_cell_count(df: DataFrame, num_cols, cat_cols, token_col: str) -> DataFrame:
    """Non-zero cells of the sparse design matrix of filled rows.

    Scalar cells: numbers not equal to 0 and categories whose integer reading is not 0
    (text that is no integer counts as non-zero).  Token cells: tokens of the
    multi-category column, repeats included.
    """
    scalar = [F.count_if(F.col(c) != 0) for c in num_cols]
    scalar += [F.count_if(F.coalesce(scalars.parse_int(c) != 0, F.lit(True))) for c in cat_cols]
    total = reduce(lambda a, b: a + b, scalar) if scalar else F.lit(0)
    agg = df.agg(total.cast("bigint").alias("scalar_cells"),
                 F.coalesce(F.sum(scalars.token_count(token_col)), F.lit(0)).cast("bigint").alias("token_cells"))
    return agg.select("scalar_cells", "token_cells",
                      (F.col("scalar_cells") + F.col("token_cells")).alias("cells"))


def category_domains(df: DataFrame, columns, table_name: str) -> DataFrame:
    """Distinct non-null values and null count of each category column.

    The columns are unpivoted into ``(column_name, value)`` so that one group-by
    covers all of them, instead of one distinct-count expansion per column.
    """
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], "table_name string, column_name string, n_values bigint, n_null bigint")
    long = df.select(*[F.col(c).cast("string") for c in columns]).unpivot(
        [], list(columns), "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    out = per_value.groupBy("column_name").agg(
        F.count("value").alias("n_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"))
    return out.select(F.lit(table_name).alias("table_name"), "column_name", "n_values", "n_null")


def time_range(df: DataFrame, time_col: str, scope) -> DataFrame:
    """Earliest and latest time and the span in seconds, per value of the ``scope`` column."""
    agg = df.groupBy(scope.alias("scope")).agg(F.min(time_col).alias("min_time"),
                                               F.max(time_col).alias("max_time"))
    return agg.select("scope", "min_time", "max_time",
                      scalars.seconds_between("max_time", "min_time").alias("span_seconds"))


def top_keys_by_count(df: DataFrame, key: str, k: int, count_name: str) -> DataFrame:
    """The ``k`` keys with most rows, ties by key ascending, ranked from 1.

    The ordering is a bounded top-k (each task keeps ``k`` rows), so only ``k`` rows
    per task reach the final ranking.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.col(count_name).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(count_name).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, count_name)


def group_quantiles(df: DataFrame, key: str, value: str, probs=(0.5, 0.9, 0.99),
                    names=("p50", "p90", "p99"), accuracy: int = 10_000) -> DataFrame:
    """Per non-null key: exact count and approximate quantiles of the present values.

    ``percentile_approx`` keeps a mergeable sketch per group, so hot keys are
    combined map-side; the rank error is at most ``1 / accuracy`` of the count.
    """
    v = scalars.nan_to_null(value)
    base = df.where(F.col(key).isNotNull()).select(key, v.alias("_v")).where(F.col("_v").isNotNull())
    agg = base.groupBy(key).agg(F.count("_v").alias("n"),
                                F.percentile_approx("_v", list(probs), accuracy).alias("_q"))
    return agg.select(key, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
