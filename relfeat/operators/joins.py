"""Key-equality joins of a parent table with a related child table.

Every join keeps each parent row.  A to-many child is first aggregated to one row per
key (partial aggregation makes hot keys cheap), then left-joined, so the join never
multiplies parent rows.  Spark chooses broadcast or sort-merge per join from measured
sizes (adaptive execution); no side is broadcast on trust.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relfeat import roles
from relfeat.functions import scalars
from relfeat.operators import aggregates as agg


def prefixed(df: DataFrame, key: str, prefix: str, columns=None) -> DataFrame:
    """The key plus ``columns`` (default all others) renamed ``<prefix><column>``."""
    cols = columns if columns is not None else [c for c in df.columns if c != key]
    return df.select(key, *[F.col(c).alias(f"{prefix}{c}") for c in cols])


def lookup_join(parent: DataFrame, child: DataFrame, key: str, prefix: str = "", columns=None) -> DataFrame:
    """To-one left join: each parent row gets the child columns of its key, or nulls.

    The child must hold one row per key (see ``repeated_keys``); use ``one_per_key``
    first when it may not.
    """
    return parent.join(prefixed(child, key, prefix, columns), key, "left")


def one_per_key(child: DataFrame, key: str, count_name: str | None = None) -> DataFrame:
    """One row per key, all columns taken from the same row (the largest as a struct).

    Optionally adds the number of rows the key had.  This is one partially
    aggregated group-by, so a key with many rows costs one buffer per task.
    """
    others = [c for c in child.columns if c != key]
    aggs = [F.max(F.struct(*[F.col(c) for c in others])).alias("_row")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    g = child.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    out = [key] + [F.col("_row")[c].alias(c) for c in others]
    return g.select(*out, *([count_name] if count_name else []))


def repeated_keys(child: DataFrame, key: str) -> DataFrame:
    """Non-null keys held by more than one row, with their row counts."""
    return (child.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1))


def key_check(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """One row: parent rows, parent rows whose key is null or has no child, repeated child keys."""
    child_keys = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    matched = parent.select(key).join(child_keys.select(key, F.lit(1).alias("_m")), key, "left")
    p = matched.agg(F.count(F.lit(1)).alias("parent_rows"),
                    F.count_if(F.col("_m").isNull()).alias("unmatched_rows"))
    r = child_keys.agg(F.count_if(F.col("_n") > 1).alias("repeated_keys"))
    return p.withColumn("_one", F.lit(1)).join(r.withColumn("_one", F.lit(1)), "_one").drop("_one")


def _fill_keyed(df: DataFrame, key: str, columns) -> DataFrame:
    """Key and columns with role sentinels filled (numbers -1, categories "0")."""
    out = [F.coalesce(F.col(key), F.lit(roles.CAT_SENTINEL)).alias(key)]
    for c in columns:
        if roles.role_of(c) == roles.NUM:
            out.append(scalars.fill_num(c).alias(c))
        else:
            out.append(F.coalesce(F.col(c), F.lit(roles.CAT_SENTINEL)).alias(c))
    return df.select(*out)


def _filled_stats(num_cols, cat_cols) -> tuple[list, list[str]]:
    aggs = [F.count(F.lit(1)).cast("double").alias("cnt")]
    names = ["cnt"]
    for c in num_cols:
        aggs += agg.numeric_stats(c)
        names += [f"{c}_mean", f"{c}_std", f"{c}_sum"]
    for c in cat_cols:
        aggs += agg.category_stats(c, with_count=False)
        names += [f"{c}_mean", f"{c}_sum", f"{c}_var"]
    return aggs, names


def aggregate_join(parent: DataFrame, child: DataFrame, key: str, num_cols, cat_cols,
                   id_col: str = "imp_id") -> DataFrame:
    """To-many, untimed child: statistics of the child rows of each key, attached to the parent.

    Both sides are filled first (numbers -1, categories and keys "0"), so null keys
    match each other and missing numbers enter the statistics as -1.  Per key: a row
    count, mean / sample std / sum of each number and mean / sum / sample variance of
    each category's integer id.  Unmatched keys and undefined statistics give -1.
    """
    aggs, names = _filled_stats(num_cols, cat_cols)
    stats = _fill_keyed(child, key, list(num_cols) + list(cat_cols)).groupBy(key).agg(*aggs)
    p = parent.select(id_col, F.coalesce(F.col(key), F.lit(roles.CAT_SENTINEL)).alias(key))
    joined = p.join(stats, key, "left")
    return joined.select(id_col, *[F.coalesce(F.col(n), F.lit(roles.NUM_SENTINEL)).alias(n) for n in names])


def padded_aggregate_join(parent: DataFrame, child: DataFrame, key: str, num_cols, cat_cols,
                          id_col: str = "imp_id") -> DataFrame:
    """Statistics of each key's child rows plus one all-zero row per parent row of the key.

    This is the padded form used for timed child tables: parent rows enter the
    group as zeros, so counts add the parent rows and means shrink toward zero.
    Both sides are filled first; undefined statistics (one row) give -1.  The union
    is aggregated in one partially combined group-by.
    """
    cols = list(num_cols) + list(cat_cols)
    aggs, names = _filled_stats(num_cols, cat_cols)
    filled_child = _fill_keyed(child, key, cols)
    p = parent.select(id_col, F.coalesce(F.col(key), F.lit(roles.CAT_SENTINEL)).alias(key))
    zeros = p.select(key, *[(F.lit(0.0) if roles.role_of(c) == roles.NUM else F.lit("0")).alias(c)
                            for c in cols])
    stats = filled_child.unionByName(zeros).groupBy(key).agg(*aggs)
    joined = p.join(stats, key, "left")
    return joined.select(id_col, *[F.coalesce(F.col(n), F.lit(roles.NUM_SENTINEL)).alias(n) for n in names])


def null_skipping_aggregate_join(parent: DataFrame, child: DataFrame, key: str, num_cols, cat_cols,
                                 id_col: str = "imp_id") -> DataFrame:
    """Statistics of each key's child rows without filling; nulls are skipped per column.

    A null key matches nothing.  Sums and category counts are 0 for keys without
    child values; means, deviations and variances with too few values are null.
    """
    aggs, sums, counts = [], [], []
    for c in num_cols:
        aggs += agg.numeric_stats(c)
        sums.append(f"{c}_sum")
    for c in cat_cols:
        aggs += agg.category_stats(c)
        sums.append(f"{c}_sum")
        counts.append(f"{c}_count")
    stats = child.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    joined = parent.select(id_col, key).join(stats, key, "left")
    out = [id_col]
    for c in stats.columns:
        if c == key:
            continue
        if c in sums:
            out.append(F.coalesce(F.col(c), F.lit(0.0)).alias(c))
        elif c in counts:
            out.append(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def filled_stats(child: DataFrame, key: str, num_cols, cat_cols) -> tuple[DataFrame, list[str]]:
    """``key -> statistics`` of a filled to-many child, and the statistic column names."""
    aggs, names = _filled_stats(num_cols, cat_cols)
    return _fill_keyed(child, key, list(num_cols) + list(cat_cols)).groupBy(key).agg(*aggs), names


def padded_stats(parent_keys: DataFrame, child: DataFrame, key: str, num_cols, cat_cols) -> tuple[DataFrame, list[str]]:
    """``key -> statistics`` of a filled child plus one all-zero row per parent key row."""
    cols = list(num_cols) + list(cat_cols)
    aggs, names = _filled_stats(num_cols, cat_cols)
    zeros = parent_keys.select(F.coalesce(F.col(key), F.lit(roles.CAT_SENTINEL)).alias(key),
                               *[(F.lit(0.0) if roles.role_of(c) == roles.NUM else F.lit("0")).alias(c)
                                 for c in cols])
    return _fill_keyed(child, key, cols).unionByName(zeros).groupBy(key).agg(*aggs), names
