"""Feature selection: scoring columns and pairwise products by ANOVA F against the label."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relfeat.functions import scalars


def cross_candidates(columns) -> list[tuple[str, list[str]]]:
    """Each column alone, then each product of two columns ``i <= j``, with its name."""
    out = [(c, [c]) for c in columns]
    for i, a in enumerate(columns):
        for b in columns[i:]:
            out.append((f"{a}*{b}", [a, b]))
    return out


def candidate_values(df: DataFrame, candidates, id_col: str, keep=()) -> DataFrame:
    """Long form ``(id, candidate, value)`` of the filled columns and their products."""
    filled = {c: scalars.fill_num(c) for _, cols in candidates for c in cols}
    entries = []
    for name, cols in candidates:
        v = filled[cols[0]] if len(cols) == 1 else filled[cols[0]] * filled[cols[1]]
        entries.append(F.struct(F.lit(name).alias("candidate"), v.cast("double").alias("value")))
    return df.select(id_col, *keep, F.inline(F.array(*entries)))


def anova_f(long: DataFrame, label: str = "label", group: str = "candidate") -> DataFrame:
    """``(candidate, f_score)``: between-class over within-class mean squares; undefined scores dropped.

    Per candidate and class, count, mean and population variance are taken in one
    partially aggregated group-by; the F statistic follows from those moments.
    """
    per_class = long.groupBy(group, label).agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mu"),
                                               F.var_pop("value").alias("vp"))
    moments = per_class.groupBy(group).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("g"),
        (F.sum(F.col("n") * F.col("mu")) / F.sum("n")).alias("mu_all"),
        F.collect_list(F.struct("n", "mu", "vp")).alias("cls"))
    between = F.aggregate("cls", F.lit(0.0), lambda acc, c: acc + c["n"] * (c["mu"] - F.col("mu_all")) ** 2)
    within = F.aggregate("cls", F.lit(0.0), lambda acc, c: acc + c["n"] * c["vp"])
    f = F.try_divide(F.try_divide(between, F.col("g") - 1), F.try_divide(within, F.col("n") - F.col("g")))
    out = moments.select(group, f.alias("f_score"))
    return out.where(F.col("f_score").isNotNull() & ~F.isnan("f_score"))


def top_k_crosses(labelled: DataFrame, columns, k: int = 5, id_col: str = "imp_id", label: str = "label") -> DataFrame:
    """The ``k`` candidates with the highest F (ties by name), ranked from 1."""
    long = candidate_values(labelled, cross_candidates(columns), id_col, keep=[label])
    scores = anova_f(long, label)
    top = scores.orderBy(F.col("f_score").desc(), F.col("candidate").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("f_score").desc(), F.col("candidate").asc()))
    return top.select(rank.cast("int").alias("rank"), "candidate", "f_score")


def apply_crosses(rows: DataFrame, chosen: list[str], columns, id_col: str = "imp_id") -> DataFrame:
    """Values of the ``chosen`` candidates for new rows, in long form ``(id, candidate, value)``."""
    known = dict(cross_candidates(columns))
    cands = [(c, known[c]) for c in chosen]
    if not cands:
        return rows.sparkSession.createDataFrame([], f"{id_col} bigint, candidate string, value double")
    return candidate_values(rows, cands, id_col)
