"""Chronological splits and seeded samples of exact size.

Random draws rank rows by a seeded hash of their id, so a sample depends only on
the seed and the ids, never on row order or partitioning.  Exact sizes come from
``ordering.mark_smallest_per_group``; chronological cuts from ``ordering.add_position``.
Class counts are the only values brought to the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relfeat.functions import scalars
from relfeat.operators import ordering


def class_counts(labelled: DataFrame, label: str = "label") -> tuple[int, int]:
    row = labelled.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    return int(row.p), int(row.n)


def _hashed(df: DataFrame, seed: int, id_col: str) -> DataFrame:
    return df.withColumn("_h", scalars.seeded_hash(seed, id_col))


def part_of(fraction: float, n: int) -> Fraction:
    """``fraction`` of ``n`` in exact decimal arithmetic: 0.7 of 90 is 63, not 62.99."""
    return Fraction(str(fraction)) * n


def time_order(rows: DataFrame, time_col: str = "t_01", id_col: str = "imp_id", name: str = "pos") -> DataFrame:
    """Each row with its 0-based position in ``(time, id)`` order."""
    return ordering.add_position(rows, [time_col, id_col], name)


def time_split(rows: DataFrame, fractions=(0.8, 0.7), time_col: str = "t_01", id_col: str = "imp_id",
               names=("train", "valid", "test")) -> DataFrame:
    """Chronological three-way split: ``a = floor(0.8 n)``, ``b = floor(0.7 a)``.

    The first ``b`` rows are ``train``, the next ``a - b`` ``valid``, the rest ``test``.
    """
    n = rows.count()
    a = math.floor(part_of(fractions[0], n))
    b = math.floor(part_of(fractions[1], a))
    pos = time_order(rows, time_col, id_col, "_pos")
    part = (F.when(F.col("_pos") < b, names[0]).when(F.col("_pos") < a, names[1]).otherwise(names[2]))
    return pos.withColumn("part", part).drop("_pos")


def chronological_cut(rows: DataFrame, fraction: float, time_col: str = "t_01", id_col: str = "imp_id"):
    """``(early, late, n_early)``: the first ``floor(fraction n)`` rows in time order and the rest."""
    n = rows.count()
    cut = math.floor(part_of(fraction, n))
    pos = time_order(rows, time_col, id_col, "_pos")
    return pos.where(F.col("_pos") < cut).drop("_pos"), pos.where(F.col("_pos") >= cut).drop("_pos"), cut


def random_split(rows: DataFrame, seed: int = 0, test_size: float = 0.2, id_col: str = "imp_id",
                 names=("train", "test")) -> DataFrame:
    """Unstratified seeded split with exactly ``ceil(test_size n)`` rows in ``test``."""
    n = rows.count()
    k = math.ceil(part_of(test_size, n))
    marked = ordering.mark_smallest_per_group(_hashed(rows, seed, id_col), "_h", id_col, {None: k}, None, "_t")
    return marked.withColumn("part", F.when(F.col("_t"), names[1]).otherwise(names[0])).drop("_h", "_t")


def random_n(rows: DataFrame, nrows: int, seed: int = 0, id_col: str = "imp_id") -> DataFrame:
    """``min(n, nrows)`` rows, uniform without replacement, fixed by the seed."""
    return ordering.smallest_per_group(_hashed(rows, seed, id_col), "_h", id_col, {None: nrows}).drop("_h")


def latest_n(rows: DataFrame, nrows: int, time_col: str = "t_01", id_col: str = "imp_id") -> DataFrame:
    """The ``nrows`` latest rows by ``(time, id)`` descending, or all if fewer."""
    return ordering.first_rows(rows, [F.col(time_col).desc(), F.col(id_col).desc()], nrows)


def class_sample(rows: DataFrame, quotas: dict[int, int], seed: int, label: str = "label",
                 id_col: str = "imp_id") -> DataFrame:
    """Per class, ``quotas[class]`` rows drawn uniformly without replacement by seeded hash."""
    return ordering.smallest_per_group(_hashed(rows, seed, id_col), "_h", id_col, quotas, label).drop("_h")


def downsample_quotas(p: int, n: int, ratio: float) -> dict[int, int]:
    """Rows to keep per class: the minority whole, the majority cut to ``round(ratio * minority)``.

    If ``ratio * P / N >= 1`` everything stays; a positive majority is cut only when
    the ratio is below 1.  Rounding halves to even.
    """
    if n == 0 or ratio * p / n >= 1:
        return {1: p, 0: n}
    if n > p:
        return {1: p, 0: min(n, round(ratio * p))}
    if n < p:
        return {1: min(p, round(ratio * n)), 0: n}
    return {1: p, 0: n}


def downsample_majority(rows: DataFrame, seed: int = 0, ratio: float = 1.0, label: str = "label",
                        id_col: str = "imp_id", counts: tuple[int, int] | None = None) -> DataFrame:
    """Keep every minority row and a seeded uniform sample of the majority (see ``downsample_quotas``)."""
    p, n = counts or class_counts(rows, label)
    return class_sample(rows, downsample_quotas(p, n, ratio), seed, label, id_col)


def stratified_quotas(p: int, n: int, size: int) -> dict[int, int]:
    if p + n <= size:
        return {1: p, 0: n}
    pos = math.floor(size * p / (p + n))
    return {1: pos, 0: size - pos}


def stratified_n(rows: DataFrame, size: int = 30000, seed: int = 0, label: str = "label",
                 id_col: str = "imp_id") -> DataFrame:
    """Fixed-size sample keeping the class mix: ``floor(size P / (P + N))`` positives."""
    p, n = class_counts(rows, label)
    return class_sample(rows, stratified_quotas(p, n, size), seed, label, id_col)


def ratio_capped_quotas(p: int, n: int, size: int, k: float):
    """``None`` for a uniform draw of ``size`` rows, else the per-class quotas."""
    if p + n <= size:
        return {1: p, 0: n}
    if p > 0 and n > 0 and max(p / n, n / p) < k:
        return None
    minority, majority = (1, 0) if p <= n else (0, 1)
    m = min(p if minority == 1 else n, math.floor(size / (k + 1)))
    return {minority: m, majority: size - m}


def ratio_capped_n(rows: DataFrame, size: int = 30000, k: float = 20, seed: int = 0, label: str = "label",
                   id_col: str = "imp_id") -> DataFrame:
    """Fixed-size sample: uniform under mild imbalance, else the minority capped at ``size / (k + 1)``."""
    p, n = class_counts(rows, label)
    quotas = ratio_capped_quotas(p, n, size, k)
    if quotas is None:
        return random_n(rows, size, seed, id_col)
    return class_sample(rows, quotas, seed, label, id_col)
