"""Quality rules: robust multivariate outliers among text statistics, per language and source.

Every text becomes a vector of transformed statistics.  For each language and source the
minimum-covariance-determinant estimate of centre and scatter is found by concentration
steps: take the rows nearest to the present centre, re-estimate from them, repeat.  Texts
whose Mahalanobis distance from their group's estimate is too large are rejected.

All steps are grouped aggregates and joins with one small row per group, so a group that
holds a third of the corpus is summed on all machines before anything is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relfeat.llm.text import bind, following, words_of
from relfeat.session import checkpoint_dir, work_path

FEATURES = ("word_length", "length", "symbols", "duplicate_lines", "repetition")
# Spread below which a difference in the statistic is of no interest, in the units of FEATURES.
# It keeps the scatter of statistics that are zero for nearly all texts from vanishing.
LEAST_SPREAD = (0.04, 0.5, 0.04, 0.1, 0.12)
# Ratio between the covariance of five normal variables and that of their nearest 75 percent.
CONSISTENCY = 1.55


def text_statistics(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(
        bind(words_of(text), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"))).alias("w"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in a 3-word window found at least twice."""
    def windows(w: Column) -> Column:
        triples = F.slice(F.arrays_zip(w.alias("a"), following(w, 1).alias("b"), following(w, 2).alias("c")),
                          1, F.greatest(F.size(w) - 2, F.lit(0)))
        return F.transform(triples, lambda t: F.xxhash64(t["a"], t["b"], t["c"]))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = bind(placed, lambda p: F.filter(p, lambda x, i: (
            F.coalesce(x["h"] == F.get(p, i - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(p, i + 1)["h"], F.lit(False)))))
        return F.size(F.array_distinct(F.flatten(F.transform(
            again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    return bind(windows(words), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h))
                .otherwise(F.lit(0))).cast("long")


def _vector(s: str) -> list[Column]:
    """The transformed statistics, in the order of FEATURES."""
    c = lambda n: F.col(f"{s}.{n}").cast("double")
    n = F.greatest(c("n_words"), F.lit(1.0))
    return [
        F.log((c("word_chars") + 1) / n),
        F.log(n),
        F.sqrt(c("n_symbols") / (c("word_chars") + 1)),
        F.sqrt(c("n_dup_lines") / (n / 10 + c("n_dup_lines"))),
        F.sqrt(c("n_repeat_words") / n),
    ]


def _whitening(moments: DataFrame) -> DataFrame:
    """Adds w{i}{j}, the inverse Cholesky factor of each group's covariance, to its moments."""
    k = range(len(FEATURES))
    out = moments
    for i in k:
        for j in range(i + 1):
            cov = (F.col(f"s{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}")) * CONSISTENCY
            rest = cov + (F.lit(LEAST_SPREAD[i] ** 2) if i == j else F.lit(0.0))
            rest = reduce(lambda a, q: a - F.col(f"l{i}{q}") * F.col(f"l{j}{q}"), range(j), rest)
            out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}"))
    for i in k:
        for j in range(i, -1, -1):
            known = reduce(lambda a, q: a + F.col(f"l{i}{q}") * F.col(f"w{q}{j}"), range(j, i), F.lit(0.0))
            out = out.withColumn(f"w{i}{j}", (F.lit(1.0) if i == j else -known) / F.col(f"l{i}{i}"))
    return out.select("g", *(f"m{i}" for i in k), *(f"w{i}{j}" for i in k for j in range(i + 1)))


def _moments() -> list[Column]:
    k = range(len(FEATURES))
    return [*(F.avg(f"x{i}").alias(f"m{i}") for i in k),
            *(F.avg(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}{j}") for i in k for j in range(i + 1))]


def _distance() -> Column:
    """Squared Mahalanobis distance of x0.. from the centre m0.. whitened by w00.."""
    k = range(len(FEATURES))
    rows = [reduce(lambda a, b: a + b, [F.col(f"w{i}{j}") * (F.col(f"x{j}") - F.col(f"m{j}")) for j in range(i + 1)])
            for i in k]
    return reduce(lambda a, b: a + b, [r * r for r in rows])


def quality_verdicts(docs: DataFrame, *, max_distance: float = 60.0, min_words: int = 50, max_repeated: int = 50,
                     coverage: float = 0.75, steps: int = 4, min_group: int = 100) -> DataFrame:
    """One row per row of ``docs``: doc_id, the text statistics, base_failed, distance and kept.

    A text fails the base rules with fewer than ``min_words`` words, or if more than
    ``max_repeated`` percent of its words lie in repeated 3-word windows.  Of the others, those
    whose squared Mahalanobis distance from their group exceeds ``max_distance`` are rejected.
    A group is a language and source with at least ``min_group`` texts that pass the base rules;
    the texts of smaller ones are estimated together over all languages and sources, and if even those
    are fewer, they are kept.

    A null text counts as empty, so it fails.  Null languages and sources are groups like any
    other.  Repeated rows are judged alike.  Other columns are neither read nor returned.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    measured = docs.select("doc_id", F.coalesce("lang", F.lit("\0")).alias("lang"),
                           F.coalesce("source", F.lit("\0")).alias("source"), text_statistics(F.col("text")).alias("t"))
    measured = measured.select(
        "doc_id", "lang", "source",
        F.struct("t.w.n_words", "t.w.word_chars", "t.n_symbols", "t.n_dup_lines", "t.w.n_repeat_words").alias("t"))
    stored = work_path(spark, "text-statistics")
    measured.write.parquet(stored)
    n, repeated = F.col("t.n_words"), F.col("t.n_repeat_words")
    rows = spark.read.parquet(stored).select(
        "*", ((n < min_words) | (100 * repeated > max_repeated * n)).alias("base_failed"),
        *(x.alias(f"x{i}") for i, x in enumerate(_vector("t"))))

    sizes = rows.filter(~F.col("base_failed")).groupBy("lang", "source").agg(F.count(F.lit(1)).alias("size"))
    groups = sizes.select("lang", "source", F.when(F.col("size") >= min_group, F.struct("lang", "source")).alias("g"))
    groups = groups.withColumn("g", F.coalesce(F.to_json("g"), F.lit("rest"))).checkpoint()
    rows = rows.join(groups, ["lang", "source"], "left")
    good = rows.filter(~F.col("base_failed"))

    # The medians and spreads of single statistics start the search. Rounding bounds what a
    # percentile has to remember, whatever the number of texts.
    k = range(len(FEATURES))
    grid = [F.round(F.col(f"x{i}") * 200) / 200 for i in k]
    start = good.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"), *(F.percentile(x, F.lit(0.5)).alias(f"m{i}") for i, x in enumerate(grid)),
        *((F.percentile(x, F.lit(0.75)) - F.percentile(x, F.lit(0.25))).alias(f"r{i}") for i, x in enumerate(grid)))
    start = start.filter(F.col("n") >= min_group).select(
        "g", *(f"m{i}" for i in k),
        *((F.col(f"m{i}") * F.col(f"m{j}") + (F.pow(F.col(f"r{i}") / 1.35, 2) if i == j else F.lit(0.0))).alias(f"s{i}{j}")
          for i in k for j in range(i + 1)))
    estimate = _whitening(start).checkpoint()
    for _ in range(steps):
        near = good.join(estimate, "g").withColumn("d", F.round(F.log2(_distance() + 1e-3) * 32))
        border = near.groupBy("g").agg(F.percentile("d", F.lit(coverage)).alias("border"))
        estimate = _whitening(near.join(border, "g").filter("d <= border").groupBy("g").agg(*_moments())).checkpoint()

    distance = F.when(~F.col("base_failed"), _distance())
    return rows.join(estimate, "g", "left").select(
        "doc_id", "t.*", "base_failed", distance.alias("distance"),
        (~F.col("base_failed") & F.coalesce(distance <= max_distance, F.lit(True))).alias("kept"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality verdict of every document."""
    return quality_verdicts(spark.read.parquet(f"{base}/documents.parquet"))
