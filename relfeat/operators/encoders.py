"""Encoders and scalers: rank codes, one-hot and multi-hot indices, TF-IDF, scaling.

Vocabularies and level tables are DataFrames ranked with ``ordering.add_position``,
so no domain is collected to the driver; only sizes and column statistics (a few
numbers) are.  Encoded rows are produced by joins against those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relfeat import roles
from relfeat.functions import scalars
from relfeat.operators import ordering


def _filled(c):
    return F.coalesce(F.col(c), F.lit(roles.CAT_SENTINEL))


def level_table(df: DataFrame, columns, name: str = "code") -> DataFrame:
    """``(column_name, value, code)``: each column's distinct values ranked in binary text order.

    Null counts as "0".  All columns are ranked in one distributed numbering of
    ``(column_name, value)``; a column's codes start at 0.
    """
    long = df.select(*[_filled(c).alias(c) for c in columns]).unpivot([], list(columns), "column_name", "value")
    distinct = long.distinct()
    pos = ordering.add_position(distinct, ["column_name", "value"], "_pos")
    first = pos.groupBy("column_name").agg(F.min("_pos").alias("_first"))
    return pos.join(F.broadcast(first), "column_name").select(
        "column_name", "value", (F.col("_pos") - F.col("_first")).cast("int").alias(name))


def apply_levels(df: DataFrame, levels: DataFrame, columns, id_col: str = "imp_id", name: str = "code") -> DataFrame:
    """Replace each column by its code from ``levels``; unseen values give null."""
    out = df.select(id_col, *[_filled(c).alias(c) for c in columns])
    for c in columns:
        lv = levels.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col(name).alias(f"_{c}"))
        out = out.join(lv, c, "left").drop(c).withColumnRenamed(f"_{c}", c)
    return out.select(id_col, *columns)


def ordinal_encode(df: DataFrame, columns, id_col: str = "imp_id"):
    """Each category replaced by its 0-based rank among the column's sorted distinct values.

    Returns ``(encoded, levels)``.
    """
    levels = level_table(df, columns)
    return apply_levels(df, levels, columns, id_col), levels


def level_sizes(levels: DataFrame) -> dict[str, int]:
    return {r.column_name: int(r.n) for r in levels.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}


def one_hot_indices(df: DataFrame, levels: DataFrame, columns, id_col: str = "imp_id", unseen: str = "ignore"):
    """Side-by-side one-hot blocks: ``indices`` set per row (ascending) and the total ``size``.

    Block ``i`` starts after the levels of the earlier columns.  With
    ``unseen="error"`` a value missing from ``levels`` fails the job.
    """
    sizes = level_sizes(levels)
    offsets, total = {}, 0
    for c in columns:
        offsets[c] = total
        total += sizes.get(c, 0)
    coded = apply_levels(df, levels, columns, id_col)
    if unseen == "error":
        missing = coded.where(F.greatest(*[F.col(c).isNull() for c in columns])).limit(1).count()
        if missing:
            raise ValueError("a value was not seen when the levels were fitted")
    idx = [F.col(c) + F.lit(offsets[c]) for c in columns]
    present = F.filter(F.array(*idx), lambda x: x.isNotNull())
    return coded.select(id_col, F.array_sort(present).cast("array<int>").alias("indices"),
                        F.lit(total).cast("int").alias("size"))


def token_pairs(df: DataFrame, column: str = "m_1", id_col: str = "imp_id") -> DataFrame:
    """``(id, token)`` for each distinct token of each row; null text gives the token "0"."""
    return df.select(id_col, F.explode(F.array_distinct(scalars.split_tokens(column))).alias("token"))


def vocabulary(pairs: DataFrame) -> DataFrame:
    """``(token, index)``: distinct tokens in binary text order, numbered from 0."""
    distinct = pairs.select("token").distinct()
    return ordering.add_position(distinct, ["token"], "index").select(
        "token", F.col("index").cast("int").alias("index"))


def multi_hot_indices(rows: DataFrame, vocab: DataFrame, column: str = "m_1", id_col: str = "imp_id") -> DataFrame:
    """Per row: the ascending vocabulary indices of its distinct tokens; unknown tokens are ignored."""
    size = vocab.count()
    hits = token_pairs(rows, column, id_col).join(vocab, "token")
    grouped = hits.groupBy(id_col).agg(F.array_sort(F.collect_list("index")).alias("indices"))
    out = rows.select(id_col).join(grouped, id_col, "left")
    return out.select(id_col, F.coalesce("indices", F.array().cast("array<int>")).alias("indices"),
                      F.lit(size).cast("int").alias("vocab_size"))


# Terms of TF-IDF: maximal runs of two or more letters or digits of any script, or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tfidf_top_terms(rows: DataFrame, column: str = "m_1", id_col: str = "imp_id", max_features: int = 100) -> DataFrame:
    """Long-form TF-IDF over the ``max_features`` most frequent terms, L2-normalised per row.

    ``idf = ln((1 + n) / (1 + df)) + 1``; raw counts as term frequency; vocabulary
    ties broken by term.  The vocabulary is a bounded top-k, broadcast by construction.
    """
    text = F.lower(F.coalesce(F.col(column), F.lit(roles.MULTI_CAT_SENTINEL)))
    terms = rows.select(id_col, F.explode(F.regexp_extract_all(text, F.lit(f"({TERM_PATTERN})"), 1)).alias("term"))
    tf = terms.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))
    stats = tf.groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
    vocab = stats.orderBy(F.col("total").desc(), F.col("term").asc()).limit(max_features)
    n_docs = rows.count()
    idf = F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + 1.0
    weighted = tf.join(F.broadcast(vocab.select("term", idf.alias("idf"))), "term").withColumn(
        "_w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(id_col)))
    return weighted.select(id_col, "term", (F.col("_w") / norm).alias("weight"))


def column_stats(df: DataFrame, columns, values) -> dict:
    """One aggregate pass; ``values`` maps a stat name to a function of the column."""
    aggs = [fn(scalars.nan_to_null(c)).alias(f"{c}__{name}") for c in columns for name, fn in values.items()]
    row = df.agg(*aggs).first().asDict()
    return {c: {name: row[f"{c}__{name}"] for name in values} for c in columns}


def z_score(df: DataFrame, columns, id_col: str = "imp_id") -> DataFrame:
    """Standardise the columns whose maximum exceeds 1; others unchanged; NaN and null stay null."""
    st = column_stats(df, columns, {"mean": F.avg, "std": F.stddev_samp, "max": F.max})
    out = []
    for c in columns:
        x = scalars.nan_to_null(c)
        s = st[c]
        if s["max"] is not None and s["max"] > 1:
            if s["std"] is None or s["std"] == 0:
                out.append(F.lit(None).cast("double").alias(c))
            else:
                out.append(((x - F.lit(s["mean"])) / F.lit(s["std"])).alias(c))
        else:
            out.append(x.alias(c))
    return df.select(id_col, *out)


def min_max_scale(df: DataFrame, columns, id_col: str = "imp_id") -> DataFrame:
    """``(x - min) / (max - min)`` of the filled columns (null and NaN as -1); constant gives null."""
    filled = df.select(id_col, *[scalars.fill_num(c).alias(c) for c in columns])
    st = column_stats(filled, columns, {"min": F.min, "max": F.max})
    out = []
    for c in columns:
        lo, hi = st[c]["min"], st[c]["max"]
        if lo is None or hi is None or hi == lo:
            out.append(F.lit(None).cast("double").alias(c))
        else:
            out.append(((F.col(c) - F.lit(lo)) / F.lit(hi - lo)).alias(c))
    return filled.select(id_col, *out)


def polynomial_features(df: DataFrame, columns, id_col: str = "imp_id") -> DataFrame:
    """Degree-1 and degree-2 terms of the filled columns: values, squares, pairwise products."""
    filled = [scalars.fill_num(c) for c in columns]
    out = [f.alias(c) for f, c in zip(filled, columns)]
    out += [(f * f).alias(f"{c}_sq") for f, c in zip(filled, columns)]
    for i in range(len(columns)):
        for j in range(i + 1, len(columns)):
            out.append((filled[i] * filled[j]).alias(f"{columns[i]}_x_{columns[j]}"))
    return df.select(id_col, *out)
