"""Encoding, scaling and feature-selection jobs over the impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relfeat.operators import encoders, selection
from relfeat.sources import tables as src

IMP_CATS = ["c_01", "c_02", "c_03", "c_04"]
IMP_NUMS = ["n_1", "n_2", "n_3"]


def _imp(spark: SparkSession, base: str) -> DataFrame:
    return src.read_table(spark, base, "impressions")


def _split(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("split") == name)


def ordinal_encode(spark: SparkSession, base: str) -> DataFrame:
    """Each category of every impression replaced by its rank among the column's sorted values."""
    encoded, _ = encoders.ordinal_encode(_imp(spark, base), IMP_CATS)
    return encoded


def _rank_sql(c: str, source: str = "impressions") -> str:
    return (f"LEFT JOIN (SELECT v, (row_number() OVER (ORDER BY v) - 1)::INTEGER AS code FROM "
            f"(SELECT DISTINCT coalesce({c}, '0') AS v FROM {source})) r_{c} ON r_{c}.v = coalesce(i.{c}, '0')")


ORDINAL_ENCODE_SQL = f"""
SELECT i.imp_id, {', '.join(f'r_{c}.code AS {c}' for c in IMP_CATS)}
FROM impressions i
{chr(10).join(_rank_sql(c) for c in IMP_CATS)}
"""


def one_hot_encode(spark: SparkSession, base: str) -> DataFrame:
    """Slot and device of each impression as side-by-side one-hot blocks (positions set, block size)."""
    imp = _imp(spark, base)
    levels = encoders.level_table(imp, ["c_03", "c_04"])
    return encoders.one_hot_indices(imp, levels, ["c_03", "c_04"])


def _one_hot_sql(rows: str, fit_rows: str) -> str:
    return f"""
WITH l3 AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::INTEGER AS code
            FROM (SELECT DISTINCT coalesce(c_03, '0') AS v FROM {fit_rows})),
     l4 AS (SELECT v, (row_number() OVER (ORDER BY v) - 1)::INTEGER AS code
            FROM (SELECT DISTINCT coalesce(c_04, '0') AS v FROM {fit_rows})),
     n3 AS (SELECT count(*)::INTEGER AS n FROM l3)
SELECT i.imp_id,
       list_sort(list_filter([l3.code, l4.code + (SELECT n FROM n3)], lambda x: x IS NOT NULL)) AS indices,
       ((SELECT n FROM n3) + (SELECT count(*) FROM l4))::INTEGER AS size
FROM {rows} i LEFT JOIN l3 ON l3.v = coalesce(i.c_03, '0') LEFT JOIN l4 ON l4.v = coalesce(i.c_04, '0')
"""


ONE_HOT_ENCODE_SQL = _one_hot_sql("impressions", "impressions")


def one_hot_apply(spark: SparkSession, base: str, unseen: str = "ignore") -> DataFrame:
    """Test impressions one-hot encoded with slot and device levels fitted on train impressions."""
    imp = _imp(spark, base)
    levels = encoders.level_table(_split(imp, "train"), ["c_03", "c_04"])
    return encoders.one_hot_indices(_split(imp, "test"), levels, ["c_03", "c_04"], unseen=unseen)


ONE_HOT_APPLY_SQL = _one_hot_sql("(SELECT * FROM impressions WHERE split = 'test')",
                                 "(SELECT * FROM impressions WHERE split = 'train')")


def prune_unscored_levels(spark: SparkSession, base: str) -> DataFrame:
    """Device levels of train rows that also occur in test rows, renumbered in text order."""
    imp = _imp(spark, base).select("split", F.coalesce("c_04", F.lit("0")).alias("c_04"))
    train = _split(imp, "train").select("c_04").distinct()
    test = _split(imp, "test").select("c_04").distinct()
    levels = train.join(test, "c_04", "left_semi")
    from relfeat.operators import ordering
    return ordering.add_position(levels, ["c_04"], "idx").select("c_04", F.col("idx").cast("int"))


PRUNE_UNSCORED_LEVELS_SQL = """
SELECT v AS c_04, (row_number() OVER (ORDER BY v) - 1)::INTEGER AS idx FROM (
  SELECT DISTINCT coalesce(c_04, '0') AS v FROM impressions WHERE split = 'train'
  INTERSECT SELECT DISTINCT coalesce(c_04, '0') FROM impressions WHERE split = 'test')
"""


def multi_hot_encode(spark: SparkSession, base: str) -> DataFrame:
    """Interest tokens of each impression as ascending indices into the sorted vocabulary of all tokens."""
    imp = _imp(spark, base)
    vocab = encoders.vocabulary(encoders.token_pairs(imp))
    return encoders.multi_hot_indices(imp, vocab)


def _multi_hot_sql(rows: str, fit_rows: str) -> str:
    return f"""
WITH v AS (SELECT t, (row_number() OVER (ORDER BY t) - 1)::INTEGER AS idx FROM (
             SELECT DISTINCT unnest(string_split(coalesce(m_1, '0'), ',')) AS t FROM {fit_rows})),
     p AS (SELECT DISTINCT imp_id, unnest(string_split(coalesce(m_1, '0'), ',')) AS t FROM {rows}),
     g AS (SELECT imp_id, list_sort(list(v.idx)) AS indices FROM p JOIN v USING (t) GROUP BY imp_id)
SELECT i.imp_id, coalesce(g.indices, []::INTEGER[]) AS indices, (SELECT count(*) FROM v)::INTEGER AS vocab_size
FROM {rows} i LEFT JOIN g USING (imp_id)
"""


MULTI_HOT_ENCODE_SQL = _multi_hot_sql("impressions", "impressions")


def multi_hot_apply(spark: SparkSession, base: str) -> DataFrame:
    """Test impressions multi-hot encoded with the train vocabulary; unseen tokens ignored."""
    imp = _imp(spark, base)
    vocab = encoders.vocabulary(encoders.token_pairs(_split(imp, "train")))
    return encoders.multi_hot_indices(_split(imp, "test"), vocab)


MULTI_HOT_APPLY_SQL = _multi_hot_sql("(SELECT * FROM impressions WHERE split = 'test')",
                                     "(SELECT * FROM impressions WHERE split = 'train')")


def tfidf_top_terms(spark: SparkSession, base: str, max_features: int = 100) -> DataFrame:
    """TF-IDF weights of the most frequent interest terms per impression, L2-normalised, long form."""
    return encoders.tfidf_top_terms(_imp(spark, base), max_features=max_features)


TFIDF_TOP_TERMS_SQL = """
WITH terms AS (SELECT imp_id, unnest(regexp_extract_all(lower(coalesce(m_1, '0')), '[\\p{L}\\p{N}_]{2,}')) AS term
               FROM impressions),
tf AS (SELECT imp_id, term, count(*) AS tf FROM terms GROUP BY ALL),
st AS (SELECT term, sum(tf) AS total, count(*) AS df FROM tf GROUP BY term),
vocab AS (SELECT term, ln((1 + (SELECT count(*) FROM impressions)) / (1.0 + df)) + 1 AS idf
          FROM st ORDER BY total DESC, term LIMIT 100),
w AS (SELECT imp_id, term, tf * idf AS w FROM tf JOIN vocab USING (term))
SELECT imp_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY imp_id)) AS weight FROM w
"""


def z_score(spark: SparkSession, base: str) -> DataFrame:
    """Numeric impression columns standardised where their maximum exceeds one."""
    return encoders.z_score(_imp(spark, base), IMP_NUMS)


def _present(c: str) -> str:
    return f"(CASE WHEN NOT isnan({c}) THEN {c} END)"


Z_SCORE_SQL = f"""
WITH s AS (SELECT {', '.join(f'avg({_present(c)}) AS m_{c}, stddev_samp({_present(c)}) AS s_{c}, max({_present(c)}) AS x_{c}'
                             for c in IMP_NUMS)} FROM impressions)
SELECT imp_id, {', '.join(f'''CASE WHEN x_{c} > 1 THEN CASE WHEN s_{c} > 0 THEN ({_present(c)} - m_{c}) / s_{c} END
                               ELSE {_present(c)} END AS {c}''' for c in IMP_NUMS)}
FROM impressions, s
"""


def min_max_scale(spark: SparkSession, base: str) -> DataFrame:
    """Filled numeric impression columns scaled to [0, 1]; a constant column gives null."""
    return encoders.min_max_scale(_imp(spark, base), IMP_NUMS)


def _filled(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR isnan({c}) THEN -1.0 ELSE {c} END)"


MIN_MAX_SCALE_SQL = f"""
WITH s AS (SELECT {', '.join(f'min({_filled(c)}) AS lo_{c}, max({_filled(c)}) AS hi_{c}' for c in IMP_NUMS)} FROM impressions)
SELECT imp_id, {', '.join(f'CASE WHEN hi_{c} > lo_{c} THEN ({_filled(c)} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}'
                          for c in IMP_NUMS)}
FROM impressions, s
"""


def polynomial_features(spark: SparkSession, base: str) -> DataFrame:
    """Values, squares and pairwise products of the filled numeric impression columns."""
    return encoders.polynomial_features(_imp(spark, base), IMP_NUMS)


POLYNOMIAL_FEATURES_SQL = f"""
SELECT imp_id, {', '.join(f'{_filled(c)} AS {c}' for c in IMP_NUMS)},
       {', '.join(f'{_filled(c)} * {_filled(c)} AS {c}_sq' for c in IMP_NUMS)},
       {_filled('n_1')} * {_filled('n_2')} AS n_1_x_n_2, {_filled('n_1')} * {_filled('n_3')} AS n_1_x_n_3,
       {_filled('n_2')} * {_filled('n_3')} AS n_2_x_n_3
FROM impressions
"""


def _labelled(spark, base) -> DataFrame:
    return src.labelled_train(_imp(spark, base), src.read_table(spark, base, "impression_labels"), IMP_NUMS)


def top_k_crosses(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The numeric columns and pairwise products that best separate the label classes (ANOVA F)."""
    return selection.top_k_crosses(_labelled(spark, base), IMP_NUMS, k)


def apply_crosses(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Values of the selected columns and products for every test impression."""
    chosen = [r.candidate for r in top_k_crosses(spark, base, k).orderBy("rank").collect()]
    return selection.apply_crosses(_split(_imp(spark, base), "test"), chosen, IMP_NUMS)


_CANDIDATES_SQL = """
SELECT imp_id, label, candidate, value FROM (
  SELECT imp_id, label, f1 AS "n_1", f2 AS "n_2", f3 AS "n_3", f1 * f1 AS "n_1*n_1", f1 * f2 AS "n_1*n_2",
         f1 * f3 AS "n_1*n_3", f2 * f2 AS "n_2*n_2", f2 * f3 AS "n_2*n_3", f3 * f3 AS "n_3*n_3"
  FROM (SELECT imp_id, label, {f1} AS f1, {f2} AS f2, {f3} AS f3 FROM {rows}))
UNPIVOT (value FOR candidate IN ("n_1", "n_2", "n_3", "n_1*n_1", "n_1*n_2", "n_1*n_3", "n_2*n_2", "n_2*n_3", "n_3*n_3"))
"""

_LABELLED_SQL = """(SELECT i.*, l.label FROM impressions i
  JOIN (SELECT DISTINCT imp_id, label FROM impression_labels) l USING (imp_id) WHERE i.split = 'train')"""

_TOPK_SQL = f"""
WITH long AS ({_CANDIDATES_SQL.format(f1=_filled('n_1'), f2=_filled('n_2'), f3=_filled('n_3'), rows=_LABELLED_SQL)}),
cls AS (SELECT candidate, label, count(*) AS n, avg(value) AS mu, var_pop(value) AS vp FROM long GROUP BY ALL),
mom AS (SELECT candidate, sum(n) AS n, count(*) AS g, sum(n * mu) / sum(n) AS mu_all FROM cls GROUP BY candidate),
f AS (SELECT c.candidate,
        (sum(c.n * (c.mu - m.mu_all) ^ 2) / (max(m.g) - 1)) / (sum(c.n * c.vp) / (max(m.n) - max(m.g))) AS f_score
      FROM cls c JOIN mom m USING (candidate) GROUP BY c.candidate HAVING max(m.g) > 1 AND sum(c.n * c.vp) > 0)
SELECT (row_number() OVER (ORDER BY f_score DESC, candidate))::INTEGER AS rank, candidate, f_score
FROM f WHERE NOT isnan(f_score) ORDER BY f_score DESC, candidate LIMIT 5
"""
TOP_K_CROSSES_SQL = _TOPK_SQL

APPLY_CROSSES_SQL = f"""
WITH top AS ({_TOPK_SQL}),
long AS ({_CANDIDATES_SQL.format(f1=_filled('n_1'), f2=_filled('n_2'), f3=_filled('n_3'),
                                 rows="(SELECT *, NULL AS label FROM impressions WHERE split = 'test')")})
SELECT imp_id, candidate, value FROM long WHERE candidate IN (SELECT candidate FROM top)
"""
