"""Profiling, cleaning, scalar and aggregate jobs over the ad-serving tables."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relfeat import roles
from relfeat.functions import scalars
from relfeat.operators import aggregates, clean
from relfeat.session import work_path
from relfeat.sources import tables as src

log = logging.getLogger(__name__)

IMP_CATS = ["c_01", "c_02", "c_03", "c_04"]
IMP_NUMS = ["n_1", "n_2", "n_3"]


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return src.read_table(spark, base, name)


def _actions(spark, base) -> DataFrame:
    return aggregates.distinct_actions(_read(spark, base, "user_actions"))


def load_typed_tables(spark: SparkSession, base: str) -> DataFrame:
    """Catalog of every column of the eight tables with its role and Spark type."""
    return src.load_typed_tables(spark, base)


def attach_labels(spark: SparkSession, base: str) -> DataFrame:
    """Every impression with its (deduplicated) label; null for test and unlabelled rows."""
    out = src.attach_labels(_read(spark, base, "impressions"), _read(spark, base, "impression_labels"))
    log.info("%d train impressions have no label", src.unlabelled_train_count(out))
    return out


ATTACH_LABELS_SQL = """
SELECT i.imp_id, i.split, i.t_01,
       CASE WHEN i.split = 'train' THEN l.label END::INTEGER AS label
FROM impressions i
LEFT JOIN (SELECT DISTINCT imp_id, label FROM impression_labels) l USING (imp_id)
"""


def numeric_group_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per user: mean, sample std and sum of action dwell (n_4) and amount (n_5)."""
    return aggregates.numeric_group_stats(_read(spark, base, "user_actions"), "c_01", ["n_4", "n_5"])


NUMERIC_GROUP_STATS_SQL = """
SELECT c_01, avg(n_4) AS n_4_mean, stddev_samp(n_4) AS n_4_std, sum(n_4) AS n_4_sum,
       avg(n_5) AS n_5_mean, stddev_samp(n_5) AS n_5_std, sum(n_5) AS n_5_sum
FROM user_actions WHERE c_01 IS NOT NULL GROUP BY c_01
"""

# Integer reading of category text, as used by the reference SQL.
_INT_SQL = "CASE WHEN regexp_matches({c}, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim({c}) AS BIGINT) END"


def category_group_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per ad: count, mean, sum and sample variance of the channel ids (c_12) of its spend rows."""
    return aggregates.category_group_stats(_read(spark, base, "ad_spend"), "c_02", ["c_12"])


CATEGORY_GROUP_STATS_SQL = f"""
SELECT c_02, count(v) AS c_12_count, avg(v) AS c_12_mean, sum(v)::DOUBLE AS c_12_sum,
       var_samp(v) AS c_12_var
FROM (SELECT c_02, ({_INT_SQL.format(c='c_12')})::DOUBLE AS v FROM ad_spend) GROUP BY c_02
"""


def group_distinct_count(spark: SparkSession, base: str) -> DataFrame:
    """Per user: distinct ads and distinct action types."""
    return aggregates.group_distinct_count(_read(spark, base, "user_actions"), "c_01",
                                           {"n_ads": "c_02", "n_types": "c_05"})


GROUP_DISTINCT_COUNT_SQL = """
SELECT c_01, count(DISTINCT c_02) AS n_ads, count(DISTINCT c_05) AS n_types
FROM user_actions WHERE c_01 IS NOT NULL GROUP BY c_01
"""


def approx_distinct_users_per_ad(spark: SparkSession, base: str) -> DataFrame:
    """Per ad: estimated distinct users among its impressions (HyperLogLog++, 1% error)."""
    return aggregates.approx_group_distinct(_read(spark, base, "impressions"), "c_02", "c_01", "users")


# Exact distinct users per ad, which the estimate approximates.
EXACT_DISTINCT_USERS_PER_AD_SQL = """
SELECT c_02, count(DISTINCT c_01) AS users FROM impressions WHERE c_02 IS NOT NULL GROUP BY c_02
"""


def group_collect_nonzero(spark: SparkSession, base: str) -> DataFrame:
    """Per user: non-zero action amounts in time order."""
    return aggregates.group_collect_nonzero(_actions(spark, base), "c_01", "n_5")


GROUP_COLLECT_NONZERO_SQL = """
SELECT c_01, coalesce(list(n_5 ORDER BY t_01, action_id)
                      FILTER (WHERE n_5 IS NOT NULL AND n_5 <> 0 AND NOT isnan(n_5)), []) AS amounts
FROM (SELECT DISTINCT * FROM user_actions) WHERE c_01 IS NOT NULL GROUP BY c_01
"""


def frequency_encode(spark: SparkSession, base: str) -> DataFrame:
    """Per impression: how many impressions share each of its four category values.

    The counts are stored first, one folder per column, and then looked up like any stored counts.
    """
    imp, folder = _read(spark, base, "impressions"), work_path(spark, "frequency-counts")
    aggregates.column_counts(imp, IMP_CATS).write.partitionBy("column_name").parquet(folder)
    log.info("counts of category values are kept in %s, for frequency_apply", folder)
    stored = spark.read.schema("value string, cnt bigint, column_name string").parquet(folder)
    return aggregates.frequency_apply(imp, {
        c: stored.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("cnt").alias(f"{c}_cnt")) for c in IMP_CATS})


def _count_sql(source_filter: str = "") -> str:
    parts = []
    for c in IMP_CATS:
        parts.append(f"LEFT JOIN (SELECT coalesce({c}, '0') AS v, count(*) AS {c}_cnt FROM impressions "
                     f"{source_filter} GROUP BY 1) k_{c} ON k_{c}.v = coalesce(i.{c}, '0')")
    return "\n".join(parts)


FREQUENCY_ENCODE_SQL = f"""
SELECT i.imp_id, {', '.join(f'{c}_cnt' for c in IMP_CATS)}
FROM impressions i
{_count_sql()}
"""


def frequency_apply(spark: SparkSession, base: str) -> DataFrame:
    """Per test impression: the train-only count of each of its category values (null if unseen)."""
    imp = _read(spark, base, "impressions")
    train = imp.where(F.col("split") == "train")
    tables = {c: aggregates.value_counts(train, c) for c in IMP_CATS}
    return aggregates.frequency_apply(imp.where(F.col("split") == "test"), tables)


FREQUENCY_APPLY_SQL = f"""
SELECT i.imp_id, {', '.join(f'{c}_cnt' for c in IMP_CATS)}
FROM (SELECT * FROM impressions WHERE split = 'test') i
{_count_sql("WHERE split = 'train'")}
"""

_LABELLED_SQL = """(SELECT i.*, l.label FROM impressions i
  JOIN (SELECT DISTINCT imp_id, label FROM impression_labels) l USING (imp_id) WHERE i.split = 'train')"""


def labelled_rows(spark: SparkSession, base: str, columns=("t_01",)) -> DataFrame:
    return src.labelled_train(_read(spark, base, "impressions"), _read(spark, base, "impression_labels"), columns)


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Positive and negative labelled train impressions and their ratio."""
    return aggregates.class_balance(labelled_rows(spark, base))


CLASS_BALANCE_SQL = f"""
SELECT count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives,
       CASE WHEN count(*) FILTER (WHERE label = 0) > 0 THEN
         (count(*) FILTER (WHERE label = 1))::DOUBLE / count(*) FILTER (WHERE label = 0) END AS ratio
FROM {_LABELLED_SQL}
"""


def _filled_impressions(spark, base) -> DataFrame:
    return clean.fill_missing(_read(spark, base, "impressions"))


def nonzero_cell_count(spark: SparkSession, base: str) -> DataFrame:
    """Non-zero cells of the train design matrix: scalar cells plus interest tokens."""
    train = _filled_impressions(spark, base).where(F.col("split") == "train")
    return aggregates.nonzero_cell_count(train, IMP_NUMS, IMP_CATS, "m_1")


def _nonzero_sql(rows: str) -> str:
    nums = " + ".join(f"count(*) FILTER (WHERE {c} <> 0)" for c in
                      [f"(CASE WHEN {n} IS NULL OR isnan({n}) THEN -1 ELSE {n} END)" for n in IMP_NUMS])
    cats = " + ".join(
        f"count(*) FILTER (WHERE coalesce(({_INT_SQL.format(c=f'coalesce({c}, chr(48))')}) <> 0, true))"
        for c in IMP_CATS)
    return f"""
SELECT ({nums} + {cats})::BIGINT AS scalar_cells,
       coalesce(sum(len(string_split(coalesce(m_1, '0'), ','))), 0)::BIGINT AS token_cells,
       (({nums} + {cats}) + coalesce(sum(len(string_split(coalesce(m_1, '0'), ','))), 0))::BIGINT AS cells
FROM {rows}
"""


NONZERO_CELL_COUNT_SQL = _nonzero_sql("(SELECT * FROM impressions WHERE split = 'train')")


def top_users_by_actions(spark: SparkSession, base: str) -> DataFrame:
    """The 20 users with the most distinct actions, ties by user id text."""
    return aggregates.top_keys_by_count(_actions(spark, base), "c_01", 20, "n_actions")


TOP_USERS_BY_ACTIONS_SQL = """
SELECT (row_number() OVER (ORDER BY n_actions DESC, c_01))::INTEGER AS rank, c_01, n_actions
FROM (SELECT c_01, count(*) AS n_actions FROM (SELECT DISTINCT * FROM user_actions)
      WHERE c_01 IS NOT NULL GROUP BY c_01)
ORDER BY n_actions DESC, c_01 LIMIT 20
"""


def latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per slot: count and approximate median, 90th and 99th percentile of serving latency."""
    return aggregates.group_quantiles(_read(spark, base, "impressions"), "c_03", "n_3")


def fill_missing(spark: SparkSession, base: str) -> DataFrame:
    """Impressions with every null replaced by its role's sentinel."""
    return _filled_impressions(spark, base)


FILL_MISSING_SQL = """
SELECT imp_id, t_01, split, coalesce(c_01, '0') AS c_01, coalesce(c_02, '0') AS c_02,
       coalesce(c_03, '0') AS c_03, coalesce(c_04, '0') AS c_04,
       CASE WHEN n_1 IS NULL OR isnan(n_1) THEN -1.0 ELSE n_1 END AS n_1,
       CASE WHEN n_2 IS NULL OR isnan(n_2) THEN -1.0 ELSE n_2 END AS n_2,
       CASE WHEN n_3 IS NULL OR isnan(n_3) THEN -1.0 ELSE n_3 END AS n_3,
       coalesce(m_1, '0') AS m_1, coalesce(t_02, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS t_02
FROM impressions
"""


def cast_features(spark: SparkSession, base: str) -> DataFrame:
    """Filled impression features cast to model types (int32 codes, float32 values)."""
    out = clean.cast_features(_filled_impressions(spark, base))
    return out.select("imp_id", "split", *IMP_CATS, *IMP_NUMS, "t_02")


def _int32_sql(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim({c}) AS INTEGER) END")


CAST_FEATURES_SQL = f"""
SELECT imp_id, split, {', '.join(_int32_sql(f"coalesce({c}, '0')") + f' AS {c}' for c in IMP_CATS)},
       {', '.join(f'(CASE WHEN {n} IS NULL OR isnan({n}) THEN -1.0 ELSE {n} END)::FLOAT AS {n}' for n in IMP_NUMS)},
       (coalesce(epoch_us(t_02), 0) * 1000)::FLOAT AS t_02
FROM impressions
"""


def _profiled_tables(spark, base, names):
    return {n: _read(spark, base, n) for n in names}


SIX_TABLES = ("impressions", "user_actions", "user_profiles", "ad_catalog", "advertisers", "ad_spend")


def drop_constant_columns(spark: SparkSession, base: str) -> DataFrame:
    """Columns of the eight tables (multi-category excluded) that hold a single value."""
    frames = [clean.constant_columns(df, table_name=n)
              for n, df in _profiled_tables(spark, base, src.AD_TABLES).items()]
    return clean.union_all(frames)


def drop_low_range_columns(spark: SparkSession, base: str) -> DataFrame:
    """Range of every numeric column of the six tables, and whether it exceeds one millionth."""
    frames = [clean.numeric_ranges(df, roles.columns_with_role(df.columns, roles.NUM), table_name=n)
              for n, df in _profiled_tables(spark, base, SIX_TABLES).items()]
    return clean.union_all(frames)


def split_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Interest ids of each impression as a token list (null gives ["0"])."""
    return _read(spark, base, "impressions").select("imp_id", scalars.split_tokens("m_1").alias("tokens"))


SPLIT_TOKENS_SQL = "SELECT imp_id, string_split(coalesce(m_1, '0'), ',') AS tokens FROM impressions"


def token_summary(spark: SparkSession, base: str) -> DataFrame:
    """First interest id as an integer and the number of interest tokens."""
    return _read(spark, base, "impressions").select(
        "imp_id", scalars.first_token("m_1").alias("first_token"),
        scalars.token_count("m_1").cast("int").alias("token_count"))


TOKEN_SUMMARY_SQL = f"""
SELECT imp_id, {_INT_SQL.format(c="string_split(coalesce(m_1, '0'), ',')[1]")} AS first_token,
       len(string_split(coalesce(m_1, '0'), ','))::INTEGER AS token_count
FROM impressions
"""


def category_to_int(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct action with its user key read as a 64-bit integer."""
    return _actions(spark, base).select("action_id", "c_01", scalars.parse_int("c_01").alias("user_int"))


CATEGORY_TO_INT_SQL = f"""
SELECT DISTINCT action_id, c_01, {_INT_SQL.format(c='c_01')} AS user_int FROM user_actions
"""


def time_to_epoch(spark: SparkSession, base: str) -> DataFrame:
    """Exact epoch nanoseconds of t_01 and whole epoch seconds of t_02."""
    return _read(spark, base, "impressions").select(
        "imp_id", scalars.epoch_nanos("t_01").alias("t_01_ns"), scalars.epoch_seconds_floor("t_02").alias("t_02_s"))


TIME_TO_EPOCH_SQL = """
SELECT imp_id, epoch_us(t_01) * 1000 AS t_01_ns, floor(epoch_us(t_02) / 1000000)::BIGINT AS t_02_s
FROM impressions
"""


def time_range(spark: SparkSession, base: str) -> DataFrame:
    """Earliest and latest t_01 and the span, for train and test impressions and the timed tables."""
    imp = _read(spark, base, "impressions")
    parts = [aggregates.time_range(imp, "t_01", F.concat(F.lit("impressions_"), F.col("split")))]
    for name in ("user_actions", "ad_spend"):
        parts.append(aggregates.time_range(_read(spark, base, name), "t_01", F.lit(name)))
    return reduce(lambda a, b: a.unionByName(b), parts)


TIME_RANGE_SQL = """
SELECT scope, min_time, max_time, (epoch_us(max_time) - epoch_us(min_time)) / 1e6 AS span_seconds FROM (
  SELECT 'impressions_' || split AS scope, min(t_01) AS min_time, max(t_01) AS max_time FROM impressions GROUP BY 1
  UNION ALL SELECT 'user_actions', min(t_01), max(t_01) FROM user_actions
  UNION ALL SELECT 'ad_spend', min(t_01), max(t_01) FROM ad_spend)
"""


def category_domains(spark: SparkSession, base: str) -> DataFrame:
    """Distinct values and null count of every category column of the six tables."""
    frames = [aggregates.category_domains(df, roles.columns_with_role(df.columns, roles.CAT), n)
              for n, df in _profiled_tables(spark, base, SIX_TABLES).items()]
    return clean.union_all(frames)


def _domains_sql() -> str:
    parts = []
    for name in SIX_TABLES:
        for f in src.SCHEMAS[name].fieldNames():
            if roles.role_of(f) == roles.CAT:
                parts.append(f"SELECT '{name}' AS table_name, '{f}' AS column_name, count(DISTINCT {f}) AS n_values, "
                             f"count(*) FILTER (WHERE {f} IS NULL) AS n_null FROM {name}")
    return "\nUNION ALL ".join(parts)


CATEGORY_DOMAINS_SQL = _domains_sql()


def _constant_sql() -> str:
    parts = []
    for name in src.AD_TABLES:
        for f in src.SCHEMAS[name].fieldNames():
            if roles.role_of(f) == roles.MULTI_CAT:
                continue
            parts.append(f"SELECT '{name}' AS table_name, '{f}' AS column_name FROM {name} "
                         f"HAVING count(*) > 0 AND (count({f}) = 0 OR (count({f}) = count(*) AND min({f}) = max({f})))")
    return "\nUNION ALL ".join(parts)


DROP_CONSTANT_COLUMNS_SQL = _constant_sql()


def _range_sql() -> str:
    parts = []
    for name in SIX_TABLES:
        for f in src.SCHEMAS[name].fieldNames():
            if roles.role_of(f) == roles.NUM:
                v = f"(CASE WHEN NOT isnan({f}) THEN {f} END)"
                parts.append(f"SELECT '{name}' AS table_name, '{f}' AS column_name, max({v}) - min({v}) AS value_range, "
                             f"coalesce(max({v}) - min({v}) > 1e-6, false) AS keep FROM {name}")
    return "\nUNION ALL ".join(parts)


DROP_LOW_RANGE_COLUMNS_SQL = _range_sql()
