"""Join, point-in-time and hourly rate-feature jobs over the ad-serving tables."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relfeat.operators import aggregates, joins, temporal
from relfeat.sources import tables as src

log = logging.getLogger(__name__)


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return src.read_table(spark, base, name)


def _actions(spark, base) -> DataFrame:
    return aggregates.distinct_actions(_read(spark, base, "user_actions"))


def lookup_join(spark: SparkSession, base: str) -> DataFrame:
    """Each impression with its ad and, through the ad, its advertiser (two to-one left joins).

    The two lookup tables are joined first, so the impressions take part in one join.
    """
    ads = joins.prefixed(_read(spark, base, "ad_catalog"), "c_02", "ad_")
    adv = joins.prefixed(_read(spark, base, "advertisers"), "c_08", "adv_")
    ad_full = ads.join(adv, F.col("ad_c_08") == F.col("c_08"), "left").drop("c_08")
    out = _read(spark, base, "impressions").select("imp_id", "c_02").join(ad_full, "c_02", "left")
    return out.select("imp_id", "ad_c_08", "ad_c_09", "ad_n_7", "ad_m_4", "adv_c_10", "adv_c_11", "adv_n_8")


LOOKUP_JOIN_SQL = """
SELECT i.imp_id, a.c_08 AS ad_c_08, a.c_09 AS ad_c_09, a.n_7 AS ad_n_7, a.m_4 AS ad_m_4,
       v.c_10 AS adv_c_10, v.c_11 AS adv_c_11, v.n_8 AS adv_n_8
FROM impressions i LEFT JOIN ad_catalog a ON a.c_02 = i.c_02 LEFT JOIN advertisers v ON v.c_08 = a.c_08
"""


def profile_lookup_join(spark: SparkSession, base: str) -> DataFrame:
    """Each impression with one profile row of its user and the number of profile rows the user has."""
    log.info("%d users have more than one profile row", users_with_repeated_profiles(spark, base).count())
    one = joins.one_per_key(_read(spark, base, "user_profiles"), "c_01", "n_profiles")
    out = _read(spark, base, "impressions").select("imp_id", "c_01").join(one, "c_01", "left")
    return out.select("imp_id", F.coalesce("n_profiles", F.lit(0)).cast("int").alias("n_profiles"),
                      "c_06", "c_07", "n_6", "m_3", "t_03")


def users_with_repeated_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Users holding more than one profile row."""
    return joins.repeated_keys(_read(spark, base, "user_profiles"), "c_01")


# Profile count per impression; which row supplies the other columns is open.
PROFILE_COUNT_SQL = """
SELECT i.imp_id, coalesce(p.n, 0)::INTEGER AS n_profiles
FROM impressions i LEFT JOIN (SELECT c_01, count(*) AS n FROM user_profiles GROUP BY c_01) p USING (c_01)
"""

# The relations of the ad data set: parent table, child table, key column.
RELATIONS = [("impressions", "user_profiles", "c_01"), ("impressions", "user_actions", "c_01"),
             ("impressions", "ad_catalog", "c_02"), ("ad_catalog", "advertisers", "c_08"),
             ("impressions", "ad_spend", "c_02")]


def relation_key_check(spark: SparkSession, base: str) -> DataFrame:
    """Per relation: parent rows, parent rows without a child, repeated child keys."""
    frames = []
    for parent, child, key in RELATIONS:
        r = joins.key_check(_read(spark, base, parent), _read(spark, base, child), key)
        frames.append(r.select(F.lit(parent).alias("parent_table"), F.lit(child).alias("child_table"),
                               F.lit(key).alias("key_column"), "parent_rows", "unmatched_rows", "repeated_keys"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def _key_check_sql() -> str:
    parts = []
    for parent, child, key in RELATIONS:
        parts.append(f"""SELECT '{parent}' AS parent_table, '{child}' AS child_table, '{key}' AS key_column,
  (SELECT count(*) FROM {parent}) AS parent_rows,
  (SELECT count(*) FROM {parent} p WHERE p.{key} IS NULL
     OR NOT EXISTS (SELECT 1 FROM {child} c WHERE c.{key} = p.{key})) AS unmatched_rows,
  (SELECT count(*) FROM (SELECT {key} FROM {child} WHERE {key} IS NOT NULL
     GROUP BY {key} HAVING count(*) > 1)) AS repeated_keys""")
    return "\nUNION ALL ".join(parts)


RELATION_KEY_CHECK_SQL = _key_check_sql()


def aggregate_join(spark: SparkSession, base: str) -> DataFrame:
    """Each impression with statistics of all its user's actions, filled first, -1 where undefined."""
    return joins.aggregate_join(_read(spark, base, "impressions"), _read(spark, base, "user_actions"),
                                "c_01", ["n_4", "n_5"], ["c_05", "c_02"])


def _int_sql(c: str) -> str:
    return (f"(CASE WHEN regexp_matches({c}, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim({c}) AS BIGINT) END)"
            f"::DOUBLE")


def _num_fill(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR isnan({c}) THEN -1.0 ELSE {c} END)"


def _stats_sql(nums, cats) -> str:
    parts = ["count(*)::DOUBLE AS cnt"]
    for n in nums:
        parts += [f"avg({n}) AS {n}_mean", f"stddev_samp({n}) AS {n}_std", f"sum({n}) AS {n}_sum"]
    for c in cats:
        parts += [f"avg({c}) AS {c}_mean", f"sum({c}) AS {c}_sum", f"var_samp({c}) AS {c}_var"]
    return ", ".join(parts)


def _out_sql(nums, cats, with_cnt=True) -> str:
    names = (["cnt"] if with_cnt else []) + [f"{n}_{s}" for n in nums for s in ("mean", "std", "sum")] + \
        [f"{c}_{s}" for c in cats for s in ("mean", "sum", "var")]
    return ", ".join(f"coalesce(s.{x}, -1.0) AS {x}" for x in names)


AGGREGATE_JOIN_SQL = f"""
SELECT i.imp_id, {_out_sql(['n_4', 'n_5'], ['c_05', 'c_02'])}
FROM impressions i LEFT JOIN (
  SELECT k, {_stats_sql(['n_4', 'n_5'], ['c_05', 'c_02'])} FROM (
    SELECT coalesce(c_01, '0') AS k, {_num_fill('n_4')} AS n_4, {_num_fill('n_5')} AS n_5,
           {_int_sql("coalesce(c_05, '0')")} AS c_05, {_int_sql("coalesce(c_02, '0')")} AS c_02
    FROM user_actions) GROUP BY k) s ON s.k = coalesce(i.c_01, '0')
"""


def padded_aggregate_join(spark: SparkSession, base: str) -> DataFrame:
    """Each impression with statistics of its ad's spend rows padded by one zero row per impression."""
    return joins.padded_aggregate_join(_read(spark, base, "impressions"), _read(spark, base, "ad_spend"),
                                       "c_02", ["n_9", "n_10"], ["c_12"])


PADDED_AGGREGATE_JOIN_SQL = f"""
SELECT i.imp_id, {_out_sql(['n_9', 'n_10'], ['c_12'])}
FROM impressions i LEFT JOIN (
  SELECT k, {_stats_sql(['n_9', 'n_10'], ['c_12'])} FROM (
    SELECT coalesce(c_02, '0') AS k, {_num_fill('n_9')} AS n_9, {_num_fill('n_10')} AS n_10,
           {_int_sql("coalesce(c_12, '0')")} AS c_12 FROM ad_spend
    UNION ALL
    SELECT coalesce(c_02, '0'), 0.0, 0.0, 0.0 FROM impressions) GROUP BY k) s ON s.k = coalesce(i.c_02, '0')
"""


def null_skipping_aggregate_join(spark: SparkSession, base: str) -> DataFrame:
    """Each impression with statistics of its user's actions, nulls skipped, nothing filled."""
    return joins.null_skipping_aggregate_join(_read(spark, base, "impressions"), _read(spark, base, "user_actions"),
                                              "c_01", ["n_4", "n_5"], ["c_05"])


NULL_SKIPPING_AGGREGATE_JOIN_SQL = f"""
SELECT i.imp_id, s.n_4_mean, s.n_4_std, coalesce(s.n_4_sum, 0.0) AS n_4_sum,
       s.n_5_mean, s.n_5_std, coalesce(s.n_5_sum, 0.0) AS n_5_sum,
       coalesce(s.c_05_count, 0) AS c_05_count, s.c_05_mean, coalesce(s.c_05_sum, 0.0) AS c_05_sum, s.c_05_var
FROM impressions i LEFT JOIN (
  SELECT c_01, avg(n_4) AS n_4_mean, stddev_samp(n_4) AS n_4_std, sum(n_4) AS n_4_sum,
         avg(n_5) AS n_5_mean, stddev_samp(n_5) AS n_5_std, sum(n_5) AS n_5_sum,
         count(v) AS c_05_count, avg(v) AS c_05_mean, sum(v) AS c_05_sum, var_samp(v) AS c_05_var
  FROM (SELECT *, {_int_sql('c_05')} AS v FROM user_actions) WHERE c_01 IS NOT NULL GROUP BY c_01) s
ON s.c_01 = i.c_01
"""


def asof_join(spark: SparkSession, base: str) -> DataFrame:
    """Each impression with its user's latest action at or before the impression time."""
    return temporal.asof_join(_read(spark, base, "impressions"), _read(spark, base, "user_actions"))


ASOF_JOIN_SQL = """
SELECT i.imp_id, a.action_id, a.t_01 AS act_t_01, a.c_05, a.n_5
FROM impressions i LEFT JOIN (
  SELECT i2.imp_id, arg_max(a2, (a2.t_01, a2.action_id)) AS a
  FROM impressions i2 JOIN user_actions a2 ON a2.c_01 = i2.c_01 AND a2.t_01 <= i2.t_01
  GROUP BY i2.imp_id) m USING (imp_id)
LEFT JOIN LATERAL (SELECT (m.a).action_id, (m.a).t_01, (m.a).c_05, (m.a).n_5) a ON true
"""


def rolling_rows_join(spark: SparkSession, base: str) -> DataFrame:
    """Statistics of each impression's user's five latest actions at or before it."""
    return temporal.rolling_rows_join(_read(spark, base, "impressions"), _actions(spark, base))


ROLLING_ROWS_JOIN_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM user_actions),
r AS (SELECT i.imp_id, a.n_4, a.n_5, {_int_sql('a.c_05')} AS c5,
             row_number() OVER (PARTITION BY i.imp_id ORDER BY a.t_01 DESC, a.action_id DESC) AS rn
      FROM impressions i JOIN a ON a.c_01 = i.c_01 AND a.t_01 <= i.t_01)
SELECT i.imp_id, count(r.rn)::INTEGER AS n_rows, avg(r.n_4) AS n_4_mean, sum(r.n_5) AS n_5_sum,
       avg(r.c5) AS c_05_mean
FROM impressions i LEFT JOIN (SELECT * FROM r WHERE rn <= 5) r USING (imp_id) GROUP BY i.imp_id
"""


def user_history_asof(spark: SparkSession, base: str) -> DataFrame:
    """Per impression: the user's actions, conversions and conversion amount strictly before it."""
    return temporal.history_before(_read(spark, base, "impressions"), _actions(spark, base))


USER_HISTORY_ASOF_SQL = """
WITH a AS (SELECT DISTINCT * FROM user_actions)
SELECT i.imp_id, count(a.action_id) AS n_actions, count(a.action_id) FILTER (WHERE a.c_05 = '3') AS n_conversions,
       coalesce(sum(coalesce(a.n_5, 0.0)) FILTER (WHERE a.c_05 = '3'), 0.0) AS conv_amount,
       max(a.t_01) AS last_action_time
FROM impressions i LEFT JOIN a ON a.c_01 = i.c_01 AND a.t_01 < i.t_01 GROUP BY i.imp_id
"""


def user_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions of each user's actions, split by gaps of more than thirty minutes."""
    return temporal.sessions(_actions(spark, base))


USER_SESSIONS_SQL = """
WITH a AS (SELECT DISTINCT action_id, c_01, t_01 FROM user_actions WHERE c_01 IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(t_01) OVER w IS NULL OR epoch_us(t_01) - epoch_us(lag(t_01) OVER w) > 1800000000
                THEN 1 ELSE 0 END AS s FROM a WINDOW w AS (PARTITION BY c_01 ORDER BY t_01, action_id)),
n AS (SELECT *, sum(s) OVER (PARTITION BY c_01 ORDER BY t_01, action_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT c_01, min(t_01) AS session_start, max(t_01) AS session_end, count(*) AS n_actions FROM n GROUP BY c_01, sid
"""


def late_action_report(spark: SparkSession, base: str) -> DataFrame:
    """Per logging day: actions, late actions (over an hour) and the largest delay."""
    return temporal.late_action_report(_actions(spark, base))


LATE_ACTION_REPORT_SQL = """
SELECT CAST(t_02 AS DATE) AS day, count(*) AS n_actions,
       count(*) FILTER (WHERE (epoch_us(t_02) - epoch_us(t_01)) / 1e6 > 3600) AS n_late,
       max((epoch_us(t_02) - epoch_us(t_01)) / 1e6)::DOUBLE AS max_delay_s
FROM (SELECT DISTINCT * FROM user_actions) GROUP BY 1
"""


def _labelled(spark, base) -> DataFrame:
    return src.labelled_train(_read(spark, base, "impressions"), _read(spark, base, "impression_labels"),
                              ("t_01", "c_03"))


def bucket_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per slot and hour: labelled train impressions shown and clicked."""
    return temporal.bucket_counts(_labelled(spark, base))


_BUCKET_COUNTS_BODY = """
SELECT coalesce(i.c_03, '0') AS c_03, floor(epoch_us(i.t_01) / 3600000000)::BIGINT AS bucket,
       count(*) AS pv, sum(l.label)::BIGINT AS click
FROM impressions i JOIN (SELECT DISTINCT imp_id, label FROM impression_labels) l USING (imp_id)
WHERE i.split = 'train' GROUP BY 1, 2
"""
BUCKET_COUNTS_SQL = _BUCKET_COUNTS_BODY


def gap_filled_rate(spark: SparkSession, base: str, min_buckets: int = 4) -> DataFrame:
    """Hourly slot counts on the complete hour grid, zero-filled, with ``ctr = click / (pv + 1)``."""
    return temporal.gap_filled_rate(bucket_counts(spark, base), min_buckets=min_buckets)


_GRID_SQL = f"""
WITH bc AS ({_BUCKET_COUNTS_BODY}),
kept AS (SELECT c_03 FROM bc GROUP BY c_03 HAVING count(*) >= 4),
grid AS (SELECT k.c_03, b.bucket FROM kept k,
         (SELECT unnest(range((SELECT min(bucket) FROM bc), (SELECT max(bucket) FROM bc) + 1)) AS bucket) b)
SELECT g.c_03, g.bucket, coalesce(bc.pv, 0) AS pv, coalesce(bc.click, 0)::BIGINT AS click,
       coalesce(bc.click, 0) / (coalesce(bc.pv, 0) + 1.0) AS ctr
FROM grid g LEFT JOIN bc USING (c_03, bucket)
"""
GAP_FILLED_RATE_SQL = _GRID_SQL


def iterated_rolling_mean(spark: SparkSession, base: str, w: int = 10, passes: int = 2) -> DataFrame:
    """Trailing 10-hour means of slot counts and click rate, applied twice."""
    return temporal.iterated_rolling_mean(gap_filled_rate(spark, base), w=w, passes=passes)


def _roll(c: str) -> str:
    frame = "OVER (PARTITION BY c_03 ORDER BY bucket ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count({c}) {frame} = 10 THEN avg({c}) {frame} END"


ITERATED_ROLLING_MEAN_SQL = f"""
WITH g AS ({_GRID_SQL}),
p1 AS (SELECT c_03, bucket, {_roll('pv')} AS pv_m1, {_roll('click')} AS click_m1, {_roll('ctr')} AS ctr_m1 FROM g)
SELECT c_03, bucket, pv_m1, click_m1, ctr_m1, {_roll('pv_m1')} AS pv_m2, {_roll('click_m1')} AS click_m2,
       {_roll('ctr_m1')} AS ctr_m2
FROM p1
"""


def lagged_rate_features(spark: SparkSession, base: str, offset: int = 10) -> DataFrame:
    """Each impression's slot traffic and click rate means from ``offset`` hours earlier, -1 if none."""
    rolled = temporal.iterated_rolling_mean(gap_filled_rate(spark, base), w=10, passes=1)
    return temporal.lagged_rate_features(_read(spark, base, "impressions"), rolled, offset=offset)


LAGGED_RATE_FEATURES_SQL = f"""
WITH g AS ({_GRID_SQL}),
p1 AS (SELECT c_03, bucket, {_roll('pv')} AS pv_m1, {_roll('click')} AS click_m1, {_roll('ctr')} AS ctr_m1 FROM g)
SELECT i.imp_id, coalesce(p1.pv_m1, -1.0) AS pv_rate, coalesce(p1.click_m1, -1.0) AS click_rate,
       coalesce(p1.ctr_m1, -1.0) AS ctr_rate
FROM impressions i LEFT JOIN p1 ON p1.c_03 = coalesce(i.c_03, '0')
  AND p1.bucket = floor(epoch_us(i.t_01) / 3600000000)::BIGINT - 10
"""
