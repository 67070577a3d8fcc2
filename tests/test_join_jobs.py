"""Join, point-in-time and rate-feature jobs against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from relfeat.plans import join_jobs as jj
from tests.conftest import assert_same_rows, duck

CASES = [
    (jj.lookup_join, jj.LOOKUP_JOIN_SQL, ["imp_id"]),
    (jj.relation_key_check, jj.RELATION_KEY_CHECK_SQL, ["parent_table", "child_table"]),
    (jj.aggregate_join, jj.AGGREGATE_JOIN_SQL, ["imp_id"]),
    (jj.padded_aggregate_join, jj.PADDED_AGGREGATE_JOIN_SQL, ["imp_id"]),
    (jj.null_skipping_aggregate_join, jj.NULL_SKIPPING_AGGREGATE_JOIN_SQL, ["imp_id"]),
    (jj.asof_join, jj.ASOF_JOIN_SQL, ["imp_id"]),
    (jj.rolling_rows_join, jj.ROLLING_ROWS_JOIN_SQL, ["imp_id"]),
    (jj.user_history_asof, jj.USER_HISTORY_ASOF_SQL, ["imp_id"]),
    (jj.user_sessions, jj.USER_SESSIONS_SQL, ["c_01", "session_start"]),
    (jj.late_action_report, jj.LATE_ACTION_REPORT_SQL, ["day"]),
    (jj.bucket_counts, jj.BUCKET_COUNTS_SQL, ["c_03", "bucket"]),
    (jj.gap_filled_rate, jj.GAP_FILLED_RATE_SQL, ["c_03", "bucket"]),
    (jj.iterated_rolling_mean, jj.ITERATED_ROLLING_MEAN_SQL, ["c_03", "bucket"]),
    (jj.lagged_rate_features, jj.LAGGED_RATE_FEATURES_SQL, ["imp_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql, key):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), sql, base, key)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profile_lookup_one_row_per_impression(spark, request, which):
    base = request.getfixturevalue(which)
    out = jj.profile_lookup_join(spark, base)
    assert_same_rows(out.select("imp_id", "n_profiles"), jj.PROFILE_COUNT_SQL, base, ["imp_id"])
    # Columns of a chosen profile come from one real profile row of the user.
    con = duck(base)
    prof = {tuple(r) for r in con.execute("SELECT c_01, c_06, c_07, n_6 FROM user_profiles").fetchall()}
    imp = dict(con.execute("SELECT imp_id, c_01 FROM impressions").fetchall())
    for r in out.where(F.col("n_profiles") > 0).collect():
        assert (imp[r.imp_id], r.c_06, r.c_07, r.n_6) in prof or r.n_6 != r.n_6


def test_bucket_width_does_not_change_asof(spark, sf001):
    from relfeat.operators import temporal
    from relfeat.sources.tables import read_table
    imp, act = read_table(spark, sf001, "impressions"), read_table(spark, sf001, "user_actions")
    a = temporal.asof_join(imp, act, bucket_micros=temporal.HOUR)
    b = temporal.asof_join(imp, act, bucket_micros=7 * 24 * temporal.HOUR)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    h1 = temporal.history_before(imp, act, bucket_micros=15 * 60 * 1_000_000)
    h2 = temporal.history_before(imp, act, bucket_micros=30 * 24 * temporal.HOUR)
    j = h1.alias("a").join(h2.alias("b"), "imp_id")
    assert j.count() == h1.count()
    differ = ("a.n_actions <> b.n_actions OR a.n_conversions <> b.n_conversions"
              " OR NOT (a.last_action_time <=> b.last_action_time)"
              " OR abs(a.conv_amount - b.conv_amount) > 1e-6 * greatest(1, abs(a.conv_amount))")
    assert j.where(differ).count() == 0
    s1 = temporal.sessions(act, bucket_micros=temporal.HOUR)
    s2 = temporal.sessions(act, bucket_micros=10 * 24 * temporal.HOUR)
    assert s1.exceptAll(s2).count() == 0 and s2.exceptAll(s1).count() == 0


def test_future_actions_do_not_change_history(spark, sf001):
    from relfeat.operators import temporal
    from relfeat.sources.tables import read_table
    imp, act = read_table(spark, sf001, "impressions"), read_table(spark, sf001, "user_actions")
    cut = imp.agg(F.expr("percentile_approx(unix_micros(t_01), 0.5)")).first()[0]
    early = imp.where(F.unix_micros("t_01") <= cut)
    full = temporal.history_before(early, act)
    trimmed = temporal.history_before(early, act.where(F.unix_micros("t_01") <= cut))
    assert full.exceptAll(trimmed).count() == 0
