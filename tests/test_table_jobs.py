"""Profiling, cleaning and aggregate jobs against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from relfeat.plans import table_jobs as tj
from relfeat.sources.tables import AD_TABLES
from tests.conftest import assert_same_rows, duck

CASES = [
    (tj.attach_labels, tj.ATTACH_LABELS_SQL, ["imp_id"]),
    (tj.numeric_group_stats, tj.NUMERIC_GROUP_STATS_SQL, ["c_01"]),
    (tj.category_group_stats, tj.CATEGORY_GROUP_STATS_SQL, ["c_02"]),
    (tj.group_distinct_count, tj.GROUP_DISTINCT_COUNT_SQL, ["c_01"]),
    (tj.group_collect_nonzero, tj.GROUP_COLLECT_NONZERO_SQL, ["c_01"]),
    (tj.frequency_encode, tj.FREQUENCY_ENCODE_SQL, ["imp_id"]),
    (tj.frequency_apply, tj.FREQUENCY_APPLY_SQL, ["imp_id"]),
    (tj.class_balance, tj.CLASS_BALANCE_SQL, None),
    (tj.nonzero_cell_count, tj.NONZERO_CELL_COUNT_SQL, None),
    (tj.top_users_by_actions, tj.TOP_USERS_BY_ACTIONS_SQL, ["rank"]),
    (tj.fill_missing, tj.FILL_MISSING_SQL, ["imp_id"]),
    (tj.cast_features, tj.CAST_FEATURES_SQL, ["imp_id"]),
    (tj.split_tokens, tj.SPLIT_TOKENS_SQL, ["imp_id"]),
    (tj.token_summary, tj.TOKEN_SUMMARY_SQL, ["imp_id"]),
    (tj.category_to_int, tj.CATEGORY_TO_INT_SQL, ["action_id"]),
    (tj.time_to_epoch, tj.TIME_TO_EPOCH_SQL, ["imp_id"]),
    (tj.time_range, tj.TIME_RANGE_SQL, ["scope"]),
    (tj.category_domains, tj.CATEGORY_DOMAINS_SQL, ["table_name", "column_name"]),
    (tj.drop_constant_columns, tj.DROP_CONSTANT_COLUMNS_SQL, ["table_name", "column_name"]),
    (tj.drop_low_range_columns, tj.DROP_LOW_RANGE_COLUMNS_SQL, ["table_name", "column_name"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql, key):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), sql, base, key)


def test_approx_distinct_within_error(spark, sf001):
    got = {r.c_02: r.users for r in tj.approx_distinct_users_per_ad(spark, sf001).collect()}
    want = dict(duck(sf001).execute(tj.EXACT_DISTINCT_USERS_PER_AD_SQL).fetchall())
    assert set(got) == set(want)
    for k, exact in want.items():
        assert abs(got[k] - exact) <= max(2, 0.1 * exact)


def test_latency_quantiles_rank_error(spark, sf001):
    got = tj.latency_quantiles(spark, sf001).toPandas().set_index("c_03")
    vals = duck(sf001).execute(
        "SELECT c_03, n_3 FROM impressions WHERE c_03 IS NOT NULL AND n_3 IS NOT NULL AND NOT isnan(n_3)").df()
    for slot, grp in vals.groupby("c_03"):
        xs = sorted(grp.n_3)
        n = len(xs)
        assert got.loc[slot, "n"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got.loc[slot, name]
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_load_typed_tables_roles(spark, sf001):
    cat = {(r.table_name, r.column_name): (r.role, r.data_type) for r in tj.load_typed_tables(spark, sf001).collect()}
    assert cat[("impressions", "n_1")] == ("num", "double")
    assert cat[("impressions", "c_01")] == ("cat", "string")
    assert cat[("impressions", "t_01")] == ("time", "timestamp")
    assert cat[("impressions", "m_1")] == ("multi_cat", "string")
    assert cat[("tree_nodes", "cat_set")] == ("other", "array<bigint>")
    assert len({t for t, _ in cat}) == 8


def test_role_mismatch_fails(spark):
    from relfeat.sources.tables import TableSpec, column_catalog
    df = spark.createDataFrame([("x",)], "n_bad string")
    with pytest.raises(TypeError):
        column_catalog(spark, {"t": df}, {"t": TableSpec("t", {"n_bad": "num"})})
    with pytest.raises(ValueError):
        column_catalog(spark, {"t": df}, {"t": TableSpec("t", {"n_missing": "num"})})


def test_fill_missing_has_no_nulls(spark, odd):
    df = tj.fill_missing(spark, odd)
    nulls = df.select([F.sum(F.col(c).isNull().cast("int")).alias(c) for c in df.columns]).first()
    assert all(v == 0 for v in nulls)


def test_every_file_of_a_table_is_checked(spark, sf0001, tmp_path):
    whole = spark.read.parquet(f"{sf0001}/advertisers.parquet")
    for name in AD_TABLES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    assert tj.load_typed_tables(spark, str(tmp_path)).count() > 0
    whole.drop("n_8").write.mode("append").parquet(f"{tmp_path}/advertisers.parquet")
    with pytest.raises(ValueError, match="advertisers.n_8"):
        tj.load_typed_tables(spark, str(tmp_path))
