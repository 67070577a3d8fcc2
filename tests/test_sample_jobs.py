"""Splits and samples: exact sizes, repeatability and independence from partitioning."""

import math

import pytest
from pyspark.sql import functions as F

from relfeat.operators import sampling
from relfeat.plans import sample_jobs as sj
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job,sql,key", [
    (sj.time_order, sj.TIME_ORDER_SQL, ["imp_id"]),
    (sj.time_split, sj.TIME_SPLIT_SQL, ["imp_id"]),
    (sj.latest_n, sj.LATEST_N_SQL, ["imp_id"]),
], ids=["time_order", "time_split", "latest_n"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql, key):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), sql, base, key)


def _ids(df):
    return {r.imp_id for r in df.select("imp_id").collect()}


def test_random_split_exact_and_repeatable(spark, odd):
    out = sj.random_split(spark, odd, seed=3)
    n = out.count()
    test = out.where(F.col("part") == "test")
    assert test.count() == math.ceil(0.2 * n)
    again = sj.random_split(spark, odd, seed=3).where(F.col("part") == "test")
    assert _ids(test) == _ids(again)
    other = sj.random_split(spark, odd, seed=4).where(F.col("part") == "test")
    assert _ids(test) != _ids(other)


def test_samples_do_not_depend_on_partitioning(spark, sf001):
    rows = sj.labelled(spark, sf001)
    a = sampling.random_n(rows.repartition(3), 777, seed=9)
    b = sampling.random_n(rows.repartition(11, "t_01"), 777, seed=9)
    assert a.count() == 777 and _ids(a) == _ids(b)
    c = sampling.downsample_majority(rows.repartition(5), seed=2)
    d = sampling.downsample_majority(rows.coalesce(1), seed=2)
    assert _ids(c) == _ids(d)


def test_random_n_takes_all_when_fewer(spark, sf001):
    rows = sj.labelled(spark, sf001)
    assert sj.random_n(spark, sf001).count() == min(rows.count(), 30000)
    assert sampling.random_n(rows, 10 ** 9).count() == rows.count()


def _made_up_labels(spark, pos, neg):
    rows = [(i, 1) for i in range(pos)] + [(pos + i, 0) for i in range(neg)]
    return spark.createDataFrame(rows, "imp_id bigint, label int")


def test_downsample_rules(spark):
    out = sampling.downsample_majority(_made_up_labels(spark, 10, 90), seed=1, ratio=2)
    counts = {r.label: r["count"] for r in out.groupBy("label").count().collect()}
    assert counts == {1: 10, 0: 20}
    keep_all = sampling.downsample_majority(_made_up_labels(spark, 90, 10), seed=1, ratio=1)
    assert keep_all.count() == 100
    cut = sampling.downsample_majority(_made_up_labels(spark, 90, 10), seed=1, ratio=0.1)
    counts = {r.label: r["count"] for r in cut.groupBy("label").count().collect()}
    assert counts == {1: 1, 0: 10}
    assert sampling.downsample_quotas(5, 100, 2.5) == {1: 5, 0: 12}


def test_downsample_job_balances(spark, sf001):
    out = sj.downsample_majority(spark, sf001)
    p, n = sampling.class_counts(sj.labelled(spark, sf001))
    counts = {r.label: r["count"] for r in out.groupBy("label").count().collect()}
    assert counts == {1: min(p, n), 0: min(p, n)} if p < n else True


def test_stratified_and_ratio_capped(spark):
    rows = _made_up_labels(spark, 300, 9700)
    s = sampling.stratified_n(rows, size=1000, seed=5)
    counts = {r.label: r["count"] for r in s.groupBy("label").count().collect()}
    assert counts == {1: 30, 0: 970}
    r = sampling.ratio_capped_n(rows, size=1000, k=20, seed=5)
    counts = {r.label: r["count"] for r in r.groupBy("label").count().collect()}
    assert counts == {1: 47, 0: 953}
    mild = sampling.ratio_capped_n(_made_up_labels(spark, 4000, 6000), size=1000, k=20, seed=5)
    assert mild.count() == 1000


def test_size_capped_sample(spark, sf001):
    p, n = sampling.class_counts(sj.labelled(spark, sf001))
    assert sj.size_capped_sample(spark, sf001).count() == p + n
    small = sj.size_capped_sample(spark, sf001, cap=20_000)
    counts = {r.label: r["count"] for r in small.groupBy("label").count().collect()}
    assert counts[1] == p and counts[0] < n
