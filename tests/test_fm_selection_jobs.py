"""Factorization machines, design matrices, column gate and the sparse rate features."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from relfeat import roles
from relfeat.operators import  temporal
from relfeat.plans import selection_jobs
from relfeat.sources import tables as src


def _dense(cells, n, size):
    x = np.zeros((n, size))
    for i, j, v in cells:
        x[i, j] = v
    return x


def _raw(x, bias, w, v):
    return bias + x @ w + 0.5 * (((x @ v) ** 2) - (x ** 2) @ (v ** 2)).sum(axis=1)


def test_sparse_lagged_rates_equal_dense_grid(spark, sf001):
    imp = src.read_table(spark, sf001, "impressions")
    labels = src.read_table(spark, sf001, "impression_labels")
    labelled = src.labelled_train(imp, labels, ("t_01", "c_03", "c_04"))
    for column in ("c_03", "c_04"):
        counts = temporal.bucket_counts(labelled, column)
        rolled = temporal.iterated_rolling_mean(temporal.gap_filled_rate(counts, column), column, w=10, passes=1)
        dense = temporal.lagged_rate_features(imp, rolled, column, offset=10, names=(
            ("pv_m1", "a"), ("click_m1", "b"), ("ctr_m1", "c")))
        sparse = temporal.sparse_lagged_rates(counts, imp, column, w=10, offset=10)
        d = {r[0]: tuple(r[1:]) for r in dense.collect()}
        s = {r[0]: tuple(r[1:]) for r in sparse.collect()}
        assert d.keys() == s.keys()
        assert all(all(math.isclose(x, y, abs_tol=1e-9) for x, y in zip(d[k], s[k])) for k in d)


def test_column_gate_matches_brute_force(spark, sf0001):
    rows = selection_jobs.gate_columns(spark, sf0001).cache()
    cols = [c for c in rows.columns if c not in ("imp_id", "label")]
    gate = {r.column_name: (r.auc, r.keep) for r in selection_jobs.column_gate(rows, cols).collect()}
    assert set(gate) == set(cols)
    # brute force over all pairs for one column, with the same bins and hold-out half
    from relfeat.operators import sampling
    part = sampling.random_split(rows.select("imp_id"), 0, 0.5).select("imp_id", "part")
    data = rows.join(part, "imp_id").select("imp_id", "label", "part", "n_2").toPandas()
    fit, hold = data[data.part == "train"], data[data.part == "test"]
    cuts = rows.join(part.where("part = 'train'"), "imp_id").agg(
        F.percentile_approx("n_2", [i / 64 for i in range(1, 64)], 10_000).alias("c")).first().c
    rate = fit.label.mean()

    def bin_of(v):
        return sum(1 for b in cuts if b < v)

    fit_bins = fit.assign(b=fit.n_2.map(bin_of)).groupby("b").label.agg(["sum", "count"])
    score = {b: (r["sum"] + rate) / (r["count"] + 1) for b, r in fit_bins.iterrows()}
    hs = [(score.get(bin_of(v), rate), y) for v, y in zip(hold.n_2, hold.label)]
    pos = [s for s, y in hs if y == 1]
    neg = [s for s, y in hs if y == 0]
    pairs = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    want = pairs / (len(pos) * len(neg))
    assert math.isclose(gate["n_2"][0], want, rel_tol=1e-9)
    assert gate["n_2"][1] == (want > 0.53)


def test_temporal_stacking_scores_every_impression(spark, odd):
    out = selection_jobs.temporal_feature_stacking(spark, odd).collect()
    imp = src.read_table(spark, odd, "impressions")
    assert len(out) == imp.count() == len({r.imp_id for r in out})
    assert all(0.0 <= r.score <= 1.0 for r in out)
    assert {r.n_batches for r in out} == {2}
