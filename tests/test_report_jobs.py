"""Calibration, early stopping, explanations, history rates and drift, against brute-force versions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from relfeat.operators import trees
from relfeat.plans import report_jobs as rj
from relfeat.sources.tables import labelled_train, read_table
from tests.conftest import assert_same_rows, duck


def _fit_rows(spark, base):
    nodes = read_table(spark, base, "tree_nodes")
    rows = labelled_train(read_table(spark, base, "impressions"), read_table(spark, base, "impression_labels"),
                          ["t_01", *rj.SPLIT_COLUMNS])
    return nodes, rows


def _auc(score, label):
    pos, neg = score[label == 1], score[label == 0]
    wins = (pos[:, None] > neg).sum() + 0.5 * (pos[:, None] == neg).sum()
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_click_history_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(rj.click_history_encoding(spark, base), rj.CLICK_HISTORY_SQL, base, key=["imp_id"])


def test_calibrated_curve(spark, sf0001):
    nodes, rows = _fit_rows(spark, sf0001)
    fit = trees.ensemble_score(rows, nodes, 1, keep=["label"]).toPandas()
    fit["raw"] = fit.raw.round(6)
    points = fit.groupby("raw").label.agg(["mean", "count"]).reset_index()
    blocks = []  # pool adjacent violators: value, weight, points
    for m, n in zip(points["mean"], points["count"]):
        blocks.append([m, n, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            m2, n2, k2 = blocks.pop()
            m1, n1, k1 = blocks.pop()
            blocks.append([(m1 * n1 + m2 * n2) / (n1 + n2), n1 + n2, k1 + k2])
    curve = np.repeat([b[0] for b in blocks], [b[2] for b in blocks])
    got = rj.calibrate_scores(spark, sf0001).toPandas()
    assert np.allclose(got.probability, np.interp(got.raw, points.raw, curve), atol=1e-9)


def test_rounds_match_brute_force(spark, sf0001):
    nodes, rows = _fit_rows(spark, sf0001)
    late = rows.toPandas().sort_values(["t_01", "imp_id"])
    late = late.iloc[len(late) * 9 // 10:].set_index("imp_id").label
    leaves = trees.leaf_features(rows, nodes, 1).join(
        nodes.where("model_id = 1").selectExpr("tree_index", "node_id AS leaf_node", "leaf_value"), ["tree_index", "leaf_node"])
    wide = leaves.toPandas().pivot(index="imp_id", columns="tree_index", values="leaf_value").loc[late.index].cumsum(axis=1).round(6)
    got = {r["round"]: r for r in rj.early_stop_ensemble(spark, sf0001).collect()}
    for k, r in got.items():
        assert math.isclose(r.auc, _auc(wide.iloc[:, k - 1].to_numpy(), late.to_numpy()))
    best = min(got, key=lambda k: (-got[k].auc, k))
    assert [k for k in got if got[k].kept] == list(range(1, best + 1))
    assert len(got) == min(best + rj.PATIENCE, wide.shape[1])


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_contributions_add_up(spark, request, which):
    base = request.getfixturevalue(which)
    out = rj.explain_scores(spark, base).toPandas()
    raw = trees.ensemble_score(read_table(spark, base, "impressions"), read_table(spark, base, "tree_nodes"), 1, strict=True).toPandas()
    total = out.groupby("imp_id").contribution.sum() + out.base.iloc[0]
    assert np.allclose(total.loc[raw.imp_id], raw.raw)
    assert math.isclose(out.base.iloc[0], raw.raw.mean())


def test_contributions_of_a_small_tree(spark):
    schema = ("model_id int, tree_index int, node_id int, split_feature string, decision_type string, threshold double, "
              "cat_set array<long>, left_child int, right_child int, leaf_value double")
    nodes = spark.createDataFrame([(1, 0, 0, "n_1", "<=", 1.0, None, 1, 2, None), (1, 0, 1, None, None, None, None, None, None, 4.0),
                                   (1, 0, 2, "c_03", "==", None, [7], 3, 9, None), (1, 0, 3, None, None, None, None, None, None, 8.0)], schema)
    rows = spark.createDataFrame([(1, 0.0, "7"), (2, 2.0, " 7"), (3, 2.0, "x"), (4, None, None)], "imp_id long, n_1 double, c_03 string")
    out = trees.contributions(rows, trees.load_ensemble(nodes, 1, strict=True), ["n_1", "c_03"])
    got = {(r.imp_id, r.feature): r.contribution for r in out.collect()}
    third = 8 / 3  # mean of the three rows that reach the second split, two of which miss its right child
    want = {(1, "n_1"): 1, (1, "c_03"): 0, **{(i, "n_1"): third - 3 for i in (2, 3, 4)}, (2, "c_03"): 8 - third,
            (3, "c_03"): -third, (4, "c_03"): -third}
    assert got == pytest.approx(want)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_drift_matches_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    rows = duck(base).execute("SELECT * FROM impressions LEFT JOIN ad_catalog USING (c_02) LEFT JOIN advertisers USING (c_08)").df()
    got = {r.column_name: r for r in rj.split_drift_report(spark, base).collect()}
    assert len(got) == 13
    for c, r in got.items():
        a, b = (rows.loc[rows.split == s, c] for s in ("train", "test"))
        assert math.isclose(r.null_train, a.isna().mean()) and math.isclose(r.null_test, b.isna().mean())
        a, b = a.dropna(), b.dropna()
        if c[0] == "n":
            xs = np.union1d(a, b)
            want = np.abs(np.searchsorted(np.sort(a), xs, "right") / len(a) - np.searchsorted(np.sort(b), xs, "right") / len(b)).max()
            assert r.unseen is None
        else:
            want = a.value_counts(normalize=True).sub(b.value_counts(normalize=True), fill_value=0).abs().sum() / 2
            assert math.isclose(r.unseen, (~b.isin(set(a))).mean(), abs_tol=1e-12)
        assert math.isclose(r.drift, want, abs_tol=1e-9)
