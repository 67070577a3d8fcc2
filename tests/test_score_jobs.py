"""Tree-ensemble scoring, blending and ROC statistics against brute-force versions."""

import math

import duckdb
import numpy as np
import pandas as pd
import pytest
from relfeat.plans import score_jobs as sc
from relfeat.sources.tables import table_path


def _walk(tree, row):
    """Plain recursive walk: unreadable splits go right, a missing child stops at the node."""
    node = tree[0]
    while True:
        lc, rc = node["left_child"], node["right_child"]
        if lc is None and rc is None:
            return node
        feature, kind = node["split_feature"], node["decision_type"]
        v = row.get(feature) if feature else None
        left = False
        if kind == "==" and v is not None:
            text = str(v).strip()
            if text.lstrip("+-").isdigit():
                left = int(text) in set(int(c) for c in (node["cat_set"] if node["cat_set"] is not None else []))
        elif kind == "<=" and v is not None and node["threshold"] is not None:
            left = not (isinstance(v, float) and math.isnan(v)) and float(v) <= node["threshold"]
        nxt = lc if left else rc
        if nxt is None or nxt not in tree:
            return node
        node = tree[nxt]


def _leaf_value(node):
    v = node["leaf_value"]
    return 0.0 if v is None or (isinstance(v, float) and math.isnan(v)) else v


def _brute(base, model_id):
    con = duckdb.connect()
    nodes = con.execute(f"SELECT * FROM read_parquet('{table_path(base, 'tree_nodes')}') "
                        f"WHERE model_id = {model_id}").df()
    trees = {}
    for rec in nodes.to_dict("records"):
        for k in ("left_child", "right_child", "threshold", "split_feature", "decision_type"):
            v = rec[k]
            if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
                rec[k] = None
            elif k in ("left_child", "right_child"):
                rec[k] = int(v)
        trees.setdefault(rec["tree_index"], {})[rec["node_id"]] = rec
    imps = con.execute(f"SELECT imp_id, c_03, n_1, n_2, n_3 FROM read_parquet('{table_path(base, 'impressions')}')").df()
    rows = imps.astype(object).where(imps.notna(), None).to_dict("records")
    return trees, rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_tree_scores_match_walker(spark, request, which):
    base = request.getfixturevalue(which)
    trees, rows = _brute(base, 1)
    want = {r["imp_id"]: sum(_leaf_value(_walk(t, r)) for t in trees.values()) for r in rows}
    got = {r.imp_id: (r.raw, r.score) for r in sc.tree_ensemble_score(spark, base).collect()}
    assert set(got) == set(want)
    for k, raw in want.items():
        assert math.isclose(got[k][0], raw, abs_tol=1e-9)
        assert math.isclose(got[k][1], 1 / (1 + math.exp(-raw)), abs_tol=1e-12)


def test_leaf_features_match_walker(spark, odd):
    trees, rows = _brute(odd, 2)
    want = {(r["imp_id"], i): _walk(t, r)["node_id"] for r in rows for i, t in trees.items()}
    got = {(r.imp_id, r.tree_index): r.leaf_node for r in sc.tree_leaf_features(spark, odd).collect()}
    assert got == want


def test_blend(spark, sf001):
    out = {(r.imp_id, r.blend_w): r.score for r in sc.blend_scores(spark, sf001).collect()}
    a = {r.imp_id: r.score for r in sc.tree_ensemble_score(spark, sf001, 1).collect()}
    b = {r.imp_id: r.score for r in sc.tree_ensemble_score(spark, sf001, 2).collect()}
    for i in a:
        assert math.isclose(out[(i, 1.0)], a[i]) and math.isclose(out[(i, 0.5)], 0.5 * a[i] + 0.5 * b[i])


def _brute_auc(scores, labels):
    s, y = np.asarray(scores), np.asarray(labels)
    pos, neg = s[y == 1], s[y == 0]
    gt = (pos[:, None] > neg[None, :]).sum()
    eq = (pos[:, None] == neg[None, :]).sum()
    return (gt + 0.5 * eq) / (len(pos) * len(neg))


def test_auc_and_curve_match_brute_force(spark, sf001):
    scored = sc._scored_labelled(spark, sf001).toPandas()
    got = sc.roc_auc(spark, sf001).first()
    assert got.positives == (scored.label == 1).sum() and got.negatives == (scored.label == 0).sum()
    assert math.isclose(got.auc, _brute_auc(scored.score, scored.label), rel_tol=1e-9)
    curve = sc.roc_curve(spark, sf001).toPandas().set_index("threshold")
    p, n = (scored.label == 1).sum(), (scored.label == 0).sum()
    for t in list(curve.index)[:50]:
        assert math.isclose(curve.loc[t, "tpr"], ((scored.score >= t) & (scored.label == 1)).sum() / p)
        assert math.isclose(curve.loc[t, "fpr"], ((scored.score >= t) & (scored.label == 0)).sum() / n)
    assert curve.loc[curve.index.min(), "tpr"] == 1.0 and curve.loc[curve.index.min(), "fpr"] == 1.0
