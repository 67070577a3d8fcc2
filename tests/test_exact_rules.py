"""Rules that hold at every size: exact cuts, checked schemas, complete tree routing, a steady step."""

from __future__ import annotations

import pytest

from relfeat.operators import encoders, sampling, trees
from relfeat.sources.tables import read_table


def test_time_split_cuts_exactly(spark):
    rows = spark.range(113).selectExpr("id AS imp_id", "timestamp_seconds(id) AS t_01")
    parts = {r.part: r["count"] for r in sampling.time_split(rows).groupBy("part").count().collect()}
    assert parts == {"train": 63, "valid": 27, "test": 23}


@pytest.mark.parametrize(("columns", "error"), [("'x' AS c_08, 'y' AS c_10, '1' AS c_11, 'text' AS n_8", TypeError),
                                                ("'x' AS c_08, 'y' AS c_10, '1' AS c_11", ValueError)])
def test_stored_schema_is_checked(spark, tmp_path, columns, error):
    spark.sql(f"SELECT {columns}").write.parquet(f"{tmp_path}/advertisers.parquet")
    with pytest.raises(error):
        read_table(spark, str(tmp_path), "advertisers")


def test_deep_trees_keep_every_row(spark):
    """A chain of 70 splits, whose last left child has no row of its own."""
    schema = ("model_id int, tree_index int, node_id int, split_feature string, decision_type string, threshold double, "
              "cat_set array<long>, left_child int, right_child int, leaf_value double")
    chain = [(1, 0, i, "n_1", "<=", float(i), None, 1000 + i, i + 1, None) for i in range(70)]
    leaves = [(1, 0, 1000 + i, None, None, None, None, None, None, 1.0) for i in range(69)]
    nodes = spark.createDataFrame([*chain, *leaves, (1, 0, 70, None, None, None, None, None, None, 2.0)], schema)
    rows = spark.createDataFrame([(1, 0.0), (2, 69.0), (3, 500.0), (4, None)], "imp_id long, n_1 double")
    got = {r.imp_id: r.leaf_node for r in trees.leaf_features(rows, nodes, 1).collect()}
    assert got == {1: 1000, 2: 69, 3: 70, 4: 70}


def test_ensembles_of_any_size_score_every_row(spark):
    """10,000 trees of three nodes each."""
    nodes = spark.range(30_000).selectExpr(
        "1 AS model_id", "int(id DIV 3) AS tree_index", "int(id % 3) AS node_id", "IF(id % 3 = 0, 'n_1', NULL) AS split_feature",
        "IF(id % 3 = 0, '<=', NULL) AS decision_type", "IF(id % 3 = 0, double(id DIV 3), NULL) AS threshold",
        "CAST(NULL AS array<long>) AS cat_set", "IF(id % 3 = 0, 1, NULL) AS left_child", "IF(id % 3 = 0, 2, NULL) AS right_child",
        "IF(id % 3 = 1, 1D, 0D) AS leaf_value")
    rows = spark.range(500).selectExpr("id AS imp_id", "double(id * 10) AS n_1")
    assert {r.imp_id: r.raw for r in trees.ensemble_score(rows, nodes, 1).collect()} == {i: 10_000 - 10 * i for i in range(500)}


def test_terms_hold_letters_of_any_script(spark):
    rows = spark.createDataFrame([(1, "été, слово")], "imp_id long, m_1 string")
    assert {r.term for r in encoders.tfidf_top_terms(rows).collect()} == {"été", "слово"}
