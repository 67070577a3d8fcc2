"""Scoring impressions with the dumped tree ensembles, blending and ROC evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relfeat.operators import metrics, trees
from relfeat.sources import tables as src


def _imp(spark, base) -> DataFrame:
    return src.read_table(spark, base, "impressions")


def _nodes(spark, base) -> DataFrame:
    return src.read_table(spark, base, "tree_nodes")


def tree_ensemble_score(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Every impression scored by ensemble ``model_id``: summed leaf values and their sigmoid."""
    return trees.ensemble_score(_imp(spark, base), _nodes(spark, base), model_id)


def tree_leaf_features(spark: SparkSession, base: str, model_id: int = 2) -> DataFrame:
    """The leaf every impression reaches in every tree of ensemble ``model_id``."""
    return trees.leaf_features(_imp(spark, base), _nodes(spark, base), model_id)


def blend_scores(spark: SparkSession, base: str, weights=(1.0, 0.5)) -> DataFrame:
    """``w a + (1 - w) b`` of the two ensembles' scores per impression, for each weight."""
    a = tree_ensemble_score(spark, base, 1)
    b = tree_ensemble_score(spark, base, 2)
    return trees.blend_scores(a, b, weights)


def _scored_labelled(spark, base) -> DataFrame:
    rows = src.labelled_train(_imp(spark, base), src.read_table(spark, base, "impression_labels"),
                              ("c_03", "n_1", "n_2", "n_3"))
    scored = trees.ensemble_score(rows, _nodes(spark, base), 1)
    return scored.join(rows.select("imp_id", "label"), "imp_id")


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact ROC AUC of ensemble 1's score against the labels of the labelled train impressions."""
    return metrics.roc_auc(_scored_labelled(spark, base))


def roc_curve(spark: SparkSession, base: str) -> DataFrame:
    """False- and true-positive rates at every distinct score of ensemble 1."""
    return metrics.roc_curve(_scored_labelled(spark, base))
