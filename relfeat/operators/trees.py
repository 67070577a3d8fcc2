"""Scoring rows with a boosted-tree ensemble stored as a flat node table.

A node table has one row per node: ``model_id``, ``tree_index``, ``node_id`` (root 0),
``split_feature``, ``decision_type`` (``<=`` or ``==``), ``threshold``, ``cat_set``,
``left_child``, ``right_child`` and ``leaf_value``.  A ``<=`` split sends a value left
when it is at most the threshold (null and NaN go right); an ``==`` split sends it
left when its integer reading is in ``cat_set`` (null or unparsable go right).

The ensemble is a model of some 50 bytes a node, which every task receives as arrays.  Tasks
send whole batches of rows down all trees at once, level by level, so neither the depth nor
the number of trees is limited.

Malformed nodes are routed by fixed rules: a split without a feature, a known
decision type or a threshold sends every row right (or, in a ``strict`` ensemble, stops it);
a row sent to a missing child stops at the node it is in, which then acts as its leaf; a leaf
without a value contributes 0; a tree without a root is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relfeat.functions import scalars

STEPS_AT_ONCE = 2_000_000


@dataclass(frozen=True)
class Ensemble:
    """All nodes of an ensemble as arrays; children and roots are places in them, -1 for none."""

    features: list[str]
    tree_index: np.ndarray
    node_id: np.ndarray
    feature: np.ndarray  # place in ``features``, -1 for none
    by_category: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray  # in the order of tree_index
    categories: np.ndarray  # all values of the category sets, sorted
    members: np.ndarray  # node * (len(categories) + 1) + place of the category, sorted

    def route(self, numbers: np.ndarray, integers: np.ndarray) -> np.ndarray:
        """The node that each row (first axis) ends at in each tree (second axis).

        ``numbers`` has a column per feature and a last one of NaN; ``integers`` holds places in ``categories``.
        """
        n, trees = len(numbers), len(self.roots)
        at, row, active = np.tile(self.roots, n), np.repeat(np.arange(n), trees), np.arange(n * trees)
        for _ in range(len(self.value)):  # no path is longer, unless nodes form a circle
            if not len(active):
                break
            node, r = at[active], row[active]
            feature = self.feature[node]
            left = numbers[r, feature] <= self.threshold[node]
            c = np.flatnonzero(self.by_category[node])
            left[c] = self._in_set(node[c], integers[r[c], feature[c]])
            after = np.where(left, self.left[node], self.right[node])
            active = active[after >= 0]
            at[active] = after[after >= 0]
        return at.reshape(n, trees)

    def _in_set(self, node: np.ndarray, category: np.ndarray) -> np.ndarray:
        if not len(self.members):
            return np.zeros(len(node), bool)
        key = node * (len(self.categories) + 1) + category
        return self.members[np.minimum(np.searchsorted(self.members, key), len(self.members) - 1)] == key

    def category_places(self, values: pa.Array) -> np.ndarray:
        """Places of integers in ``categories``; its length for nulls and other values."""
        none = len(self.categories)
        if not none:
            return np.zeros(len(values), np.int64)
        v = values.fill_null(0).to_numpy(zero_copy_only=False)
        place = np.minimum(np.searchsorted(self.categories, v), none - 1)
        return np.where((self.categories[place] == v) & values.is_valid().to_numpy(zero_copy_only=False), place, none)


def load_ensemble(nodes: DataFrame, model_id: int, strict: bool = False) -> Ensemble:
    """The nodes of one ensemble; repeated nodes count once.

    ``strict`` stops rows at a split that lacks its feature, decision type, threshold or category set.
    """
    found = nodes.where((F.col("model_id") == model_id) & F.col("tree_index").isNotNull() & F.col("node_id").isNotNull())
    rows = sorted(found.dropDuplicates(["tree_index", "node_id"]).collect(), key=lambda r: (r.tree_index, r.node_id))
    place = {(r.tree_index, r.node_id): i for i, r in enumerate(rows)}
    features = sorted({r.split_feature for r in rows if r.split_feature})
    categories = np.unique(np.array([v for r in rows for v in r.cat_set or [] if v is not None], np.int64))

    def whole(r) -> bool:
        rule = {"<=": r.threshold, "==": r.cat_set}.get(r.decision_type)
        return bool(r.split_feature) and rule is not None

    def children(side: str) -> np.ndarray:
        return np.array([place.get((r.tree_index, r[side]), -1) if whole(r) or not strict else -1 for r in rows], np.int64)

    members = [i * (len(categories) + 1) + np.searchsorted(categories, v)
               for i, r in enumerate(rows) if r.decision_type == "==" for v in r.cat_set or [] if v is not None]
    return Ensemble(
        features, np.array([r.tree_index for r in rows], np.int32), np.array([r.node_id for r in rows], np.int32),
        np.array([features.index(r.split_feature) if r.split_feature else -1 for r in rows], np.int64),
        np.array([r.decision_type == "==" and bool(r.split_feature) for r in rows], bool),
        np.array([r.threshold if r.decision_type == "<=" and r.threshold is not None else np.nan for r in rows], float),
        children("left_child"), children("right_child"), np.array([r.leaf_value or 0.0 for r in rows], float),
        np.array([i for i, r in enumerate(rows) if r.node_id == 0], np.int64), categories, np.unique(np.array(members, np.int64)))


def _value(df: DataFrame, feature: str) -> Column:
    if feature not in df.columns:
        return F.lit(None).cast("double")
    if isinstance(df.schema[feature].dataType, T.StringType):
        return F.trim(F.col(feature)).try_cast("double")
    return F.col(feature).cast("double")


def map_leaves(rows: DataFrame, ensemble: Ensemble, keep: list[str], make: Callable[[np.ndarray], dict[str, np.ndarray]],
               schema: str) -> DataFrame:
    """``keep`` and the columns that ``make`` derives from the nodes reached.

    ``make`` gets one row per row and one column per tree.  If it returns two-dimensional
    arrays, every row is repeated once per entry.  ``schema`` declares the derived columns.
    """
    names = ensemble.features
    parsed = rows.select(*keep, *[_value(rows, f).alias(f"_num_{i}") for i, f in enumerate(names)],
                         *[(scalars.parse_int(f) if f in rows.columns else F.lit(None)).cast("long").alias(f"_int_{i}")
                           for i, f in enumerate(names)])
    at_once = max(1, STEPS_AT_ONCE // max(1, len(ensemble.roots)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, at_once):
                b = whole.slice(first, at_once)
                numbers = np.full((b.num_rows, len(names) + 1), np.nan)
                integers = np.zeros((b.num_rows, len(names) + 1), np.int64)
                for i in range(len(names)):
                    numbers[:, i] = b.column(f"_num_{i}").to_numpy(zero_copy_only=False)
                    integers[:, i] = ensemble.category_places(b.column(f"_int_{i}"))
                made = make(ensemble.route(numbers, integers))
                times = {v.shape[1] for v in made.values() if v.ndim == 2}
                row = pa.array(np.repeat(np.arange(b.num_rows), times.pop() if times else 1))
                yield pa.RecordBatch.from_arrays([b.column(k).take(row) for k in keep] + [pa.array(v.ravel()) for v in made.values()],
                                                 [*keep, *made])

    kept = [f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keep]
    return parsed.mapInArrow(run, ", ".join([*kept, schema]))


def ensemble_score(rows: DataFrame, nodes: DataFrame, model_id: int, id_col: str = "imp_id", keep=(),
                   strict: bool = False) -> DataFrame:
    """``raw``, the sum of the leaf values reached, and ``score = sigmoid(raw)`` per row."""
    ensemble = load_ensemble(nodes, model_id, strict)
    raw = map_leaves(rows, ensemble, [id_col, *keep], lambda at: {"raw": ensemble.value[at].sum(axis=1)}, "raw double")
    return raw.select(id_col, *keep, "raw", (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("raw")))).alias("score"))


def leaf_features(rows: DataFrame, nodes: DataFrame, model_id: int, id_col: str = "imp_id") -> DataFrame:
    """One row per row and tree: ``tree_index`` and ``leaf_node``, the leaf reached."""
    e = load_ensemble(nodes, model_id)
    return map_leaves(rows, e, [id_col], lambda at: {"tree_index": e.tree_index[at], "leaf_node": e.node_id[at]},
                      "tree_index int, leaf_node int")


def running_scores(rows: DataFrame, ensemble: Ensemble, keep: list[str]) -> DataFrame:
    """``round`` and ``raw`` per row and tree: the sum of the first ``round`` trees, to six decimals."""
    def make(at: np.ndarray) -> dict[str, np.ndarray]:
        rounds = np.arange(1, at.shape[1] + 1, dtype=np.int32)
        return {"round": np.tile(rounds, (len(at), 1)), "raw": np.round(ensemble.value[at].cumsum(axis=1), 6) + 0.0}

    return map_leaves(rows, ensemble, keep, make, "round int, raw double")


def contributions(rows: DataFrame, ensemble: Ensemble, features: list[str], id_col: str = "imp_id") -> DataFrame:
    """How far each feature moved a row's raw score from the mean: id, feature, contribution and base.

    A node's value is the mean of the leaf values that the rows passing it end at.  Each step
    down credits the change of that value to the feature of the split.  ``base`` is the sum of the
    roots' values, so that base and all contributions add up to the raw score.
    """
    reached = map_leaves(rows, ensemble, [id_col], lambda at: {"node": at}, "node long").groupBy("node").count().collect()
    count = np.zeros(len(ensemble.value))  # one entry per node of the model
    count[[r["node"] for r in reached]] = [r["count"] for r in reached]
    total, steps, level = count * ensemble.value, [], ensemble.roots
    while len(level):  # from the roots down, then sums from the leaves up
        for side in (ensemble.left, ensemble.right):
            has = level[side[level] >= 0]
            steps.append((has, side[has]))
        level = np.concatenate([child for _, child in steps[-2:]])
    for parent, child in reversed(steps):
        np.add.at(count, parent, count[child])
        np.add.at(total, parent, total[child])
    mean = np.divide(total, count, out=np.zeros_like(total), where=count > 0)
    moved = np.zeros((len(mean), len(ensemble.features) + 1))  # the last column is for splits without a feature
    for parent, child in steps:
        moved[child] = moved[parent]
        moved[child, ensemble.feature[parent]] += mean[child] - mean[parent]
    # Rows that stop at a split, for want of the child they are sent to, take a last step to its own leaf value.
    moved[np.arange(len(mean)), ensemble.feature] += np.where(count > 0, ensemble.value - mean, 0)
    columns = [ensemble.features.index(f) if f in ensemble.features else None for f in features]
    per_leaf = np.stack([moved[:, c] if c is not None else np.zeros(len(mean)) for c in columns], axis=1)
    names = np.array(features, object)
    out = map_leaves(rows, ensemble, [id_col], lambda at: {
        "feature": np.tile(names, (len(at), 1)), "contribution": per_leaf[at].sum(axis=1)}, "feature string, contribution double")
    return out.withColumn("base", F.lit(float(mean[ensemble.roots].sum())))


def blend_scores(a: DataFrame, b: DataFrame, weights, id_col: str = "imp_id") -> DataFrame:
    """``w a + (1 - w) b`` per row for each blend weight ``w``."""
    j = a.select(id_col, F.col("score").alias("_a")).join(b.select(id_col, F.col("score").alias("_b")), id_col)
    ws = F.explode(F.array(*[F.lit(float(w)) for w in weights])).alias("blend_w")
    j = j.select(id_col, "_a", "_b", ws)
    return j.select(id_col, "blend_w", (F.col("blend_w") * F.col("_a") + (1 - F.col("blend_w")) * F.col("_b")).alias("score"))
