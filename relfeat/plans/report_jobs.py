"""Jobs that judge a dumped ensemble, calibrate and explain its scores, and watch features over time.

Summed leaf values are rounded to six decimals where scores are compared, so the distinct scores that a
window orders are bounded by that grid, however many rows were scored.
"""

from __future__ import annotations

import logging

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relfeat.operators import metrics, ordering, trees
from relfeat.session import materialize, work_path
from relfeat.sources import sinks
from relfeat.sources import tables as src

log = logging.getLogger(__name__)

SPLIT_COLUMNS = ["n_1", "n_2", "n_3", "c_03"]
PATIENCE = 30


def _labelled(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    return src.labelled_train(src.read_table(spark, base, "impressions"), src.read_table(spark, base, "impression_labels"), columns)


def calibrate_scores(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Click probability of every test impression: an isotonic curve from raw score to observed click rate.

    The curve is fitted to the labelled train impressions; between its points it is linear.
    """
    nodes, impressions = src.read_table(spark, base, "tree_nodes"), src.read_table(spark, base, "impressions")
    raw = F.round("raw", 6).alias("raw")
    fit = trees.ensemble_score(_labelled(spark, base, SPLIT_COLUMNS), nodes, model_id, keep=["label"], strict=True)
    points = materialize(fit.groupBy(raw).agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight")))
    if points.isEmpty():
        raise ValueError("no labelled train impressions to calibrate with")
    curve = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="weight", predictionCol="p").fit(points)
    test = trees.ensemble_score(impressions.where("split = 'test'"), nodes, model_id, strict=True).select("imp_id", raw)
    return curve.transform(test).select("imp_id", "raw", F.least(F.greatest("p", F.lit(0.0)), F.lit(1.0)).alias("probability"))


def early_stop_ensemble(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """Hold-out AUC after each tree, up to ``PATIENCE`` rounds without a gain; trees up to the best round are kept.

    The latest tenth of the labelled train impressions is the hold-out.  The kept trees are
    written as a node table, whose path is logged.
    """
    nodes = src.read_table(spark, base, "tree_nodes")
    rows = ordering.add_position(_labelled(spark, base, ["t_01", *SPLIT_COLUMNS]), ["t_01", "imp_id"])
    n = rows.count()
    ensemble = trees.load_ensemble(nodes, model_id, strict=True)
    scored = trees.running_scores(rows.where(F.col("pos") >= n * 9 // 10), ensemble, ["label"])
    found = {r["round"]: r["auc"] for r in metrics.grouped_auc(scored, ["round"], "raw").collect()}  # one row per tree
    run, best = [], 0
    for k in range(1, len(ensemble.roots) + 1):
        auc = found.get(k)
        run.append((k, auc))
        if auc is None or not best or auc > found[best]:
            best = k
        elif k - best >= PATIENCE:
            break
    kept = [int(ensemble.tree_index[i]) for i in ensemble.roots[:best]]
    path = work_path(spark, "kept-trees")
    nodes.where((F.col("model_id") == model_id) & F.col("tree_index").isin(kept)).write.parquet(path)
    log.info("%d trees kept in %s", best, path)
    return spark.createDataFrame([(k, auc, k <= best) for k, auc in run], "round int, auc double, kept boolean")


def evaluate_predictions(spark: SparkSession, base: str, labels_csv: str, model_id: int = 1) -> DataFrame:
    """AUC, log loss and mean score of an ensemble against a CSV label file: overall and per day, ad and slot."""
    impressions = src.read_table(spark, base, "impressions").where("split = 'train'")
    labels = src.distinct_labels(sinks.read_labels_csv(spark, labels_csv)).where("label IS NOT NULL")
    rows = impressions.join(labels.select("imp_id", "label"), "imp_id").withColumn("ad", F.col("c_02")).withColumn("slot", F.col("c_03"))
    scored = trees.ensemble_score(rows, src.read_table(spark, base, "tree_nodes"), model_id,
                                  keep=["label", "t_01", "ad", "slot"], strict=True)
    day = F.date_format(F.to_utc_timestamp("t_01", F.current_timezone()), "yyyy-MM-dd")
    scopes = {"all": F.lit("all"), "day": day, "c_02": F.coalesce("ad", F.lit("0")), "c_03": F.coalesce("slot", F.lit("0"))}
    parts = F.inline(F.array(*[F.struct(F.lit(k).alias("scope"), v.alias("value")) for k, v in scopes.items()]))
    # -ln(score) and -ln(1 - score) from the raw sum, which stays exact where the score rounds to 0 or 1
    margin = F.when(F.col("label") == 1, -F.col("raw")).otherwise(F.col("raw"))
    loss = F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
    cells = materialize(scored.select(parts, "label", "score", loss.alias("loss"), F.round("raw", 6).alias("raw")).groupBy(
        "scope", "value", "raw", "label").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("score"), F.sum("loss").alias("loss")))
    sums = cells.groupBy("scope", "value").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("positives"),
        (F.sum("score") / F.sum("n")).alias("mean_score"), (F.sum("loss") / F.sum("n")).alias("log_loss"))
    return sums.join(metrics.grouped_auc(cells, ["scope", "value"], "raw", weight="n"), ["scope", "value"])


def explain_scores(spark: SparkSession, base: str, model_id: int = 1) -> DataFrame:
    """How much each split feature moved every impression's raw score away from the average impression's."""
    ensemble = trees.load_ensemble(src.read_table(spark, base, "tree_nodes"), model_id, strict=True)
    return trees.contributions(src.read_table(spark, base, "impressions"), ensemble, SPLIT_COLUMNS)


def click_history_encoding(spark: SparkSession, base: str) -> DataFrame:
    """Click rate of every category value and interest of an impression, from strictly earlier labelled impressions.

    Counts before the hour come from hourly totals, and those inside it from a window per value and hour, so that
    a frequent value is spread over as many tasks as there are hours.
    """
    cats = ["c_01", "c_02", "c_03", "c_04"]
    labels = src.distinct_labels(src.read_table(spark, base, "impression_labels")).select("imp_id", "label")
    rows = src.read_table(spark, base, "impressions").join(labels, "imp_id", "left")
    label = F.when(F.col("split") == "train", F.col("label"))
    held = F.concat(F.array(*[_held(c, F.coalesce(c, F.lit("0"))) for c in cats]),
                    F.transform(F.array_distinct(F.split(F.coalesce("m_1", F.lit("0")), ",", -1)), lambda t: _held("m_1", t)))
    at = F.unix_micros("t_01")
    cells = rows.select("imp_id", at.alias("at"), F.floor(at / 3_600_000_000).alias("hour"), F.coalesce(label, F.lit(0)).alias("click"),
                        label.isNotNull().cast("int").alias("pv"), F.inline(held))
    key = ["column", "value"]
    hours = cells.groupBy(*key, "hour").agg(F.sum("pv").alias("pv_before"), F.sum("click").alias("click_before"))
    earlier_hours = Window.partitionBy(*key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*key, "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    before = hours.select(*key, "hour", *[F.coalesce(F.sum(c).over(earlier_hours), F.lit(0)).alias(c)
                                          for c in ("pv_before", "click_before")])
    counted = cells.select("imp_id", *key, "hour", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("pv", "click")])
    rate = (F.col("click") + F.col("click_before")) / (F.col("pv") + F.col("pv_before") + 1)
    return counted.join(before, [*key, "hour"]).groupBy("imp_id").agg(
        *[F.avg(F.when(F.col("column") == c, rate)).alias(f"{c}_rate") for c in [*cats, "m_1"]])


def _held(column: str, value: Column) -> Column:
    return F.struct(F.lit(column).alias("column"), value.alias("value"))


CLICK_HISTORY_SQL = """
WITH l AS (SELECT DISTINCT imp_id, label FROM impression_labels WHERE label IS NOT NULL),
cells AS (
  SELECT imp_id, t_01, split, col, unnest(vals) AS v FROM (
    SELECT imp_id, t_01, split, 'c_01' AS col, [coalesce(c_01, '0')] AS vals FROM impressions
    UNION ALL SELECT imp_id, t_01, split, 'c_02', [coalesce(c_02, '0')] FROM impressions
    UNION ALL SELECT imp_id, t_01, split, 'c_03', [coalesce(c_03, '0')] FROM impressions
    UNION ALL SELECT imp_id, t_01, split, 'c_04', [coalesce(c_04, '0')] FROM impressions
    UNION ALL SELECT imp_id, t_01, split, 'm_1', list_distinct(string_split(coalesce(m_1, '0'), ',')) FROM impressions)),
seen AS (
  SELECT c.imp_id, col, coalesce(sum(l.label) OVER w, 0) / (count(l.label) OVER w + 1) AS rate
  FROM cells c LEFT JOIN l ON l.imp_id = c.imp_id AND c.split = 'train'
  WINDOW w AS (PARTITION BY col, v ORDER BY t_01 RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT imp_id, avg(rate) FILTER (col = 'c_01') AS c_01_rate, avg(rate) FILTER (col = 'c_02') AS c_02_rate,
       avg(rate) FILTER (col = 'c_03') AS c_03_rate, avg(rate) FILTER (col = 'c_04') AS c_04_rate,
       avg(rate) FILTER (col = 'm_1') AS m_1_rate
FROM seen GROUP BY imp_id
"""

DRIFT_COLUMNS = {"impressions": ["c_01", "c_02", "c_03", "c_04", "n_1", "n_2", "n_3"],
                 "ad_catalog": ["c_08", "c_09", "n_7"], "advertisers": ["c_10", "c_11", "n_8"]}


def split_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """How far the distribution of each impression, ad and advertiser column moves between train and test.

    Numbers are compared by the largest distance of their cumulative distributions, categories by
    half the sum of the differences of their shares.
    """
    tables = src.read_tables(spark, base, DRIFT_COLUMNS)
    rows = tables["impressions"].join(tables["ad_catalog"], "c_02", "left").join(tables["advertisers"], "c_08", "left")
    columns = [c for names in DRIFT_COLUMNS.values() for c in names]
    number = lambda c: F.when(~F.isnan(c), F.col(c) + 0.0)
    cell = lambda c: F.struct(F.lit(c).alias("column_name"), (number(c) if c[0] == "n" else F.lit(None).cast("double")).alias("x"),
                              (F.lit(None).cast("string") if c[0] == "n" else F.col(c)).alias("text"))
    counts = materialize(rows.select("split", F.inline(F.array(*map(cell, columns)))).groupBy("column_name", "x", "text").agg(
        F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "test").alias("test")))
    missing = F.col("x").isNull() & F.col("text").isNull()
    there = lambda c: F.sum(F.when(~missing, F.col(c)).otherwise(0))
    totals = counts.groupBy("column_name").agg(
        *[F.try_divide(F.sum(F.when(missing, F.col(c)).otherwise(0)), F.sum(c)).alias(f"null_{c}") for c in ("train", "test")],
        there("train").alias("all_train"), there("test").alias("all_test"),
        F.sum(F.when(~missing & (F.col("train") == 0), F.col("test")).otherwise(0)).alias("new"))
    # One row per column, for the broadcasts below.
    gap = lambda a, b: F.abs(F.try_divide(a, F.col("all_train")) - F.try_divide(b, F.col("all_test")))
    known = counts.where(~missing)
    moved = known.where("text IS NOT NULL").join(F.broadcast(totals), "column_name").groupBy("column_name").agg(
        (F.sum(gap(F.col("train"), F.col("test"))) / 2).alias("drift"))
    for c in (c for c in columns if c[0] == "n"):
        run = ordering.running_totals(known.where(F.col("column_name") == c), "x", ["train", "test"])
        moved = moved.unionByName(run.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(
            F.max(gap(F.col("train_run"), F.col("test_run"))).alias("drift")))
    table = F.create_map(*[F.lit(x) for t, names in DRIFT_COLUMNS.items() for c in names for x in (c, t)])
    return totals.join(moved, "column_name", "left").select(
        table[F.col("column_name")].alias("table_name"), "column_name", "null_train", "null_test", "drift",
        F.when(F.col("column_name").startswith("c"), F.try_divide("new", "all_test")).alias("unseen"))
