"""Feature selection and stacking jobs over the ad-serving tables.

* ``auc_column_gate`` keeps an encoded column when a one-column model beats an AUC
  threshold on a held-out half.  The one-column model is a piecewise-constant fit
  of the label over the column's quantile bins (the shape a tree on one feature
  has), fitted for all columns at once in one grouped pass, so the gate costs a
  few aggregations instead of one training job per column.
* ``chained_stacking`` trains boosted trees on groups of ten feature columns in
  turn, each also given the previous group's score; the last score is a feature.
* ``temporal_feature_stacking`` does the same with lagged hourly rate features of
  three category columns at a time.

Every labelled row is scored by models fitted to other rows, so a stage's score tells the next one
as much about train rows as about test rows.  Each stage's scores are checkpointed, so the
chain's lineage stays one stage deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relfeat.functions import scalars
from relfeat.operators import boosting, encoders, models, sampling, temporal
from relfeat.operators.boosting import TreeParams
from relfeat.plans import predict
from relfeat.session import materialize
from relfeat.sources import tables as src

ID = "imp_id"
GATE_CATS = ["c_01", "c_02", "c_03", "c_04"]
GATE_NUMS = ["n_1", "n_2", "n_3"]
RATE_CATS = ["c_01", "c_02", "c_03", "c_04"]


def gate_columns(spark: SparkSession, base: str) -> DataFrame:
    """Labelled train impressions with their encoded columns: rank codes, filled numbers, token and time values."""
    imp = src.read_table(spark, base, "impressions")
    labels = src.read_table(spark, base, "impression_labels")
    codes, _ = encoders.ordinal_encode(imp, GATE_CATS)
    enc = imp.select(ID, *[scalars.fill_num(c).alias(c) for c in GATE_NUMS],
                     F.coalesce(scalars.first_token("m_1"), F.lit(-1)).cast("double").alias("m_1__first"),
                     scalars.token_count("m_1").cast("double").alias("m_1__tokens"),
                     scalars.epoch_seconds_floor(F.coalesce("t_02", F.lit(0).cast("timestamp"))).cast("double")
                     .alias("t_02__epoch_s"))
    enc = enc.join(codes.select(ID, *[F.col(c).cast("double").alias(f"{c}__code") for c in GATE_CATS]), ID)
    lab = src.distinct_labels(labels).select(ID, "label")
    train = imp.where(F.col("split") == "train").select(ID)
    return enc.join(train, ID, "left_semi").join(lab, ID)


def column_gate(rows: DataFrame, columns, threshold: float = 0.53, seed: int = 0, n_bins: int = 64,
                id_col: str = "imp_id", label: str = "label") -> DataFrame:
    """Per column: hold-out AUC of its one-column model, and whether it beats ``threshold``.

    A seeded split puts ``ceil(n / 2)`` rows in the hold-out half.  On the fitting
    half each column is cut at ``n_bins - 1`` approximate quantiles and each bin
    predicts its smoothed label rate ``(clicks + rate) / (rows + 1)``; a bin the
    fitting half never filled predicts the overall rate.
    """
    part = sampling.random_split(rows.select(id_col), seed, 0.5, id_col).select(
        id_col, (F.col("part") == "test").alias("_hold"))
    long = rows.join(part, id_col).unpivot([id_col, label, "_hold"], list(columns), "column_name", "value")
    fit, hold = long.where(~F.col("_hold")), long.where(F.col("_hold"))
    probs = [i / n_bins for i in range(1, n_bins)]
    cuts = fit.groupBy("column_name").agg(F.percentile_approx("value", probs, 10_000).alias("_cuts"))
    rate = fit.agg(F.avg(label).alias("r")).first().r or 0.0

    def binned(df):
        return df.join(F.broadcast(cuts), "column_name", "left").withColumn(
            "_bin", F.size(F.filter(F.coalesce("_cuts", F.array().cast("array<double>")),
                                    lambda b: b < F.col("value"))))

    model = binned(fit).groupBy("column_name", "_bin").agg(
        ((F.sum(label) + F.lit(rate)) / (F.count(F.lit(1)) + 1)).alias("score"))
    scored = binned(hold).join(model, ["column_name", "_bin"], "left").select(
        "column_name", F.coalesce("score", F.lit(rate)).alias("score"), label)
    counts = scored.groupBy("column_name", "score").agg(F.count_if(F.col(label) == 1).alias("pos"),
                                                        F.count_if(F.col(label) == 0).alias("neg"))
    win = Window.partitionBy("column_name").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    run = counts.withColumn("_below", F.coalesce(F.sum("neg").over(win), F.lit(0)))
    per = run.groupBy("column_name").agg(
        F.sum("pos").alias("p"), F.sum("neg").alias("n"),
        F.sum(F.col("pos") * (F.col("_below") + 0.5 * F.col("neg"))).alias("_pairs"))
    auc = F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("_pairs") / (F.col("p") * F.col("n")))
    return per.select("column_name", auc.alias("auc"), F.coalesce(auc > threshold, F.lit(False)).alias("keep"))


def auc_column_gate(spark: SparkSession, base: str, threshold: float = 0.53, seed: int = 0) -> DataFrame:
    """Encoded impression columns with their one-column hold-out AUC and whether they are kept."""
    rows = materialize(gate_columns(spark, base))
    return column_gate(rows, [c for c in rows.columns if c not in (ID, "label")], threshold, seed)


def _stage_scores(table: DataFrame, prev: DataFrame | None, cols, params: TreeParams, folds: int) -> DataFrame:
    """Scores of every row by models that never saw its label.

    Labelled rows are dealt into ``folds`` parts.  Each part is scored by the model fitted to the
    other parts, and rows without a label by the mean of all models.
    """
    rows = table.join(prev, ID, "left") if prev is not None else table
    feats = list(cols) + (["prev_score"] if prev is not None else [])
    labelled = (F.col("split") == "train") & F.col("label").isNotNull()
    fold = F.when(labelled, F.pmod(F.xxhash64(F.lit(params.seed), ID), F.lit(folds)))
    rows = materialize(rows.select(ID, "split", "label", *feats, fold.alias("_fold")))
    fitted = models.run_parallel(lambda k: boosting.fit_trees(rows.where(F.col("_fold") != k), feats, params), range(folds), folds)
    scored = boosting.scores({f"_score_{k}": model for k, model in enumerate(fitted)}, rows, [ID, "_fold"])
    each = [F.col(f"_score_{k}") for k in range(folds)]
    own = F.coalesce(*[F.when(F.col("_fold") == k, p) for k, p in enumerate(each)], sum(each[1:], each[0]) / folds)
    return materialize(scored.select(ID, own.alias("prev_score")))


def chain_scores(table: DataFrame, groups, params: TreeParams | None = None, seed: int = 0, folds: int = 3) -> DataFrame:
    """``(imp_id, prev_score)`` after one stage of models per column group, each seeing the previous stage's score."""
    params = params or TreeParams(max_trees=30, max_depth=4, seed=seed)
    prev = None
    for cols in groups:
        prev = _stage_scores(table, prev, cols, params, folds)
    return prev


def chained_stacking(spark: SparkSession, base: str, group_size: int = 10) -> DataFrame:
    """The last score of a chain of boosted trees over groups of ten feature columns, per impression."""
    t = src.read_tables(spark, base)
    fs = predict.prepared(t, t["impression_labels"])
    cols = fs.feature_cols
    groups = [cols[i:i + group_size] for i in range(0, len(cols), group_size)]
    final = chain_scores(fs.table, groups)
    return fs.table.select(ID, "split").join(final, ID).select(
        ID, "split", F.col("prev_score").alias("stack_score"), F.lit(len(groups)).alias("n_groups"))


def rate_feature_table(impressions: DataFrame, labelled: DataFrame, columns, w: int = 10, offset: int = 10) -> DataFrame:
    """Every impression with the lagged hourly rate features of ``columns`` (from labelled train rows)."""
    out = impressions.select(ID, "split")
    for c in columns:
        counts = temporal.bucket_counts(labelled, c)
        out = out.join(temporal.sparse_lagged_rates(counts, impressions, c, w, offset), ID)
    return out


def temporal_feature_stacking(spark: SparkSession, base: str, batch_size: int = 3) -> DataFrame:
    """Running model score over batches of three category columns' lagged rate features."""
    imp = src.read_table(spark, base, "impressions")
    labels = src.read_table(spark, base, "impression_labels")
    labelled = src.labelled_train(imp, labels, ("t_01", *RATE_CATS))
    lab = src.distinct_labels(labels).select(ID, "label")
    rates = rate_feature_table(imp, labelled, RATE_CATS)
    table = materialize(rates.join(lab, ID, "left").withColumn(
        "label", F.when(F.col("split") == "train", F.col("label"))))
    batches = [RATE_CATS[i:i + batch_size] for i in range(0, len(RATE_CATS), batch_size)]
    groups = [[f"{c}__{k}" for c in b for k in ("pv_rate", "click_rate", "ctr_rate")] for b in batches]
    final = chain_scores(table, groups)
    return table.select(ID, "split").join(final, ID).select(
        ID, "split", F.col("prev_score").alias("score"), F.lit(len(groups)).alias("n_batches"))
