"""Point-in-time joins, sessions and hourly rate features.

Per-key time logic (as-of lookups, running history, sessions) is evaluated in two
levels so that a key holding a large share of the rows never becomes one window
partition:

1. rows are windowed per ``(key, time bucket)``; a bucket is ``bucket_micros`` wide;
2. a per-``(key, bucket)`` summary table, whose size per key is bounded by the number
   of buckets and not by the number of rows, carries state from earlier buckets.

Both levels are plain windows and aggregates, so Spark sorts and spills them as
usual; results are exact and do not depend on the bucket width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relfeat import roles
from relfeat.functions import scalars

HOUR = scalars.MICROS_PER_HOUR
UNBOUNDED = Window.unboundedPreceding


def _bucket(t: str, width: int) -> Column:
    return scalars.time_bucket(t, width)


def asof_latest(parent: DataFrame, child: DataFrame, key: str, id_col: str, child_id: str,
                payload, parent_time: str = "t_01", child_time: str = "t_01",
                bucket_micros: int = HOUR) -> DataFrame:
    """For each parent row: the latest child row of its key at or before the parent time.

    Ties in time go to the largest ``child_id``.  Returns ``id_col`` plus a struct
    column ``rec`` with ``t``, ``id`` and the ``payload`` columns of the chosen child
    row, null when there is none or the key is null.
    """
    rec = F.struct(F.col(child_time).alias("t"), F.col(child_id).alias("id"),
                   *[F.col(c) for c in payload]).alias("_rec")
    c = child.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), F.col(child_time).alias("_t"), _bucket(child_time, bucket_micros).alias("_b"),
        F.lit(0).alias("_side"), F.col(child_id).alias("_cid"), rec, F.lit(None).cast("long").alias("_pid"))
    rec_type = c.schema["_rec"].dataType
    p = parent.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), F.col(parent_time).alias("_t"), _bucket(parent_time, bucket_micros).alias("_b"),
        F.lit(1).alias("_side"), F.lit(None).cast("long").alias("_cid"), F.lit(None).cast(rec_type).alias("_rec"),
        F.col(id_col).cast("long").alias("_pid"))
    w = Window.partitionBy("_k", "_b").orderBy("_t", "_side", "_cid").rowsBetween(UNBOUNDED, 0)
    within = (c.unionByName(p).select("_k", "_b", "_side", "_pid", F.last("_rec", True).over(w).alias("_in"))
              .where(F.col("_side") == 1))
    prev = _carry_from_earlier_buckets(
        c.groupBy("_k", "_b").agg(F.max("_rec").alias("_v")),
        p.select("_k", "_b").distinct(), lambda v, w2: F.max(v).over(w2))
    joined = within.join(prev, ["_k", "_b"], "left")
    found = joined.select(F.col("_pid").alias(id_col), F.coalesce("_in", "_carry").alias("rec"))
    return parent.select(F.col(id_col).cast("long").alias(id_col)).join(found, id_col, "left")


def _carry_from_earlier_buckets(per_bucket: DataFrame, parent_buckets: DataFrame, fn) -> DataFrame:
    """For each parent ``(_k, _b)``: ``fn`` of the per-bucket value ``_v`` over buckets before ``_b``.

    ``per_bucket`` has one row per key and bucket, so a key's window holds at most
    as many rows as there are buckets, whatever its number of rows.
    """
    a = per_bucket.select("_k", "_b", F.lit(1).alias("_side"), "_v")
    m = parent_buckets.select("_k", "_b", F.lit(0).alias("_side"), F.lit(None).cast(a.schema["_v"].dataType).alias("_v"))
    w = Window.partitionBy("_k").orderBy("_b", "_side").rowsBetween(UNBOUNDED, 0)
    return (a.unionByName(m).select("_k", "_b", "_side", fn(F.col("_v"), w).alias("_carry"))
            .where(F.col("_side") == 0).drop("_side"))


def asof_join(impressions: DataFrame, actions: DataFrame, bucket_micros: int = HOUR) -> DataFrame:
    """Each impression with the user's latest action at or before its time (ties: largest id)."""
    found = asof_latest(impressions, actions, "c_01", "imp_id", "action_id", ["c_05", "n_5"],
                        bucket_micros=bucket_micros)
    return found.select("imp_id", F.col("rec.id").alias("action_id"), F.col("rec.t").alias("act_t_01"),
                        F.col("rec.c_05").alias("c_05"), F.col("rec.n_5").alias("n_5"))


def history_before(impressions: DataFrame, actions: DataFrame, conversion_type: str = "3",
                   bucket_micros: int = HOUR) -> DataFrame:
    """Per impression: the user's actions strictly before its time.

    ``n_actions``, ``n_conversions`` (``c_05`` equal to ``conversion_type``),
    ``conv_amount`` (their ``n_5``, null as 0) and ``last_action_time``.  Running sums
    are taken per ``(user, bucket)`` and completed with the totals of earlier buckets.
    """
    conv = (F.col("c_05") == conversion_type)
    a = actions.where(F.col("c_01").isNotNull()).select(
        F.col("c_01").alias("_k"), F.col("t_01").alias("_t"), _bucket("t_01", bucket_micros).alias("_b"),
        F.lit(1).alias("_side"), F.lit(None).cast("long").alias("_pid"),
        F.lit(1).alias("_n"), F.when(conv, 1).otherwise(0).alias("_c"),
        F.when(conv, F.coalesce(F.col("n_5"), F.lit(0.0))).otherwise(0.0).alias("_a"),
        F.col("t_01").alias("_lt"))
    p = impressions.where(F.col("c_01").isNotNull()).select(
        F.col("c_01").alias("_k"), F.col("t_01").alias("_t"), _bucket("t_01", bucket_micros).alias("_b"),
        F.lit(0).alias("_side"), F.col("imp_id").alias("_pid"), F.lit(0).alias("_n"), F.lit(0).alias("_c"),
        F.lit(0.0).alias("_a"), F.lit(None).cast("timestamp").alias("_lt"))
    w = Window.partitionBy("_k", "_b").orderBy("_t", "_side").rowsBetween(UNBOUNDED, 0)
    within = (a.unionByName(p).select(
        "_k", "_b", "_side", "_pid", F.sum("_n").over(w).alias("_wn"), F.sum("_c").over(w).alias("_wc"),
        F.sum("_a").over(w).alias("_wa"), F.max("_lt").over(w).alias("_wl")).where(F.col("_side") == 0))
    per_bucket = a.groupBy("_k", "_b").agg(F.struct(
        F.sum("_n").alias("n"), F.sum("_c").alias("c"), F.sum("_a").alias("a"), F.max("_lt").alias("l")).alias("_v"))
    prev = _carry_from_earlier_buckets(
        per_bucket, p.select("_k", "_b").distinct(),
        lambda v, w2: F.struct(F.sum(v["n"]).over(w2).alias("n"), F.sum(v["c"]).over(w2).alias("c"),
                               F.sum(v["a"]).over(w2).alias("a"), F.max(v["l"]).over(w2).alias("l")))
    joined = within.join(prev, ["_k", "_b"], "left")
    found = joined.select(
        F.col("_pid").alias("imp_id"),
        (F.col("_wn") + F.coalesce(F.col("_carry.n"), F.lit(0))).cast("bigint").alias("n_actions"),
        (F.col("_wc") + F.coalesce(F.col("_carry.c"), F.lit(0))).cast("bigint").alias("n_conversions"),
        (F.col("_wa") + F.coalesce(F.col("_carry.a"), F.lit(0.0))).alias("conv_amount"),
        F.coalesce(F.col("_wl"), F.col("_carry.l")).alias("last_action_time"))
    out = impressions.select("imp_id").join(found, "imp_id", "left")
    return out.select("imp_id", F.coalesce("n_actions", F.lit(0)).cast("bigint").alias("n_actions"),
                      F.coalesce("n_conversions", F.lit(0)).cast("bigint").alias("n_conversions"),
                      F.coalesce("conv_amount", F.lit(0.0)).alias("conv_amount"), "last_action_time")


def _last_n(arr: Column, n: int) -> Column:
    return F.slice(arr, F.greatest(F.lit(1), F.size(arr) - (n - 1)), n)


def recent_rows(impressions: DataFrame, actions: DataFrame, n: int = 5, bucket_micros: int = HOUR) -> DataFrame:
    """Per impression: the user's ``n`` most recent actions at or before its time, oldest first.

    Actions and impressions are dealt out once, by user and bucket.  Each bucket leaves a summary, its last ``n``
    actions, and the summaries of earlier buckets fill what an impression's own bucket lacks.  Returns ``imp_id``
    and ``frame``, which is empty for impressions without a user or time.
    """
    known = F.col("c_01").isNotNull() & F.col("t_01").isNotNull()
    values = F.struct("n_4", "n_5", scalars.parse_int("c_05").cast("double").alias("c_05"))
    a = actions.where(known).select(F.col("c_01").alias("_k"), _bucket("t_01", bucket_micros).alias("_b"), F.col("t_01").alias("_t"),
                                    F.lit(0).alias("_side"), F.col("action_id").alias("_id"), values.alias("_v"))
    p = impressions.where(known).select(F.col("c_01").alias("_k"), _bucket("t_01", bucket_micros).alias("_b"), F.col("t_01").alias("_t"),
                                        F.lit(1).alias("_side"), F.col("imp_id").alias("_id"), F.lit(None).cast(a.schema["_v"].dataType).alias("_v"))
    of_side = Window.partitionBy("_k", "_b", "_side").orderBy("_t", "_id").rowsBetween(-(n - 1), 0)
    so_far = Window.partitionBy("_k", "_b").orderBy("_t", "_side", "_id").rowsBetween(UNBOUNDED, 0)
    rows = a.unionByName(p).repartition("_k", "_b").withColumn(
        "_tail", F.when(F.col("_side") == 0, F.collect_list("_v").over(of_side))).withColumn("_in", F.last("_tail", True).over(so_far))

    buckets = rows.groupBy("_k", "_b").agg(F.max_by("_in", F.struct("_t", "_side", "_id")).alias("_tail")).repartition("_k")
    occupied = Window.partitionBy("_k", F.col("_tail").isNotNull()).orderBy("_b").rowsBetween(-(n - 1), 0)
    earlier = Window.partitionBy("_k").orderBy("_b").rowsBetween(UNBOUNDED, -1)
    carried = buckets.withColumn("_last", F.when(F.col("_tail").isNotNull(), _last_n(F.flatten(F.collect_list("_tail").over(occupied)), n))).select(
        "_k", "_b", F.last("_last", True).over(earlier).alias("_carry"))

    empty = F.array().cast(rows.schema["_in"].dataType)
    found = rows.where(F.col("_side") == 1).select("_k", "_b", "_id", "_in").join(carried, ["_k", "_b"], "left").select(
        F.col("_id").alias("imp_id"), _last_n(F.concat(F.coalesce("_carry", empty), F.coalesce("_in", empty)), n).alias("frame"))
    return found.unionByName(impressions.where(~known).select("imp_id", empty.alias("frame")))


def _array_mean(arr: Column) -> Column:
    present = F.filter(arr, lambda x: x.isNotNull())
    total = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(present) > 0, total / F.size(present))


def _array_sum(arr: Column) -> Column:
    present = F.filter(arr, lambda x: x.isNotNull())
    return F.when(F.size(present) > 0, F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x))


def rolling_rows_join(impressions: DataFrame, actions: DataFrame, n: int = 5,
                      bucket_micros: int = HOUR) -> DataFrame:
    """Statistics of the user's ``n`` latest actions as of each impression, never later ones."""
    rr = recent_rows(impressions, actions, n, bucket_micros)
    f = F.col("frame")
    return rr.select(
        "imp_id", F.size(f).cast("int").alias("n_rows"),
        _array_mean(F.transform(f, lambda e: e["n_4"])).alias("n_4_mean"),
        _array_sum(F.transform(f, lambda e: e["n_5"])).alias("n_5_sum"),
        _array_mean(F.transform(f, lambda e: e["c_05"])).alias("c_05_mean"))


def sessions(actions: DataFrame, key: str = "c_01", time_col: str = "t_01", id_col: str = "action_id",
             gap_seconds: int = 1800, bucket_micros: int = HOUR) -> DataFrame:
    """Sessions of each key: a new one starts when the gap to the previous row exceeds ``gap_seconds``.

    Rows are first grouped into the sessions of their ``(key, bucket)``, of which there are only as many as gaps fit
    into a bucket.  Those of a key are then merged wherever the gap between two is short enough.  One row per session.
    """
    def numbered(rows: DataFrame, start: str, end: str, window) -> DataFrame:
        before = F.lag(end).over(window)
        begins = before.isNull() | (scalars.seconds_between(F.col(start), before) > gap_seconds)
        return rows.withColumn("_begins", begins.cast("int")).withColumn("_session", F.sum("_begins").over(window.rowsBetween(UNBOUNDED, 0)))

    a = actions.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), F.col(time_col).alias("_t"), F.col(id_col).alias("_id"), _bucket(time_col, bucket_micros).alias("_b"))
    parts = numbered(a, "_t", "_t", Window.partitionBy("_k", "_b").orderBy("_t", "_id")).groupBy("_k", "_b", "_session").agg(
        F.min("_t").alias("_from"), F.max("_t").alias("_to"), F.count(F.lit(1)).alias("_n")).drop("_session")
    return numbered(parts, "_from", "_to", Window.partitionBy("_k").orderBy("_from")).groupBy("_k", "_session").agg(
        F.min("_from").alias("session_start"), F.max("_to").alias("session_end"), F.sum("_n").alias("n_actions")).select(
        F.col("_k").alias(key), "session_start", "session_end", "n_actions")


def late_action_report(actions: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per UTC logging day: actions, actions logged more than ``late_seconds`` late, largest delay."""
    delay = scalars.seconds_between("t_02", "t_01")
    return actions.groupBy(scalars.utc_date("t_02").alias("day")).agg(
        F.count(F.lit(1)).alias("n_actions"), F.count_if(delay > late_seconds).alias("n_late"),
        F.max(delay).cast("double").alias("max_delay_s"))


# Hourly rate features of a category column.


def bucket_counts(labelled: DataFrame, column: str = "c_03", time_col: str = "t_01",
                  width_micros: int = HOUR) -> DataFrame:
    """Per value and time bucket: rows shown (``pv``) and label sum (``click``); null is "0"."""
    v = F.coalesce(F.col(column), F.lit(roles.CAT_SENTINEL)).alias(column)
    return labelled.groupBy(v, scalars.time_bucket(time_col, width_micros).alias("bucket")).agg(
        F.count(F.lit(1)).alias("pv"), F.sum("label").cast("bigint").alias("click"))


def gap_filled_rate(counts: DataFrame, column: str = "c_03", min_buckets: int = 4) -> DataFrame:
    """Counts on the complete bucket grid from the first to the last occupied bucket, zero-filled.

    Values with fewer than ``min_buckets`` occupied buckets are left out.  The grid
    has (kept values) x (buckets) rows, independent of the number of input rows.
    ``ctr = click / (pv + 1)``.
    """
    bounds = counts.agg(F.min("bucket").alias("lo"), F.max("bucket").alias("hi")).first()
    spark = counts.sparkSession
    if bounds is None or bounds.lo is None:
        return spark.createDataFrame([], f"{column} string, bucket bigint, pv bigint, click bigint, ctr double")
    kept = counts.groupBy(column).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_buckets)
    lo, hi = F.lit(bounds.lo).cast("bigint"), F.lit(bounds.hi).cast("bigint")
    grid = kept.select(column, F.explode(F.sequence(lo, hi)).alias("bucket"))
    g = grid.join(counts, [column, "bucket"], "left").select(
        column, "bucket", F.coalesce("pv", F.lit(0)).cast("bigint").alias("pv"),
        F.coalesce("click", F.lit(0)).cast("bigint").alias("click"))
    return g.withColumn("ctr", F.col("click") / (F.col("pv") + 1))


def _trailing_mean(c: str, w: int, window) -> Column:
    frame = window.rowsBetween(-(w - 1), 0)
    return F.when(F.count(F.col(c)).over(frame) == w, F.avg(F.col(c)).over(frame))


def iterated_rolling_mean(grid: DataFrame, column: str = "c_03", w: int = 10, passes: int = 2,
                          cols=("pv", "click", "ctr")) -> DataFrame:
    """Trailing ``w``-bucket means, re-applied ``passes`` times to their own output.

    A mean is null until its window holds ``w`` non-null values.  Outputs
    ``<col>_m1`` ... ``<col>_m<passes>``.
    """
    win = Window.partitionBy(column).orderBy("bucket")
    out = grid.select(column, "bucket", *cols)
    prev = list(cols)
    for k in range(1, passes + 1):
        names = [f"{c}_m{k}" for c in cols]
        out = out.select(*out.columns, *[_trailing_mean(p, w, win).alias(n) for p, n in zip(prev, names)])
        prev = names
    return out.drop(*cols)


def lagged_rate_features(rows: DataFrame, rolled: DataFrame, column: str = "c_03", offset: int = 10,
                         time_col: str = "t_01", id_col: str = "imp_id", width_micros: int = HOUR,
                         names=(("pv_m1", "pv_rate"), ("click_m1", "click_rate"), ("ctr_m1", "ctr_rate")),
                         carry: bool = False) -> DataFrame:
    """Each row gets its value's trailing means from ``offset`` buckets earlier; missing is -1.

    ``offset`` must be at least 1, so a row never sees the bucket holding its own label.  With ``carry``,
    rows later than the grid get its last means, as when rows are scored after the labels end.
    """
    if offset < 1:
        raise ValueError("offset must be at least 1")
    bucket = scalars.time_bucket(time_col, width_micros) - offset
    if carry:
        bucket = F.least(bucket, F.lit(rolled.agg(F.max("bucket")).first()[0]).cast("bigint"))
    r = rows.select(id_col, F.coalesce(F.col(column), F.lit(roles.CAT_SENTINEL)).alias(column), bucket.alias("bucket"))
    g = rolled.select(column, "bucket", *[F.col(a).alias(b) for a, b in names])
    j = r.join(g, [column, "bucket"], "left")
    return j.select(id_col, *[F.coalesce(F.col(b), F.lit(roles.NUM_SENTINEL)).alias(b) for _, b in names])


def sparse_lagged_rates(counts: DataFrame, rows: DataFrame, column: str, w: int = 10, offset: int = 10,
                        min_buckets: int = 4, prefix: str | None = None, time_col: str = "t_01",
                        id_col: str = "imp_id", width_micros: int = HOUR) -> DataFrame:
    """``lagged_rate_features`` of one trailing-mean pass, without building the dense bucket grid.

    The trailing sums are evaluated only at the occupied buckets and at the distinct
    ``(value, bucket - offset)`` points that rows ask for, with a range frame of
    ``w`` buckets; an empty bucket adds zero, which is what the zero-filled grid
    holds.  A point gets a rate only where the grid has a full window: its value has
    at least ``min_buckets`` occupied buckets, and the point lies between the first
    occupied bucket plus ``w - 1`` and the last occupied bucket.  Elsewhere -1.  The
    window partitions hold one value's buckets, never its rows, so a hot value costs
    no more than any other.
    """
    if offset < 1:
        raise ValueError("offset must be at least 1")
    prefix = prefix or column
    bounds = counts.agg(F.min("bucket").alias("lo"), F.max("bucket").alias("hi")).first()
    value = F.coalesce(F.col(column), F.lit(roles.CAT_SENTINEL))
    r = rows.select(id_col, value.alias(column), (scalars.time_bucket(time_col, width_micros) - offset).alias("bucket"))
    out_names = [f"{prefix}__pv_rate", f"{prefix}__click_rate", f"{prefix}__ctr_rate"]
    if bounds is None or bounds.lo is None:
        return r.select(id_col, *[F.lit(roles.NUM_SENTINEL).alias(n) for n in out_names])
    kept = counts.groupBy(column).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_buckets)
    occupied = counts.join(kept.select(column), column, "left_semi").select(
        column, "bucket", F.col("pv").cast("double").alias("pv"), F.col("click").cast("double").alias("click"),
        (F.col("click") / (F.col("pv") + 1)).alias("ctr"), F.lit(False).alias("_q"))
    asked = r.select(column, "bucket").distinct().join(kept.select(column), column, "left_semi").select(
        column, "bucket", *[F.lit(None).cast("double").alias(c) for c in ("pv", "click", "ctr")], F.lit(True).alias("_q"))
    win = Window.partitionBy(column).orderBy("bucket").rangeBetween(-(w - 1), 0)
    full = (F.col("bucket") >= F.lit(bounds.lo + w - 1)) & (F.col("bucket") <= F.lit(bounds.hi))
    sums = occupied.unionByName(asked).select(
        column, "bucket", "_q",
        *[F.when(full, F.coalesce(F.sum(c).over(win), F.lit(0.0)) / w).alias(n)
          for c, n in zip(("pv", "click", "ctr"), out_names)]).where("_q").drop("_q")
    j = r.join(sums, [column, "bucket"], "left")
    return j.select(id_col, *[F.coalesce(F.col(n), F.lit(roles.NUM_SENTINEL)).alias(n) for n in out_names])
