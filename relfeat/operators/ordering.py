"""Distributed row positions, running totals and smallest-k selection.

Global order is needed by chronological splits, rank encodings and exact ROC
statistics.  None of these helpers moves all rows into one partition:

* ``add_position`` range-partitions on the full sort key (ties broken by the key's
  last column, so a hot value is still split), numbers rows within each partition
  and adds the row counts of the earlier partitions from a table with one row per
  partition;
* ``running_totals`` buckets unique sort values by approximate quantiles, takes
  running sums inside each bucket and adds the totals of earlier buckets;
* ``smallest_per_group`` keeps the ``k`` smallest hash values per group by counting
  rows per hash bucket, so only the one boundary bucket of each group is ranked.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relfeat.session import materialize

_LOCAL_BITS = 33


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def add_position(df: DataFrame, order_cols, name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in the order of ``order_cols`` (a total order).

    The range-partitioned, sorted rows are checkpointed before the partition row
    counts are taken, so the numbering stays consistent if tasks are re-run.
    """
    n = partitions or _partitions(df)
    ordered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    tagged = materialize(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, ordered in a single small window.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    out = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return out.select(*df.columns, (F.col("_off") + local).alias(name))


def quantile_buckets(df: DataFrame, value: str, out: str, n_buckets: int = 256,
                     rel_error: float = 1e-3) -> DataFrame:
    """Bucket index of each row by approximate quantiles of ``value`` (order preserving)."""
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = sorted(set(v for v in df.approxQuantile(value, probs, rel_error) if v is not None))
    splits = [-float("inf")] + cuts + [float("inf")]
    if len(splits) < 3:
        return df.withColumn(out, F.lit(0.0))
    b = Bucketizer(splits=splits, inputCol=value, outputCol=out, handleInvalid="keep")
    return b.transform(df.withColumn(value, F.col(value).cast("double")))


def running_totals(df: DataFrame, value: str, sums, descending: bool = False,
                   inclusive: bool = True, n_buckets: int = 256) -> DataFrame:
    """Running sums of ``sums`` in the order of the unique column ``value``.

    ``<s>_run`` holds the total over rows before (and, when ``inclusive``, at) each
    row.  Buckets come from approximate quantiles; each bucket is windowed on its
    own and shifted by the totals of the earlier buckets (one row per bucket).
    """
    v = F.col(value)
    b = quantile_buckets(df, value, "_qb", n_buckets)
    if descending:
        b = b.withColumn("_qb", -F.col("_qb"))
    order = v.desc() if descending else v.asc()
    frame = Window.partitionBy("_qb").orderBy(order).rowsBetween(Window.unboundedPreceding,
                                                                0 if inclusive else -1)
    inner = b.select(*df.columns, "_qb", *[F.coalesce(F.sum(s).over(frame), F.lit(0)).alias(f"_{s}_in")
                                           for s in sums])
    totals = b.groupBy("_qb").agg(*[F.sum(s).alias(f"_{s}_tot") for s in sums])
    before = totals.select("_qb", *[F.coalesce(F.sum(f"_{s}_tot").over(
        Window.orderBy("_qb").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"_{s}_before")
        for s in sums])
    out = inner.join(F.broadcast(before), "_qb")
    return out.select(*df.columns, *[(F.col(f"_{s}_in") + F.col(f"_{s}_before")).alias(f"{s}_run")
                                     for s in sums])


_HASH_BUCKET_BITS = 16


def mark_smallest_per_group(df: DataFrame, hash_col: str, tie_col: str, quotas: dict,
                            group_col: str | None = None, out: str = "keep") -> DataFrame:
    """Flag rows whose rank by ``(hash_col, tie_col)`` within their group is below its quota.

    ``quotas`` maps group value to the number of rows to keep (any key when
    ungrouped).  Rows are counted per group and top hash bits; buckets wholly below
    the quota are kept, those above are not, and only the boundary bucket of each
    group is ranked with a window.  Hash values are uniform, so the boundary bucket
    holds about ``1/65536`` of its group whatever the skew of other columns.
    """
    g = F.col(group_col) if group_col else F.lit(0)
    qmap = {(0 if group_col is None else k): int(v) for k, v in quotas.items()}
    quota = F.element_at(F.create_map(*[x for k, v in qmap.items() for x in (F.lit(k), F.lit(v))]), g)
    hb = F.shiftright(F.col(hash_col), 63 - _HASH_BUCKET_BITS)
    tagged = df.withColumn("_g", g).withColumn("_hb", hb).withColumn("_q", F.coalesce(quota, F.lit(0)))
    counts = tagged.groupBy("_g", "_hb").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("_g").orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_g", "_hb", "_n", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    j = tagged.join(starts, ["_g", "_hb"])
    is_edge = (F.col("_before") < F.col("_q")) & (F.col("_before") + F.col("_n") > F.col("_q"))
    plain = j.where(~is_edge).withColumn(out, F.col("_before") + F.col("_n") <= F.col("_q"))
    rank = F.row_number().over(Window.partitionBy("_g", "_hb").orderBy(hash_col, tie_col))
    edge = j.where(is_edge).withColumn(out, F.col("_before") + rank <= F.col("_q"))
    return plain.unionByName(edge).select(*df.columns, out)


def smallest_per_group(df: DataFrame, hash_col: str, tie_col: str, quotas: dict,
                       group_col: str | None = None) -> DataFrame:
    """The rows that ``mark_smallest_per_group`` keeps."""
    marked = mark_smallest_per_group(df, hash_col, tie_col, quotas, group_col, "_keep")
    return marked.where("_keep").drop("_keep")


def first_rows(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``: a bounded top-k, ``n`` rows per task at most."""
    return df.orderBy(*order).limit(n)
