"""Streaming hourly spend per ad, counting each re-delivered spend row once.

A re-delivered row is identical in every column, so deduplication keys on all
columns; rows that differ, even for the same ad, hour and channel, all count.  The
spend feed makes no promise about how late a row may arrive, so by default the
deduplication and the hourly totals keep their state for every hour seen (a
RocksDB state store keeps that on local disk rather than in memory).  When the feed
has a known bound, ``lateness`` sets a watermark on the hour so that Spark drops
the state of closed hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOURLY_KEYS = ("c_02", "t_01")
HOURLY_VALUES = ("n_rows", "spend", "shown")


def hourly_spend(spend: DataFrame, lateness: str | None = None) -> DataFrame:
    """Per ad and hour: distinct rows, spend (nulls skipped, 0 when all null) and times shown.

    Meant for update output mode.
    """
    rows = spend.withWatermark("t_01", lateness) if lateness else spend
    distinct = rows.dropDuplicates(list(spend.columns))
    return distinct.groupBy("c_02", "t_01").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("n_9"), F.lit(0.0)).alias("spend"),
        F.sum("n_10").alias("shown"))
