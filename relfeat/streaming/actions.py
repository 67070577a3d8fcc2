"""Streaming ingestion of user actions: re-delivery removal and daily counts by event day.

Actions are logged at most ``LATENESS`` after they happen, and the stream arrives
roughly in logging order.  A watermark on the event time ``t_01`` with that delay
therefore never passes an action that is still to arrive for the first time, and it
lets Spark drop the state of old actions and old days:

* deduplication keys on ``(action_id, t_01)``; a re-delivered copy is identical, so
  it carries the same event time and meets the stored key while that is held, and is
  dropped as late after that;
* daily counts group by a one-day event-time window, so a day's totals keep being
  updated by late actions until the watermark closes the day.

Both queries write through exactly-once sinks (a file sink, or ``foreachBatch`` into
an upsert table) and keep their progress in a checkpoint folder, so a stopped job
resumes where it stopped, without losing or repeating an action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relfeat.functions import scalars

# Actions are logged up to five days after they happen; one more day absorbs
# files that arrive slightly out of logging order.
LATENESS = "6 days"

DAILY_KEYS = ("day", "c_05")
DAILY_VALUES = ("n_actions", "amount")


def deduplicated(actions: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Each distinct action once, as first delivered."""
    return actions.withWatermark("t_01", lateness).dropDuplicates(["action_id", "t_01"])


def daily_counts(actions: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Per UTC event day and action type: distinct actions and their amount (null as 0).

    Meant for update output mode: each micro-batch emits the new totals of the
    days and types it touched.
    """
    distinct = deduplicated(actions, lateness)
    per_day = distinct.groupBy(F.window("t_01", "1 day").alias("w"), "c_05").agg(
        F.count(F.lit(1)).alias("n_actions"), F.sum(F.coalesce("n_5", F.lit(0.0))).alias("amount"))
    return per_day.select(scalars.utc_date(F.col("w.start")).alias("day"), "c_05", "n_actions", "amount")
