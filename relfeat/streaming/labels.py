"""Idempotent merging of label deliveries into a label table keyed by impression.

Deliveries may repeat rows, and a later delivery may repeat an impression that is
already stored; a stored impression's label never changes.  Each micro-batch of
deliveries is reduced to one row per ``imp_id`` and appended as a new version (see
``upserts``); the table is the latest version per ``imp_id``.  Applying a delivery
again, or re-running a micro-batch after a stop, adds only versions equal to the
stored ones, so the table does not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

KEYS = ("imp_id",)
VALUES = ("label",)


def one_per_impression(delivery: DataFrame) -> DataFrame:
    """A delivery with repeated rows of an impression reduced to one."""
    return delivery.select("imp_id", "label").dropDuplicates(["imp_id"])
