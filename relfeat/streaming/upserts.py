"""Keyed upsert tables written by streaming micro-batches and read as their latest version per key.

Each micro-batch appends the new value of every key it touched, tagged with its
batch id, to a Parquet folder.  The table is read by taking, per key, the row of the
highest batch id, so:

* a late row that changes an already written key simply adds a newer version;
* a micro-batch that Spark re-executes after a failure appends rows identical to
  those of its first attempt (same input offsets, same state version), which the
  read resolves to the same values, so the table never counts anything twice;
* nothing is ever deleted or overwritten in place.

Appending keeps every write cheap, and the per-key read is one aggregation that
Spark plans as a partial plus final hash aggregate on the key columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relfeat.session import exists

BATCH = "batch_id"


def append_versions(batch: DataFrame, batch_id: int, target: str) -> None:
    """Append the rows of one micro-batch, tagged with its id, to the table at ``target``."""
    batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(target)


def upsert_writer(target: str, prepare=None):
    """A ``foreachBatch`` function that appends each micro-batch to ``target``.

    ``prepare`` may turn the micro-batch into the rows to write (for example a
    per-key deduplication of a delivery).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        append_versions(rows, batch_id, target)
    return write


def latest_by_key(spark: SparkSession, target: str, keys, values, schema=None) -> DataFrame:
    """The current table: per key, the values written by the latest micro-batch.

    ``schema`` (the columns of the written rows) gives an empty table when no
    micro-batch has written anything yet.
    """
    if not exists(spark, target):
        if schema is None:
            raise FileNotFoundError(target)
        return spark.createDataFrame([], schema).select(*keys, *values)
    log = spark.read.parquet(target)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
