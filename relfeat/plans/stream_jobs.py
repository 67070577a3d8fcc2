"""Streaming jobs over the ad-serving tables.

Each job reads a table as a stream, runs until every file present has been
processed (``availableNow``), and returns the table it maintains.  Outputs and
checkpoints live in a fresh folder under the session's checkpoint folder, unless
the ``run_*`` functions are given their own, in which case running a job again
with the same folders resumes it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from relfeat.session import work_path
from relfeat.sources import sinks, snapshots
from relfeat.sources.tables import SCHEMAS
from relfeat.streaming import actions, labels, spend, upserts
from relfeat.streaming.sources import parquet_stream, table_stream


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job writes its table and keeps its progress."""

    output: str
    checkpoint: str

    @staticmethod
    def fresh(spark: SparkSession, name: str) -> "StreamPaths":
        root = work_path(spark, "streams", name)
        return StreamPaths(f"{root}/table", f"{root}/checkpoint")


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, snapshotted to the checkpoint) unless chosen otherwise.

    Deduplication holds every action id of the lateness window and hourly spend
    every row seen, which outgrows executor memory on large feeds.  A session
    that names another provider keeps it; a query resumed from a checkpoint keeps
    the provider it was started with.
    """
    current = spark.conf.get(STATE_STORE_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)


def run_available(writer) -> None:
    """Process every file present now, in micro-batches, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def run_action_dedup(stream: DataFrame, paths: StreamPaths) -> None:
    """Append each distinct action once to the Parquet table ``paths.output`` (exactly once)."""
    use_rocksdb_state(stream.sparkSession)
    writer = (actions.deduplicated(stream).writeStream.format("parquet").outputMode("append")
              .option("path", paths.output).option("checkpointLocation", paths.checkpoint))
    run_available(writer)


def read_actions(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The deduplicated action table, as committed by the file sink."""
    return spark.read.schema(SCHEMAS["user_actions"]).parquet(paths.output)


def action_stream_dedup(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """User actions ingested as a stream with re-delivered actions removed."""
    paths = StreamPaths.fresh(spark, "actions")
    run_action_dedup(table_stream(spark, base, "user_actions", max_files_per_trigger), paths)
    return read_actions(spark, paths)


def _run_upserting(rows: DataFrame, paths: StreamPaths, prepare=None) -> None:
    use_rocksdb_state(rows.sparkSession)
    writer = (rows.writeStream.outputMode("update").foreachBatch(upserts.upsert_writer(paths.output, prepare))
              .option("checkpointLocation", paths.checkpoint))
    run_available(writer)


DAILY_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("c_05", T.StringType()),
                             T.StructField("n_actions", T.LongType()), T.StructField("amount", T.DoubleType())])


def run_daily_counts(stream: DataFrame, paths: StreamPaths) -> None:
    _run_upserting(actions.daily_counts(stream), paths)


def read_daily_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return upserts.latest_by_key(spark, paths.output, actions.DAILY_KEYS, actions.DAILY_VALUES, DAILY_SCHEMA)


def daily_action_counts_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily action counts and amounts by type, kept up to date as late actions arrive."""
    paths = StreamPaths.fresh(spark, "daily_actions")
    run_daily_counts(table_stream(spark, base, "user_actions", max_files_per_trigger), paths)
    return read_daily_counts(spark, paths)


HOURLY_SCHEMA = T.StructType([T.StructField("c_02", T.StringType()), T.StructField("t_01", T.TimestampType()),
                              T.StructField("n_rows", T.LongType()), T.StructField("spend", T.DoubleType()),
                              T.StructField("shown", T.DoubleType())])


def run_hourly_spend(stream: DataFrame, paths: StreamPaths, lateness: str | None = None) -> None:
    _run_upserting(spend.hourly_spend(stream, lateness), paths)


def read_hourly_spend(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return upserts.latest_by_key(spark, paths.output, spend.HOURLY_KEYS, spend.HOURLY_VALUES, HOURLY_SCHEMA)


def ad_spend_hourly_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None,
                           lateness: str | None = None) -> DataFrame:
    """Hourly spend and delivery per ad from the spend stream, re-delivered rows counted once.

    ``lateness`` (for example ``"2 days"``) is the latest a spend row may arrive after
    its hour, when the feed guarantees one; it lets the state of closed hours be dropped.
    """
    paths = StreamPaths.fresh(spark, "hourly_spend")
    run_hourly_spend(table_stream(spark, base, "ad_spend", max_files_per_trigger), paths, lateness)
    return read_hourly_spend(spark, paths)


LABEL_SCHEMA = T.StructType([T.StructField("imp_id", T.LongType()), T.StructField("label", T.IntegerType())])


def run_label_merge(deliveries: DataFrame, paths: StreamPaths) -> None:
    """Merge every delivery file present into the label table (one stream per table).

    The batches' versions are then compacted into a new snapshot of the table, with one row per impression.
    """
    writer = (deliveries.writeStream.foreachBatch(upserts.upsert_writer(paths.output, labels.one_per_impression))
              .option("checkpointLocation", paths.checkpoint))
    run_available(writer)
    spark = deliveries.sparkSession
    table = upserts.latest_by_key(spark, paths.output, labels.KEYS, labels.VALUES, LABEL_SCHEMA)
    snapshots.publish(spark, label_table(paths), lambda folder: sinks.save_table(table, folder))


def label_table(paths: StreamPaths) -> str:
    """The folder that holds the snapshots of the label table."""
    return f"{paths.output}-merged"


def read_labels(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The label table after the last finished merge."""
    return sinks.load_table(spark, snapshots.latest(spark, label_table(paths)))


def label_deliveries(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing folder (or single file) of label deliveries as a stream."""
    return parquet_stream(spark, folder, SCHEMAS["impression_labels"], max_files_per_trigger)


def upsert_labels(spark: SparkSession, base: str) -> DataFrame:
    """The label table after merging the delivered label rows by impression."""
    paths = StreamPaths.fresh(spark, "labels")
    run_label_merge(table_stream(spark, base, "impression_labels"), paths)
    return read_labels(spark, paths)


ACTION_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM user_actions"

DAILY_ACTION_COUNTS_STREAM_SQL = """
SELECT CAST(t_01 AS DATE) AS day, c_05, count(*) AS n_actions, sum(coalesce(n_5, 0)) AS amount
FROM (SELECT DISTINCT * FROM user_actions) a
GROUP BY 1, 2
"""

AD_SPEND_HOURLY_STREAM_SQL = """
SELECT c_02, t_01, count(*) AS n_rows, coalesce(sum(n_9), 0) AS spend, sum(n_10) AS shown
FROM (SELECT DISTINCT * FROM ad_spend) s
GROUP BY 1, 2
"""

UPSERT_LABELS_SQL = "SELECT DISTINCT imp_id, label FROM impression_labels"
