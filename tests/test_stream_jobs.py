"""Streaming jobs: whole-stream results, and resuming after a stop gives the same table."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from relfeat.plans import stream_jobs as sj
from relfeat.sources.tables import table_path
from relfeat.streaming.sources import parquet_stream
from relfeat.sources.tables import SCHEMAS
from tests.conftest import assert_same_rows


def test_action_dedup_matches_distinct(spark, sf001):
    assert_same_rows(sj.action_stream_dedup(spark, sf001), sj.ACTION_STREAM_DEDUP_SQL, sf001)


def test_daily_counts_match(spark, sf001):
    assert_same_rows(sj.daily_action_counts_stream(spark, sf001), sj.DAILY_ACTION_COUNTS_STREAM_SQL, sf001)


def test_hourly_spend_matches(spark, sf001):
    assert_same_rows(sj.ad_spend_hourly_stream(spark, sf001), sj.AD_SPEND_HOURLY_STREAM_SQL, sf001)


def test_upsert_labels_matches(spark, sf001):
    assert_same_rows(sj.upsert_labels(spark, sf001), sj.UPSERT_LABELS_SQL, sf001)


def _land(src: str, folder: str, start: int, stop: int, parts: int, order: str) -> None:
    """Copy slices ``start:stop`` of ``src`` (sorted by ``order``, cut in ``parts``) into ``folder`` as files."""
    table = pq.read_table(src).sort_by(order)
    n = table.num_rows
    for i in range(start, stop):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


@pytest.mark.parametrize("base_name", ["sf0.001", "odd"])
def test_actions_resume_after_stop(spark, sf0001, odd, base_name):
    base = sf0001 if base_name == "sf0.001" else odd
    src = table_path(base, "user_actions")
    root = tempfile.mkdtemp(prefix="relfeat-stream-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    dedup = sj.StreamPaths(os.path.join(root, "dedup"), os.path.join(root, "dedup_ck"))
    daily = sj.StreamPaths(os.path.join(root, "daily"), os.path.join(root, "daily_ck"))

    def run():
        stream = parquet_stream(spark, landing, SCHEMAS["user_actions"], max_files_per_trigger=1)
        sj.run_action_dedup(stream, dedup)
        stream = parquet_stream(spark, landing, SCHEMAS["user_actions"], max_files_per_trigger=2)
        sj.run_daily_counts(stream, daily)

    _land(src, landing, 0, 3, 6, "t_02")
    run()
    run()  # a restart with nothing new changes nothing
    _land(src, landing, 3, 6, 6, "t_02")
    run()
    assert_same_rows(sj.read_actions(spark, dedup), sj.ACTION_STREAM_DEDUP_SQL, base)
    assert_same_rows(sj.read_daily_counts(spark, daily), sj.DAILY_ACTION_COUNTS_STREAM_SQL, base)
    shutil.rmtree(root)


def test_hourly_spend_resume_after_stop(spark, odd):
    src = table_path(odd, "ad_spend")
    root = tempfile.mkdtemp(prefix="relfeat-spend-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    paths = sj.StreamPaths(os.path.join(root, "table"), os.path.join(root, "ck"))

    def run():
        sj.run_hourly_spend(parquet_stream(spark, landing, SCHEMAS["ad_spend"], max_files_per_trigger=1), paths)

    _land(src, landing, 0, 2, 5, "t_01")
    run()
    _land(src, landing, 2, 5, 5, "t_01")
    run()
    run()
    assert_same_rows(sj.read_hourly_spend(spark, paths), sj.AD_SPEND_HOURLY_STREAM_SQL, odd)
    shutil.rmtree(root)


def test_daily_counts_use_utc_days_in_any_session_zone(spark, sf0001):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_rows(sj.daily_action_counts_stream(spark, sf0001), sj.DAILY_ACTION_COUNTS_STREAM_SQL, sf0001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_hourly_spend_with_lateness_bound(spark, sf0001):
    root = tempfile.mkdtemp(prefix="relfeat-spend-late-")
    paths = sj.StreamPaths(os.path.join(root, "table"), os.path.join(root, "ck"))
    stream = parquet_stream(spark, table_path(sf0001, "ad_spend"), SCHEMAS["ad_spend"])
    sj.run_hourly_spend(stream, paths, lateness="3650 days")
    assert_same_rows(sj.read_hourly_spend(spark, paths), sj.AD_SPEND_HOURLY_STREAM_SQL, sf0001)
    shutil.rmtree(root)
