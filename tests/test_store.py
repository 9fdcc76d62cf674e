"""Storage layouts: partition replacement, refusal of empty input, clustering, exports, retention."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pitstop.plans.snapshots import build_shopper_snapshot
from pitstop.plans.workspace import Tables, shared_store
from pitstop.sources import store
from tests.conftest import data_dir


def test_partition_write_replaces_only_its_date(spark, scratch_dir):
    t = Tables(spark, data_dir("sf0.001"))
    a, b = build_shopper_snapshot(t, "2025-06-01"), build_shopper_snapshot(t, "2025-07-01")
    store.write_snapshot(a, scratch_dir, "shopper")
    store.write_snapshot(b, scratch_dir, "shopper")
    store.write_snapshot(b.withColumn("created_at", F.lit("2025-07-02 00:00:00").cast("timestamp_ntz")), scratch_dir, "shopper")
    listed = [n for n in os.listdir(store.feature_path(scratch_dir, "shopper")) if n.startswith("snapshot_date=")]
    assert sorted(listed) == ["snapshot_date=2025-06-01", "snapshot_date=2025-07-01"]
    got = store.read_snapshots(spark, scratch_dir, "shopper")
    counts = {str(r[0]): r[1] for r in got.groupBy("snapshot_date").count().collect()}
    assert counts == {"2025-06-01": a.count(), "2025-07-01": b.count()}
    with pytest.raises(store.EmptyWriteError):
        store.write_snapshot(a.where(F.lit(False)), scratch_dir, "shopper")
    assert store.read_snapshots(spark, scratch_dir, "shopper", "2025-06-01", "2025-06-01").count() == a.count()


def test_large_training_sets_are_written_in_parallel(spark, scratch_dir):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store.write_training_set(spark.range(10_000).withColumnRenamed("id", "order_id"), scratch_dir, "fraud", "2025-07-01", ["order_id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    folder = f"{store.training_set_path(scratch_dir, 'fraud')}/snapshot_date=2025-07-01"
    assert sum(n.endswith(".parquet") for n in os.listdir(folder)) > 1


def test_rows_dealt_to_tasks_are_stored_as_they_lie(spark, scratch_dir):
    ids = ["c", "a", "b"]
    rows = spark.createDataFrame([(i, d) for i in ids for d in ("2025-06-01", "2025-06-02")], "entity_id string, snapshot_date string").coalesce(1)
    rows = rows.withColumn("snapshot_date", F.col("snapshot_date").cast("date"))
    assert store.write_snapshot(rows, scratch_dir, "shopper", dealt=True) == 6
    store.export_offline(rows, scratch_dir, "shopper")
    store.export_sources(rows, scratch_dir, "shopper")
    for folder in (store.feature_path(scratch_dir, "shopper") + "/snapshot_date=2025-06-02",
                   store.offline_path(scratch_dir, "shopper") + "/year=2025/month=06/day=02",
                   store.sources_path(scratch_dir, "shopper") + "/event_timestamp=2025-06-02"):
        assert [r.entity_id for r in spark.read.parquet(folder).collect()] == ids
