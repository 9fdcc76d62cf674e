"""Snapshots of many dates are built from one row per entity and never shuffled themselves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pitstop.plans import snapshots
from pitstop.plans.workspace import Tables
from pitstop.sources import store
from tests.conftest import data_dir

DATES = ["2025-06-01", "2025-06-02", "2025-06-05"]


@pytest.mark.parametrize("entity", ["shopper", "merchant", "order"])
def test_dates_are_unfolded_after_the_last_shuffle(spark, entity):
    built = snapshots.SNAPSHOTS_FOR_DATES[entity](Tables(spark, data_dir("sf0.001")), DATES, ranges=3)
    plan = built._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan.split("Exchange ", 1)[0]


@pytest.mark.parametrize("entity", ["shopper", "order"])
def test_each_file_of_a_date_holds_one_range_of_ids(spark, scratch_dir, monkeypatch, entity):
    monkeypatch.setitem(snapshots.ROWS_PER_TASK, entity, 200)
    written = snapshots.store_snapshots_for_dates(Tables(spark, data_dir("sf0.001")), scratch_dir, entity, DATES)
    assert store.read_snapshots(spark, scratch_dir, entity).count() == written
    rows = spark.read.parquet(store.partition_dir(store.feature_path(scratch_dir, entity), snapshot_date=DATES[0]))
    files = rows.groupBy(F.col("_metadata.file_path")).agg(F.min("entity_id").alias("first"), F.max("entity_id").alias("last"))
    ranges = sorted((r["first"], r["last"]) for r in files.collect())
    assert len(ranges) > 1 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
