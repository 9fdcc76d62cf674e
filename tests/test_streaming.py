"""Streaming jobs on a small made-up stream of order loads, against the batch replay."""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pitstop.sources import silver
from pitstop.sources.tables import TABLE_SCHEMAS
from pitstop.streaming import windows
from pitstop.streaming.jobs import file_stream, ingest_new_files, upsert_stream
from pitstop.streaming.replay import counted_rows


def _loads():
    # made-up loads: a late order, a repeat, a correction and a busy shopper hour
    t = dt.datetime.fromisoformat
    loads = [
        ("ld1", "2025-01-01 06:00:00", [(1, "a", "m1", "2025-01-01 01:00:00", 1), (2, "a", "m1", "2025-01-01 01:10:00", 0),
                                        (3, "a", "m2", "2025-01-01 01:20:00", 0)]),
        ("ld2", "2025-01-03 14:00:00", [(4, "b", "m1", "2025-01-03 12:00:00", 1), (2, "a", "m1", "2025-01-01 01:10:00", 1)]),
        ("ld3", "2025-01-05 22:00:00", [(5, "b", "m2", "2025-01-05 20:00:00", 0), (6, "c", "m1", "2024-12-31 05:00:00", 1)]),
        ("ld4", "2025-01-06 06:00:00", [(7, "c", "m1", "2025-01-04 23:00:00", 0), (5, "b", "m2", "2025-01-05 20:00:00", 0)]),
    ]
    out = []
    for lid, at, rows in loads:
        out.append([(oid, s, m, t(c), Decimal("10.00"), f, 0, t(at), lid) for oid, s, m, c, f in rows])
    return out


def _write_loads(spark, folder):
    for i, rows in enumerate(_loads()):
        spark.createDataFrame(rows, TABLE_SCHEMAS["fact_orders"]).coalesce(1).write.parquet(f"{folder}/load={i}")
        time.sleep(1.1)  # distinct modification times keep the arrival order


def test_windowed_stream_equals_replay(spark, scratch_dir):
    src = f"{scratch_dir}/loads"
    _write_loads(spark, src)
    allrows = spark.createDataFrame([r for rows in _loads() for r in rows], TABLE_SCHEMAS["fact_orders"])
    rows = counted_rows(allrows, 48, "day")
    want = rows.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id", F.to_date("_start").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.count_if(F.col("is_fraud") == 1).alias("n_fraud"))
    expected = sorted(map(tuple, want.collect()))
    for loads_together in (1, 3, None):
        state = f"{scratch_dir}/risk-{loads_together}"
        for _ in range(2):  # the second run finds nothing new and must change nothing
            stream = file_stream(spark, f"{src}/*/part-*", TABLE_SCHEMAS["fact_orders"], max_files=loads_together)
            assert sorted(map(tuple, windows.merchant_daily_risk(spark, stream, state).collect())) == expected
        final = windows.read_windows(spark, state, "merchant_id", "day", final_only=True)
        # the last watermark is 2025-01-03 20:00
        assert sorted((r.merchant_id, str(r.window_start)[:10]) for r in final.collect()) == [("m1", "2025-01-01"), ("m2", "2025-01-01")]
    # order 6 arrives after the watermark (2025-01-01 12:00) passed the end of its day window
    assert rows.where("order_id = 6").count() == 0
    # order 2's later correction to is_fraud = 1 is ignored: its first arrival counts
    assert {(r.merchant_id, str(r.window_start)): r.n_fraud for r in want.collect()}[("m1", "2025-01-01")] == 1


def test_a_batch_that_stopped_halfway_is_taken_in_once(spark, scratch_dir, monkeypatch):
    src, state = f"{scratch_dir}/loads", f"{scratch_dir}/risk"
    _write_loads(spark, src)
    stream = file_stream(spark, f"{src}/*/part-*", TABLE_SCHEMAS["fact_orders"], max_files=2)
    publish, calls = silver.publish, []

    def stop_once(*args):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("stopped for the test")
        publish(*args)

    monkeypatch.setattr(silver, "publish", stop_once)
    with pytest.raises(StreamingQueryException):
        windows.merchant_daily_risk(spark, stream, state)
    resumed = windows.merchant_daily_risk(spark, stream, state)
    whole = windows.merchant_daily_risk(spark, file_stream(spark, f"{src}/*/part-*", TABLE_SCHEMAS["fact_orders"]), f"{scratch_dir}/whole")
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, whole.collect()))


def test_velocity_stream_equals_replay(spark, scratch_dir):
    src = f"{scratch_dir}/loads"
    _write_loads(spark, src)
    stream = file_stream(spark, f"{src}/*/part-*", TABLE_SCHEMAS["fact_orders"], max_files=1)
    got = windows.shopper_velocity(spark, stream, f"{scratch_dir}/velocity")
    assert [(r.shopper_uuid, str(r.window_start), r.n_orders) for r in got.collect()] == [("a", "2025-01-01 01:00:00", 3)]


def test_ingest_reruns_add_nothing(spark, scratch_dir):
    src = f"{scratch_dir}/landing"
    _write_loads(spark, src)
    bronze = f"{scratch_dir}/bronze"
    ingest_new_files(spark, f"{src}/*/part-*", bronze, TABLE_SCHEMAS["fact_orders"])
    ingest_new_files(spark, f"{src}/*/part-*", bronze, TABLE_SCHEMAS["fact_orders"])
    assert spark.read.parquet(bronze).count() == sum(len(r) for r in _loads())


def test_upsert_stream_and_replay_are_idempotent(spark, scratch_dir):
    src = f"{scratch_dir}/loads"
    _write_loads(spark, src)
    path = f"{scratch_dir}/silver"
    stream = file_stream(spark, f"{src}/*/part-*", TABLE_SCHEMAS["fact_orders"], max_files=1)
    upsert_stream(spark, stream, path, "order_id", ["loaded_at"], buckets=4)
    first = sorted(map(tuple, silver.read_silver(spark, path).collect()))
    again = spark.read.parquet(f"{src}/load=1")
    silver.upsert(spark, path, again, "order_id", ["loaded_at"], buckets=4)
    assert sorted(map(tuple, silver.read_silver(spark, path).collect())) == first
    by_id = {r.order_id: r for r in silver.read_silver(spark, path).collect()}
    assert len(by_id) == 7 and by_id[2].is_fraud == 1
