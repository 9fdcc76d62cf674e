"""Windowed order-stream aggregates with an exact lateness rule.

A load is the rows of one ``loaded_at``.  Rows without an event time are
dropped, and only the first-arrived row of each order counts.  Each load has a
watermark of its own: the greatest event time in earlier loads minus the
lateness limit.  A row whose window ends at or before it is dropped.  So the
result depends on the loads only, not on how many of them a micro-batch holds.

Spark's built-in watermark moves between micro-batches and only promises that
late rows *may* be dropped, so the rule is applied in ``foreachBatch``, from
state that is stored with the output, by batch id:

``loads/batch_id=N``   each load of the batch with its greatest event time
``seen``               orders that have arrived, with their batch (silver table)
``counts/batch_id=N``  what the batch adds to each (key, window)
``final/batch_id=N``   windows that no later load can change, written once

A batch that is replayed after a stop computes the same rows from the state of
earlier batches and overwrites its own only, so nothing is lost or doubled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitstop.operators.orders import latest_per_key
from pitstop.sources import fs, silver

LENGTH = {"day": "INTERVAL 1 DAY", "hour": "INTERVAL 1 HOUR"}


def window_start(unit: str) -> Column:
    return F.date_trunc(unit, F.col("created_at")).cast("timestamp_ntz")


def load_watermarks(loads: DataFrame, lateness_hours: int) -> DataFrame:
    """``loaded_at`` and watermark (``_wm``, null for the first) of each load, from ``loaded_at`` and ``max_created``.

    There are a few loads a day, so ordering all of them takes one small task.
    """
    w = Window.partitionBy(F.lit(0)).orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    per_load = loads.groupBy("loaded_at").agg(F.max("max_created").alias("max_created"))
    return per_load.select("loaded_at", (F.max("max_created").over(w) - F.make_dt_interval(F.lit(0), F.lit(lateness_hours))).alias("_wm"))


def _stored(spark: SparkSession, path: str, before: int) -> DataFrame | None:
    """What the batches before ``before`` stored under ``path``."""
    if not fs.exists(spark, path):
        return None
    rows = spark.read.parquet(path)
    return rows.where(F.col("batch_id") < before) if "batch_id" in rows.columns else None


def _watermark_after(loads: DataFrame | None, lateness_hours: int):
    """The watermark that the next load will have."""
    top = loads.agg(F.max("max_created") - F.make_dt_interval(F.lit(0), F.lit(lateness_hours))).first()[0] if loads is not None else None
    return F.lit(top).cast("timestamp_ntz")


def _sum_up(counts: DataFrame, key: str) -> DataFrame:
    return counts.groupBy(key, "window_start").agg(*[F.sum(c).alias(c) for c in counts.columns if c not in (key, "window_start", "batch_id")])


def windowed_counts_stream(
    spark: SparkSession,
    stream: DataFrame,
    state_path: str,
    key: str,
    unit: str,
    measures: Callable[[], list[Column]],
    lateness_hours: int = 48,
    buckets: int = 16,
) -> None:
    """Take in all loads that have arrived since the last run (availableNow), in one or more micro-batches."""
    length = F.expr(LENGTH[unit])

    def handle(batch: DataFrame, batch_id: int) -> None:
        timed = batch.where(F.col("created_at").isNotNull()).persist()
        timed.groupBy("loaded_at").agg(F.max("created_at").alias("max_created")).write.mode("overwrite").parquet(
            f"{state_path}/loads/batch_id={batch_id}")
        loads = _stored(spark, f"{state_path}/loads", batch_id + 1)
        firsts = latest_per_key(timed, ["order_id"], [F.col("loaded_at").asc()])
        if silver.exists(spark, f"{state_path}/seen"):
            earlier = silver.read_silver(spark, f"{state_path}/seen").where(F.col("first_batch") < batch_id).select("order_id")
            firsts = firsts.join(earlier, "order_id", "left_anti")
        open_rows = firsts.withColumn("window_start", window_start(unit)).join(F.broadcast(load_watermarks(loads, lateness_hours)), "loaded_at") \
            .where(F.col("_wm").isNull() | (F.col("window_start") + length > F.col("_wm"))).where(F.col(key).isNotNull())
        open_rows.groupBy(key, "window_start").agg(*measures()).write.mode("overwrite").parquet(f"{state_path}/counts/batch_id={batch_id}")
        silver.upsert(spark, f"{state_path}/seen", firsts.select("order_id", F.lit(batch_id).cast("long").alias("first_batch")),
                      "order_id", ["first_batch"], buckets)
        before = _watermark_after(_stored(spark, f"{state_path}/loads", batch_id), lateness_hours)
        end = F.col("window_start") + length
        closed = (end <= _watermark_after(loads, lateness_hours)) & (before.isNull() | (end > before))
        _sum_up(_stored(spark, f"{state_path}/counts", batch_id + 1).where(closed), key).write.mode("overwrite").parquet(
            f"{state_path}/final/batch_id={batch_id}")
        timed.unpersist()

    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{state_path}/_checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_windows(spark: SparkSession, state_path: str, key: str, unit: str, final_only: bool = False, lateness_hours: int = 48) -> DataFrame:
    """Final windows as they were written, and, unless ``final_only``, the open ones as they stand."""
    final = spark.read.parquet(f"{state_path}/final").drop("batch_id")
    if final_only:
        return final
    still_open = F.col("window_start") + F.expr(LENGTH[unit]) > _watermark_after(spark.read.parquet(f"{state_path}/loads"), lateness_hours)
    return final.unionByName(_sum_up(spark.read.parquet(f"{state_path}/counts").where(still_open), key))


def merchant_risk_measures() -> list[Column]:
    return [F.count(F.lit(1)).alias("n_orders"), F.count_if(F.col("is_fraud") == 1).alias("n_fraud")]


def velocity_measures() -> list[Column]:
    return [F.count(F.lit(1)).alias("n_orders"), F.sum("order_value").alias("total_value")]


def merchant_daily_risk(spark: SparkSession, stream: DataFrame, state_path: str, lateness_hours: int = 48) -> DataFrame:
    """Per merchant and calendar day: counted orders and fraud orders."""
    windowed_counts_stream(spark, stream, state_path, "merchant_id", "day", merchant_risk_measures, lateness_hours)
    w = read_windows(spark, state_path, "merchant_id", "day")
    return w.select("merchant_id", F.to_date("window_start").alias("window_start"), "n_orders", "n_fraud")


def shopper_velocity(spark: SparkSession, stream: DataFrame, state_path: str, lateness_hours: int = 48, min_orders: int = 3) -> DataFrame:
    """Shoppers with at least ``min_orders`` counted orders in one clock hour."""
    windowed_counts_stream(spark, stream, state_path, "shopper_uuid", "hour", velocity_measures, lateness_hours)
    w = read_windows(spark, state_path, "shopper_uuid", "hour")
    return w.where(F.col("n_orders") >= min_orders).select(
        "shopper_uuid", "window_start", "n_orders", F.col("total_value").cast("decimal(28,2)").alias("total_value")
    )
