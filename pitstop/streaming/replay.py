"""Exact batch replays of the windowed order streams.

A replay computes the rows that the stream has emitted by the end, in one
batch job: the watermark each load saw is the running
maximum event time of the earlier loads minus the lateness limit.  It is
used to rebuild or audit a stream's output over history.

Per-load maxima form a table with one row per load (a few per day), so the
running maximum over loads and its broadcast are bounded by time, not data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitstop.operators.orders import latest_per_key
from pitstop.plans.workspace import Tables
from pitstop.streaming.windows import load_watermarks


def counted_rows(orders: DataFrame, lateness_hours: int, window: str) -> DataFrame:
    """First-arrived timed rows whose window was still open when they arrived."""
    timed = orders.where(F.col("created_at").isNotNull())
    first = latest_per_key(timed, ["order_id"], [F.col("loaded_at").asc()])
    start = F.date_trunc(window, F.col("created_at"))
    end = start + (F.expr("INTERVAL 1 DAY") if window == "day" else F.expr("INTERVAL 1 HOUR"))
    loads = orders.select("loaded_at", F.col("created_at").alias("max_created"))
    f = first.join(F.broadcast(load_watermarks(loads, lateness_hours)), "loaded_at", "left")
    return f.where(F.col("_wm").isNull() | (end > F.col("_wm"))).withColumn("_start", start)


def merchant_daily_risk(spark: SparkSession, tables_dir: str, lateness_hours: int = 48) -> DataFrame:
    """Per merchant and day: counted orders and fraud orders, as the order stream ends up."""
    rows = counted_rows(Tables(spark, tables_dir).fact_orders, lateness_hours, "day")
    return rows.where(F.col("merchant_id").isNotNull()).groupBy(
        "merchant_id", F.to_date("_start").alias("window_start")
    ).agg(F.count(F.lit(1)).alias("n_orders"), F.count_if(F.col("is_fraud") == 1).alias("n_fraud"))


def shopper_velocity(spark: SparkSession, tables_dir: str, lateness_hours: int = 48, min_orders: int = 3) -> DataFrame:
    """Shoppers with at least three counted orders in one clock hour, as the stream ends up."""
    rows = counted_rows(Tables(spark, tables_dir).fact_orders, lateness_hours, "hour")
    agg = rows.groupBy("shopper_uuid", F.col("_start").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("order_value").cast("decimal(28,2)").alias("total_value")
    )
    return agg.where(F.col("n_orders") >= min_orders)


STREAMING_MERCHANT_DAILY_RISK_SQL = """
WITH loads AS (SELECT loaded_at, max(created_at) AS mx FROM fact_orders GROUP BY loaded_at),
wm AS (SELECT loaded_at, max(mx) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 48 HOUR AS w FROM loads),
arrivals AS (SELECT * FROM fact_orders WHERE created_at IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at) = 1),
kept AS (SELECT f.* FROM arrivals f JOIN wm USING (loaded_at)
         WHERE wm.w IS NULL OR date_trunc('day', f.created_at) + INTERVAL 1 DAY > wm.w)
SELECT merchant_id, CAST(date_trunc('day', created_at) AS DATE) AS window_start, count(*) AS n_orders,
       count(*) FILTER (WHERE is_fraud = 1) AS n_fraud
FROM kept WHERE merchant_id IS NOT NULL GROUP BY ALL
"""

STREAMING_SHOPPER_VELOCITY_SQL = """
WITH loads AS (SELECT loaded_at, max(created_at) AS mx FROM fact_orders GROUP BY loaded_at),
wm AS (SELECT loaded_at, max(mx) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 48 HOUR AS w FROM loads),
arrivals AS (SELECT * FROM fact_orders WHERE created_at IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at) = 1),
kept AS (SELECT f.* FROM arrivals f JOIN wm USING (loaded_at)
         WHERE wm.w IS NULL OR date_trunc('hour', f.created_at) + INTERVAL 1 HOUR > wm.w)
SELECT shopper_uuid, date_trunc('hour', created_at) AS window_start, count(*) AS n_orders,
       CAST(sum(order_value) AS DECIMAL(28,2)) AS total_value
FROM kept GROUP BY ALL HAVING count(*) >= 3
"""
