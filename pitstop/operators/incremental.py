"""Incremental daily shopper refresh from kept state instead of all history.

State kept per run date ``D`` (both stored, immutable per date):

``orders_known``   one row per order as known at ``D``'s run
``shopper_daily``  per (shopper, order day): orders, valued orders, value sum,
                   orders without value, latest order time

Moving from ``D-1`` to ``D`` reads only the loads that arrived between the two
runs.  Their orders replace the known versions (corrections, late arrivals
and new orders alike), and only the (shopper, day) groups those orders left
or entered are re-aggregated from the known orders; all other groups are
carried over.  The snapshot is then an aggregate over the shopper-day table,
which is far smaller than the order history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstop.functions.dates import date_lit, day_diff, ts_lit, year_diff
from pitstop.operators.entities import SHOPPER_FEATURES, with_envelope
from pitstop.operators.orders import current_orders

KNOWN_COLUMNS = ["order_id", "shopper_uuid", "created_at", "order_value", "loaded_at"]
MONEY_SUM = "decimal(28,2)"


def shopper_days(known: DataFrame) -> DataFrame:
    """Per (shopper, order day) aggregates of known orders with an order time."""
    k = known.where(F.col("created_at").isNotNull())
    return k.groupBy("shopper_uuid", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("order_value").alias("n_val"),
        F.sum("order_value").cast(MONEY_SUM).alias("s_val"),
        F.count_if(F.col("order_value").isNull()).alias("n_null"),
        F.max("created_at").alias("max_ts"),
    )


def advance_known(known: DataFrame, loads: DataFrame, after: str, upto: str) -> tuple[DataFrame, DataFrame]:
    """Known orders after applying the loads in ``(after, upto]``; also the replaced rows.

    Returns ``(known_next, touched)`` where ``touched`` lists the
    ``(shopper_uuid, day)`` groups whose orders changed.
    """
    delta = current_orders(
        loads.where((F.col("loaded_at") > ts_lit(after)) & (F.col("loaded_at") <= ts_lit(upto)))
    ).select(*KNOWN_COLUMNS)
    ids = delta.select("order_id")
    replaced = known.join(ids, "order_id", "left_semi")
    kept = known.join(ids, "order_id", "left_anti")
    known_next = kept.unionByName(delta)
    touched = (
        replaced.unionByName(delta).where(F.col("created_at").isNotNull())
        .select("shopper_uuid", F.to_date("created_at").alias("day")).distinct()
    )
    return known_next, touched


def advance_days(daily: DataFrame, known_next: DataFrame, touched: DataFrame) -> DataFrame:
    """Carry over untouched shopper-day groups and re-aggregate the touched ones."""
    carried = daily.join(touched, ["shopper_uuid", "day"], "left_anti")
    fresh_orders = known_next.where(F.col("created_at").isNotNull()).withColumn("day", F.to_date("created_at")).join(
        touched, ["shopper_uuid", "day"], "left_semi"
    )
    return carried.unionByName(shopper_days(fresh_orders.drop("day")))


def snapshot_from_days(shoppers: DataFrame, daily: DataFrame, as_of: str, run_ts: str, version: str = "v1") -> DataFrame:
    """The shopper snapshot for ``as_of`` from shopper-day aggregates."""
    d = date_lit(as_of)
    past = daily.where(F.col("day") < d)
    in30 = F.col("day") >= F.date_sub(d, 30)
    in90 = F.col("day") >= F.date_sub(d, 90)
    zero = F.lit(0).cast(MONEY_SUM)
    hist = past.groupBy("shopper_uuid").agg(
        F.sum("n").alias("n_life"),
        F.sum(F.when(in30, F.col("n")).otherwise(0)).alias("n30"),
        F.sum(F.when(in90, F.col("n")).otherwise(0)).alias("n90"),
        F.sum("n_val").alias("n_val"),
        F.sum("s_val").alias("s_life"),
        F.sum(F.when(in30, F.col("s_val")).otherwise(zero)).alias("s30"),
        F.sum(F.when(in30, F.col("n_null")).otherwise(0)).alias("n30null"),
        F.max("max_ts").alias("last"),
    )
    s = shoppers.where(F.col("registration_date").isNull() | (F.col("registration_date") <= d)).select(
        "uuid", "date_of_birth", "province", "registration_date"
    )
    j = s.join(hist, s["uuid"] == hist["shopper_uuid"], "left")
    has = F.coalesce(F.col("n_life"), F.lit(0)) > 0
    out = j.select(
        "uuid",
        year_diff(F.col("date_of_birth"), d).alias("shopper_age"),
        F.col("province").alias("shopper_province"),
        day_diff(F.col("registration_date"), d).alias("shopper_tenure_days"),
        F.coalesce("n_life", F.lit(0)).cast("long").alias("shopper_n_orders_lifetime"),
        F.coalesce("n30", F.lit(0)).cast("long").alias("shopper_n_orders_30d"),
        F.coalesce("n90", F.lit(0)).cast("long").alias("shopper_n_orders_90d"),
        F.when(F.col("n_val") > 0, F.col("s_life")).cast(MONEY_SUM).alias("shopper_total_spend_lifetime"),
        F.when(~has, zero).when(F.col("n_life") == F.col("n30null"), F.lit(None)).otherwise(F.col("s30"))
        .cast(MONEY_SUM).alias("shopper_total_spend_30d"),
        F.when(F.col("n_val") > 0, F.col("s_life").cast("double") / F.col("n_val").cast("double")).alias("shopper_avg_order_value"),
        F.when(has, day_diff(F.col("last"), d)).alias("shopper_days_since_last_order"),
    )
    return with_envelope(out, F.col("uuid"), d, run_ts, version, SHOPPER_FEATURES)
