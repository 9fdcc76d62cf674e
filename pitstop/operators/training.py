"""Training sets: label rows (the spine) joined to features as known at their time.

The caller supplies the spine: keys, ``event_ts`` and ``label``.  Shopper and
merchant features come from daily snapshots as of each event; order features
join on ``order_id`` from an order snapshot taken after the events, since an
order first appears in a snapshot after its own event and its features only
describe the order's own past.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstop.functions.dates import snapshot_cut_date
from pitstop.operators.asof import daily_snapshot_join
from pitstop.operators.entities import MERCHANT_FEATURES, ORDER_FEATURES
from pitstop.operators.history import merchant_backfill, with_shopper_snapshots


def feature_requests(spine: DataFrame, spine_key: str, entity_key: str, available_after_hours: int = 2) -> DataFrame:
    """Distinct ``(entity, snapshot date)`` pairs a spine needs."""
    return (
        spine.where(F.col(spine_key).isNotNull() & F.col("event_ts").isNotNull())
        .select(F.col(spine_key).alias(entity_key), snapshot_cut_date(F.col("event_ts"), available_after_hours).alias("snapshot_date"))
        .distinct()
    )


def with_shopper_features(
    spine: DataFrame, shoppers: DataFrame, orders: DataFrame, start: str, end: str, **known: DataFrame
) -> DataFrame:
    """The spine with each row's shopper features from the newest daily snapshot available at its event.

    ``known`` may hold what the snapshots take to respect when things became known.
    """
    date = snapshot_cut_date(F.col("event_ts"), 2)
    return with_shopper_snapshots(spine, "shopper_uuid", date, "shopper_snapshot_date", shoppers, orders, start, end, **known)


def merchant_features_as_of_events(
    spine: DataFrame, merchants: DataFrame, orders: DataFrame, start: str, end: str, run_ts: str, **known: DataFrame
) -> DataFrame:
    """Merchant daily-snapshot rows for exactly the (merchant, date) pairs of the spine."""
    req = feature_requests(spine, "merchant_id", "merchant_id")
    return merchant_backfill(merchants, orders, start, end, run_ts, grid=req, **known)


def with_merchant_features(spine: DataFrame, merchant_snapshots: DataFrame) -> DataFrame:
    """The spine with each row's merchant features from the daily snapshot available at its event."""
    return daily_snapshot_join(spine, merchant_snapshots, "merchant_id", "event_ts", MERCHANT_FEATURES, "merchant_snapshot_date")


def with_order_features(spine: DataFrame, order_snapshot: DataFrame) -> DataFrame:
    """The spine with the order features of its ``order_id``."""
    o = order_snapshot.select(F.col("entity_id").cast("long").alias("_oid"), *ORDER_FEATURES)
    return spine.join(o, spine["order_id"] == o["_oid"], "left").drop("_oid")
