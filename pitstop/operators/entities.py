"""Feature tables for the shopper, merchant and order entities.

Each builder returns one day's wide feature table: four envelope columns
(``entity_id``, ``snapshot_date``, ``feature_version``, ``created_at``) and
then the entity-prefixed features.

``bounded=True`` (the default) is point-in-time safe: only orders placed
before midnight of the as-of date count, and entities that did not exist yet
are left out.  ``bounded=False`` reproduces a model that can only compute
"today": every supplied order counts and trailing windows have no upper end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitstop.functions.dates import (
    date_lit,
    day_diff,
    in_last_days,
    micros,
    month_diff,
    ts_lit,
    year_diff,
)
from pitstop.functions.ratios import safe_ratio
from pitstop.operators import aggregates as A

ENVELOPE = ["entity_id", "snapshot_date", "feature_version", "created_at"]

SHOPPER_FEATURES = [
    "shopper_age", "shopper_province", "shopper_tenure_days",
    "shopper_n_orders_lifetime", "shopper_n_orders_30d", "shopper_n_orders_90d",
    "shopper_total_spend_lifetime", "shopper_total_spend_30d",
    "shopper_avg_order_value", "shopper_days_since_last_order",
]
MERCHANT_FEATURES = [
    "merchant_sector", "merchant_subsector", "merchant_platform", "merchant_months_active",
    "merchant_fraud_rate_60d", "merchant_rejection_rate_60d", "merchant_risk_category",
]
ORDER_FEATURES = [
    "order_value", "order_hour", "order_n_prior_orders",
    "order_days_since_prior_order", "order_value_to_prior_avg",
]
FEATURES = {"shopper": SHOPPER_FEATURES, "merchant": MERCHANT_FEATURES, "order": ORDER_FEATURES}

MONEY_SUM = "decimal(28,2)"


def _as_date(value) -> Column:
    return value if isinstance(value, Column) else date_lit(value)


def _as_ts(value) -> Column:
    return value if isinstance(value, Column) else ts_lit(value)


def with_envelope(df: DataFrame, key: Column, as_of, run_ts, version: str, features: list[str]) -> DataFrame:
    """Lead with the envelope columns, then ``features`` in order."""
    return df.select(
        key.cast("string").alias("entity_id"),
        _as_date(as_of).alias("snapshot_date"),
        F.lit(version).alias("feature_version"),
        _as_ts(run_ts).alias("created_at"),
        *features,
    )


def shopper_history(orders: DataFrame, as_of, bounded: bool = True, window_filter: Column | None = None) -> DataFrame:
    """Per ``shopper_uuid``: the seven order-history aggregates.

    ``window_filter`` optionally narrows which orders count in the 30-day
    count and spend (a candidate feature version uses it to leave out
    rejected orders).
    """
    d = _as_date(as_of)
    ts, v = F.col("created_at"), F.col("order_value")
    if bounded:
        orders = orders.where(ts < d.cast("timestamp_ntz"))
    in30 = in_last_days(ts, 30, d, bounded=False)
    if window_filter is not None:
        in30 = in30 & window_filter
    zero = F.lit(0).cast(A.MONEY)
    return orders.groupBy("shopper_uuid").agg(
        A.lifetime_count(F.col("order_id")).alias("n_orders_lifetime"),
        F.count_if(in30).alias("n_orders_30d"),
        A.window_count(ts, 90, d).alias("n_orders_90d"),
        A.lifetime_sum(v).alias("total_spend_lifetime"),
        F.sum(F.when(in30, v).otherwise(zero)).alias("total_spend_30d"),
        A.lifetime_avg(v).alias("avg_order_value"),
        A.recency_days(ts, d).alias("days_since_last_order"),
    )


def shopper_profile(shoppers: DataFrame, as_of) -> list[Column]:
    """``shopper_age``, ``shopper_province``, ``shopper_tenure_days`` as of a date."""
    d = _as_date(as_of)
    return [
        year_diff(F.col("date_of_birth"), d).alias("shopper_age"),
        F.col("province").alias("shopper_province"),
        day_diff(F.col("registration_date"), d).alias("shopper_tenure_days"),
    ]


def attach_shopper_history(shoppers: DataFrame, history: DataFrame) -> DataFrame:
    """Left-join per-shopper history to shoppers, restoring the no-order defaults.

    A shopper without orders gets counts of 0 and a 30-day spend of 0 but NULL
    lifetime spend, mean and recency.  The zero is restored only where the
    join found nothing, because a matched shopper's 30-day spend really is
    NULL when all its window orders lack a value.
    """
    h = history.withColumn("_matched", F.lit(True))
    j = shoppers.join(h, shoppers["uuid"] == h["shopper_uuid"], "left")
    unmatched = F.col("_matched").isNull()
    return j.select(
        *shoppers.columns,
        F.coalesce("n_orders_lifetime", F.lit(0)).cast("long").alias("shopper_n_orders_lifetime"),
        F.coalesce("n_orders_30d", F.lit(0)).cast("long").alias("shopper_n_orders_30d"),
        F.coalesce("n_orders_90d", F.lit(0)).cast("long").alias("shopper_n_orders_90d"),
        F.col("total_spend_lifetime").cast(MONEY_SUM).alias("shopper_total_spend_lifetime"),
        F.when(unmatched, F.lit(0).cast(MONEY_SUM)).otherwise(F.col("total_spend_30d"))
        .cast(MONEY_SUM).alias("shopper_total_spend_30d"),
        F.col("avg_order_value").cast("double").alias("shopper_avg_order_value"),
        F.col("days_since_last_order").cast("long").alias("shopper_days_since_last_order"),
    )


def shopper_features(
    shoppers: DataFrame,
    orders: DataFrame,
    as_of,
    run_ts,
    bounded: bool = True,
    version: str = "v1",
    window_filter: Column | None = None,
) -> DataFrame:
    """The 14-column shopper feature table as of ``as_of``.

    ``orders`` are the orders known at the build (one row per order).  The
    history is aggregated per shopper before the join, so the join is
    one-to-one and the dimension is read once.
    """
    d = _as_date(as_of)
    if bounded:
        shoppers = shoppers.where(F.col("registration_date").isNull() | (F.col("registration_date") <= d))
    s = shoppers.select("uuid", "date_of_birth", "province", "registration_date")
    hist = shopper_history(orders, d, bounded, window_filter)
    j = attach_shopper_history(s, hist)
    j = j.select("uuid", *shopper_profile(j, d), *SHOPPER_FEATURES[3:])
    return with_envelope(j, F.col("uuid"), d, run_ts, version, SHOPPER_FEATURES)


def merchant_history(orders: DataFrame, as_of, bounded: bool = True) -> DataFrame:
    """Per ``merchant_id``: window order count and fraud and rejection counts.

    Orders outside the 60-day window contribute nothing to either rate, so
    they are filtered out before the shuffle.
    """
    d = _as_date(as_of)
    in60 = in_last_days(F.col("created_at"), 60, d, bounded)
    return (
        orders.where(F.col("merchant_id").isNotNull() & in60)
        .groupBy("merchant_id")
        .agg(
            F.count(F.lit(1)).alias("n_window"),
            A.flagged_count(F.col("is_fraud")).alias("n_fraud"),
            A.flagged_count(F.col("is_rejected")).alias("n_rejected"),
        )
    )


def merchant_features(
    merchants: DataFrame, orders: DataFrame, as_of, run_ts, bounded: bool = True, version: str = "v1"
) -> DataFrame:
    """The 11-column merchant feature table as of ``as_of``."""
    d = _as_date(as_of)
    if bounded:
        merchants = merchants.where(F.col("onboarding_date").isNull() | (F.col("onboarding_date") <= d))
    hist = merchant_history(orders, d, bounded)
    m = merchants.select("merchant_id", "sector", "subsector", "platform", "onboarding_date", "risk_category")
    j = m.join(hist, "merchant_id", "left")
    j = j.select(
        "merchant_id",
        F.col("sector").alias("merchant_sector"),
        F.col("subsector").alias("merchant_subsector"),
        F.col("platform").alias("merchant_platform"),
        month_diff(F.col("onboarding_date"), d).alias("merchant_months_active"),
        safe_ratio(F.col("n_fraud"), F.col("n_window")).alias("merchant_fraud_rate_60d"),
        safe_ratio(F.col("n_rejected"), F.col("n_window")).alias("merchant_rejection_rate_60d"),
        F.col("risk_category").alias("merchant_risk_category"),
    )
    return with_envelope(j, F.col("merchant_id"), d, run_ts, version, MERCHANT_FEATURES)


def prior_order_stats(orders: DataFrame, keys: list[str]) -> DataFrame:
    """Add each order's strictly-earlier history within its ``keys`` group.

    Adds ``prior_n`` (orders), ``prior_sum`` and ``prior_n_value`` (sum and
    count of non-NULL values) and ``prior_last_at`` (latest earlier
    ``created_at``).  Equal times are not earlier.

    Orders are shuffled once.  A task streams through a key's orders by time
    with running totals, and those of a very active shopper spill to disk.
    """
    w = Window.partitionBy(*keys).orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(MONEY_SUM)
    return orders.withColumn("_t", micros(F.col("created_at"))).select(
        *orders.columns,
        F.count(F.lit(1)).over(w).alias("prior_n"),
        F.coalesce(F.sum("order_value").over(w).cast(MONEY_SUM), zero).alias("prior_sum"),
        F.count("order_value").over(w).alias("prior_n_value"),
        F.max("created_at").over(w).alias("prior_last_at"),
    )


def order_feature_columns() -> list[Column]:
    """Order features from an order row carrying its prior-history stats."""
    prior_mean = F.try_divide(F.col("prior_sum").cast("double"), F.col("prior_n_value").cast("double"))
    ratio = F.when(
        F.col("order_value").isNotNull() & (F.col("prior_n_value") > 0) & (prior_mean != 0),
        F.col("order_value").cast("double") / prior_mean,
    )
    return [
        F.col("order_value").cast("decimal(18,2)").alias("order_value"),
        F.hour("created_at").cast("int").alias("order_hour"),
        F.col("prior_n").alias("order_n_prior_orders"),
        day_diff(F.col("prior_last_at"), F.col("created_at")).alias("order_days_since_prior_order"),
        ratio.alias("order_value_to_prior_avg"),
    ]


def order_features(orders: DataFrame, as_of, run_ts, version: str = "v1") -> DataFrame:
    """The order-entity table: one row per known order placed before ``as_of``.

    ``orders`` are the orders known at the build.  Orders of unknown shoppers
    are kept; flags are labels and are not output.
    """
    d = _as_date(as_of)
    o = orders.where(F.col("created_at").isNotNull() & (F.col("created_at") < d.cast("timestamp_ntz")))
    o = o.select("order_id", "shopper_uuid", "created_at", "order_value")
    p = prior_order_stats(o, ["shopper_uuid"])
    p = p.select("order_id", *order_feature_columns())
    return with_envelope(p, F.col("order_id"), d, run_ts, version, ORDER_FEATURES)
