"""Daily feature snapshot jobs and the order-state tables they read.

Each job reads the raw tables under ``tables_dir``, builds its result, stores
it in the feature store and returns the stored rows read back, so the result
a caller sees is exactly what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitstop.operators.entities import merchant_features, order_features, shopper_features
from pitstop.operators.history import merchant_backfill, order_backfill, shopper_backfill
from pitstop.operators.orders import current_orders, orders_as_known_at
from pitstop.plans.workspace import Tables, shared_store, store_root
from pitstop.sources import store

AS_OF = "2025-07-01"
#: Rows that a task sorts in memory at most; of the loads of an order, a date shows only one, and only once it is placed.
ROWS_PER_TASK = {"shopper": 1_000_000, "merchant": 1_000_000, "order": 6_000_000}


def run_ts_for(as_of: str, hour: int = 2) -> str:
    """The daily refresh runs at 02:00 UTC of the snapshot date."""
    return f"{as_of} {hour:02d}:00:00"


def _silver_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/silver/{name}"


def build_shopper_snapshot(t: Tables, as_of: str, run_ts: str | None = None, bounded: bool = True) -> DataFrame:
    run_ts = run_ts or run_ts_for(as_of)
    orders = orders_as_known_at(t.fact_orders, run_ts) if bounded else current_orders(t.fact_orders)
    return shopper_features(t.dim_shoppers, orders, as_of, run_ts, bounded=bounded)


def build_merchant_snapshot(t: Tables, as_of: str, run_ts: str | None = None, bounded: bool = True) -> DataFrame:
    run_ts = run_ts or run_ts_for(as_of)
    orders = orders_as_known_at(t.fact_orders, run_ts) if bounded else current_orders(t.fact_orders)
    return merchant_features(t.dim_merchants, orders, as_of, run_ts, bounded=bounded)


def build_order_snapshot(t: Tables, as_of: str, run_ts: str | None = None) -> DataFrame:
    run_ts = run_ts or run_ts_for(as_of)
    return order_features(orders_as_known_at(t.fact_orders, run_ts), as_of, run_ts)


def own_run_ts(cut_hours: int = 2):
    """Each row's own run time: its snapshot date plus the refresh hour."""
    return F.col("snapshot_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(cut_hours))


def shopper_snapshots_for_dates(t: Tables, dates: list[str], cut_hours: int = 2, run_ts=None, ranges: int | None = None) -> DataFrame:
    """Shopper snapshots for several dates, each as its own 02:00 run built it.

    One pass over the order history serves all dates; ``created_at`` is each
    date's own run time, or ``run_ts``.
    """
    return shopper_backfill(t.dim_shoppers, t.fact_orders, min(dates), max(dates), run_ts or own_run_ts(cut_hours),
                            cut_hours=cut_hours, dates=dates, ranges=ranges)


def merchant_snapshots_for_dates(t: Tables, dates: list[str], cut_hours: int = 2, run_ts=None, ranges: int | None = None) -> DataFrame:
    """Merchant snapshots for several dates, each as its own 02:00 run built it."""
    return merchant_backfill(t.dim_merchants, t.fact_orders, min(dates), max(dates), run_ts or own_run_ts(cut_hours),
                             cut_hours=cut_hours, dates=dates, ranges=ranges)


def order_snapshots_for_dates(t: Tables, dates: list[str], cut_hours: int = 2, run_ts=None, ranges: int | None = None) -> DataFrame:
    """Order snapshots for several dates, each as its own 02:00 run built it."""
    return order_backfill(t.fact_orders, min(dates), max(dates), run_ts or own_run_ts(cut_hours), cut_hours=cut_hours, dates=dates, ranges=ranges)


SNAPSHOTS_FOR_DATES = {
    "shopper": shopper_snapshots_for_dates, "merchant": merchant_snapshots_for_dates, "order": order_snapshots_for_dates,
}


def store_snapshots_for_dates(t: Tables, root: str, entity: str, dates: list[str], run_ts=None) -> int:
    """Build and store an entity's snapshots of several dates; return rows written.

    Entities are dealt to tasks by ranges of their ids while each is still one
    row, in as many ranges as keep a task's dates in memory and all cores busy.  Each task then
    writes its part of every date, so the snapshots themselves are never shuffled.
    """
    rows = {"shopper": t.dim_shoppers, "merchant": t.dim_merchants, "order": t.fact_orders}[entity].count()
    size = rows * len(dates)
    ranges = max(1, -(-size // ROWS_PER_TASK[entity]), min(t.spark.sparkContext.defaultParallelism, size // 250_000))
    return store.write_snapshot(SNAPSHOTS_FOR_DATES[entity](t, dates, run_ts=run_ts, ranges=ranges), root, entity, dealt=True)


def _store_and_read(spark: SparkSession, df: DataFrame, root: str, entity: str, as_of: str) -> DataFrame:
    store.write_snapshot(df, root, entity)
    return store.read_snapshots(spark, root, entity, as_of, as_of)


def shopper_feature_snapshot(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, root: str | None = None) -> DataFrame:
    """Build one day's point-in-time-safe shopper snapshot and store it as that date's partition."""
    root = root or shared_store(spark, tables_dir)
    return _store_and_read(spark, build_shopper_snapshot(Tables(spark, tables_dir), as_of), root, "shopper", as_of)


def shopper_feature_snapshot_literal(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The shopper snapshot as the original daily model computes it.

    Every loaded order counts, windows have no upper end and shoppers
    registered later are kept: only correct when run for today.
    """
    return build_shopper_snapshot(Tables(spark, tables_dir), as_of, bounded=False)


def merchant_feature_snapshot(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, root: str | None = None) -> DataFrame:
    """Build one day's merchant snapshot with 60-day fraud and rejection rates and store it."""
    root = root or shared_store(spark, tables_dir)
    return _store_and_read(spark, build_merchant_snapshot(Tables(spark, tables_dir), as_of), root, "merchant", as_of)


def merchant_feature_snapshot_literal(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The merchant snapshot as the original daily model computes it (open-ended window)."""
    return build_merchant_snapshot(Tables(spark, tables_dir), as_of, bounded=False)


def order_feature_snapshot(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, root: str | None = None) -> DataFrame:
    """Build the order-entity snapshot: each order's value, hour and its shopper's earlier history."""
    root = root or shared_store(spark, tables_dir)
    return _store_and_read(spark, build_order_snapshot(Tables(spark, tables_dir), as_of), root, "order", as_of)


def orders_current_state(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Reduce the raw loads to one current row per order and store it as the silver table."""
    root = root or store_root(spark, tables_dir, "orders_current_state")
    path = _silver_path(root, "orders")
    cur = current_orders(Tables(spark, tables_dir).fact_orders)
    cur.repartitionByRange("order_id").sortWithinPartitions("order_id").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def orders_state_as_known_at(spark: SparkSession, tables_dir: str, known_at: str = "2025-07-01 02:00:00") -> DataFrame:
    """The order table as it was known at ``known_at``, for reproducible rebuilds."""
    return orders_as_known_at(Tables(spark, tables_dir).fact_orders, known_at)


# Reference SQL (DuckDB) for the jobs above, over views named as the tables.
# Written join-first, as a direct reading of the definitions, so it checks
# the aggregate-first plans.

KNOWN_ORDERS_SQL = """
SELECT * FROM fact_orders
WHERE loaded_at <= TIMESTAMP '{run_ts}'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
"""

SHOPPER_FEATURE_SNAPSHOT_SQL = """
WITH o AS (SELECT * FROM fact_orders WHERE loaded_at <= TIMESTAMP '2025-07-01 02:00:00'
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1),
     k AS (SELECT * FROM o WHERE created_at < TIMESTAMP '2025-07-01 00:00:00'),
     s AS (SELECT * FROM dim_shoppers WHERE registration_date IS NULL OR registration_date <= DATE '2025-07-01')
SELECT s.uuid AS entity_id, DATE '2025-07-01' AS snapshot_date, 'v1' AS feature_version,
       TIMESTAMP '2025-07-01 02:00:00' AS created_at,
       CAST(year(DATE '2025-07-01') - year(s.date_of_birth) AS BIGINT) AS shopper_age,
       s.province AS shopper_province,
       CAST(DATE '2025-07-01' - s.registration_date AS BIGINT) AS shopper_tenure_days,
       count(k.order_id) AS shopper_n_orders_lifetime,
       count(*) FILTER (WHERE k.created_at >= TIMESTAMP '2025-06-01 00:00:00') AS shopper_n_orders_30d,
       count(*) FILTER (WHERE k.created_at >= TIMESTAMP '2025-04-02 00:00:00') AS shopper_n_orders_90d,
       CAST(sum(k.order_value) AS DECIMAL(28,2)) AS shopper_total_spend_lifetime,
       CAST(sum(CASE WHEN k.created_at >= TIMESTAMP '2025-06-01 00:00:00' THEN k.order_value ELSE 0 END)
            AS DECIMAL(28,2)) AS shopper_total_spend_30d,
       CAST(sum(k.order_value) AS DOUBLE) / nullif(count(k.order_value), 0) AS shopper_avg_order_value,
       CAST(DATE '2025-07-01' - CAST(max(k.created_at) AS DATE) AS BIGINT) AS shopper_days_since_last_order
FROM s LEFT JOIN k ON s.uuid = k.shopper_uuid
GROUP BY ALL
"""

SHOPPER_FEATURE_SNAPSHOT_LITERAL_SQL = """
WITH k AS (SELECT * FROM fact_orders
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1)
SELECT s.uuid AS entity_id, DATE '2025-07-01' AS snapshot_date, 'v1' AS feature_version,
       TIMESTAMP '2025-07-01 02:00:00' AS created_at,
       CAST(year(DATE '2025-07-01') - year(s.date_of_birth) AS BIGINT) AS shopper_age,
       s.province AS shopper_province,
       CAST(DATE '2025-07-01' - s.registration_date AS BIGINT) AS shopper_tenure_days,
       count(k.order_id) AS shopper_n_orders_lifetime,
       count(*) FILTER (WHERE k.created_at >= TIMESTAMP '2025-06-01 00:00:00') AS shopper_n_orders_30d,
       count(*) FILTER (WHERE k.created_at >= TIMESTAMP '2025-04-02 00:00:00') AS shopper_n_orders_90d,
       CAST(sum(k.order_value) AS DECIMAL(28,2)) AS shopper_total_spend_lifetime,
       CAST(CASE WHEN count(k.order_id) = 0 THEN 0 ELSE
            sum(CASE WHEN k.created_at >= TIMESTAMP '2025-06-01 00:00:00' THEN k.order_value ELSE 0 END) END
            AS DECIMAL(28,2)) AS shopper_total_spend_30d,
       CAST(sum(k.order_value) AS DOUBLE) / nullif(count(k.order_value), 0) AS shopper_avg_order_value,
       CAST(DATE '2025-07-01' - CAST(max(k.created_at) AS DATE) AS BIGINT) AS shopper_days_since_last_order
FROM dim_shoppers s LEFT JOIN k ON s.uuid = k.shopper_uuid
GROUP BY ALL
"""

MERCHANT_FEATURE_SNAPSHOT_SQL = """
WITH o AS (SELECT * FROM fact_orders WHERE loaded_at <= TIMESTAMP '2025-07-01 02:00:00'
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1),
     k AS (SELECT * FROM o WHERE created_at >= TIMESTAMP '2025-05-02 00:00:00'
                             AND created_at < TIMESTAMP '2025-07-01 00:00:00'),
     m AS (SELECT * FROM dim_merchants WHERE onboarding_date IS NULL OR onboarding_date <= DATE '2025-07-01')
SELECT m.merchant_id AS entity_id, DATE '2025-07-01' AS snapshot_date, 'v1' AS feature_version,
       TIMESTAMP '2025-07-01 02:00:00' AS created_at,
       m.sector AS merchant_sector, m.subsector AS merchant_subsector, m.platform AS merchant_platform,
       CAST((year(DATE '2025-07-01') - year(m.onboarding_date)) * 12
            + month(DATE '2025-07-01') - month(m.onboarding_date) AS BIGINT) AS merchant_months_active,
       CAST(count(*) FILTER (WHERE k.is_fraud = 1) AS DOUBLE) / nullif(count(k.order_id), 0) AS merchant_fraud_rate_60d,
       CAST(count(*) FILTER (WHERE k.is_rejected = 1) AS DOUBLE) / nullif(count(k.order_id), 0) AS merchant_rejection_rate_60d,
       m.risk_category AS merchant_risk_category
FROM m LEFT JOIN k ON m.merchant_id = k.merchant_id
GROUP BY ALL
"""

MERCHANT_FEATURE_SNAPSHOT_LITERAL_SQL = """
WITH k AS (SELECT * FROM fact_orders
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1)
SELECT m.merchant_id AS entity_id, DATE '2025-07-01' AS snapshot_date, 'v1' AS feature_version,
       TIMESTAMP '2025-07-01 02:00:00' AS created_at,
       m.sector AS merchant_sector, m.subsector AS merchant_subsector, m.platform AS merchant_platform,
       CAST((year(DATE '2025-07-01') - year(m.onboarding_date)) * 12
            + month(DATE '2025-07-01') - month(m.onboarding_date) AS BIGINT) AS merchant_months_active,
       CAST(count(*) FILTER (WHERE k.created_at >= TIMESTAMP '2025-05-02 00:00:00' AND k.is_fraud = 1) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE k.created_at >= TIMESTAMP '2025-05-02 00:00:00'), 0) AS merchant_fraud_rate_60d,
       CAST(count(*) FILTER (WHERE k.created_at >= TIMESTAMP '2025-05-02 00:00:00' AND k.is_rejected = 1) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE k.created_at >= TIMESTAMP '2025-05-02 00:00:00'), 0) AS merchant_rejection_rate_60d,
       m.risk_category AS merchant_risk_category
FROM dim_merchants m LEFT JOIN k ON m.merchant_id = k.merchant_id
GROUP BY ALL
"""

ORDER_FEATURE_SNAPSHOT_SQL = """
WITH o AS (SELECT * FROM fact_orders WHERE loaded_at <= TIMESTAMP '2025-07-01 02:00:00'
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1),
     k AS (SELECT * FROM o WHERE created_at IS NOT NULL AND created_at < TIMESTAMP '2025-07-01 00:00:00'),
     p AS (SELECT a.order_id, count(b.order_id) AS n_prior, max(b.created_at) AS last_prior,
                  sum(b.order_value) AS s_prior, count(b.order_value) AS nv_prior
           FROM k a LEFT JOIN k b ON a.shopper_uuid = b.shopper_uuid AND b.created_at < a.created_at
           GROUP BY a.order_id)
SELECT CAST(k.order_id AS VARCHAR) AS entity_id, DATE '2025-07-01' AS snapshot_date, 'v1' AS feature_version,
       TIMESTAMP '2025-07-01 02:00:00' AS created_at,
       k.order_value, CAST(hour(k.created_at) AS INTEGER) AS order_hour,
       p.n_prior AS order_n_prior_orders,
       CAST(CAST(k.created_at AS DATE) - CAST(p.last_prior AS DATE) AS BIGINT) AS order_days_since_prior_order,
       CASE WHEN k.order_value IS NULL OR p.nv_prior = 0 OR p.s_prior = 0 THEN NULL
            ELSE CAST(k.order_value AS DOUBLE) / (CAST(p.s_prior AS DOUBLE) / p.nv_prior) END AS order_value_to_prior_avg
FROM k JOIN p ON k.order_id = p.order_id
"""

ORDERS_CURRENT_STATE_SQL = """
SELECT * FROM fact_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
"""

ORDERS_STATE_AS_KNOWN_AT_SQL = KNOWN_ORDERS_SQL.format(run_ts="2025-07-01 02:00:00")


def _state_paths(root: str, as_of: str) -> tuple[str, str]:
    return (f"{root}/state/orders_known/run_date={as_of}", f"{root}/state/shopper_daily/run_date={as_of}")


def refresh_shopper_state(spark: SparkSession, tables_dir: str, root: str, as_of: str) -> bool:
    """Bring the kept state to ``as_of``; return True if it was advanced incrementally.

    Uses the previous day's state when it exists (only loads since its run
    are read) and otherwise rebuilds the state from the full load history.
    Each date's state is written once under its own folder, so a rerun after
    a stop simply rewrites the same date.
    """
    from pitstop.operators.incremental import KNOWN_COLUMNS, advance_days, advance_known, shopper_days
    from pitstop.sources import fs

    t = Tables(spark, tables_dir)
    prev = (dt.date.fromisoformat(as_of) - dt.timedelta(days=1)).isoformat()
    pk, pd_ = _state_paths(root, prev)
    nk, nd = _state_paths(root, as_of)
    incremental = fs.exists(spark, f"{pk}/_SUCCESS") and fs.exists(spark, f"{pd_}/_SUCCESS")
    if incremental:
        known_next, touched = advance_known(spark.read.parquet(pk), t.fact_orders, run_ts_for(prev), run_ts_for(as_of))
        known_next.write.mode("overwrite").parquet(nk)
        advance_days(spark.read.parquet(pd_), spark.read.parquet(nk), touched).write.mode("overwrite").parquet(nd)
    else:
        orders_as_known_at(t.fact_orders, run_ts_for(as_of)).select(*KNOWN_COLUMNS).write.mode("overwrite").parquet(nk)
        shopper_days(spark.read.parquet(nk)).write.mode("overwrite").parquet(nd)
    return incremental


def incremental_snapshot_refresh(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Today's shopper snapshot by updating yesterday's state with the loads since its run.

    The first run for a store finds no state and rebuilds yesterday's from
    history; today's is then advanced incrementally and stored.
    """
    from pitstop.operators.incremental import snapshot_from_days

    root = store_root(spark, tables_dir, "incremental_snapshot_refresh")
    prev = (dt.date.fromisoformat(as_of) - dt.timedelta(days=1)).isoformat()
    refresh_shopper_state(spark, tables_dir, root, prev)
    refresh_shopper_state(spark, tables_dir, root, as_of)
    daily = spark.read.parquet(_state_paths(root, as_of)[1])
    snap = snapshot_from_days(Tables(spark, tables_dir).dim_shoppers, daily, as_of, run_ts_for(as_of))
    return _store_and_read(spark, snap, root, "shopper", as_of)


INCREMENTAL_SNAPSHOT_REFRESH_SQL = SHOPPER_FEATURE_SNAPSHOT_SQL
