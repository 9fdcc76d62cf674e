"""Ingestion and order-quality jobs: landing to silver, load audits and rule checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitstop.functions.dates import ts_lit
from pitstop.operators.orders import current_orders, latest_per_key
from pitstop.operators.validation import (
    ORDER_COLUMNS,
    approx_distinct_shoppers,
    credit_maturity,
    late_arrivals,
    load_audit as load_audit_op,
    quarantine_split,
    validation_report,
)
from pitstop.plans.workspace import Tables, store_root
from pitstop.sources import silver
from pitstop.sources.landing import quarantine_landing, type_landing

SILVER_ORDER_COLUMNS = [
    "order_id", "shopper_uuid", "merchant_id", "created_at", "order_value",
    "is_fraud", "is_rejected", "file_name", "landed_at",
]


def conform_landing(rows: DataFrame) -> DataFrame:
    """Typed landing rows reduced to the newest version of each order.

    Newest is the greatest ``landed_at``, then the greatest ``file_name``;
    the remaining columns only make the choice deterministic.
    """
    typed = type_landing(rows)
    order = [F.col("landed_at").desc(), F.col("file_name").desc()] + [
        F.col(c).desc_nulls_last() for c in ("created_at", "order_value", "is_fraud", "is_rejected", "shopper_uuid", "merchant_id")
    ]
    return latest_per_key(typed, ["order_id"], order).select(*SILVER_ORDER_COLUMNS)


def order_landing_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type landed text orders, keep the newest version per order, store silver and quarantine."""
    t = Tables(spark, tables_dir)
    root = store_root(spark, tables_dir, "order_landing_conform")
    landing = t.order_landing
    conform_landing(landing).write.mode("overwrite").parquet(f"{root}/silver/orders")
    quarantine_landing(landing).write.mode("overwrite").parquet(f"{root}/silver/orders_quarantine")
    return spark.read.parquet(f"{root}/silver/orders")


def order_landing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed order rows whose id is missing or malformed, with the reason, stored beside silver."""
    root = store_root(spark, tables_dir, "order_landing_quarantine")
    quarantine_landing(Tables(spark, tables_dir).order_landing).write.mode("overwrite").parquet(
        f"{root}/silver/orders_quarantine"
    )
    return spark.read.parquet(f"{root}/silver/orders_quarantine")


def order_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order rows breaking each data rule, for the load monitor."""
    t = Tables(spark, tables_dir)
    return validation_report(t.fact_orders, t.dim_shoppers, t.dim_merchants)


def order_quarantine_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split current orders into valid and quarantined tables, naming the first failed rule."""
    t = Tables(spark, tables_dir)
    root = store_root(spark, tables_dir, "order_quarantine_split")
    split = quarantine_split(current_orders(t.fact_orders), t.dim_shoppers, t.dim_merchants)
    split.write.mode("overwrite").partitionBy("status").parquet(f"{root}/silver/orders_checked")
    stored = spark.read.parquet(f"{root}/silver/orders_checked")
    return stored.select("order_id", "status", "reason")


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order day: orders too late for the next morning's snapshot and the worst delay."""
    return late_arrivals(Tables(spark, tables_dir).fact_orders)


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order load: rows, exact repeats, new orders and corrections."""
    return load_audit_op(Tables(spark, tables_dir).fact_orders)


def credit_label_maturity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decision month: how many credit outcomes are known and the default rate among them."""
    return credit_maturity(Tables(spark, tables_dir).credit_outcomes)


def approx_distinct_shoppers_per_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant and month: orders and an estimate of distinct shoppers (1% typical error)."""
    return approx_distinct_shoppers(current_orders(Tables(spark, tables_dir).fact_orders))


def apply_loads(spark: SparkSession, orders: DataFrame, silver_path: str, run_bounds: list[str], buckets: int = 16) -> None:
    """Upsert order loads into silver in load order, one run per ``run_bounds`` interval.

    A run applies every load with ``loaded_at`` in ``(previous bound, bound]``
    not yet applied (per the progress marker).  Within a run the latest load
    of each order wins, which is what applying its loads one by one gives.
    """
    for upto in run_bounds:
        done = silver.read_progress(spark, silver_path)
        batch = orders.where(F.col("loaded_at") <= F.lit(upto).cast("timestamp_ntz"))
        if done is not None:
            batch = batch.where(F.col("loaded_at") > ts_lit(done))
        silver.upsert(spark, silver_path, batch.select(*ORDER_COLUMNS), "order_id", ["loaded_at"], buckets, "loaded_at")
        latest = orders.where(F.col("loaded_at") <= F.lit(upto).cast("timestamp_ntz")).agg(F.max("loaded_at")).collect()[0][0]
        if latest is not None:
            silver.write_progress(spark, silver_path, latest)


def order_load_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge order loads into a stored silver table by order id, corrections overwriting.

    Loads are applied in quarterly runs; the result is what applying each
    load in turn gives, with the first load time and version count per order.
    """
    t = Tables(spark, tables_dir)
    path = f"{store_root(spark, tables_dir, 'order_load_upsert')}/silver/orders"
    bounds = [f"{y}-{m:02d}-01 00:00:00" for y in (2024, 2025, 2026) for m in (4, 7, 10)] + ["9999-12-31 23:59:59"]
    apply_loads(spark, t.fact_orders, path, bounds)
    return silver.read_silver(spark, path).select(*ORDER_COLUMNS, "first_loaded_at", "n_versions")


# Reference SQL (DuckDB).

ORDER_VALIDATION_REPORT_SQL = """
WITH o AS (SELECT * FROM fact_orders),
f AS (SELECT order_id, count(DISTINCT loaded_at) AS v, min(loaded_at) AS first_at,
             arg_min(created_at, loaded_at) AS created FROM fact_orders GROUP BY order_id)
SELECT 'null_created_at' AS rule, count(*) FILTER (WHERE created_at IS NULL) AS n FROM o
UNION ALL SELECT 'null_order_value', count(*) FILTER (WHERE order_value IS NULL) FROM o
UNION ALL SELECT 'negative_order_value', count(*) FILTER (WHERE order_value < 0) FROM o
UNION ALL SELECT 'null_merchant_id', count(*) FILTER (WHERE merchant_id IS NULL) FROM o
UNION ALL SELECT 'unknown_merchant_id', count(*) FILTER (WHERE merchant_id IS NOT NULL
          AND merchant_id NOT IN (SELECT merchant_id FROM dim_merchants WHERE merchant_id IS NOT NULL)) FROM o
UNION ALL SELECT 'unknown_shopper_uuid', count(*) FILTER (WHERE shopper_uuid NOT IN
          (SELECT uuid FROM dim_shoppers WHERE uuid IS NOT NULL)) FROM o
UNION ALL SELECT 'null_is_fraud', count(*) FILTER (WHERE is_fraud IS NULL) FROM o
UNION ALL SELECT 'exact_repeat', (SELECT count(*) FROM o) - (SELECT count(*) FROM (SELECT DISTINCT * FROM o))
UNION ALL SELECT 'corrected_order', count(*) FILTER (WHERE v > 1) FROM f
UNION ALL SELECT 'late_order', count(*) FILTER (WHERE first_at > created + INTERVAL 24 HOUR) FROM f
"""

ORDER_QUARANTINE_SPLIT_SQL = """
WITH c AS (SELECT * FROM fact_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1),
r AS (SELECT order_id, CASE
        WHEN created_at IS NULL THEN 'null_created_at'
        WHEN order_value IS NULL THEN 'null_order_value'
        WHEN shopper_uuid NOT IN (SELECT uuid FROM dim_shoppers WHERE uuid IS NOT NULL) THEN 'unknown_shopper'
        WHEN merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM dim_merchants
             WHERE merchant_id IS NOT NULL) THEN 'unknown_merchant' END AS reason FROM c)
SELECT order_id, CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status, reason FROM r
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH f AS (SELECT order_id, min(loaded_at) AS first_at, arg_min(created_at, loaded_at) AS created
           FROM fact_orders GROUP BY order_id)
SELECT CAST(created AS DATE) AS created_date, count(*) AS n_orders,
       count(*) FILTER (WHERE first_at > CAST(CAST(created AS DATE) + 1 AS TIMESTAMP) + INTERVAL 2 HOUR) AS n_missed,
       max(epoch_us(first_at - created) / 3600000000.0) AS max_delay_hours
FROM f WHERE created IS NOT NULL GROUP BY 1
"""

LOAD_AUDIT_SQL = """
WITH firsts AS (SELECT order_id, min(loaded_at) AS first_at FROM fact_orders GROUP BY order_id),
per AS (SELECT DISTINCT o.load_id, o.order_id, o.loaded_at, f.first_at
        FROM fact_orders o JOIN firsts f USING (order_id))
SELECT l.load_id, l.loaded_at, l.n_rows, l.n_rows - d.n_distinct AS n_exact_repeats,
       p.n_new_orders, p.n_updated_orders
FROM (SELECT load_id, min(loaded_at) AS loaded_at, count(*) AS n_rows FROM fact_orders GROUP BY load_id) l
JOIN (SELECT load_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM fact_orders) GROUP BY load_id) d USING (load_id)
JOIN (SELECT load_id, count(DISTINCT order_id) FILTER (WHERE loaded_at = first_at) AS n_new_orders,
             count(DISTINCT order_id) FILTER (WHERE loaded_at > first_at) AS n_updated_orders
      FROM per GROUP BY load_id) p USING (load_id)
"""

CREDIT_LABEL_MATURITY_SQL = """
SELECT CAST(date_trunc('month', decided_at) AS DATE) AS decision_month, count(*) AS n_decisions,
       count(defaulted) AS n_known, count(defaulted) / count(*) AS share_known,
       CAST(count(*) FILTER (WHERE defaulted = 1) AS DOUBLE) / nullif(count(defaulted), 0) AS default_rate,
       CAST(quantile_disc(floor(epoch_us(outcome_known_at - decided_at) / 86400000000.0), 0.5)
            FILTER (WHERE defaulted IS NOT NULL) AS BIGINT) AS median_days_to_outcome
FROM credit_outcomes GROUP BY 1
"""

ORDER_LANDING_QUARANTINE_SQL = """
SELECT *, CASE WHEN order_id IS NULL OR trim(order_id) = '' THEN 'missing_order_id' ELSE 'bad_order_id' END AS reason
FROM order_landing
WHERE order_id IS NULL OR trim(order_id) = ''
   OR NOT regexp_full_match(regexp_replace(trim(order_id), '^ORD-', ''), '[0-9]+')
"""

ORDER_LOAD_UPSERT_SQL = """
SELECT *, min(loaded_at) OVER (PARTITION BY order_id) AS first_loaded_at,
       (SELECT count(DISTINCT x.loaded_at) FROM fact_orders x WHERE x.order_id = o.order_id) AS n_versions
FROM fact_orders o
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
"""

ORDER_LANDING_CONFORM_SQL = """
WITH ok AS (SELECT * FROM order_landing
            WHERE order_id IS NOT NULL AND trim(order_id) <> ''
              AND regexp_full_match(regexp_replace(trim(order_id), '^ORD-', ''), '[0-9]+')),
typed AS (
  SELECT CAST(regexp_replace(trim(order_id), '^ORD-', '') AS BIGINT) AS order_id, shopper_uuid, merchant_id,
         CASE WHEN regexp_full_match(created_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(created_at, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z?')
                THEN try_strptime(replace(created_at, 'Z', ''), '%Y-%m-%dT%H:%M:%S')
              WHEN regexp_full_match(created_at, '\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}')
                THEN try_strptime(created_at, '%d/%m/%Y %H:%M') END AS created_at,
         CASE WHEN regexp_full_match(replace(trim(order_value), ',', '.'), '-?[0-9]+(\\.[0-9]{1,2})?')
              THEN CAST(replace(trim(order_value), ',', '.') AS DECIMAL(18,2)) END AS order_value,
         CASE WHEN lower(trim(is_fraud)) IN ('1', 'true', 'yes') THEN 1
              WHEN lower(trim(is_fraud)) IN ('0', 'false', 'no') THEN 0 END AS is_fraud,
         CASE WHEN lower(trim(is_rejected)) IN ('1', 'true', 'yes') THEN 1
              WHEN lower(trim(is_rejected)) IN ('0', 'false', 'no') THEN 0 END AS is_rejected,
         file_name, landed_at
  FROM ok)
SELECT * FROM typed
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, file_name DESC) = 1
"""
