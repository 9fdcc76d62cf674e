"""From landed files to feature snapshots in one job: bronze, silver and gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitstop.functions.dates import ts_lit
from pitstop.operators.entities import merchant_features, order_features, shopper_features
from pitstop.operators.orders import orders_as_known_at
from pitstop.plans.ingestion import ORDER_LANDING_CONFORM_SQL, conform_landing
from pitstop.plans.snapshots import SHOPPER_FEATURE_SNAPSHOT_SQL, run_ts_for
from pitstop.plans.workspace import Tables, store_root
from pitstop.sources import silver, store
from pitstop.sources.landing import quarantine_landing

LANDING_AS_OF = "2026-01-01"
KNOWN_COLUMNS = ["order_id", "shopper_uuid", "merchant_id", "created_at", "order_value", "is_fraud", "is_rejected", "loaded_at"]


def merge_landed_orders(t: Tables, root: str, run_ts: str) -> DataFrame:
    """Take in what has landed by ``run_ts`` and merge it with the earlier loads; return the silver orders.

    Bronze keeps the landed rows as they came, rows without a usable order id
    go to quarantine, and silver holds the newest state of each order, a landed
    row before a loaded one of the same time.  Silver is published as a whole:
    a run that stops leaves it as it was, and running again gives the same rows.
    """
    bronze, path = f"{root}/bronze/orders", f"{root}/silver/orders"
    t.order_landing.where(F.col("landed_at") <= ts_lit(run_ts)).write.mode("overwrite").parquet(bronze)
    landed = t.spark.read.parquet(bronze)
    quarantine_landing(landed).write.mode("overwrite").parquet(f"{root}/silver/orders_quarantine")
    conformed = conform_landing(landed).withColumnRenamed("landed_at", "loaded_at").select(*KNOWN_COLUMNS, F.lit(1).alias("landed"))
    loaded = orders_as_known_at(t.fact_orders, run_ts).select(*KNOWN_COLUMNS, F.lit(0).alias("landed"))
    silver.upsert(t.spark, path, loaded.unionByName(conformed), "order_id", ["loaded_at", "landed"])
    return silver.read_silver(t.spark, path)


def landing_to_feature_refresh(spark: SparkSession, tables_dir: str, as_of: str = LANDING_AS_OF) -> DataFrame:
    """Run all layers for a date: landed files to silver orders to the snapshots of all entities; return the shopper one."""
    t, run_ts = Tables(spark, tables_dir), run_ts_for(as_of)
    root = store_root(spark, tables_dir, "landing_to_feature_refresh")
    known = merge_landed_orders(t, root, run_ts)
    store.write_snapshot(merchant_features(t.dim_merchants, known, as_of, run_ts), root, "merchant")
    store.write_snapshot(order_features(known, as_of, run_ts), root, "order")
    store.write_snapshot(shopper_features(t.dim_shoppers, known, as_of, run_ts), root, "shopper")
    return store.read_snapshots(spark, root, "shopper", as_of, as_of)


# Reference SQL (DuckDB): the shopper snapshot of 2026-01-01 over both sources of orders.

_BRONZE = "(SELECT * FROM order_landing WHERE landed_at <= TIMESTAMP '2026-01-01 02:00:00')"
_BOTH_SOURCES = f"""(SELECT order_id, shopper_uuid, created_at, order_value, loaded_at, 0 AS landed FROM fact_orders
 UNION ALL SELECT order_id, shopper_uuid, created_at, order_value, landed_at, 1
 FROM ({ORDER_LANDING_CONFORM_SQL.replace("FROM order_landing", f"FROM {_BRONZE}")}))"""


def _moved_to_new_year(sql: str) -> str:
    for day, moved in (("2025-07-01", "2026-01-01"), ("2025-06-01", "2025-12-02"), ("2025-04-02", "2025-10-03")):
        sql = sql.replace(day, moved)
    return sql


LANDING_TO_FEATURE_REFRESH_SQL = _moved_to_new_year(SHOPPER_FEATURE_SNAPSHOT_SQL) \
    .replace("FROM fact_orders", f"FROM {_BOTH_SOURCES}").replace("ORDER BY loaded_at DESC", "ORDER BY loaded_at DESC, landed DESC")
