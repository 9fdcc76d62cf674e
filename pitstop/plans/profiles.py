"""Profile history jobs: versions of shopper and merchant profiles with validity times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitstop.operators.profiles import profile_versions
from pitstop.plans.workspace import Tables, store_root
from pitstop.sources import store

SHOPPER_PROFILE = ["date_of_birth", "province", "registration_date"]
MERCHANT_PROFILE = ["sector", "subsector", "platform", "risk_category"]


def shopper_profile_versions(t: Tables) -> DataFrame:
    return profile_versions(t.shopper_profile_changes, "uuid", SHOPPER_PROFILE)


def merchant_profile_versions(t: Tables) -> DataFrame:
    return profile_versions(t.merchant_profile_changes, "merchant_id", MERCHANT_PROFILE)


def profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the profile history of shoppers and of merchants; return that of shoppers."""
    t = Tables(spark, tables_dir)
    root = store_root(spark, tables_dir, "profile_history")
    store.write_history(merchant_profile_versions(t), root, "merchant", "merchant_id")
    store.write_history(shopper_profile_versions(t), root, "shopper", "uuid")
    return spark.read.parquet(store.history_path(root, "shopper"))


# Reference SQL (DuckDB): the rows of each version found by comparing with the latest earlier row.

PROFILE_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT uuid, changed_at, date_of_birth, province, registration_date FROM shopper_profile_changes),
opened AS (SELECT c.* FROM c ASOF LEFT JOIN c AS b ON b.uuid = c.uuid AND b.changed_at < c.changed_at
           WHERE b.uuid IS NULL OR b.date_of_birth IS DISTINCT FROM c.date_of_birth
              OR b.province IS DISTINCT FROM c.province OR b.registration_date IS DISTINCT FROM c.registration_date)
SELECT uuid, changed_at AS valid_from,
       (SELECT min(n.changed_at) FROM opened n WHERE n.uuid = o.uuid AND n.changed_at > o.changed_at) AS valid_to,
       date_of_birth, province, registration_date
FROM opened o
"""
