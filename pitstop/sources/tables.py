"""Typed access to the raw input tables.

Each table has a declared schema; a load selects and casts exactly those
columns, so a scan reads only what the schema names and downstream code sees
stable types whatever the files carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_L = T.LongType()
_I = T.IntegerType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "dim_shoppers": _schema(
        ("uuid", _S), ("date_of_birth", _D), ("province", _S), ("registration_date", _D),
        ("email", _S), ("phone", _S), ("address", _S), ("updated_at", _TS),
    ),
    "dim_merchants": _schema(
        ("merchant_id", _S), ("merchant_name", _S), ("sector", _S), ("subsector", _S),
        ("platform", _S), ("onboarding_date", _D), ("risk_category", _S),
    ),
    "fact_orders": _schema(
        ("order_id", _L), ("shopper_uuid", _S), ("merchant_id", _S), ("created_at", _TS),
        ("order_value", _MONEY), ("is_fraud", _I), ("is_rejected", _I),
        ("loaded_at", _TS), ("load_id", _S),
    ),
    "order_landing": _schema(
        ("order_id", _S), ("shopper_uuid", _S), ("merchant_id", _S), ("created_at", _S),
        ("order_value", _S), ("is_fraud", _S), ("is_rejected", _S), ("file_name", _S),
        ("landed_at", _TS),
    ),
    "credit_outcomes": _schema(
        ("order_id", _L), ("shopper_uuid", _S), ("merchant_id", _S), ("decided_at", _TS),
        ("due_at", _TS), ("outcome_known_at", _TS), ("defaulted", _I),
    ),
    "collection_cases": _schema(
        ("case_id", _L), ("shopper_uuid", _S), ("opened_at", _TS), ("amount_due", _MONEY),
        ("closed_at", _TS), ("recovered", _I), ("agent_notes", _S),
    ),
    "shopper_profile_changes": _schema(
        ("uuid", _S), ("changed_at", _TS), ("date_of_birth", _D), ("province", _S), ("registration_date", _D),
    ),
    "merchant_profile_changes": _schema(
        ("merchant_id", _S), ("changed_at", _TS), ("sector", _S), ("subsector", _S), ("platform", _S),
        ("risk_category", _S),
    ),
    "fraud_chargebacks": _schema(("order_id", _L), ("reported_at", _TS), ("channel", _S)),
    "feature_metadata": _schema(
        ("feature_name", _S), ("entity", _S), ("feature_version", _S), ("data_type", _S),
        ("description", _S), ("owner", _S), ("tags", T.ArrayType(_S)),
        ("domains", T.ArrayType(_S)), ("pii_action", _S), ("band_width", _I), ("status", _S),
    ),
    "score_models": _schema(
        ("model_id", _S), ("model_version", _I), ("term", _S), ("weight", T.DoubleType()),
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``root`` with its declared column types."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
