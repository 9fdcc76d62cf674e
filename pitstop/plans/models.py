"""Model training jobs: fit on a past period, score the held-out later rows.

Each job fits a pipeline on its domain's training set before 2025-05-01,
stores it under ``models/<domain>/v<version>`` with its held-out AUC, and
returns one score per held-out row.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitstop.functions.dates import ts_lit
from pitstop.operators.entities import MERCHANT_FEATURES, ORDER_FEATURES, SHOPPER_FEATURES
from pitstop.operators.models import fit_before, score_from
from pitstop.operators.scoring import auc
from pitstop.plans.training import (
    EVENT_END,
    build_case_grain_training_set,
    build_order_grain_training_set,
    collection_spine,
    credit_spine,
    fraud_spine,
    with_order_versions,
)
from pitstop.plans.workspace import Tables, store_root

SPLIT_AT = "2025-05-01"
ORDER_GRAIN_FEATURES = SHOPPER_FEATURES + MERCHANT_FEATURES + ORDER_FEATURES


def train_and_score(
    spark: SparkSession, training: DataFrame, features: list[str], key: str, model_dir: str,
    version: int = 1, kind: str = "logistic",
) -> DataFrame:
    """Fit before the split, save the model and its test AUC, score the test rows."""
    training = training.checkpoint(eager=True)
    model = fit_before(training, features, SPLIT_AT, kind)
    path = f"{model_dir}/v{version}"
    model.write().overwrite().save(f"{path}/pipeline")
    test = training.where(F.col("event_ts") >= ts_lit(SPLIT_AT))
    scored = score_from(PipelineModel.load(f"{path}/pipeline"), test, features, [key, "label"])
    report = auc(scored.withColumn("model_version", F.lit(version)), ["model_version"])
    report.write.mode("overwrite").json(f"{path}/test_auc")
    return scored.select(key, "score")


def fraud_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a fraud model on orders before May 2025 and score the later orders."""
    root = store_root(spark, tables_dir, "fraud_model_training")
    t = with_order_versions(Tables(spark, tables_dir), root, EVENT_END)
    ts = build_order_grain_training_set(t, fraud_spine(t))
    return train_and_score(spark, ts, ORDER_GRAIN_FEATURES, "order_id", f"{root}/models/fraud")


def credit_default_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a credit default model on decisions before May 2025 and score the later ones."""
    root = store_root(spark, tables_dir, "credit_default_model_training")
    t = with_order_versions(Tables(spark, tables_dir), root, EVENT_END)
    ts = build_order_grain_training_set(t, credit_spine(t))
    return train_and_score(spark, ts, ORDER_GRAIN_FEATURES, "order_id", f"{root}/models/credit_risk", kind="gbt")


def collection_recovery_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a debt recovery model on cases opened before May 2025 and score the later ones."""
    t = Tables(spark, tables_dir)
    ts = build_case_grain_training_set(t, collection_spine(t))
    root = store_root(spark, tables_dir, "collection_recovery_model_training")
    return train_and_score(spark, ts, SHOPPER_FEATURES, "case_id", f"{root}/models/debt_collection", kind="gbt")


def batch_inference(model_path: str, features: DataFrame, feature_cols: list[str], keys: list[str]) -> DataFrame:
    """Score every row of a feature table with a saved pipeline model artifact.

    The artifact is any saved Spark ML pipeline ending in a probabilistic
    classifier (trees included); it runs inside the tasks, so scoring scales
    with the table and nothing passes through the driver.
    """
    return score_from(PipelineModel.load(model_path), features, feature_cols, keys)


def shopper_batch_inference(spark: SparkSession, tables_dir: str, model_path: str, as_of: str = "2025-07-01") -> DataFrame:
    """Score the day's shopper snapshot with a supplied model artifact and store the scores."""
    from pitstop.plans.snapshots import build_shopper_snapshot

    root = store_root(spark, tables_dir, "opaque_model_batch_inference")
    snap = build_shopper_snapshot(Tables(spark, tables_dir), as_of)
    scores = batch_inference(model_path, snap, SHOPPER_FEATURES, ["entity_id", "snapshot_date"])
    path = f"{root}/scores/artifact/snapshot_date={as_of}"
    scores.drop("snapshot_date").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("entity_id", F.lit(as_of).cast("date").alias("snapshot_date"), "score")
