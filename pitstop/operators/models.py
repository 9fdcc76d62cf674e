"""Fitting and applying models on training sets with Spark ML.

Fitting uses only rows before the split time and only their labels; the
fitted pipeline (imputation, encoding, scaling and the classifier) is saved
with its version and then applied to the later rows, so no held-out label
can influence a score.  Training and scoring are distributed: Spark ML
aggregates gradients and statistics across tasks.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitstop.functions.dates import ts_lit


def feature_kinds(df: DataFrame, features: list[str]) -> tuple[list[str], list[str]]:
    """Split feature columns into numeric and categorical (string) ones."""
    num = [f for f in features if isinstance(df.schema[f].dataType, T.NumericType)]
    cat = [f for f in features if isinstance(df.schema[f].dataType, T.StringType)]
    return num, cat


def prepare(df: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Doubles for numeric features plus a missing-value indicator for each."""
    out = df
    for c in numeric:
        out = out.withColumn(f"_x_{c}", F.col(c).cast("double")).withColumn(
            f"_m_{c}", F.col(c).isNull().cast("double")
        )
    for c in categorical:
        out = out.withColumn(f"_c_{c}", F.coalesce(F.lower(F.trim(F.col(c))), F.lit("(missing)")))
    return out


def classifier_pipeline(numeric: list[str], categorical: list[str], kind: str = "logistic") -> Pipeline:
    x = [f"_x_{c}" for c in numeric]
    imputed = [f"_i_{c}" for c in numeric]
    stages = [Imputer(inputCols=x, outputCols=imputed, strategy="median")] if x else []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=f"_c_{c}", outputCol=f"_k_{c}", handleInvalid="keep"))
        encoded.append(f"_o_{c}")
    if categorical:
        stages.append(OneHotEncoder(inputCols=[f"_k_{c}" for c in categorical], outputCols=encoded, handleInvalid="keep"))
    cols = imputed + [f"_m_{c}" for c in numeric] + encoded
    stages.append(VectorAssembler(inputCols=cols, outputCol="_raw", handleInvalid="keep"))
    if kind == "logistic":
        stages += [
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=False, withStd=True),
            LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.01, elasticNetParam=0.0, maxIter=100),
        ]
    else:
        stages.append(GBTClassifier(featuresCol="_raw", labelCol="_label", maxIter=40, maxDepth=4, stepSize=0.1, seed=7))
    return Pipeline(stages=stages)


def fit_before(training: DataFrame, features: list[str], split_at: str, kind: str = "logistic") -> PipelineModel:
    """Fit on rows with ``event_ts`` before ``split_at`` and a known label."""
    num, cat = feature_kinds(training, features)
    train = prepare(training, num, cat).where(
        (F.col("event_ts") < ts_lit(split_at)) & F.col("label").isNotNull()
    ).withColumn("_label", F.col("label").cast("double"))
    return classifier_pipeline(num, cat, kind).fit(train)


def score_from(model: PipelineModel, df: DataFrame, features: list[str], keys: list[str]) -> DataFrame:
    """``keys`` and the positive-class probability ``score`` of each row."""
    num, cat = feature_kinds(df, features)
    scored = model.transform(prepare(df, num, cat))
    return scored.select(*keys, vector_to_array("probability")[1].alias("score"))
