"""Scoring jobs: apply supplied models to feature tables and training sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitstop.functions.dates import date_lit, ts_lit
from pitstop.operators.entities import MERCHANT_FEATURES, ORDER_FEATURES, SHOPPER_FEATURES
from pitstop.operators.orders import orders_as_known_at
from pitstop.operators.scoring import auc, logistic_score, model_terms, score_psi
from pitstop.plans import training as _training
from pitstop.plans.snapshots import AS_OF, KNOWN_ORDERS_SQL, SHOPPER_FEATURE_SNAPSHOT_SQL, build_shopper_snapshot
from pitstop.plans.training import (
    CASE_GRAIN_COLUMNS,
    EVENT_END,
    ORDER_GRAIN_COLUMNS,
    build_order_grain_training_set,
    collection_spine,
    credit_spine,
    fraud_spine,
    with_features,
    with_order_versions,
)
from pitstop.plans.workspace import Tables, store_root

DOMAIN_OF_MODEL = {"fraud_lr": "fraud", "credit_lr": "credit_risk", "collection_lr": "debt_collection"}


def score_table(df: DataFrame, models: DataFrame, model_id: str, version: int, keys: list[str]) -> DataFrame:
    """``keys`` plus ``model_id``, ``model_version`` and the logistic ``score`` of every row."""
    terms = model_terms(models, model_id, version)
    return df.select(*keys, F.lit(model_id).alias("model_id"), F.lit(version).cast("int").alias("model_version"),
                     logistic_score(df, terms).alias("score"))


def shopper_activity_scoring(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                             model_id: str = "shopper_activity_lr", version: int = 1) -> DataFrame:
    """Score every shopper of the day's snapshot and store the scores per model and date."""
    t = Tables(spark, tables_dir)
    root = store_root(spark, tables_dir, "shopper_activity_scoring")
    scores = score_table(build_shopper_snapshot(t, as_of), t.score_models, model_id, version, ["entity_id", "snapshot_date"])
    path = f"{root}/scores/{model_id}/v{version}/snapshot_date={as_of}"
    scores.drop("snapshot_date").write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path).withColumn("snapshot_date", date_lit(as_of))
    return out.select("entity_id", "snapshot_date", "model_id", "model_version", "score")


def fraud_daily_scoring(spark: SparkSession, tables_dir: str, day: str = "2025-06-30",
                        known_at: str = "2025-07-01 02:00:00", version: int = 2) -> DataFrame:
    """Score the previous day's orders for fraud with features as known at each order's time."""
    t = Tables(spark, tables_dir)
    o = orders_as_known_at(t.fact_orders, known_at)
    start = ts_lit(f"{day} 00:00:00")
    day_orders = o.where((F.col("created_at") >= start) & (F.col("created_at") < start + F.expr("INTERVAL 1 DAY")))
    spine = day_orders.select("order_id", "shopper_uuid", "merchant_id", F.col("created_at").alias("event_ts"),
                              F.lit(None).cast("int").alias("label"))
    feats = build_order_grain_training_set(t, spine)
    scored = score_table(feats, t.score_models, "fraud_lr", version, ["order_id", "shopper_uuid", "merchant_id", "event_ts"])
    return scored.select("order_id", "shopper_uuid", "merchant_id", F.col("event_ts").alias("created_at"), "score")


def _stored_scores(spark: SparkSession, scored: DataFrame, tables_dir: str, job: str) -> DataFrame:
    """Scores as stored by ``job``: a report reads them several times, and features are computed once."""
    path = f"{store_root(spark, tables_dir, job)}/scores"
    scored.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def evaluation_spine(t: Tables, domains: list[str]) -> DataFrame:
    """The labelled rows of several domains as one spine, so that all take their features in one pass.

    Collection cases have no order and no merchant.
    """
    no_order = [F.lit(None).cast("long").alias("order_id"), "shopper_uuid", F.lit(None).cast("string").alias("merchant_id")]
    spines = {"fraud": fraud_spine, "credit_risk": credit_spine,
              "debt_collection": lambda tables: collection_spine(tables).select(*no_order, "event_ts", "label")}
    spine = None
    for domain in domains:
        part = spines[domain](t).withColumn("domain", F.lit(domain))
        spine = part if spine is None else spine.unionByName(part)
    return spine


def model_evaluation_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve of each supplied risk model on its domain's training set."""
    t = with_order_versions(Tables(spark, tables_dir), store_root(spark, tables_dir, "model_evaluation_auc"), EVENT_END)
    versions = (
        t.score_models.where(F.col("model_id").isin(list(DOMAIN_OF_MODEL)))
        .select("model_id", "model_version").distinct().collect()
    )
    by_domain: dict[str, list[tuple[str, int]]] = {}
    for r in versions:
        by_domain.setdefault(DOMAIN_OF_MODEL[r["model_id"]], []).append((r["model_id"], int(r["model_version"])))
    rows = with_features(t, evaluation_spine(t, sorted(by_domain) or sorted(DOMAIN_OF_MODEL.values())))
    scores = F.array().cast("array<struct<model_id:string,model_version:int,score:double>>")
    for domain, models in by_domain.items():
        known = rows.select(*(CASE_GRAIN_COLUMNS[1:] if domain == "debt_collection" else ORDER_GRAIN_COLUMNS))
        scores = F.when(F.col("domain") == domain, F.array(*[
            F.struct(F.lit(model_id).alias("model_id"), F.lit(version).cast("int").alias("model_version"),
                     logistic_score(known, model_terms(t.score_models, model_id, version)).alias("score"))
            for model_id, version in sorted(models)
        ])).otherwise(scores)
    scored = rows.select("label", F.inline(scores))
    scored = _stored_scores(spark, scored, tables_dir, "model_evaluation_auc")
    return auc(scored, ["model_id", "model_version"]).select("model_id", "model_version", "n_rows", "n_positive", "auc")


def score_distribution_drift(spark: SparkSession, tables_dir: str, version: int = 2, base_month: str = "2025-01-01") -> DataFrame:
    """Month by month, how far the fraud model's score distribution moves from the first month."""
    t = with_order_versions(Tables(spark, tables_dir), store_root(spark, tables_dir, "score_distribution_drift"), EVENT_END)
    ts = build_order_grain_training_set(t, fraud_spine(t))
    scored = score_table(ts, t.score_models, "fraud_lr", version, ["event_ts"]).select(
        F.trunc(F.to_date("event_ts"), "month").alias("event_month"), "score"
    )
    scored = _stored_scores(spark, scored, tables_dir, "score_distribution_drift")
    return score_psi(scored, "event_month", date_lit(base_month)).select("event_month", "n_rows", "mean_score", "psi")


# Reference SQL (DuckDB).  A model is applied by joining each row to the
# model's term rows and summing weight times the named column.

def _term_value(alias: str, columns: list[str]) -> str:
    cases = " ".join(f"WHEN '{c}' THEN CAST({alias}.{c} AS DOUBLE)" for c in columns)
    return f"coalesce(CASE m.term {cases} END, 0)"


def _scored_sql(rows_sql: str, key: str, columns: list[str], model_filter: str) -> str:
    return f"""
SELECT r.{key} AS k, r.label, m.model_id, m.model_version,
       1 / (1 + exp(-sum(CASE WHEN m.term = '(intercept)' THEN m.weight ELSE m.weight * {_term_value('r', columns)} END))) AS score
FROM ({rows_sql}) r JOIN (SELECT DISTINCT * FROM score_models) m ON {model_filter}
GROUP BY r.{key}, r.label, m.model_id, m.model_version
"""

_NUMERIC_ORDER_GRAIN = [c for c in SHOPPER_FEATURES + MERCHANT_FEATURES + ORDER_FEATURES
                        if c not in ("shopper_province", "merchant_sector", "merchant_subsector",
                                     "merchant_platform", "merchant_risk_category")]
_NUMERIC_CASE_GRAIN = [c for c in SHOPPER_FEATURES if c != "shopper_province"]

SHOPPER_ACTIVITY_SCORING_SQL = f"""
WITH s AS ({SHOPPER_FEATURE_SNAPSHOT_SQL}), sc AS (
  SELECT s.entity_id, s.snapshot_date, m.model_id, m.model_version,
         1 / (1 + exp(-sum(CASE WHEN m.term = '(intercept)' THEN m.weight
                                ELSE m.weight * {_term_value('s', _NUMERIC_CASE_GRAIN)} END))) AS score
  FROM s JOIN (SELECT DISTINCT * FROM score_models) m
    ON m.model_id = 'shopper_activity_lr' AND m.model_version = 1
  GROUP BY ALL)
SELECT entity_id, snapshot_date, model_id, model_version, score FROM sc
"""

MODEL_EVALUATION_AUC_SQL = f"""
WITH scored AS (
  {_scored_sql(_training.FRAUD_TRAINING_SET_SQL, 'order_id', _NUMERIC_ORDER_GRAIN, "m.model_id = 'fraud_lr'")}
  UNION ALL
  {_scored_sql(_training.CREDIT_RISK_TRAINING_SET_SQL, 'order_id', _NUMERIC_ORDER_GRAIN, "m.model_id = 'credit_lr'")}
  UNION ALL
  {_scored_sql(_training.DEBT_COLLECTION_TRAINING_SET_SQL, 'case_id', _NUMERIC_CASE_GRAIN, "m.model_id = 'collection_lr'")}
),
pairs AS (
  SELECT p.model_id, p.model_version,
         sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS wins
  FROM scored p JOIN scored n ON p.model_id = n.model_id AND p.model_version = n.model_version
   AND p.label = 1 AND n.label = 0
  GROUP BY ALL)
SELECT s.model_id, s.model_version, count(*) AS n_rows, count(*) FILTER (WHERE s.label = 1) AS n_positive,
       max(pairs.wins) / nullif(count(*) FILTER (WHERE s.label = 1) * count(*) FILTER (WHERE s.label = 0), 0) AS auc
FROM scored s LEFT JOIN pairs USING (model_id, model_version)
GROUP BY ALL
"""

FRAUD_DAILY_SCORING_SQL = f"""
WITH day_orders AS (
  SELECT order_id, shopper_uuid, merchant_id, created_at AS event_ts, CAST(NULL AS INTEGER) AS label
  FROM ({KNOWN_ORDERS_SQL.format(run_ts="2025-07-01 02:00:00")})
  WHERE created_at >= TIMESTAMP '2025-06-30' AND created_at < TIMESTAMP '2025-07-01')
SELECT r.order_id, r.shopper_uuid, r.merchant_id, r.event_ts AS created_at,
       1 / (1 + exp(-sum(CASE WHEN m.term = '(intercept)' THEN m.weight
                              ELSE m.weight * {_term_value('r', _NUMERIC_ORDER_GRAIN)} END))) AS score
FROM ({_training._order_grain_sql("SELECT * FROM day_orders")}) r
JOIN (SELECT DISTINCT * FROM score_models) m ON m.model_id = 'fraud_lr' AND m.model_version = 2
GROUP BY r.order_id, r.shopper_uuid, r.merchant_id, r.event_ts
"""

SCORE_DISTRIBUTION_DRIFT_SQL = f"""
WITH scored AS (
  SELECT r.order_id, r.event_ts,
         1 / (1 + exp(-sum(CASE WHEN m.term = '(intercept)' THEN m.weight
                                ELSE m.weight * {_term_value('r', _NUMERIC_ORDER_GRAIN)} END))) AS score
  FROM ({_training.FRAUD_TRAINING_SET_SQL}) r
  JOIN (SELECT DISTINCT * FROM score_models) m ON m.model_id = 'fraud_lr' AND m.model_version = 2
  GROUP BY r.order_id, r.event_ts),
b AS (SELECT CAST(date_trunc('month', event_ts) AS DATE) AS event_month, score,
             CAST(least(floor(score * 10), 9) AS INTEGER) AS bin FROM scored),
per AS (SELECT event_month, count(*) AS n_rows, avg(score) AS mean_score FROM b GROUP BY event_month),
grid AS (SELECT event_month, n_rows, unnest(range(0, 10)) AS bin FROM per),
counts AS (SELECT event_month, bin, count(*) AS k FROM b GROUP BY event_month, bin),
shares AS (SELECT g.event_month, g.bin,
                  CASE WHEN coalesce(c.k, 0) = 0 THEN 0.0001 ELSE c.k / g.n_rows END AS p
           FROM grid g LEFT JOIN counts c ON c.event_month IS NOT DISTINCT FROM g.event_month AND c.bin = g.bin),
base AS (SELECT bin, p AS pb FROM shares WHERE event_month = DATE '2025-01-01'),
psi AS (SELECT event_month, sum((p - pb) * ln(p / pb)) AS psi FROM shares JOIN base USING (bin) GROUP BY event_month)
SELECT per.event_month, per.n_rows, per.mean_score, psi.psi
FROM per LEFT JOIN psi ON psi.event_month IS NOT DISTINCT FROM per.event_month
"""
