"""Batch scoring with supplied models and exact, distributed model evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INTERCEPT = "(intercept)"


def model_terms(models: DataFrame, model_id: str, version: int) -> list[tuple[str, float]]:
    """The ``(term, weight)`` pairs of one linear model.

    A model has one row per feature it uses, so the list is bounded by the
    width of the feature table; it becomes a single column expression
    evaluated inside each task with no shuffle.
    """
    rows = (
        models.where((F.col("model_id") == model_id) & (F.col("model_version") == version))
        .select("term", "weight").distinct().collect()
    )
    return sorted((r["term"], float(r["weight"])) for r in rows)


def linear_predictor(df: DataFrame, terms: list[tuple[str, float]]) -> Column:
    """Intercept plus weight times feature; a NULL feature contributes 0."""
    missing = [t for t, _ in terms if t != INTERCEPT and t not in df.columns]
    if missing:
        raise ValueError(f"model terms without a feature column: {missing}")
    z = F.lit(0.0)
    for term, w in terms:
        if term == INTERCEPT:
            z = z + F.lit(w)
        else:
            z = z + F.lit(w) * F.coalesce(F.col(term).cast("double"), F.lit(0.0))
    return z


def logistic_score(df: DataFrame, terms: list[tuple[str, float]]) -> Column:
    """``1 / (1 + exp(-linear))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_predictor(df, terms)))


def auc(scored: DataFrame, groups: list[str], score: str = "score", label: str = "label", n_buckets: int = 64) -> DataFrame:
    """Exact area under the ROC curve per group, ties counting one half.

    Rows are first collapsed to (group, score) counts of positives and
    negatives.  Approximate quantiles cut each group's scores into
    ``n_buckets`` ranges; the negatives below each score are then the
    negatives of earlier buckets (a running sum over at most ``n_buckets``
    rows) plus those earlier in its own bucket (a window over one bucket).
    No task ever holds a whole group.  NULL when a class is empty.
    """
    counts = scored.where(F.col(label).isNotNull() & F.col(score).isNotNull()).groupBy(*groups, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg")
    )
    qs = [i / n_buckets for i in range(1, n_buckets)]
    # one row per group holding n_buckets - 1 cut points
    cuts = counts.groupBy(*groups).agg(F.percentile_approx(score, qs, 10_000).alias("_cuts"))
    b = counts.join(F.broadcast(cuts), groups, "left").withColumn(
        "_bucket", F.size(F.filter("_cuts", lambda c: c < F.col(score)))
    )
    w_local = Window.partitionBy(*groups, "_bucket").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("_below", F.coalesce(F.sum("_neg").over(w_local), F.lit(0)))
    per_bucket = b.groupBy(*groups, "_bucket").agg(F.sum("_neg").alias("_bn"))
    w_buckets = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_before", F.coalesce(F.sum("_bn").over(w_buckets), F.lit(0))).drop("_bn")
    j = local.join(F.broadcast(offsets), [*groups, "_bucket"])
    contrib = F.col("_pos") * (F.col("_before") + F.col("_below") + F.lit(0.5) * F.col("_neg"))
    return j.groupBy(*groups).agg(
        F.sum("_pos").cast("long").alias("n_positive"),
        F.sum("_neg").cast("long").alias("_n_negative"),
        F.sum(contrib).alias("_wins"),
    ).select(
        *groups,
        (F.col("n_positive") + F.col("_n_negative")).alias("n_rows"),
        "n_positive",
        F.when((F.col("n_positive") > 0) & (F.col("_n_negative") > 0),
               F.col("_wins") / (F.col("n_positive").cast("double") * F.col("_n_negative").cast("double"))).alias("auc"),
    )


def score_psi(scored: DataFrame, period: str, base_period, score: str = "score", bins: int = 10) -> DataFrame:
    """Per period: rows, mean score and PSI of the score distribution against the base period.

    Scores in [0, 1] fall in ``bins`` equal-width bins (1.0 in the last);
    empty shares are floored at 0.0001.
    """
    binned = scored.withColumn("_bin", F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int"))
    per = binned.groupBy(period).agg(F.count(F.lit(1)).alias("n_rows"), F.avg(score).alias("mean_score"))
    counts = binned.groupBy(period, "_bin").agg(F.count(F.lit(1)).alias("_k"))
    grid = per.select(period, "n_rows", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("_bin"))
    shares = grid.join(counts, [period, "_bin"], "left").select(
        period, "_bin", (F.coalesce(F.col("_k"), F.lit(0)) / F.col("n_rows")).alias("_p")
    ).withColumn("_p", F.when(F.col("_p") == 0, F.lit(0.0001)).otherwise(F.col("_p")))
    base = shares.where(F.col(period) == base_period).select("_bin", F.col("_p").alias("_pb"))
    psi = shares.join(F.broadcast(base), "_bin").groupBy(period).agg(
        F.sum((F.col("_p") - F.col("_pb")) * F.log(F.col("_p") / F.col("_pb"))).alias("psi")
    )
    return per.join(psi, period, "left").select(period, "n_rows", "mean_score", "psi")
