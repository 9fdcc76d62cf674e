"""Checks over raw order loads: rule counts, quarantine, lateness and load audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitstop.functions.dates import hours_between

ORDER_COLUMNS = [
    "order_id", "shopper_uuid", "merchant_id", "created_at", "order_value",
    "is_fraud", "is_rejected", "loaded_at", "load_id",
]


def first_known_created():
    """An order's event time: ``created_at`` of its earliest load that carries one."""
    return F.min_by("created_at", F.when(F.col("created_at").isNotNull(), F.col("loaded_at")))


def _with_dimension_flags(orders: DataFrame, shoppers: DataFrame, merchants: DataFrame) -> DataFrame:
    """Mark each order row whose shopper or merchant id exists in the dimensions.

    The dimensions are reduced to their distinct keys first, so a repeated
    key cannot multiply order rows.
    """
    s = shoppers.select(F.col("uuid").alias("shopper_uuid")).distinct().withColumn("_known_s", F.lit(True))
    m = merchants.select("merchant_id").distinct().withColumn("_known_m", F.lit(True))
    return orders.join(s, "shopper_uuid", "left").join(m, "merchant_id", "left")


def validation_report(orders: DataFrame, shoppers: DataFrame, merchants: DataFrame) -> DataFrame:
    """Rows breaking each data rule, plus two per-order rules, as ``(rule, n)``."""
    o = _with_dimension_flags(orders, shoppers, merchants)
    row_rules = o.agg(
        F.count_if(F.col("created_at").isNull()).alias("null_created_at"),
        F.count_if(F.col("order_value").isNull()).alias("null_order_value"),
        F.count_if(F.col("order_value") < 0).alias("negative_order_value"),
        F.count_if(F.col("merchant_id").isNull()).alias("null_merchant_id"),
        F.count_if(F.col("merchant_id").isNotNull() & F.col("_known_m").isNull()).alias("unknown_merchant_id"),
        F.count_if(F.col("_known_s").isNull()).alias("unknown_shopper_uuid"),
        F.count_if(F.col("is_fraud").isNull()).alias("null_is_fraud"),
    )
    per_order = orders.groupBy("order_id").agg(
        F.count_distinct("loaded_at").alias("_versions"),
        F.min("loaded_at").alias("_first"),
        first_known_created().alias("_created"),
    )
    order_rules = per_order.agg(
        F.count_if(F.col("_versions") > 1).alias("corrected_order"),
        F.count_if(F.col("_first") > F.col("_created") + F.expr("INTERVAL 24 HOURS")).alias("late_order"),
    )
    # rows minus distinct rows: the surplus copies of each distinct row
    repeats = orders.groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("_copies")).agg(
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("exact_repeat")
    )

    def long(df: DataFrame, rules: list[str]) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("n")) for r in rules
        ])))

    return (
        long(row_rules, row_rules.columns)
        .unionByName(long(repeats, ["exact_repeat"]))
        .unionByName(long(order_rules, ["corrected_order", "late_order"]))
    )


def quarantine_split(current: DataFrame, shoppers: DataFrame, merchants: DataFrame) -> DataFrame:
    """Current orders with ``status`` and the first failed rule as ``reason``."""
    o = _with_dimension_flags(current, shoppers, merchants)
    reason = (
        F.when(F.col("created_at").isNull(), F.lit("null_created_at"))
        .when(F.col("order_value").isNull(), F.lit("null_order_value"))
        .when(F.col("_known_s").isNull(), F.lit("unknown_shopper"))
        .when(F.col("merchant_id").isNotNull() & F.col("_known_m").isNull(), F.lit("unknown_merchant"))
    )
    return o.select(
        *ORDER_COLUMNS,
        F.when(reason.isNull(), F.lit("valid")).otherwise(F.lit("quarantined")).alias("status"),
        reason.alias("reason"),
    )


def first_arrivals(orders: DataFrame) -> DataFrame:
    """Per order: its earliest ``loaded_at`` and the ``created_at`` that load carried."""
    return orders.groupBy("order_id").agg(
        F.min("loaded_at").alias("first_loaded_at"), first_known_created().alias("created_at")
    )


def late_arrivals(orders: DataFrame, cut_hours: int = 2) -> DataFrame:
    """Per order day: orders, orders that missed the next morning's run, worst delay in hours."""
    f = first_arrivals(orders).where(F.col("created_at").isNotNull())
    day = F.to_date("created_at")
    deadline = F.date_add(day, 1).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(cut_hours))
    return f.groupBy(day.alias("created_date")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("first_loaded_at") > deadline).alias("n_missed"),
        F.max(hours_between(F.col("created_at"), F.col("first_loaded_at"))).alias("max_delay_hours"),
    )


def load_audit(orders: DataFrame) -> DataFrame:
    """Per load: rows, exact repeats, new orders and orders corrected from earlier loads."""
    per_load = orders.groupBy("load_id").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    distinct_rows = orders.distinct().groupBy("load_id").agg(F.count(F.lit(1)).alias("_distinct"))
    w = Window.partitionBy("order_id")
    pairs = (
        orders.groupBy("load_id", "order_id").agg(F.min("loaded_at").alias("_at"))
        .withColumn("_first", F.min("_at").over(w))
    )
    orders_per_load = pairs.groupBy("load_id").agg(
        F.count_if(F.col("_at") == F.col("_first")).alias("n_new_orders"),
        F.count_if(F.col("_at") > F.col("_first")).alias("n_updated_orders"),
    )
    return per_load.join(distinct_rows, "load_id").join(orders_per_load, "load_id").select(
        "load_id", "loaded_at", "n_rows", (F.col("n_rows") - F.col("_distinct")).alias("n_exact_repeats"),
        "n_new_orders", "n_updated_orders",
    )


def credit_maturity(outcomes: DataFrame) -> DataFrame:
    """Per decision month: decisions, known outcomes, default rate and median days to outcome.

    The median is exact: days to outcome are whole numbers, so each month's
    values are counted per day value and the lower middle is found on those
    counts, never by gathering a month's rows in one place.
    """
    month = F.trunc(F.to_date("decided_at"), "month")
    base = outcomes.withColumn("decision_month", month)
    summary = base.groupBy("decision_month").agg(
        F.count(F.lit(1)).alias("n_decisions"),
        F.count("defaulted").alias("n_known"),
        F.count_if(F.col("defaulted") == 1).alias("_n_default"),
    )
    days = F.floor(
        F.timestamp_diff("MICROSECOND", F.col("decided_at"), F.col("outcome_known_at")) / F.lit(86_400_000_000)
    ).cast("long")
    hist = (
        base.where(F.col("defaulted").isNotNull() & F.col("outcome_known_at").isNotNull())
        .groupBy("decision_month", days.alias("_days")).agg(F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy("decision_month").orderBy("_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy("decision_month")
    ranked = hist.withColumn("_cum", F.sum("_n").over(w)).withColumn("_tot", F.sum("_n").over(w_all))
    median = ranked.where(F.col("_cum") >= F.ceil(F.col("_tot") / 2)).groupBy("decision_month").agg(
        F.min("_days").alias("median_days_to_outcome")
    )
    return summary.join(median, "decision_month", "left").select(
        "decision_month", "n_decisions", "n_known",
        (F.col("n_known") / F.col("n_decisions")).alias("share_known"),
        F.try_divide(F.col("_n_default").cast("double"), F.col("n_known").cast("double")).alias("default_rate"),
        "median_days_to_outcome",
    )


def approx_distinct_shoppers(current: DataFrame, log2_size: int = 14) -> DataFrame:
    """Per merchant and month: exact order count and a HyperLogLog shopper estimate.

    A sketch is as small as its group until that has thousands of shoppers, and
    then keeps its size; its typical error is ``1.04 / sqrt(2 ** log2_size)``.
    Tasks hold few sketches at a time and sketches merge, so neither many
    merchants nor a hot one take much memory.
    """
    o = current.where(F.col("merchant_id").isNotNull() & F.col("created_at").isNotNull())
    return o.groupBy("merchant_id", F.trunc(F.to_date("created_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("shopper_uuid", log2_size)).cast("double").alias("n_shoppers"),
    )
