"""Reducing raw order loads to the orders known at a moment.

Raw loads repeat rows (a load delivered twice) and re-deliver orders with
corrected flags.  Rows equal in ``order_id`` and ``loaded_at`` are copies, so
"the row with the greatest ``loaded_at``" fully determines an order's state.

``order_versions`` finds this out once.  Its result, stored, may replace the raw
loads everywhere: the functions here then only filter it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitstop.functions.dates import ts_lit


NEXT = "next_loaded_at"


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """Keep one row per ``keys``: the first under ``order_by``.

    Written as ``row_number() == 1`` so Spark plans a partial group limit
    before the shuffle: each task forwards at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_orders(orders: DataFrame) -> DataFrame:
    """One row per ``order_id``: its latest-loaded version, columns as stored."""
    if NEXT in orders.columns:
        return orders.where(F.col(NEXT).isNull()).drop(NEXT)
    return latest_per_key(orders, ["order_id"], [F.col("loaded_at").desc()])


def orders_as_known_at(orders: DataFrame, known_at) -> DataFrame:
    """The order table as it was known at ``known_at``.

    Only rows loaded by then count; each order keeps its latest such row, so
    orders first loaded later are absent and later corrections not applied.
    """
    cut = known_at if isinstance(known_at, Column) else ts_lit(known_at)
    if NEXT in orders.columns:
        return orders.where((F.col("loaded_at") <= cut) & (F.col(NEXT).isNull() | (F.col(NEXT) > cut))).drop(NEXT)
    return current_orders(orders.where(F.col("loaded_at") <= cut))


def order_versions(orders: DataFrame) -> DataFrame:
    """Distinct versions of each order with the time each stops being current.

    Returns the input columns plus ``next_loaded_at``: the next greater
    ``loaded_at`` of the same order, NULL for its latest version.  A version
    is the known state of its order for every knowledge cut ``T`` with
    ``loaded_at <= T < next_loaded_at``.  Copies are collapsed in the same
    window pass, so the whole step costs one shuffle on ``order_id``.
    """
    if NEXT in orders.columns:
        return orders
    w = Window.partitionBy("order_id").orderBy("loaded_at")
    nxt = F.lead("loaded_at").over(w)
    return (
        orders.withColumn(NEXT, nxt)
        # of several copies keep the last, whose successor is the next version
        .where(F.col(NEXT).isNull() | (F.col(NEXT) != F.col("loaded_at")))
    )
