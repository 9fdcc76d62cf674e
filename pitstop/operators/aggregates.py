"""Aggregate feature columns over an entity's orders.

Each builder returns a ``Column`` so any mix of them runs in one
``groupBy().agg()`` pass with partial (map-side) aggregation: a hot entity is
pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitstop.functions.dates import day_diff, in_last_days
from pitstop.functions.ratios import safe_ratio

MONEY = "decimal(18,2)"


def lifetime_count(order_id: Column) -> Column:
    """Orders with a non-NULL id."""
    return F.count(order_id)


def window_count(ts: Column, n_days: int, as_of: Column, bounded: bool = False) -> Column:
    """Orders placed within the trailing ``n_days`` window."""
    return F.count_if(in_last_days(ts, n_days, as_of, bounded))


def lifetime_sum(value: Column) -> Column:
    """Sum of non-NULL values; NULL if there are none."""
    return F.sum(value)


def window_sum(value: Column, ts: Column, n_days: int, as_of: Column, bounded: bool = False) -> Column:
    """Sum of values in the window, orders outside it adding 0.

    NULL only when every term is NULL, i.e. all orders are in the window and
    have no value.
    """
    zero = F.lit(0).cast(MONEY)
    return F.sum(F.when(in_last_days(ts, n_days, as_of, bounded), value).otherwise(zero))


def lifetime_avg(value: Column) -> Column:
    """Mean of non-NULL values as a double; NULL if there are none."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value).cast("double"))


def recency_days(ts: Column, as_of: Column) -> Column:
    """Days from the latest order's date to ``as_of``; NULL without orders."""
    return day_diff(F.max(ts), as_of)


def flagged_count(flag: Column) -> Column:
    """Rows whose flag is 1; a NULL flag does not match."""
    return F.count_if(flag == 1)


def window_rate(flag: Column, in_window: Column) -> Column:
    """Flagged rows over all rows in the window; NULL for an empty window."""
    return safe_ratio(F.count_if(in_window & (flag == 1)), F.count_if(in_window))


def aggregate_by(df: DataFrame, keys: list[str], **features: Column) -> DataFrame:
    """Group by ``keys`` and compute every named feature column in one pass."""
    return df.groupBy(*keys).agg(*[c.alias(n) for n, c in features.items()])
