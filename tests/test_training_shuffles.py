"""Training features come from the order history in few shuffles of its rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pitstop.operators.entities import SHOPPER_FEATURES, prior_order_stats
from pitstop.operators.history import shopper_backfill, with_shopper_snapshots
from pitstop.plans.workspace import Tables
from tests.conftest import data_dir


def _executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_prior_orders_are_shuffled_once(spark):
    orders = spark.range(40).selectExpr(
        "id order_id", "id % 3 shopper_uuid", "timestamp_ntz'2025-01-01' + make_dt_interval(0, id div 2) created_at",
        "if(id % 5 = 0, null, cast(id as decimal(18,2))) order_value")
    stats = prior_order_stats(orders, ["shopper_uuid"])
    assert _executed(stats).count("Exchange") == 1
    rows = orders.collect()
    for r in stats.collect():
        earlier = [o for o in rows if o.shopper_uuid == r.shopper_uuid and o.created_at < r.created_at]
        values = [o.order_value for o in earlier if o.order_value is not None]
        assert (r.prior_n, r.prior_n_value, r.prior_sum) == (len(earlier), len(values), sum(values))
        assert r.prior_last_at == max((o.created_at for o in earlier), default=None)


def test_features_read_off_the_history_equal_those_of_the_snapshots(spark):
    t, start, end = Tables(spark, data_dir("sf0.001")), "2025-05-01", "2025-05-20"
    snapshots = shopper_backfill(t.dim_shoppers, t.fact_orders, start, end, "2025-07-01 03:00:00")
    # dates before, in and after the range, a shopper that does not exist, one without a name, and a row given twice
    ids = t.dim_shoppers.select("uuid").unionByName(spark.createDataFrame([("nobody",), (None,)], "uuid string"))
    asked = ids.withColumn("day", F.explode(F.array(*[F.lit(dt.date(2025, 5, d)) for d in (1, 7, 7, 20, 21)], F.lit(dt.date(2025, 4, 30)))))
    found = with_shopper_snapshots(asked, "uuid", F.col("day"), "found", t.dim_shoppers, t.fact_orders, start, end)
    s = snapshots.select(F.col("entity_id").alias("uuid"), F.col("snapshot_date").alias("day"), F.col("snapshot_date").alias("found"),
                         *SHOPPER_FEATURES)
    expected = asked.join(s, ["uuid", "day"], "left").select(*found.columns)
    assert found.count() == asked.count()
    assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0
