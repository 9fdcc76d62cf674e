"""Hand-worked rows: window edges, NULL handling, future orders, as-of ties and expiry."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pitstop.operators.entities import merchant_features, shopper_features
from pitstop.operators.history import merchant_backfill, shopper_backfill
from pitstop.operators.orders import orders_as_known_at
from pitstop.plans.ingestion import apply_loads
from pitstop.sources import silver
from pitstop.sources.tables import TABLE_SCHEMAS

D = "2001-01-01"
RUN = "2001-01-01 02:00:00"
LOADED = dt.datetime(2000, 1, 1)


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def d(s):
    return dt.date.fromisoformat(s) if s else None


@pytest.fixture()
def tables(spark):
    # made-up shoppers, merchants and orders chosen to sit on window edges
    shoppers = spark.createDataFrame(
        [
            ("s1", d("1980-12-31"), "north", d("1999-01-01"), None, None, None, LOADED),
            ("s2", d("1970-01-01"), "south", d("2000-12-31"), None, None, None, LOADED),
            ("s3", None, None, d("2000-01-01"), None, None, None, LOADED),
            ("s4", d("1975-06-15"), "north", d("2001-01-05"), None, None, None, LOADED),
        ],
        TABLE_SCHEMAS["dim_shoppers"],
    )
    merchants = spark.createDataFrame(
        [
            ("m1", "M one", "retail", "shoes", "web", d("2000-10-31"), "high"),
            ("m2", "M two", "travel", "hotels", "app", d("1999-01-01"), "low"),
            ("m3", "M three", "retail", None, "store", d("2000-12-31"), None),
        ],
        TABLE_SCHEMAS["dim_merchants"],
    )
    rows = [
        (1, "s1", "m1", "2000-12-02 00:00:00", "100.00", 1, 0),
        (2, "s1", "m1", "2000-12-01 23:59:59", "50.00", 0, 1),
        (3, "s1", "m1", "2000-11-02 00:00:00", "30.00", None, 1),
        (4, "s1", "m2", "2000-10-03 00:00:00", "20.00", 1, 1),
        (5, "s1", "m2", "2000-10-02 23:59:59", None, 0, 0),
        (6, "s3", "m1", "2000-12-31 23:00:00", None, 0, 0),
        (7, "s1", "m1", "2001-01-03 10:00:00", "400.00", 1, 0),
        (8, "sx", "mx", "2000-12-20 00:00:00", "10.00", 1, 1),
    ]
    orders = spark.createDataFrame(
        [(i, s, m, ts(c), Decimal(v) if v else None, f, r, LOADED, "ld_2000010100") for i, s, m, c, v, f, r in rows],
        TABLE_SCHEMAS["fact_orders"],
    )
    return shoppers, merchants, orders


def by_id(df):
    return {r["entity_id"]: r for r in df.collect()}


def test_shopper_bounded(tables):
    shoppers, _, orders = tables
    out = by_id(shopper_features(shoppers, orders_as_known_at(orders, RUN), D, RUN))
    assert set(out) == {"s1", "s2", "s3"}
    s1, s2, s3 = out["s1"], out["s2"], out["s3"]
    assert (s1.shopper_age, s1.shopper_tenure_days) == (21, 731)
    assert (s1.shopper_n_orders_lifetime, s1.shopper_n_orders_30d, s1.shopper_n_orders_90d) == (5, 1, 4)
    assert s1.shopper_total_spend_lifetime == Decimal("200.00") and s1.shopper_total_spend_30d == Decimal("100.00")
    assert s1.shopper_avg_order_value == 50.0 and s1.shopper_days_since_last_order == 30
    assert (s2.shopper_n_orders_lifetime, s2.shopper_total_spend_30d) == (0, Decimal("0.00"))
    assert s2.shopper_total_spend_lifetime is None and s2.shopper_avg_order_value is None
    assert s2.shopper_days_since_last_order is None
    assert s3.shopper_age is None and s3.shopper_n_orders_30d == 1
    assert s3.shopper_total_spend_30d is None and s3.shopper_days_since_last_order == 1


def test_shopper_literal(tables):
    shoppers, _, orders = tables
    out = by_id(shopper_features(shoppers, orders, D, RUN, bounded=False))
    s1, s4 = out["s1"], out["s4"]
    assert (s1.shopper_n_orders_lifetime, s1.shopper_n_orders_30d, s1.shopper_n_orders_90d) == (6, 2, 5)
    assert s1.shopper_total_spend_lifetime == Decimal("600.00") and s1.shopper_total_spend_30d == Decimal("500.00")
    assert s1.shopper_avg_order_value == 120.0 and s1.shopper_days_since_last_order == -2
    assert (s4.shopper_age, s4.shopper_tenure_days, s4.shopper_n_orders_lifetime) == (26, -4, 0)


def test_merchant_both_modes(tables):
    _, merchants, orders = tables
    b = by_id(merchant_features(merchants, orders_as_known_at(orders, RUN), D, RUN))
    assert b["m1"].merchant_months_active == 3
    assert (b["m1"].merchant_fraud_rate_60d, b["m1"].merchant_rejection_rate_60d) == (0.25, 0.5)
    assert b["m2"].merchant_fraud_rate_60d is None and b["m3"].merchant_months_active == 1
    lit = by_id(merchant_features(merchants, orders, D, RUN, bounded=False))
    assert (lit["m1"].merchant_fraud_rate_60d, lit["m1"].merchant_rejection_rate_60d) == (0.4, 0.4)


def test_backfill_equals_single_date_builds(tables):
    shoppers, merchants, orders = tables
    dates = ["2000-12-30", "2000-12-31", "2001-01-01", "2001-01-02"]
    bf = shopper_backfill(shoppers, orders, dates[0], dates[-1], RUN)
    mbf = merchant_backfill(merchants, orders, dates[0], dates[-1], RUN)
    for day in dates:
        cut = f"{day} 02:00:00"
        one = shopper_features(shoppers, orders_as_known_at(orders, cut), day, RUN)
        got = bf.where(F.col("snapshot_date") == F.lit(day).cast("date"))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, one.collect()))
        mone = merchant_features(merchants, orders_as_known_at(orders, cut), day, RUN)
        mgot = mbf.where(F.col("snapshot_date") == F.lit(day).cast("date"))
        assert sorted(map(tuple, mgot.collect())) == sorted(map(tuple, mone.collect()))


def test_backfill_applies_corrections_on_their_dates(spark, tables):
    shoppers, _, orders = tables
    # order 1 re-delivered on 2000-12-31 at 10:00 with a corrected value
    fix = orders.where("order_id = 1").withColumn("order_value", F.lit(Decimal("70.00")).cast("decimal(18,2)")) \
        .withColumn("loaded_at", F.lit("2000-12-31 10:00:00").cast("timestamp_ntz"))
    all_loads = orders.unionByName(fix).unionByName(fix)  # delivered twice
    by_date = {}
    bf = shopper_backfill(shoppers, all_loads, "2000-12-31", "2001-01-01", RUN)
    for r in bf.where("entity_id = 's1'").collect():
        by_date[str(r.snapshot_date)] = r.shopper_total_spend_lifetime
    assert by_date == {"2000-12-31": Decimal("200.00"), "2001-01-01": Decimal("170.00")}


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/New_York"])
def test_no_load_is_skipped_in_any_session_zone(spark, zone, tmp_path):
    loads = [f"2025-01-01 {h:02d}:00:00" for h in (6, 14, 22)]
    rows = [(i, "s", "m", t, t, f"ld_{i}") for i, t in enumerate(loads)]
    orders = spark.createDataFrame(rows, "order_id long, shopper_uuid string, merchant_id string, created_at string, loaded_at string, load_id string") \
        .selectExpr("order_id", "shopper_uuid", "merchant_id", "CAST(created_at AS timestamp_ntz) AS created_at", "CAST(1 AS decimal(18,2)) AS order_value",
                    "0 AS is_fraud", "0 AS is_rejected", "CAST(loaded_at AS timestamp_ntz) AS loaded_at", "load_id")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        apply_loads(spark, orders, str(tmp_path / "orders"), loads)
        assert {r.order_id for r in silver.read_silver(spark, str(tmp_path / "orders")).collect()} == {0, 1, 2}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
