"""Compare a Spark result with a DuckDB reading of the same definition."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import pandas as pd

TABLES = [
    "dim_shoppers", "dim_merchants", "fact_orders", "order_landing", "credit_outcomes",
    "collection_cases", "feature_metadata", "score_models", "shopper_profile_changes", "merchant_profile_changes",
    "fraud_chargebacks",
]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        # dates and midnight timestamps print alike on both sides
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, int):
        return round(float(v), 6)
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.astype(object).where(pd.notna(df), None).itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, expected: pd.DataFrame):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows(got), rows(expected)
    assert len(g) == len(e), (len(g), len(e))
    for a, b in zip(g, e):
        assert a == b, (a, b)
