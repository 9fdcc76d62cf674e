"""Operators checked against brute force on small made-up inputs."""

from __future__ import annotations

import math
import random
import unicodedata

import numpy as np
from pyspark.sql import functions as F

from pitstop.operators.catalog import search_descriptions
from pitstop.operators.scoring import auc
from pitstop.operators.validation import approx_distinct_shoppers
from pitstop.sources.landing import parse_created_at, parse_flag, parse_money, quarantine_reason
from pitstop.functions.text import fold_literal


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_pairwise_count_with_ties(spark):
    rng = random.Random(3)
    rows = [(g, round(rng.random(), 1), int(rng.random() < 0.3)) for g in ("a", "b") for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, score double, label int")
    got = {r.g: r.auc for r in auc(df, ["g"], n_buckets=7).collect()}
    for g in ("a", "b"):
        s = [r[1] for r in rows if r[0] == g]
        y = [r[2] for r in rows if r[0] == g]
        assert math.isclose(got[g], brute_auc(s, y), rel_tol=1e-12)


def test_approx_distinct_within_five_percent(spark):
    rows = [(i, f"u{i % 3000}", "m1", "2025-01-05 10:00:00") for i in range(20000)]
    rows += [(100000 + i, f"U{i % 7}", "m2", "2025-02-05 10:00:00") for i in range(50)]
    df = spark.createDataFrame(rows, "order_id long, shopper_uuid string, merchant_id string, created_at string") \
        .withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
    got = {r.merchant_id: r.n_shoppers for r in approx_distinct_shoppers(df).collect()}
    assert abs(got["m1"] - 3000) <= 150 and abs(got["m2"] - 7) <= 0.35


def test_shopper_sketches_do_not_fill_memory_however_many_merchants(spark):
    df = spark.range(10).selectExpr("id order_id", "'u' shopper_uuid", "string(id) merchant_id", "timestamp_ntz'2025-01-05 10:00:00' created_at")
    plan = approx_distinct_shoppers(df)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan  # holds few groups at a time, and sorts the rest


def test_landing_parsers(spark):
    # made-up landed values in every accepted and rejected shape
    rows = [("  ORD-0042 ", "2025-12-18 03:38:48", " 12,50 ", " Yes"), ("", "2025-12-18T03:38:48Z", "N/A", "false"),
            (None, "18/12/2025 03:38", "", "2"), ("12a", "garbage", "1.234", None), ("ORD-ORD-1", "2025-02-30 00:00:00", "-5", "1")]
    df = spark.createDataFrame(rows, "id string, c string, v string, f string")
    out = df.select(quarantine_reason(F.col("id")).alias("r"), parse_created_at(F.col("c")).alias("c"),
                    parse_money(F.col("v")).cast("string").alias("v"), parse_flag(F.col("f")).alias("f")).collect()
    assert [r.r for r in out] == [None, "missing_order_id", "missing_order_id", "bad_order_id", "bad_order_id"]
    assert [str(r.c) if r.c else None for r in out] == [
        "2025-12-18 03:38:48", "2025-12-18 03:38:48", "2025-12-18 03:38:00", None, None]
    assert [r.v for r in out] == ["12.50", None, None, None, "-5.00"]
    assert [r.f for r in out] == [1, 0, None, None, 1]


def test_text_folding_law():
    # made-up phrases: composed and decomposed accents, sharp s
    assert fold_literal("Café STRASSE") == fold_literal("Café straße")


def test_description_search_ignores_case_and_unicode_form(spark):
    composed = "Dépense totale sur 30 jours"
    decomposed = unicodedata.normalize("NFD", composed)
    rows = [
        ("a", "v1", composed),
        ("b", "v1", decomposed.upper()),
        ("c", "v1", "Straße spend"),  # folds to "strasse spend"
        ("d", "v1", None),
        ("e", "v1", "order count"),
    ]
    md = spark.createDataFrame(rows, "feature_name string, feature_version string, description string")
    got = {r.feature_name: r.description for r in search_descriptions(md, "DÉPENSE").collect()}
    assert got == {"a": composed, "b": decomposed.upper()}
    assert {r.feature_name for r in search_descriptions(md, "STRASSE").collect()} == {"c"}
    assert {r.feature_name for r in search_descriptions(md, unicodedata.normalize("NFD", "dépense")).collect()} == {"a", "b"}
