"""Correlation of all pairs of numeric columns in one pass over the rows.

Each batch of rows gives, for every pair, the number, means and centred sums of
the rows in which both are non-null.  These merge exactly, in any order, so the
table is read once however many pairs there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SUMS = ["n", "mean_a", "mean_b", "m2_a", "m2_b", "m_ab", "low_a", "high_a", "low_b", "high_b"]


def pair_sums(values: np.ndarray, pairs: np.ndarray) -> list[np.ndarray]:
    """The sums of each pair of columns over the rows in which neither is NaN."""
    there = ~np.isnan(values)
    centre = np.where(there, values, 0).sum(axis=0) / np.maximum(there.sum(axis=0), 1)  # keeps the sums small
    x, m = np.where(there, values - centre, 0), there.astype(float)
    n, total, square, product = m.T @ m, x.T @ m, (x**2).T @ m, x.T @ x
    low, high = (np.array([f(np.where(there & there[:, [b]], values, empty), axis=0, initial=empty) for b in range(values.shape[1])]).T
                 for f, empty in ((np.min, np.inf), (np.max, -np.inf)))
    a, b = pairs.T
    rows = np.maximum(n[a, b], 1)
    return [n[a, b], centre[a] + total[a, b] / rows, centre[b] + total[b, a] / rows, square[a, b] - total[a, b]**2 / rows,
            square[b, a] - total[b, a]**2 / rows, product[a, b] - total[a, b] * total[b, a] / rows, low[a, b], high[a, b], low[b, a], high[b, a]]


def correlate_pairs(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Return ``feature_a``, ``feature_b``, ``n_rows`` and ``correlation`` for every pair of ``columns``.

    ``n_rows`` counts the rows in which both are non-null.  The correlation is
    null if there are fewer than two, or either column has one value in them.
    """
    names = sorted(columns)
    pairs = np.array(list(combinations(range(len(names)), 2)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
            yield pa.record_batch([pa.array(np.arange(len(pairs)), pa.int32()), *map(pa.array, pair_sums(values, pairs))], names=["pair", *_SUMS])

    sums = rows.select([F.col(c).cast("double") for c in names]).mapInArrow(run, "pair int, " + ", ".join(f"{c} double" for c in _SUMS))
    whole = Window.partitionBy("pair")
    n, mean_a, mean_b = F.col("n"), *(F.sum(F.col("n") * F.col(m)).over(whole) / F.sum("n").over(whole) for m in ("mean_a", "mean_b"))
    apart = sums.where("n > 0").withColumns({"off_a": F.col("mean_a") - mean_a, "off_b": F.col("mean_b") - mean_b})
    merged = apart.groupBy("pair").agg(
        F.sum(n).cast("long").alias("n_rows"), F.sum(F.col("m2_a") + n * F.col("off_a")**2).alias("a"),
        F.sum(F.col("m2_b") + n * F.col("off_b")**2).alias("b"), F.sum(F.col("m_ab") + n * F.col("off_a") * F.col("off_b")).alias("ab"),
        ((F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))).alias("varied"))
    named = rows.sparkSession.createDataFrame([(i, names[a], names[b]) for i, (a, b) in enumerate(pairs)], "pair int, feature_a string, feature_b string")
    ratio = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("ab") / F.sqrt(F.col("a") * F.col("b"))))
    return named.join(merged, "pair", "left").select(
        "feature_a", "feature_b", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.when(F.col("varied"), ratio).alias("correlation"))
