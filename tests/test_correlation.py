"""Correlations merged from batches equal a direct computation."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from pitstop.operators.correlation import correlate_pairs


def test_pairs_equal_a_direct_computation(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(2500, 6))
    x[:, 1] = 1e6 + 0.01 * x[:, 0] + 0.001 * x[:, 1]  # nearly the same feature, far from zero
    x[rng.random(x.shape) < 0.3] = np.nan
    x[:, 3] = np.where(np.isnan(x[:, 3]), np.nan, 0.1)  # constant
    x[:, 4] = np.nan
    x[~np.isnan(x[:, 5]) & ~np.isnan(x[:, 0]), 5] = 7.0  # constant where the first column is known
    names = list("fedcba")
    rows = [[None if np.isnan(v) else float(v) for v in r] for r in x]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "200")
    try:
        found = {(r.feature_a, r.feature_b): r for r in correlate_pairs(
            spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names)).repartition(5), names).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == 15
    for i, j in combinations(range(6), 2):
        both = x[~np.isnan(x[:, i]) & ~np.isnan(x[:, j])][:, [i, j]]
        got = found[tuple(sorted((names[i], names[j])))]
        assert got.n_rows == len(both)
        if len(both) < 2 or min(len(set(c)) for c in both.T.tolist()) == 1:
            assert got.correlation is None
        else:
            assert np.isclose(got.correlation, np.corrcoef(both.T)[0, 1], atol=1e-6)


def test_no_rows_give_every_pair(spark):
    found = correlate_pairs(spark.createDataFrame([], "a int, b int, c int"), ["c", "a", "b"]).collect()
    assert sorted(map(tuple, found)) == [("a", "b", 0, None), ("a", "c", 0, None), ("b", "c", 0, None)]
