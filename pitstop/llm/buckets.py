"""Comparison of all rows within hash buckets of any size.

Small buckets are compared many at a time.  A larger bucket is dealt into
blocks, and each pair of blocks is compared by a task of its own, so no bucket
is capped or sampled and none is gathered whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 400
BATCH_ROWS = 20_000  # rows of small buckets that are compared together
_PAIRS = 50_000  # pairs of small buckets compared at once


def compare_in_buckets(rows: DataFrame, n_rows: int, compare: Callable[[pa.Table], pa.Table], schema: str,
                       apart: tuple[str, ...] = ()) -> DataFrame:
    """Call ``compare`` on groups of rows that together hold every pair of rows that share ``bucket``, a long.

    ``compare`` finds the pairs with ``fitting_pairs``.  Rows that differ in a
    column of ``apart`` are never in one group.  Rows of a bucket that a boolean
    column ``alike`` marks need no comparison with each other.  ``n_rows`` is
    the number of rows, or about that.
    """
    alike = F.col("alike") if "alike" in rows.columns else F.lit(False)
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.count_if(alike).alias("n_alike")).where("n > 1 AND n > n_alike")
    first = F.ceil(F.col("n_alike") / BLOCK_ROWS).cast("int")  # blocks of rows that are alike come first
    blocks = first + F.ceil((F.col("n") - F.col("n_alike")) / BLOCK_ROWS).cast("int")
    large, spread = F.col("n") > BLOCK_ROWS, F.hash("id")
    dealt = rows.join(sizes, "bucket").withColumns({
        "block": F.when(alike, F.pmod(spread, F.greatest(first, F.lit(1)))).otherwise(first + F.pmod(spread, blocks - first)),
        "other": F.explode(F.when(large, F.sequence(F.when(alike, first).otherwise(0), blocks - 1)).otherwise(F.array(F.lit(0)))),
        "together": F.when(large, F.col("bucket")).otherwise(F.pmod(F.hash("bucket"), F.lit(n_rows // BATCH_ROWS + 1))),
    }).withColumns({"low": F.when(large, F.least("block", "other")), "high": F.when(large, F.greatest("block", "other"))}) \
        .drop("n", "n_alike", "alike", "other")
    return dealt.groupBy("together", "low", "high", *apart).applyInArrow(compare, schema)


def _candidates(buckets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows that share a bucket, in slices."""
    order = np.argsort(buckets, kind="stable")
    buckets, step = buckets[order], 1
    first = np.arange(len(order))
    while len(first := first[first + step < len(order)]):
        first = first[buckets[first] == buckets[first + step]]
        for start in range(0, len(first), _PAIRS):
            some = first[start:start + _PAIRS]
            yield order[some], order[some + step]
        step += 1


def fitting_pairs(group: pa.Table, fits: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs with different ids that share a bucket and fit, each pair once.

    ``fits`` takes arrays of row numbers that broadcast against each other.
    """
    ids, low = group.column("id").to_numpy(), group.column("low")[0].as_py()
    found = []
    if low is None:
        for i, j in _candidates(group.column("bucket").to_numpy()):
            fit = fits(i, j)
            found.append((i[fit], j[fit]))
    else:
        block = group.column("block").to_numpy()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == group.column("high")[0].as_py())
        i, j = np.nonzero(fits(left[:, None], right[None, :]))
        i, j = left[i], right[j]
        once = ids[i] < ids[j] if np.array_equal(left, right) else slice(None)
        found.append((i[once], j[once]))
    i, j = (np.concatenate([np.empty(0, dtype=np.int64), *x]) for x in (zip(*found) if found else ((), ())))
    other = ids[i] != ids[j]
    return i[other], j[other]


def local_roots(n: int, i: np.ndarray, j: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each of ``n`` rows reaches by the pairs ``i``, ``j``."""
    root = ids.copy()
    while True:
        before = root.copy()
        least = np.minimum(root[i], root[j])
        np.minimum.at(root, i, least)
        np.minimum.at(root, j, least)
        if np.array_equal(root, before):
            return root
