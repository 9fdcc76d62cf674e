"""The store that all jobs share: gaps are filled, stored dates are left alone and read by others."""

from __future__ import annotations

import os

import pytest
from pitstop.plans import  workspace
from pitstop.plans.snapshots import SNAPSHOTS_FOR_DATES
from pitstop.sources import store


def _files(root: str) -> dict[str, float]:
    return {os.path.join(d, n): os.path.getmtime(os.path.join(d, n)) for d, _, names in os.walk(root) for n in names if n.endswith(".parquet")}


def test_changed_inputs_get_a_store_of_their_own(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/fact_orders.parquet")
    first = workspace.shared_store(spark, scratch_dir)
    assert workspace.shared_store(spark, scratch_dir) == first
    open(f"{scratch_dir}/fact_orders.parquet/part-0.parquet", "w").close()
    assert workspace.shared_store(spark, scratch_dir) != first
