"""Silver is published whole, and the refresh over all layers can stop anywhere and be run again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pitstop.plans import refresh
from pitstop.sources import silver


def _stop(*_):
    raise OSError("stopped for the test")


def test_a_merge_that_stops_before_the_switch_leaves_every_row_once(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/orders"

    def batch(ids: range, version: int):
        return spark.range(ids.start, ids.stop).select(F.col("id").alias("k"), F.lit(version).alias("v"))

    def rows() -> dict[int, int]:
        found = [tuple(r) for r in silver.read_silver(spark, path).collect()]
        assert len(found) == len(dict(found))
        return dict(found)

    silver.upsert(spark, path, batch(range(0, 40), 1), "k", ["v"], buckets=4)
    with monkeypatch.context() as m:
        m.setattr(silver, "publish", _stop)
        with pytest.raises(OSError, match="stopped"):
            silver.upsert(spark, path, batch(range(30, 60), 2), "k", ["v"], buckets=4)
    assert rows() == {i: 1 for i in range(40)}
    for _ in range(3):  # running again merges each row once, and once more changes nothing
        silver.upsert(spark, path, batch(range(30, 60), 2), "k", ["v"], buckets=4)
        assert rows() == {**{i: 1 for i in range(30)}, **{i: 2 for i in range(30, 60)}}
    silver.upsert(spark, path, batch(range(0, 1), 3), "k", ["v"], buckets=4)
    assert rows()[0] == 3 and len(rows()) == 60
    assert len([n for n in os.listdir(f"{path}/data") if n.startswith("version=")]) <= 6  # replaced versions are deleted
