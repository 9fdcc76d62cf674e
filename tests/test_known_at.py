"""Profile history, and training features that hold only what was known at their time."""

from __future__ import annotations

import datetime as dt

from pitstop.operators.profiles import profile_versions


def test_versions_join_equal_rows_and_reopen_for_values_that_return(spark):
    t = [dt.datetime(2025, 1, d) for d in range(1, 8)]
    rows = [("a", t[0], "x"), ("a", t[1], "x"), ("a", t[1], "x"), ("a", t[2], None), ("a", t[3], None), ("a", t[4], "x"),
            ("a", t[5], "x "), ("b", t[6], None)]
    found = profile_versions(spark.createDataFrame(rows, "uuid string, changed_at timestamp_ntz, province string"), "uuid", ["province"])
    assert sorted(map(tuple, found.collect())) == [
        ("a", t[0], t[2], "x"), ("a", t[2], t[4], None), ("a", t[4], t[5], "x"), ("a", t[5], None, "x "), ("b", t[6], None, None)]
