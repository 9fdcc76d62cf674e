"""Profile history: which profile of an entity held when.

A change log repeats the whole profile at each change, and often repeats it
unchanged.  ``profile_versions`` joins consecutive equal rows into versions
with validity times; ``profile_at`` looks up the version that held at the
time of each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def profile_versions(changes: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Versions of each entity's profile: ``key``, ``valid_from``, ``valid_to`` and ``values``.

    A version holds at ``t`` when ``valid_from <= t < valid_to``; the last one
    has no end.  A row equal to the one before it (nulls equal, text compared
    exactly) continues the version, so repeated rows change nothing, and a
    value that returns after a change opens a new version.
    """
    w = Window.partitionBy(key).orderBy("changed_at")
    row = F.struct(*values)
    before = F.lag(row).over(w)  # null for the first row only: the struct itself never is
    opened = changes.select(key, F.col("changed_at").alias("valid_from"), *values,
                            (before.isNull() | ~row.eqNullSafe(before)).alias("_opens")).where("_opens")
    until = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return opened.select(key, "valid_from", until.alias("valid_to"), *values)


def profile_at(
    rows: DataFrame, versions: DataFrame, key: str, values: list[str], at: Column, versions_key: str | None = None
) -> DataFrame:
    """Replace ``values`` in ``rows`` by those of the version that held at ``at``, null if there was none.

    Each row meets only its own entity's versions, and at most one of them fits.
    ``versions_key`` names the entity in ``versions`` if ``key`` does not.
    """
    r = rows.drop(*values).withColumn("_at", at)
    v = versions.select(F.col(versions_key or key).alias("_key"), "valid_from", "valid_to", *values)
    held = (r[key] == v["_key"]) & (v["valid_from"] <= r["_at"]) & (v["valid_to"].isNull() | (v["valid_to"] > r["_at"]))
    return r.join(v, held, "left").drop("_key", "_at", "valid_from", "valid_to")
