"""A keyed silver table maintained by upserts.

The table is stored as Parquet in hash buckets of its key.  An upsert reads
only the buckets its batch touches, resolves old and new rows per key and
writes those buckets to a new version folder::

    <path>/data/version=<id>/_bucket=<n>/      rows
    <path>/published/<number>/                 which version holds each bucket

Nothing that readers use is ever overwritten.  The new version counts once the
next small ``published`` table is complete; until then readers, and a run that
starts after a stop, see the table as it was.  A run deletes versions that it
wrote itself and has replaced twice since; older ones are left to the storage's
expiry rules.

Merges are idempotent: an incoming row replaces the stored one only when its
version is greater, so replaying a batch, or rerunning one that stopped,
changes nothing.  A progress marker records the greatest version applied so a
restarted job resumes after it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitstop.sources import fs

_written: set[str] = set()  # version folders of this process


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def progress_path(silver_path: str) -> str:
    return f"{silver_path.rstrip('/')}_progress"


def read_progress(spark: SparkSession, silver_path: str):
    """The greatest version applied so far, or None for a fresh table."""
    p = progress_path(silver_path)
    if not fs.exists(spark, p):
        return None
    rows = spark.read.parquet(p).agg(F.max("applied_upto").alias("m")).collect()
    return rows[0]["m"]


def write_progress(spark: SparkSession, silver_path: str, upto) -> None:
    spark.createDataFrame([(upto,)], "applied_upto timestamp_ntz").write.mode("overwrite").parquet(
        progress_path(silver_path)
    )


def _numbers(spark: SparkSession, silver_path: str) -> list[int]:
    return sorted(map(int, fs.list_dir(spark, f"{silver_path}/published")), reverse=True)


def _published(spark: SparkSession, silver_path: str, skip: int = 0) -> dict[int, str]:
    """The version that holds each bucket, by the newest complete table but ``skip``."""
    for number in _numbers(spark, silver_path):
        path = f"{silver_path}/published/{number}"
        if fs.exists(spark, f"{path}/_SUCCESS"):
            if not skip:
                return dict(spark.read.parquet(path).select("bucket", "version").collect())
            skip -= 1
    return {}


def publish(spark: SparkSession, silver_path: str, version: str, touched: list[int]) -> None:
    """Let ``version`` hold the touched buckets from now on."""
    held = {**_published(spark, silver_path), **dict.fromkeys(touched, version)}
    number = next(iter(_numbers(spark, silver_path)), 0) + 1
    spark.createDataFrame(list(held.items()), "bucket int, version string").coalesce(1).write.parquet(f"{silver_path}/published/{number}")
    used = {*held.values(), *_published(spark, silver_path, skip=1).values()}
    for folder in [f for f in _written if f.startswith(f"{silver_path}/data/") and f.rsplit("=", 1)[1] not in used]:
        fs.delete_owned(spark, folder, _written)
        _written.discard(folder)


def _read_buckets(spark: SparkSession, silver_path: str, buckets: list[int] | None = None) -> DataFrame | None:
    held = _published(spark, silver_path)
    paths = [f"{silver_path}/data/version={v}/_bucket={b}" for b, v in held.items() if buckets is None or b in buckets]
    return spark.read.option("basePath", f"{silver_path}/data").parquet(*paths).drop("version") if paths else None


def exists(spark: SparkSession, silver_path: str) -> bool:
    return bool(_published(spark, silver_path))


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """The table as last published."""
    found = _read_buckets(spark, silver_path)
    if found is None:
        raise FileNotFoundError(f"no table has been published at {silver_path}")
    return found.drop("_bucket")


def upsert(
    spark: SparkSession,
    silver_path: str,
    batch: DataFrame,
    key: str,
    version: list[str],
    buckets: int = 16,
    track_versions: str | None = None,
) -> None:
    """Merge ``batch`` into the silver table at ``silver_path`` by ``key``.

    Per key the row with the greatest ``version`` tuple wins (batch rows
    tie-broken among themselves by the same tuple).  With ``track_versions``
    (a column name) the table also keeps ``first_loaded_at`` (the least
    value seen) and ``n_versions`` (distinct values seen) of that column.
    """
    cols = batch.columns
    vkey = F.struct(*[F.col(c) for c in version])
    b = batch.withColumn("_bucket", bucket_of(F.col(key), buckets))
    agg = [F.max_by(F.struct(*[F.col(c) for c in cols]), vkey).alias("_row"), F.max(vkey).alias("_v")]
    if track_versions:
        agg += [F.collect_set(track_versions).alias("_seen")]
    newest = b.groupBy("_bucket", key).agg(*agg)
    touched = [r["_bucket"] for r in b.select("_bucket").distinct().collect()]
    if not touched:
        return
    stored = _read_buckets(spark, silver_path, touched)
    if stored is None:
        extra = [T.StructField("first_loaded_at", T.TimestampNTZType()), T.StructField("n_versions", T.LongType())] if track_versions else []
        schema = T.StructType(list(batch.schema.fields) + extra + [T.StructField("_bucket", T.IntegerType())])
        stored = spark.createDataFrame([], schema)
    s = stored.select("_bucket", key, F.struct(*[F.col(c) for c in cols]).alias("_old"),
                      F.struct(*[F.col(c) for c in version]).alias("_ov"),
                      *( [F.col("first_loaded_at").alias("_of"), F.col("n_versions").alias("_on")] if track_versions else []))
    j = newest.join(s, ["_bucket", key], "full_outer")
    take_new = F.col("_old").isNull() | (F.col("_row").isNotNull() & (F.col("_v") > F.col("_ov")))
    row = F.when(take_new, F.col("_row")).otherwise(F.col("_old"))
    out = [F.col("_bucket"), row.alias("_r")]
    if track_versions:
        fresh = F.filter(F.coalesce(F.col("_seen"), F.array()), lambda x: F.col("_ov").isNull() | (x > F.col("_ov")[version[0]]))
        out += [
            F.least(F.col("_of"), F.array_min(F.coalesce(F.col("_seen"), F.array()))).alias("first_loaded_at"),
            (F.coalesce(F.col("_on"), F.lit(0)) + F.size(fresh)).cast("long").alias("n_versions"),
        ]
    merged = j.select(*out).select("_r.*", *(["first_loaded_at", "n_versions"] if track_versions else []), "_bucket")
    name = uuid.uuid4().hex
    folder = f"{silver_path}/data/version={name}"
    _written.add(folder)
    merged.write.partitionBy("_bucket").parquet(folder)
    publish(spark, silver_path, name, touched)
