"""The feature store's storage layouts.

Snapshot layout::

    <root>/features/<entity>/snapshot_date=YYYY-MM-DD/part-*.parquet
    <root>/features/training_sets/<domain>/snapshot_date=YYYY-MM-DD/...
    <root>/history/<entity>/
    <root>/registry/feature_metadata.json/
    <root>/audit/quality_reports/snapshot_date=YYYY-MM-DD/entity=…/

Offline-store layout (the same rows, other partition columns)::

    <root>/offline/<entity>/year=YYYY/month=MM/day=DD/
    <root>/sources/<entity>/event_timestamp=YYYY-MM-DD/

Partition writes use dynamic overwrite: a write replaces exactly the dates
present in its input and leaves every other date alone.  Files are staged and
moved on commit, and a rerun after a stop produces the same partitions.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitstop.functions.dates import date_lit
from pitstop.sources import fs

_MARKS = "snapshot_date string, file string"
#: Partitions for which a task keeps a file open at once; rows of further ones are sorted first.
OPEN_FILES = 64


class EmptyWriteError(ValueError):
    """Raised when a write would store no rows."""


def feature_path(root: str, entity: str) -> str:
    return f"{root.rstrip('/')}/features/{entity}"


def training_set_path(root: str, domain: str) -> str:
    return f"{root.rstrip('/')}/features/training_sets/{domain}"


def history_path(root: str, entity: str) -> str:
    return f"{root.rstrip('/')}/history/{entity}"


def write_history(versions: DataFrame, root: str, entity: str, key: str) -> None:
    """Replace an entity's profile history, in sorted ranges of its key."""
    versions.repartitionByRange(key).sortWithinPartitions(key, "valid_from").write.mode("overwrite").parquet(history_path(root, entity))


def quality_report_path(root: str) -> str:
    return f"{root.rstrip('/')}/audit/quality_reports"


def catalog_path(root: str) -> str:
    return f"{root.rstrip('/')}/registry/feature_metadata.json"


def partition_dir(path: str, **values) -> str:
    return path.rstrip("/") + "/" + "/".join(f"{k}={v}" for k, v in values.items())


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let tasks write rows to the files of their partitions as they come, rather than sort them by partition first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_partitions(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    cluster_by: list[str] | None = None,
    allow_empty: bool = False,
    presorted: bool = False,
) -> int:
    """Replace the partitions present in ``df`` under ``path``; return rows written.

    Rows are range-partitioned on ``partition_by + cluster_by`` and sorted
    within each task, so each stored file holds one contiguous, sorted range
    of keys and min/max statistics let a lookup by key skip other files.
    Without an explicit partition count adaptive execution sizes the ranges.
    Rows that are ``presorted`` stay as the caller has dealt and ordered them:
    each task writes to all its partitions at once, so nothing is sorted again.

    The row count is observed during the write itself, so the result is
    computed once.  An empty input writes nothing (dynamic overwrite leaves
    existing partitions untouched) and is then refused with
    :class:`EmptyWriteError`.
    """
    keys = list(partition_by) + list(cluster_by or [])
    out = df
    if keys and not presorted:
        out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # observed above the exchange so the range sampler's pass is not counted
    obs = Observation("rows_written")
    out = out.observe(obs, F.count(F.lit(1)).alias("n"))
    with _unsorted_writes(df.sparkSession) if presorted else nullcontext():
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy(*partition_by)
            .parquet(path)
        )
    n = int(obs.get["n"])
    if n == 0 and not allow_empty:
        raise EmptyWriteError(f"refusing to store an empty table under {path}")
    return n


def write_snapshot(df: DataFrame, root: str, entity: str, dealt: bool = False) -> int:
    """Store a feature table under ``features/<entity>/snapshot_date=…``, clustered by entity.

    Rows already ``dealt`` to tasks in sorted ranges of their ids are written as they lie.
    """
    return write_partitions(df, feature_path(root, entity), ["snapshot_date"], ["entity_id"], presorted=dealt)


def key_ranges_path(root: str, entity: str) -> str:
    return f"{root.rstrip('/')}/key_ranges/{entity}"


def write_snapshot_with_key_ranges(spark: SparkSession, df: DataFrame, root: str, entity: str, as_of: str, files: int) -> int:
    """Store one date's snapshot in ``files`` sorted ranges of its keys, and beside it each file's first and last key."""
    rows = df.where(F.col("snapshot_date") == date_lit(as_of)).repartitionByRange(files, "entity_id").sortWithinPartitions("entity_id")
    written = write_partitions(rows, feature_path(root, entity), ["snapshot_date"], presorted=True)
    stored = spark.read.parquet(partition_dir(feature_path(root, entity), snapshot_date=as_of))
    ranges = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.min("entity_id").alias("first_id"), F.max("entity_id").alias("last_id"))
    ranges.coalesce(1).write.mode("overwrite").parquet(partition_dir(key_ranges_path(root, entity), snapshot_date=as_of))
    return written


def lookup_snapshot(spark: SparkSession, root: str, entity: str, as_of: str, ids: DataFrame) -> tuple[DataFrame, int, int]:
    """The stored rows of a short list of ids (column ``entity_id``), from only the files whose key range can hold them.

    Returns the rows, how many files the date has and how many are read.
    """
    ranges = spark.read.parquet(partition_dir(key_ranges_path(root, entity), snapshot_date=as_of))
    wanted = ids.select("entity_id").where(F.col("entity_id").isNotNull()).distinct()
    inside = F.col("entity_id").between(F.col("first_id"), F.col("last_id"))
    files = [r.file for r in ranges.join(F.broadcast(wanted), inside, "left_semi").select("file").collect()]
    path = feature_path(root, entity)
    if files:
        rows = spark.read.option("basePath", path).parquet(*files)
    else:  # the schema of the date, and none of its rows
        rows = spark.read.option("basePath", path).parquet(partition_dir(path, snapshot_date=as_of)).where(F.lit(False))
    rows = rows.withColumn("snapshot_date", F.col("snapshot_date").cast("date"))
    return rows.join(F.broadcast(wanted), "entity_id", "left_semi"), ranges.count(), len(files)


def write_training_set(df: DataFrame, root: str, domain: str, as_of, row_key: list[str]) -> int:
    """Store a training set under ``features/training_sets/<domain>/snapshot_date=as_of``, in ranges of ``row_key``."""
    out = df.withColumn("snapshot_date", date_lit(as_of))
    return write_partitions(out, training_set_path(root, domain), ["snapshot_date"], row_key)


def read_partitioned(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.option("basePath", path).parquet(path)
    if columns:
        df = df.select(*columns)
    return df


def archive_marks(root: str, entity: str) -> str:
    """Table of the snapshot files whose rows the archive holds: ``snapshot_date`` and ``file``."""
    return f"{root.rstrip('/')}/archive/moved/{entity}"


def snapshot_files(spark: SparkSession, root: str, entity: str, date: str) -> set[str]:
    """Names of the data files stored for one snapshot date."""
    folder = partition_dir(feature_path(root, entity), snapshot_date=date)
    return {path.rsplit("/", 1)[-1] for path in fs.data_files(spark, folder)}


def mark_archived(spark: SparkSession, root: str, entity: str, files: dict[str, set[str]]) -> None:
    """Record that the archive holds the rows of these files, given by snapshot date."""
    rows = [(date, name) for date, names in files.items() for name in sorted(names)]
    spark.createDataFrame(rows, _MARKS).coalesce(1).write.mode("append").parquet(archive_marks(root, entity))


def archived_dates(spark: SparkSession, root: str, entity: str, start=None, end=None) -> list[str]:
    """Stored snapshot dates from ``start`` to ``end`` whose files have all moved to the archive.

    Every write gives its files new names, so a date that is written again
    counts as not moved until the archive holds its new rows.
    """
    if not fs.exists(spark, archive_marks(root, entity)):
        return []
    marked = defaultdict(set)
    for date, name in spark.read.schema(_MARKS).parquet(archive_marks(root, entity)).collect():
        marked[date].add(name)
    return [d for d in stored_dates(spark, feature_path(root, entity))
            if d in marked and (start is None or d >= str(start)) and (end is None or d <= str(end))
            and snapshot_files(spark, root, entity, d) <= marked[d]]


def read_snapshots(
    spark: SparkSession, root: str, entity: str, start=None, end=None, columns: list[str] | None = None
) -> DataFrame:
    """Stored snapshot rows with ``start <= snapshot_date <= end`` (inclusive).

    The date test is on the partition column, so dates outside the range are
    pruned before any file is opened.  Dates moved to the archive are left
    out.  Columns come back in stored order with
    the envelope first.
    """
    df = spark.read.option("basePath", feature_path(root, entity)).parquet(feature_path(root, entity))
    df = df.withColumn("snapshot_date", F.col("snapshot_date").cast("date"))
    if moved := archived_dates(spark, root, entity, start, end):
        df = df.where(~F.col("snapshot_date").isin([dt.date.fromisoformat(d) for d in moved]))
    if start is not None:
        df = df.where(F.col("snapshot_date") >= date_lit(start))
    if end is not None:
        df = df.where(F.col("snapshot_date") <= date_lit(end))
    cols = columns or (["entity_id", "snapshot_date"] + [c for c in df.columns if c not in ("entity_id", "snapshot_date")])
    return df.select(*cols)


def offline_path(root: str, entity: str) -> str:
    return f"{root.rstrip('/')}/offline/{entity}"


def sources_path(root: str, entity: str) -> str:
    return f"{root.rstrip('/')}/sources/{entity}"


def export_offline(df: DataFrame, root: str, entity: str) -> int:
    """Rewrite snapshot rows into ``offline/<entity>/year=YYYY/month=MM/day=DD``.

    Month and day are zero-padded text, as the offline store expects.  Rows
    stay in the tasks that read them, in the order of the stored files.
    """
    d = F.col("snapshot_date")
    out = (
        df.withColumn("year", F.date_format(d, "yyyy"))
        .withColumn("month", F.date_format(d, "MM"))
        .withColumn("day", F.date_format(d, "dd"))
    )
    keys = ["year", "month", "day"]
    return write_partitions(out, offline_path(root, entity), keys, presorted=True)


def read_offline(spark: SparkSession, root: str, entity: str, schema: T.StructType) -> DataFrame:
    """Read the offline layout with ``year``, ``month`` and ``day`` as text.

    ``schema`` is the snapshot schema; the three partition columns are added
    to it as strings so their zero padding survives the read.
    """
    full = T.StructType(
        list(schema.fields) + [T.StructField(c, T.StringType(), True) for c in ("year", "month", "day")]
    )
    return spark.read.schema(full).option("basePath", offline_path(root, entity)).parquet(offline_path(root, entity))


def export_sources(df: DataFrame, root: str, entity: str) -> int:
    """Write snapshot rows as an event source partitioned by ``event_timestamp`` (a date), from the tasks that read them."""
    out = df.withColumnRenamed("snapshot_date", "event_timestamp")
    keys = ["event_timestamp"]
    return write_partitions(out, sources_path(root, entity), keys, presorted=True)


def read_sources(spark: SparkSession, root: str, entity: str) -> DataFrame:
    df = spark.read.option("basePath", sources_path(root, entity)).parquet(sources_path(root, entity))
    return df.withColumn("event_timestamp", F.col("event_timestamp").cast("date"))


def stored_dates(spark: SparkSession, path: str, column: str = "snapshot_date") -> list[str]:
    """Partition values present under ``path`` (read from directory names only)."""
    prefix = f"{column}="
    return sorted(n[len(prefix):] for n in fs.list_dir(spark, path) if n.startswith(prefix))
