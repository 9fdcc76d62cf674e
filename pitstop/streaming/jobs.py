"""Streaming ingestion, upsert and conform jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitstop.operators.validation import ORDER_COLUMNS
from pitstop.plans.ingestion import SILVER_ORDER_COLUMNS
from pitstop.plans.workspace import Tables, store_root
from pitstop.sources import silver
from pitstop.sources.landing import quarantine_landing, type_landing
from pitstop.sources.tables import TABLE_SCHEMAS, table_path


def checkpoint_beside(path: str) -> str:
    return f"{path.rstrip('/')}_checkpoint"


def table_files(path: str) -> str:
    """A glob that names only this table, as file streams take a folder or a glob but no single file."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def file_stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files under ``source`` (a folder or glob), declared schema."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(source)


def ingest_new_files(spark: SparkSession, source: str, bronze_path: str, schema: T.StructType) -> None:
    """Append rows of files landed since the last run to bronze, unchanged.

    The file source remembers which files it has read and the file sink
    commits each batch once, so a rerun with nothing new appends nothing and
    a restart after a stop resumes without loss or doubling.
    """
    q = (
        file_stream(spark, source, schema).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_beside(bronze_path))
        .trigger(availableNow=True).start(bronze_path)
    )
    q.awaitTermination()


def upsert_stream(spark: SparkSession, stream: DataFrame, silver_path: str, key: str, version: list[str], buckets: int = 16) -> None:
    """Merge each micro-batch into a silver table by ``key`` (greatest ``version`` wins).

    Replaying a batch after a restart changes nothing, because a row only
    replaces a stored one with a smaller version.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        silver.upsert(spark, silver_path, batch, key, version, buckets)

    q = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_beside(silver_path))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()


def conform_landing_stream(spark: SparkSession, stream: DataFrame, silver_path: str, quarantine_path: str, buckets: int = 16) -> None:
    """Type landed rows as they arrive: quarantine unusable ids, upsert the rest.

    Quarantined rows of batch ``n`` are written to their own folder with
    overwrite, so a replayed batch rewrites the same rows instead of adding
    them twice.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        quarantine_landing(batch).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        silver.upsert(spark, silver_path, type_landing(batch), "order_id", ["landed_at", "file_name"], buckets)
        batch.unpersist()

    q = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_beside(silver_path))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()


def streaming_order_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep silver orders current from the stream of order load files."""
    root = store_root(spark, tables_dir, "streaming_order_upsert")
    path = f"{root}/silver/orders"
    stream = file_stream(spark, table_files(table_path(tables_dir, "fact_orders")), TABLE_SCHEMAS["fact_orders"])
    upsert_stream(spark, stream, path, "order_id", ["loaded_at"])
    return silver.read_silver(spark, path).select(*ORDER_COLUMNS)


def streaming_landing_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform landed order files continuously into silver and quarantine."""
    root = store_root(spark, tables_dir, "streaming_landing_conform")
    path, qpath = f"{root}/silver/orders", f"{root}/silver/orders_quarantine"
    stream = file_stream(spark, table_files(table_path(tables_dir, "order_landing")), TABLE_SCHEMAS["order_landing"])
    conform_landing_stream(spark, stream, path, qpath)
    return silver.read_silver(spark, path).select(*SILVER_ORDER_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.parquet(quarantine_path).drop("batch")
