"""Intermediate tables in the cluster's shared folder.

Operators that work in rounds write each round's rows as Parquet under the
session's checkpoint folder and read them again: a lost executor then costs
only its tasks, and plans stay short.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pitstop.plans.workspace import checkpoint_dir
from pitstop.sources import fs


_recordings: list[list[StoredTables]] = []


@contextmanager
def recorded(into: list[StoredTables]) -> Iterator[None]:
    """Note in ``into`` whose tables the operators called meanwhile write, to drop them once their results are stored."""
    _recordings.append(into)
    try:
        yield
    finally:
        _recordings.remove(into)


class StoredTables:
    """Tables that one run of an operator writes, reads again and may drop."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
        self.written: dict[int, str] = {}
        for recording in _recordings:
            recording.append(self)

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it as read from the files."""
        path = f"{self.root}/{len(self.written)}"
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self.written[len(self.written)] = path
        saved.stored_at = path
        return saved

    def drop(self, saved: DataFrame) -> None:
        """Delete a table that this object wrote and nothing reads any more."""
        fs.delete_owned(self.spark, saved.stored_at, set(self.written.values()))

    def drop_all(self) -> None:
        """Delete all tables that this object wrote, when nothing reads them any more."""
        for path in self.written.values():
            fs.delete_owned(self.spark, path, set(self.written.values()))
