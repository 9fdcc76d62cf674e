"""Where jobs keep the feature store and their intermediate tables.

The store root comes from the session: ``pitstop.store.root`` if set,
otherwise a ``pitstop`` folder inside the cluster's shared checkpoint
directory (``spark.checkpoint.dir``).  Nothing is ever written to a
machine-local temporary folder, save in a local-mode session that names no
shared one.  Snapshots of all entities live in one shared store, from which
exports, retrieval and reports read.  Jobs that store something of their own,
such as a candidate version, get a sub-folder each.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

from pitstop.sources import fs
from pitstop.sources.tables import load_source, table_path


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster it must be set (``spark.checkpoint.dir``).  A local-mode
    session runs on one machine, so there, and only there, an unset folder is
    replaced by a fresh temporary one.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    if not sc.master.startswith("local"):
        raise RuntimeError("no shared folder: set spark.checkpoint.dir (or pitstop.store.root)")
    sc.setCheckpointDir(os.path.join(tempfile.mkdtemp(prefix="pitstop-"), "checkpoints"))
    return sc.getCheckpointDir()


def store_root(spark: SparkSession, tables_dir: str, job: str) -> str:
    """The feature-store root a job writes to."""
    base = spark.conf.get("pitstop.store.root", None) or f"{checkpoint_dir(spark)}/pitstop"
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{tag}/{job}"


def shared_store(spark: SparkSession, tables_dir: str) -> str:
    """The one feature store that daily runs and backfills fill and all readers share.

    Its place depends on the state of the input tables, so snapshots of former
    inputs at the same location are never taken for those of the present ones.
    """
    inputs = [table_path(tables_dir, name) for name in ("dim_shoppers", "dim_merchants", "fact_orders")]
    state = hashlib.sha1("\n".join(fs.file_states(spark, inputs)).encode()).hexdigest()[:12]
    return store_root(spark, tables_dir, f"store-{state}")


class Tables:
    """Lazy typed access to the input tables under one folder.

    Tables given by name are used in place of those in the folder, as when an
    earlier step has prepared them.
    """

    def __init__(self, spark: SparkSession, root: str, **prepared: DataFrame):
        self.spark, self.root, self.prepared = spark, root, prepared

    def __getattr__(self, name: str):
        if name.startswith("_"):
            raise AttributeError(name)
        return self.prepared[name] if name in self.prepared else load_source(self.spark, self.root, name)
