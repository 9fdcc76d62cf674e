"""File-system helpers over Hadoop's FileSystem API.

Paths may be local, HDFS or object-store URIs; everything goes through the
file system Spark itself uses, so the same code runs on a cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the Parquet data files directly under ``path``."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for s in fs.listStatus(p):
        name = s.getPath().getName()
        if s.isFile() and not name.startswith((".", "_")):
            out.append(s.getPath().toString())
    return out


def file_states(spark: SparkSession, paths: list[str]) -> list[str]:
    """Path, size and time of change of the data files of each table, given as a file or folder."""
    out = []
    for path in paths:
        fs, p = _fs_and_path(spark, path)
        if fs.exists(p):
            out += [f"{s.getPath()} {s.getLen()} {s.getModificationTime()}" for s in fs.listStatus(p)]
    return sorted(out)


def delete_owned(spark: SparkSession, path: str, owned: set[str]) -> bool:
    """Recursively delete ``path``, but only if this process wrote it.

    ``owned`` is the ledger of directories written in the current run; any
    other path is refused, so a job never removes data it did not create.
    """
    if path not in owned:
        raise PermissionError(f"refusing to delete {path}: not written by this run")
    fs, p = _fs_and_path(spark, path)
    return bool(fs.delete(p, True))
