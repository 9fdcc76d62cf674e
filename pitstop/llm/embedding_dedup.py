"""Near-duplicate vectors by random-hyperplane hashing and exact cosine.

Each hash table labels a vector by the signs of its products with random
hyperplanes.  Vectors that share a label in some table are compared by their
exact cosine in double precision; those at or above the threshold are linked,
and linked vectors form components.  The number of hyperplanes grows with the
logarithm of the number of vectors, and the number of tables is the least that
finds a pair at the threshold with the chosen probability.

Equal vectors are compared once, whatever their number.  Vectors that are
null, all zero, or hold a null or non-finite component are linked with
nothing, as are vectors without an id and vectors of different lengths.  Each input row gives one result
row; an id that repeats stands for several vectors with one name.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstop.llm.buckets import compare_in_buckets, fitting_pairs, local_roots
from pitstop.llm.components import connected_components
from pitstop.llm.stored import StoredTables


def hash_shape(n_vectors: int, threshold: float, recall: float, bucket_rows: int = 16) -> tuple[int, int]:
    """Hyperplanes per table and number of tables."""
    planes = max(4, ceil(log2(max(n_vectors, 1) / bucket_rows + 1)))
    together = (1 - acos(threshold) / pi) ** planes
    return planes, ceil(log(1 - recall) / log(1 - together))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _cosines(unit: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Cosines of pairs of rows, or of all rows of a column ``i`` with all of a row ``j``."""
    return unit[i[:, 0]] @ unit[j[0]].T if i.ndim == 2 else np.einsum("ij,ij->i", unit[i], unit[j])


def _sign_hashes(vectors: DataFrame, planes: int, tables: int, seed: int) -> DataFrame:
    """Add ``labels``, the sign hash of each table."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array(batch.column("vector").value_lengths())
            labels = np.zeros((batch.num_rows, tables), dtype=np.int64)
            for n in np.unique(lengths):
                at = np.flatnonzero(lengths == n)
                unit = _unit(_matrix(batch.column("vector").take(pa.array(at)), len(at)))
                normals = np.random.default_rng([seed, int(n)]).normal(size=(int(n), tables * planes))
                signs = (unit @ normals > 0).reshape(len(at), tables, planes)
                labels[at] = signs @ (1 << np.arange(planes, dtype=np.int64))
            yield pa.record_batch([*batch.columns, pa.array(list(labels), pa.list_(pa.int64()))],
                                  names=[*batch.schema.names, "labels"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.mapInArrow(run, f"id long, copies long, vector {kind}, labels array<long>")


def link_similar_vectors(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.999999, id_column: str = "vec_id",
                         vector_column: str = "embedding", seed: int = 11) -> DataFrame:
    """Return ``id_column``, ``n_links``, ``component_id`` and ``kept`` for each row."""
    tables = StoredTables(vectors.sparkSession, "embedding-dedup")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    usable = F.col("id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) \
        & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = tables.save(rows.where("vector IS NOT NULL").groupBy("vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")).select("id", "copies", "vector"))
    n_vectors = distinct.count()
    planes, n_tables = hash_shape(n_vectors, threshold, recall)
    hashed = tables.save(_sign_hashes(distinct, planes, n_tables, seed))
    dealt = hashed.select("id", "copies", "vector", "labels", F.size("vector").alias("size"),
                          F.posexplode("labels").alias("table", "label")) \
        .withColumn("bucket", F.xxhash64("table", "size", "label")).drop("label")

    def compare(group: pa.Table) -> pa.Table:
        ids, copies, table = (group.column(c).to_numpy() for c in ("id", "copies", "table"))
        unit, labels = _unit(_matrix(group.column("vector"), len(ids))), _matrix(group.column("labels"), len(ids))
        i, j = fitting_pairs(group, lambda i, j: _cosines(unit, i, j) >= threshold)
        shared = labels[i] == labels[j]
        once = shared.any(axis=1) & (shared.argmax(axis=1) == table[i]) & (table[i] == table[j])  # the first table they share
        i, j = i[once], j[once]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        at = np.flatnonzero(links)
        return pa.table({"id": ids[at], "links": links[at].astype(np.int64), "root": local_roots(len(ids), i, j, ids)[at]})

    found = tables.save(compare_in_buckets(dealt, n_tables * n_vectors, compare, "id long, links long, root long", apart=("size",)))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = distinct.join(links, "id", "left").join(components, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    return rows.join(known, "vector", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))
