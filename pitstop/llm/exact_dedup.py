"""Exact deduplication by radix partitioning on successive bytes.

Documents are split by their first bytes, the groups that remain by the next
bytes, and so on, each block of bytes longer than the last.  A document leaves
as soon as it is alone in its group, or when its group's texts have ended, and
are therefore equal.  Texts are compared themselves, never digests of them.

Groups are counted with partial aggregation before rows move, and rows find
their group by a join, so a group of any size is spread over many tasks.

Null texts count as empty, and all empty texts are equal.  Each input row gives
one result row.  Of rows that share the largest id, exactly one is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstop.llm.stored import StoredTables

FIRST_BLOCK = 64
GROWTH = 16


def _split(rows: DataFrame, width: int) -> DataFrame:
    """Put the next ``width`` bytes in ``head`` and leave what follows in ``rest``."""
    return rows.withColumns({
        "head": F.substring("rest", 1, width),
        "rest": F.when(F.octet_length("rest") > width, F.expr(f"substring(rest, {width + 1})")).otherwise(F.lit(b"")),
    })


def group_equal_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """Return, for each row of ``docs``, the group of equal texts it belongs to.

    Columns: ``id``, ``keep_id`` (largest id of the group), ``group_size``,
    ``kept`` (true for the one row of the group that stays) and ``carried``, a
    struct with the columns of ``docs`` named in ``carry``.
    """
    tables = StoredTables(docs.sparkSession, "exact-dedup")
    carried = F.struct(*[F.col(f"`{c}`") for c in carry]) if carry else F.lit(None).cast("string")
    rows = _split(docs.select(
        F.col(id_column).alias("id"), carried.alias("carried"),
        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("rest"),
    ), FIRST_BLOCK)
    shared = rows.groupBy("head").agg(F.count("*").alias("n")).where("n > 1")
    rows = tables.save(rows.join(shared, "head", "left").select(
        "id", "carried", F.when(F.col("n") > 1, F.col("head")).alias("group"),
        F.when(F.col("n") > 1, F.col("rest")).alias("rest"), F.coalesce("n", F.lit(1)).alias("n"),
    )).withColumn("row", F.monotonically_increasing_id())

    alone = F.col("n") == 1
    results = [rows.where(alone).select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                                        F.lit(True).alias("kept"), "carried")]
    rows = rows.where(~alone)
    width = FIRST_BLOCK
    while not rows.isEmpty():
        width *= GROWTH
        rows = _split(rows.select("id", "carried", "row", "group", "rest"), width)
        groups = rows.groupBy("group", "head").agg(F.count("*").alias("n"), F.max(F.struct("id", "row")).alias("top"))
        found = tables.save(rows.join(groups, ["group", "head"]).select(
            "id", "carried", "row", "top", "n", ((F.col("n") == 1) | (F.octet_length("head") < width)).alias("done"),
            F.when((F.col("n") > 1) & (F.octet_length("head") == width), F.col("rest")).alias("rest"),
        ))
        results.append(found.where("done").select(
            "id", F.col("top.id").alias("keep_id"), F.col("n").alias("group_size"),
            (F.col("row") == F.col("top.row")).alias("kept"), "carried"))
        rows = found.where("NOT done").select("id", "carried", "row", F.col("top.row").alias("group"), "rest")
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
