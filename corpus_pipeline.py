"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before kept and returns documents with the same columns, until the last one
places their tokens in sequences.  ``run`` applies them to a folder of tables
and stores every step's result, so a lost executor costs only its tasks.  A run
that stops altogether begins anew.

Columns with null values, empty texts, repeated rows and additional columns
pass through; an empty table gives an empty result.
"""

from __future__ import annotations

import gc
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitstop.llm import queries
from pitstop.llm.exact_dedup import group_equal_texts
from pitstop.llm.minhash_dedup import link_similar_documents
from pitstop.llm.quality import score_quality
from pitstop.llm.stored import StoredTables, recorded
from pitstop.llm.suffix_dedup import remove_earlier_strings
from pitstop.sources.tables import table_path


_intermediate: list[StoredTables] = []


def step(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """Let a stage begin on a clean disk.

    Its documents are read from the stored result of the stage before, so the
    intermediate tables of that stage can go, and so can its shuffle files:
    Spark deletes those once the driver collects the plans that wrote them.
    """
    @wraps(stage)
    def start(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        while _intermediate:
            _intermediate.pop().drop_all()
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        with recorded(_intermediate):
            return stage(spark, docs, sf_dir)

    return start


@step
def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    model = queries.quality_model(spark, sf_dir, docs)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return score_quality(rows, model, "doc.text").where(F.col("quality_score") >= queries.GOOD_SCORE).select("doc.*")


@step
def drop_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the largest id."""
    return group_equal_texts(docs, carry=tuple(docs.columns)).where("kept").select("carried.*")


@step
def drop_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Similar texts share 80 % or more of their shingles of five words.
    """
    dropped = link_similar_documents(docs, words=5, percent=80).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


@step
def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 50 bytes or more that an earlier document holds too.

    Every document stays, even if little is left of its text; ``n_chars``
    follows the new text.  A character that is repeated only in part stays.
    """
    columns = [c for c in docs.columns if c != "text"]
    no_text = "no_text" + "_" * max(map(len, docs.columns))  # longer than any other name
    left = remove_earlier_strings(docs.withColumn(no_text, F.col("text").isNull()), carry=(*columns, no_text),
                                  whole_characters=True)
    text = F.when(~F.col(f"carried.{no_text}"), F.col("kept").cast("string"))
    new = {"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.length(text)).otherwise(F.col("carried.n_chars"))}
    return left.select([new[c].cast(docs.schema[c].dataType).alias(c) if c in new else F.col(f"carried.`{c}`")
                        for c in docs.columns])


@step
def pack_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048 tokens.

    Each row is a piece of a document with its token ids, as ``cut_pieces``
    gives them, and its place in a sequence.
    """
    return queries.pack(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_equal_texts),
    ("near-duplicate dedup", drop_similar_texts),
    ("repeated-string dedup", cut_repeated_strings),
    ("packing", pack_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    tables = StoredTables(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = tables.save(stage(spark, docs, sf_dir))
    return docs
