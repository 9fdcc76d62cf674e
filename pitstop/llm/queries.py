"""The operators applied to whole tables, each with production settings.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame with one
row per document, vector, conversation or piece, which can be compared and
joined cheaply: ids, counts and digests in place of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitstop.llm.byte_bpe import decode_ids, encode_texts
from pitstop.llm.chat_format import format_conversations, loss_text, parse_turns
from pitstop.llm.embedding_dedup import link_similar_vectors
from pitstop.llm.exact_dedup import group_equal_texts
from pitstop.llm.lexical_search import rank_documents
from pitstop.llm.minhash_dedup import link_similar_documents
from pitstop.llm.packing import cut_pieces, pack_pieces
from pitstop.llm.quality import AttentionModel, fit_quality_model, score_quality
from pitstop.llm.substring_dedup import remove_repeated_words
from pitstop.llm.suffix_dedup import remove_earlier_strings
from pitstop.llm.token_counts import count_tokens
from pitstop.llm.toxicity import fit_toxicity_model, score_toxicity
from pitstop.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
GOOD_SCORE = 0.3  # documents below it count as bad
TOXIC_SCORE = 0.5  # documents from it on count as toxic


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 2048) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = _read(spark, tables_dir, "documents")
    sized = docs.select(F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")).alias("doc"), "text")
    counts = count_tokens(sized, _tokenizer(WORD_TOKENIZER), id_column="doc")
    return counts.select("doc.doc_id", "doc.n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every document's byte-level token ids, and of the bytes they decode to."""
    ranks = _tokenizer(BYTE_RANKS)
    decoded = decode_ids(encode_texts(_read(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"))


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, and the one document of it that stays."""
    docs = _read(spark, tables_dir, "documents").select(
        "doc_id", "text", _sha256(F.coalesce("text", F.lit(""))).alias("text_sha256"))
    return group_equal_texts(docs, carry=("text_sha256",)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "carried.text_sha256")


def pack(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Cut documents into pieces of at most ``capacity`` tokens and place them, with their token ids, in sequences."""
    return pack_pieces(cut_pieces(docs, _tokenizer(WORD_TOKENIZER), capacity), capacity)


def packed_documents(spark: SparkSession, tables_dir: str, capacity: int = 2048) -> DataFrame:
    """Place of every document's tokens in training sequences, with a checksum of each piece's token ids."""
    pieces = cut_pieces(_read(spark, tables_dir, "documents"), _tokenizer(WORD_TOKENIZER), capacity)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of every conversation and of its loss text, as read back from the rendered text."""
    read = format_conversations(turns).withColumns({
        "turns": parse_turns(F.col("formatted")), "loss": loss_text(F.col("formatted"), F.col("loss_spans"))})
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), _sha256(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def _held_out(id_column: str = "doc_id") -> Column:
    """True for the fifth of all ids that no model learns from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> AttentionModel:
    """The quality model that the labels of ``docs`` give, without those held out."""
    return fit_quality_model(docs, _read(spark, tables_dir, "labels").where(~_held_out()))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of all ids is never learned from."""
    docs = _read(spark, tables_dir, "documents")
    return score_quality(docs.select("doc_id", "text"), quality_model(spark, tables_dir, docs)).select(
        "doc_id", _held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_SCORE).cast("int").alias("predicted"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.95 or more."""
    return link_similar_vectors(_read(spark, tables_dir, "embeddings"), threshold=0.95)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document by shingles of two words at a similarity of 0.8 or more."""
    return link_similar_documents(_read(spark, tables_dir, "documents"), words=2, percent=80)


def documents_without_repeated_words(spark: SparkSession, tables_dir: str, window: int = 35) -> DataFrame:
    """What is left of every document without word sequences that occur elsewhere too."""
    left = remove_repeated_words(_read(spark, tables_dir, "documents"), window)
    return left.select("doc_id", "n_words", "n_removed", _sha256(F.col("kept")).alias("kept_sha256"))


def documents_without_earlier_strings(spark: SparkSession, tables_dir: str, window: int = 50) -> DataFrame:
    """What is left of every document without byte strings that earlier documents hold."""
    left = remove_earlier_strings(_read(spark, tables_dir, "documents"), window)
    return left.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", _sha256(F.col("kept")).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of all ids is never learned from."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity_model(docs, _read(spark, tables_dir, "labels").where(~_held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", _held_out().alias("held_out"), F.col("toxicity_score").alias("score"),
        (F.col("toxicity_score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def benchmark_matches(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The documents closest to each benchmark item, as a first look at what a corpus holds of a benchmark."""
    return rank_documents(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"), top)
