"""Packing of token pieces into sequences of fixed capacity.

``cut_pieces`` tokenizes whole texts, ends each with a separator token and cuts
what is longer than a sequence.  ``pack_pieces`` then places pieces by the
sum-of-squares rule: a piece goes where the squared numbers of open sequences
per remaining gap sum to the least, which keeps gaps of all sizes available.

Pieces are packed in shards where they lie, so their tokens are not shuffled.
Each shard leaves some sequences partly filled; only their pieces are packed
once more, together with those of other shards.

A null or empty text is one piece that holds the separator only.  Every input
row is packed; repeated rows and ids are packed as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstop.llm.batches import text_slices, texts_of, unknown
from pitstop.llm.stored import StoredTables
from pitstop.llm.word_bpe import WordTokenizer

CACHED_WORDS = 500_000
SHARD_PIECES = 12_000
ROWS_OUT = 1000  # rows that return from a task at once, so that long pieces do not fill its memory
LOOSE = 1 / 64  # share of a sequence that may stay empty in the first pass


class _WordIds:
    """Token ids of words as little-endian 32-bit integers, each word encoded once."""

    def __init__(self, path: str):
        self.tokenizer = WordTokenizer(path)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [self.tokenizer.words(t) for t in texts]
        new = unknown(words, self.known)
        if len(self.known) + len(new) > CACHED_WORDS:  # go on with the words of these texts that came before too
            self.known = {w: self.known[w] for w in set().union(*words) - new}
        if new:
            self.known.update(self.tokenizer.encode_words(new))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@lru_cache(maxsize=2)
def _word_ids(path: str) -> _WordIds:
    return _WordIds(path)


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, separator: int = 0, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """Return the pieces of each text: ``id_column``, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit integers.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _word_ids(tokenizer), np.array([separator], dtype="<u4").tobytes()
        for batch in text_slices(batches, "text"):
            at, starts, ids = [], [], []
            for i, text_ids in enumerate(encoder.encode(texts_of(batch, "text"))):
                text_ids += end
                for start in range(0, len(text_ids), 4 * capacity):
                    at.append(i)
                    starts.append(start // 4)
                    ids.append(text_ids[start:start + 4 * capacity])
            first = np.array(starts, dtype=np.int64)
            yield pa.record_batch([
                batch.column("id").take(pa.array(at, pa.int32())), pa.array((first // capacity).astype(np.int32)),
                pa.array(first), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
            ], names=["id", "piece", "start", "length", "ids"])

    return rows.mapInArrow(run, f"id {id_type}, piece int, start long, length long, ids binary") \
        .withColumnRenamed("id", id_column)


def place_by_sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of the sequence and place in it for each length, in the order given."""
    count = np.zeros(capacity + 1, dtype=np.int64)  # open sequences by gap
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    used = 0
    for i, n in enumerate(lengths.tolist()):
        gap = capacity
        if n < capacity:
            # Change of the sum if a sequence with gap n, n + 1, ... takes the piece; a full one no longer counts.
            before = count[n:capacity]
            change = np.where(before > 0, 2 * (count[:capacity - n] - before) + 2, np.iinfo(np.int64).max)
            if before[0]:
                change[0] = 1 - 2 * before[0]
            best = int(change.argmin())
            if change[best] <= 2 * count[capacity - n] + 1:
                gap = n + best
        if gap == capacity:
            number, used = used, used + 1
        else:
            number = open_by_gap[gap].pop()
            count[gap] -= 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > n:
            open_by_gap[gap - n].append(number)
            count[gap - n] += 1
    return sequence, offset


def _place_in_best_order(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces in mixed order and from long to short; return what needs fewer sequences."""
    found = []
    for order in (np.random.default_rng(0).permutation(len(lengths)), np.argsort(-lengths, kind="stable")):
        sequence, offset = np.empty_like(lengths), np.empty_like(lengths)
        sequence[order], offset[order] = place_by_sum_of_squares(lengths[order], capacity)
        found.append((sequence, offset))
    return min(found, key=lambda x: x[0].max())


def _place(shard: pa.Table, capacity: int, first: int) -> pa.Table:
    """Add the sequence (numbered from ``first``) and place of each piece, and what stays free in its sequence."""
    lengths = shard.column("length").to_numpy()
    sequence, offset = _place_in_best_order(lengths, capacity)
    gap = capacity - np.bincount(sequence, weights=lengths).astype(np.int64)[sequence]
    for name, values in (("sequence_id", sequence + first), ("offset", offset), ("gap", gap)):
        shard = shard.append_column(name, pa.array(values))
    return shard


def _pack_where_they_lie(pieces: DataFrame, capacity: int, schema: str) -> DataFrame:
    """Pack the pieces of each partition, one shard after the other; nothing is shuffled."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        first = TaskContext.get().partitionId() << 40
        for batch in chain(batches, [None]):
            held += [batch] if batch is not None else []
            if held and (batch is None or sum(b.num_rows for b in held) >= SHARD_PIECES):
                yield from _place(pa.Table.from_batches(held), capacity, first).to_batches(ROWS_OUT)
                first += sum(b.num_rows for b in held)
                held = []

    return pieces.mapInArrow(run, schema)


def _pack_again(pieces: DataFrame, capacity: int, schema: str) -> DataFrame:
    """Pack saved pieces of all partitions together, in shards of even size."""
    shards = max(1, -(-pieces.count() // SHARD_PIECES))
    rows = pieces.drop("sequence_id", "offset", "gap").withColumn("shard", F.monotonically_increasing_id() % shards)

    def run(shard: pa.Table) -> pa.Table:
        number = shard.column("shard")[0].as_py()
        return _place(shard.drop_columns("shard"), capacity, number << 40)

    return rows.groupBy("shard").applyInArrow(run, schema)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece.

    ``pieces`` has a column ``length`` between 1 and ``capacity``; its other
    columns are kept, save former ones named as the results.
    """
    tables = StoredTables(pieces.sparkSession, "packing")
    rows = pieces.drop("sequence_id", "offset", "gap", "shard")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields), "sequence_id long, offset long, gap long"])
    # Saved first, so that no executor runs the Python processes of two steps at once.
    packed = tables.save(_pack_where_they_lie(tables.save(rows), capacity, schema))
    loose = F.col("gap") > capacity * LOOSE
    again = _pack_again(packed.where(loose), capacity, schema).withColumn("sequence_id", -1 - F.col("sequence_id"))
    return packed.where(~loose).unionByName(tables.save(again)).drop("gap")
