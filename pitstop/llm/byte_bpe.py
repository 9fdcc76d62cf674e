"""Byte-level BPE encoding and decoding by replaying the vocabulary's merges.

The distinct pieces of many texts are encoded together.  Short ones are rows of
a matrix, and each step applies the best merge of every row.  For long ones an
inverted index maps each mergeable pair to the places where it stands; merges
are applied to all these places at once in rank order, and each merge only looks
up the two pairs it creates with its neighbours.  Words and pairs are remembered
across texts, up to numbers that keep the memory of a task the same for any input.

Null and empty texts have no ids.  Rows are independent: repeated rows and ids
give repeated results.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstop.llm.batches import text_slices, texts_of, unknown

# The split pattern that goes with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CACHED_WORDS = 400_000
CACHED_PAIRS = 1_000_000
SHORT = 48  # bytes of a piece that merges as a row
ROWS = 8192


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by id, from lines of base64 text and id."""
    with open(path, "rb") as f:
        pairs = [line.split() for line in f if line.strip()]
    tokens = [b""] * (max(int(i) for _, i in pairs) + 1)
    for token, i in pairs:
        tokens[int(i)] = base64.b64decode(token)
    return tokens


class MergeReplay:
    """Encodes texts with the merges that a rank file implies."""

    def __init__(self, path: str, pattern: str = PATTERN):
        self.tokens = read_ranks(path)
        self.ranks = {t: i for i, t in enumerate(self.tokens) if t}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.two_bytes = np.full((256, 256), -1)
        self.pattern = regex.compile(pattern)
        # Where single spaces separate the words, no match of the pattern crosses the start of one.
        self.uneven = re.compile(r"\s | \s")
        self.by_words = pattern == PATTERN
        self.pairs = self._byte_pairs()
        self.pair_keys, self.pair_ranks = self._all_pairs()
        self.known: dict[str, bytes] = {}

    def _byte_pairs(self) -> dict[tuple[int, int], int]:
        """Ranks of pairs of single bytes, which every new piece starts from."""
        pairs = {}
        for token, rank in self.ranks.items():
            if len(token) == 2:
                self.two_bytes[token[0], token[1]] = rank
                pairs[int(self.single[token[0]]), int(self.single[token[1]])] = rank
        return pairs

    def _all_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys of all pairs of tokens that merge, and the ranks they merge into."""
        ranks = self.ranks
        found = np.array([(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                          if t[:i] in ranks and t[i:] in ranks], dtype=np.int64).reshape(-1, 3)
        keys = self._pair_key(found[:, 0], found[:, 1])
        order = np.argsort(keys)
        return keys[order], found[order, 2]

    def _pair_key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """One number for each pair; a pair with the -1 after a piece's end has that of no other."""
        return left * (len(self.tokens) + 1) + right + 1

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks that pairs merge into; the number of tokens where they do not merge."""
        keys = self._pair_key(left, right)
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], len(self.tokens))

    def merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian 32-bit integers, for pieces of about equal, small length."""
        lengths = np.array([len(p) for p in pieces])
        ids = np.full((len(pieces), lengths.max() + 1), -1, dtype=np.int64)
        ids[np.arange(ids.shape[1]) < lengths[:, None]] = self.single[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        ranks = self._ranks_of(ids[:, :-1], ids[:, 1:])
        rows, out = np.arange(len(pieces)), [b""] * len(pieces)
        while len(rows):
            at = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(rows)), at]
            done = rank == len(self.tokens)
            if done.any():
                left = ids[done]
                data, ends = left[left >= 0].astype("<i4").tobytes(), (4 * np.cumsum((left >= 0).sum(axis=1))).tolist()
                for row, start, end in zip(rows[done].tolist(), [0, *ends], ends):
                    out[row] = data[start:end]
                ids, ranks, rows, at, rank = ids[~done], ranks[~done], rows[~done], at[~done], rank[~done]
            # Every row that is left loses one id, so the rows stay equally long.
            n, here = len(rows), np.arange(len(rows))
            ids[here, at] = rank
            ids = ids[np.arange(ids.shape[1]) != at[:, None] + 1].reshape(n, ids.shape[1] - 1)
            ranks = ranks[np.arange(ranks.shape[1]) != at[:, None]].reshape(n, ranks.shape[1] - 1)
            after = at < ranks.shape[1]
            ranks[here[after], at[after]] = self._ranks_of(rank[after], ids[here[after], at[after] + 1])
            before = at > 0
            ranks[here[before], at[before] - 1] = self._ranks_of(ids[here[before], at[before] - 1], rank[before])
        return out

    def merge(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Ids of each distinct piece as little-endian 32-bit integers."""
        pieces = sorted(pieces, key=len)
        n_short = bisect_right(pieces, SHORT, key=len)
        out: dict[bytes, bytes] = {}
        for start in range(0, n_short, ROWS):
            some = pieces[start:min(start + ROWS, n_short)]
            out.update(zip(some, self.merge_rows(some)))
        if long := pieces[n_short:]:
            out.update(zip(long, self.merge_all(long)))
        return out

    def _rank(self, left: int, right: int) -> int:
        """Id of the token that two neighbours merge into, or -1."""
        rank = self.ranks.get(self.tokens[left] + self.tokens[right], -1)
        self.pairs[left, right] = rank
        return rank

    def merge_all(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian 32-bit integers, all pieces encoded together."""
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        lengths = np.array([len(p) for p in pieces])
        # Pieces stand one place apart; no merge crosses the -1 between them.
        at = np.arange(len(data)) + np.repeat(np.arange(len(pieces)), lengths)
        first = np.full(len(data) + len(pieces), -1, dtype=np.int64)
        first[at] = self.single[data]
        neighbours = np.flatnonzero(np.diff(at) == 1)
        ranks = self.two_bytes[data[neighbours], data[neighbours + 1]]
        order = np.argsort(ranks, kind="stable")
        found, begin = np.unique(ranks[order], return_index=True)
        places = {r: p.tolist() for r, p in zip(found.tolist(), np.split(at[neighbours[order]], begin[1:])) if r >= 0}
        ids = first.tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        pairs, rank_of = self.pairs, self._rank
        order, again = sorted(places), set()
        while order:
            rank = heappop(order)
            for i in sorted(places.pop(rank)):
                j = after[i]
                if ids[i] < 0 or ids[j] < 0 or pairs.get((ids[i], ids[j])) != rank:
                    continue
                ids[i], ids[j] = rank, -2
                k = after[i] = after[j]
                before[k] = i
                h = before[i]
                for at, pair in ((h, (ids[h] if h >= 0 else -1, rank)), (i, (rank, ids[k]))):
                    new = pairs.get(pair)
                    if new is None:
                        new = pairs[pair] = -1 if -1 in pair else rank_of(*pair)
                    if new > rank:
                        if new not in places:
                            places[new] = []
                            heappush(order, new)
                        places[new].append(at)
                    elif new >= 0:
                        again.add(i)  # its word must merge this pair before others of the present rank
        merged = np.array(ids, dtype="<i4")
        merged = merged[merged != -2]
        ends, ids_data = np.flatnonzero(merged == -1).tolist(), merged.tobytes()
        out = [ids_data[4 * start:4 * end] for start, end in zip([0, *(e + 1 for e in ends)], ends)]
        if again:
            starts = np.cumsum(lengths + 1) - lengths - 1
            for n in set(np.searchsorted(starts, sorted(again), side="right") - 1):
                out[n] = np.array(self.merge_one(pieces[n]), dtype="<i4").tobytes()
        return out

    def merge_one(self, piece: bytes) -> list[int]:
        """Ids of one piece, the first pair of the lowest rank merged each time."""
        ids = self.single[list(piece)].tolist()
        while len(ids) > 1:
            ranks = [self._rank(a, b) for a, b in zip(ids, ids[1:])]
            low = min((r for r in ranks if r >= 0), default=-1)
            if low < 0:
                break
            at = ranks.index(low)
            ids[at:at + 2] = [low]
        return ids

    def _words(self, text: str) -> list[str]:
        if not text:
            return []
        if not self.by_words or self.uneven.search(text):
            return self.pattern.findall(text)
        first, *rest = text.split(" ")
        return ([first] if first else []) + [" " + w for w in rest]

    def _learn(self, words: set[str]) -> None:
        parts = {w: self.pattern.findall(w) for w in words}
        pieces = {p: p.encode() for found in parts.values() for p in found}
        merged = self.merge(list(pieces.values()))
        ids = {p: merged[data] for p, data in pieces.items()}
        for word, found in parts.items():
            self.known[word] = ids[found[0]] if len(found) == 1 else b"".join([ids[p] for p in found])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        words = [self._words(t) for t in texts]
        new = unknown(words, self.known)
        if len(self.known) + len(new) > CACHED_WORDS:  # go on with the words of these texts
            self.known = {w: self.known[w] for w in set().union(*words) - new}
        if len(self.pairs) > CACHED_PAIRS:
            self.pairs = self._byte_pairs()
        if new:
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@lru_cache(maxsize=2)
def _replay(path: str, pattern: str) -> MergeReplay:
    return MergeReplay(path, pattern)


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> pa.Array:
    return pa.array(read_ranks(path), pa.binary())


def encode_texts(docs: DataFrame, ranks: str, pattern: str = PATTERN, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Return ``id_column`` and ``ids``, the token ids of each whole text.

    ``ranks`` is the path of the rank file, readable on every executor.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay = _replay(ranks, pattern)
        for batch in text_slices(batches, "text"):
            found = replay.encode(texts_of(batch, "text"))
            offsets = np.cumsum([0, *(len(x) // 4 for x in found)])
            values = np.frombuffer(b"".join(found), dtype="<i4")
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))
            yield pa.record_batch([batch.column("id"), ids], names=["id", "ids"])

    return rows.mapInArrow(run, f"id {id_type}, ids array<int>").withColumnRenamed("id", id_column)


def decode_ids(encoded: DataFrame, ranks: str, ids_column: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the token ids stand for; null ids give no bytes."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _token_bytes(ranks)
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                ids = batch.column(ids_column)
                lengths = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0))])
                found = tokens.take(ids.flatten())
                ends = np.frombuffer(found.buffers()[1], dtype=np.int32)[found.offset:found.offset + len(found) + 1]
                offsets = (ends[lengths] if len(found) else np.zeros(len(lengths))).astype(np.int32)
                decoded = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(offsets), found.buffers()[2]])
                yield pa.record_batch([*batch.columns, decoded], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, f"{fields}, decoded binary")
