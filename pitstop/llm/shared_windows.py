"""Finding windows of text that occur more than once in a corpus.

A window is a fixed number of consecutive units, words or bytes, of one
document.  Its minimiser is the smallest hash of the short strings inside it,
so equal windows have equal minimisers, and consecutive windows mostly share
one.  The search has four steps:

1. Each block of documents sends the minimisers it holds to their buckets.
2. The buckets send back those that occur more than once; a window whose
   minimiser occurs once is itself unique.
3. Consecutive windows that share such a minimiser travel as one string to the
   minimiser's bucket, equal strings of a block only once.  There the caller's
   method finds the repeated windows exactly.
4. The places found go back to the blocks, where the units are removed.

Hashes only decide what meets where.  A minimiser with very many different
strings around it, such as the edge of a passage that most documents hold, is
taken apart into single windows, which spread over all buckets.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitstop.llm.stored import StoredTables
from pitstop.llm.word_hashes import mixed, word_hashes, word_spans

BLOCK_BYTES = 2 << 20
CROWDED = 100_000  # strings around one minimiser that a single task may compare
_STEP = np.uint64(0x9FB21C651E98DF25)
_LOW = np.uint64((1 << 31) - 1)
_CACHED = 1 << 14


@dataclass(frozen=True)
class Units:
    """How texts are cut: ``window`` units to a window, ``inner`` to a hashed string; ``words`` or bytes."""

    window: int
    inner: int
    words: bool


@dataclass
class Block:
    """The documents of one block, in a fixed order, as one buffer."""

    docs: pa.Table
    rank: np.ndarray  # ids as numbers; null is the smallest
    texts: list[bytes]
    data: np.ndarray
    first: np.ndarray  # number of each document's first unit
    count: np.ndarray  # units of each document
    starts: np.ndarray | None  # place of each word in the buffer; None for bytes
    ends: np.ndarray | None


def read_block(docs: pa.Table, units: Units) -> Block:
    docs = docs.sort_by([("id", "ascending"), ("text", "ascending")])
    texts = [(t or "").encode("utf-8", "replace") for t in docs.column("text").to_pylist()]
    rank = docs.column("id").fill_null(np.iinfo(np.int64).min).to_numpy()
    if not units.words:
        count = np.array([len(t) for t in texts], dtype=np.int64)
        data = np.frombuffer(b"".join(texts) + bytes(units.inner + 8), dtype=np.uint8)
        return Block(docs, rank, texts, data, np.cumsum(count) - count, count, None, None)
    texts = [b" ".join(t.split()) for t in texts]
    data = np.frombuffer(b" ".join(texts), dtype=np.uint8)
    starts, ends = word_spans(data)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    count = np.bincount(np.searchsorted(text_ends, starts, side="right"), minlength=len(texts))
    return Block(docs, rank, texts, data, np.cumsum(count) - count, count, starts, ends)


def string_hashes(data: np.ndarray, n: int, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes, 8 at least, that start at each of the first ``n`` places; as many must follow the last."""
    out = np.zeros(n, dtype=np.uint64)
    for start in range(0, n, _CACHED):  # slices that fit the processor's cache
        part = out[start:start + _CACHED]
        for i in [*range(0, length - 7, 8), length - 8]:
            part *= _STEP
            part += mixed(np.ndarray((len(part),), dtype="<u8", buffer=data.data, offset=start + i, strides=(1,)))
        part[:] = mixed(part)
    return out


def _inner_hashes(block: Block, units: Units) -> np.ndarray:
    """Hash of the ``inner`` units that start at each unit."""
    if units.words:
        hashes = word_hashes(block.data, block.starts, block.ends)
        padded = np.concatenate([hashes, np.zeros(units.inner, dtype=np.uint64)])
        out = np.zeros(len(hashes), dtype=np.uint64)
        for i in range(units.inner):
            out = out * _STEP + padded[i:i + len(out)]
        return mixed(out)
    return string_hashes(block.data, int(block.count.sum()), units.inner)


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Least of the ``width`` values that start at each place."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def _runs(block: Block, units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share a minimiser: document, first window, number, minimiser; then all hashes."""
    hashes = _inner_hashes(block, units)
    long = np.flatnonzero(block.count >= units.window)
    if not len(long):
        none = np.empty(0, dtype=np.int64)
        return none, none, none, none.astype(np.uint64), hashes
    least = _least_ahead(hashes, units.window - units.inner + 1)
    windows = block.count[long] - units.window + 1
    begin = np.cumsum(windows) - windows
    at = np.arange(int(windows.sum())) + np.repeat(block.first[long] - begin, windows)
    least = least[at]
    new = np.ones(len(at), dtype=bool)
    new[1:] = least[1:] != least[:-1]
    new[begin] = True
    run = np.flatnonzero(new)
    doc = long[np.searchsorted(begin, run, side="right") - 1]
    return doc, at[run], np.diff([*run, len(at)]), least[run], hashes


def _bucket(minimisers: np.ndarray, buckets: int) -> np.ndarray:
    return (minimisers >> np.uint64(32)).astype(np.int64) % buckets


def _send_minimisers(docs: pa.Table, units: Units, buckets: int) -> pa.Table:
    """The distinct minimisers of a block by bucket, as 31 bits and a bit that says if it is repeated here."""
    block = read_block(docs, units)
    doc, _, _, minimiser, hashes = _runs(block, units)
    if units.words:  # a window may repeat within its own document
        found, at = np.unique(minimiser, return_index=True)
        hashes = np.sort(hashes)
        repeated = np.searchsorted(hashes, found, side="right") - np.searchsorted(hashes, found) > 1
    else:
        order = np.lexsort((doc, minimiser))
        minimiser, doc = minimiser[order], doc[order]
        found, at = np.unique(minimiser, return_index=True)
        repeated = doc[at] != doc[np.append(at[1:], len(doc)) - 1] if len(doc) else np.empty(0, dtype=bool)
    bucket = _bucket(found, buckets)
    order = np.argsort(bucket, kind="stable")
    sent = ((found & _LOW) << np.uint64(1) | repeated.astype(np.uint64)).astype("<u4")[order]
    to, start = np.unique(bucket[order], return_index=True)
    number = docs.column("block")[0].as_py()
    return pa.table({"bucket": to.astype(np.int64), "block": np.full(len(to), number, dtype=np.int64),
                     "hashes": pa.array([x.tobytes() for x in np.split(sent, start[1:])][:len(to)], pa.binary())})


def _return_repeated(sent: pa.Table) -> pa.Table:
    """For each block, its minimisers that occur elsewhere too or more than once in it."""
    packed = sent.column("hashes").to_pylist()
    every = np.frombuffer(b"".join(packed), dtype="<u4")
    value, ordered = every >> 1, np.sort(every)
    again = (ordered & 1).astype(bool)
    again[1:] |= ordered[1:] >> 1 == ordered[:-1] >> 1
    repeated = np.unique(ordered[again] >> 1)
    use = repeated[np.minimum(np.searchsorted(repeated, value), len(repeated) - 1)] == value if len(repeated) else again
    end = np.cumsum([len(p) // 4 for p in packed])
    found = np.diff(np.concatenate([[0], np.cumsum(use)[end - 1]]))
    rows = sent.select(["bucket", "block"]).filter(pa.array(found > 0))
    hashes = np.split(value[use], np.cumsum(found[found > 0])[:-1]) if len(rows) else []
    return rows.append_column("hashes", pa.array([h.tobytes() for h in hashes], pa.binary()))


def _send_strings(docs: pa.Table, repeated: pa.Table, units: Units, buckets: int) -> pa.Table:
    """The strings of windows that share a repeated minimiser, each distinct one once with all its places."""
    strings: dict[tuple[int, bytes], list[int]] = defaultdict(list)
    block = None
    if docs.num_rows and repeated.num_rows:
        block = read_block(docs, units)
        doc, start, number, minimiser, _ = _runs(block, units)
        known = np.sort(np.concatenate([
            np.frombuffer(h, dtype="<u4").astype(np.int64) | (b << 31)
            for b, h in zip(repeated.column("bucket").to_pylist(), repeated.column("hashes").to_pylist())]))
        own = (minimiser & _LOW).astype(np.int64) | (_bucket(minimiser, buckets) << 31)
        use = known[np.minimum(np.searchsorted(known, own), len(known) - 1)] == own
        doc, start, number, minimiser = doc[use], start[use], number[use], minimiser[use].view(np.int64)
        last = start + number + units.window - 2
        low, high = (block.starts[start], block.ends[last]) if units.words else (start, last + 1)
        data = block.data.tobytes()
        for d, s, m, a, b in zip(doc.tolist(), (start - block.first[doc]).tolist(), minimiser.tolist(), low.tolist(), high.tolist()):
            strings[m, data[a:b]] += d, s
    places = list(strings.values())
    return pa.table({
        "minimiser": pa.array([m for m, _ in strings], pa.int64()), "text": pa.array([t for _, t in strings], pa.binary()),
        "least": pa.array([int(block.rank[p[0]]) for p in places], pa.int64()),  # documents stand in order of id
        "block": pa.array([docs.column("block")[0].as_py()] * len(places), pa.int64()),
        "places": pa.array([np.array(p, dtype="<i4").tobytes() for p in places], pa.binary()),
    })


def _single_windows(strings: DataFrame, units: Units) -> DataFrame:
    """Cut strings into their windows, each under a hash of its own."""

    def run(batches):
        for batch in batches:
            out = defaultdict(list)
            for text, least, block, places in zip(*(batch.column(c).to_pylist() for c in ("text", "least", "block", "places"))):
                at = np.frombuffer(places, dtype="<i4").reshape(-1, 2)
                for i, window in enumerate(windows_of(text, units)):
                    out["text"].append(window)
                    out["least"].append(least)
                    out["block"].append(block)
                    out["places"].append((at + np.array([0, i], dtype="<i4")).astype("<i4").tobytes())
            if out:
                yield pa.record_batch([pa.array(out["text"], pa.binary()), pa.array(out["least"], pa.int64()),
                                       pa.array(out["block"], pa.int64()), pa.array(out["places"], pa.binary())],
                                      names=["text", "least", "block", "places"])

    return strings.mapInArrow(run, "text binary, least long, block long, places binary") \
        .withColumn("minimiser", F.xxhash64("text"))


def windows_of(text: bytes, units: Units) -> list[bytes]:
    """The windows of a string in order."""
    if not units.words:
        return [text[i:i + units.window] for i in range(len(text) - units.window + 1)]
    ends = [i for i, c in enumerate(text) if c == 32] + [len(text)]
    starts = [0, *(e + 1 for e in ends)]
    return [text[starts[i]:ends[i + units.window - 1]] for i in range(len(ends) - units.window + 1)]


def covered_units(docs: DataFrame, units: Units, find: Callable[[pa.Table], np.ndarray | list[tuple[int, int, int, int]]],
                  finish: Callable[[Block, list[np.ndarray]], dict[str, pa.Array]], schema: str, id_column: str, text_column: str,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """Mark the units of each document that repeated windows cover, and return what ``finish`` makes of them.

    The result has the columns ``id``, those of ``schema`` and ``carried``, a
    struct with the columns of ``docs`` named in ``carry``.

    ``find`` gets all strings of some minimisers and returns the repeated
    windows as (block, document, first window, number of windows).
    """
    tables = StoredTables(docs.sparkSession, "shared-windows")
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) + 1
    key, text = F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    carried = F.struct(*[F.col(f"`{c}`") for c in carry]) if carry else F.lit("")
    whole = docs.select(key, text, carried.alias("carried"), F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block"))
    docs = whole.drop("carried") if carry else whole

    sent = docs.groupBy("block").applyInArrow(
        lambda d: _send_minimisers(d, units, blocks), "bucket long, block long, hashes binary")
    repeated = sent.groupBy("bucket").applyInArrow(_return_repeated, "bucket long, block long, hashes binary")
    strings = tables.save(docs.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(
        lambda d, r: _send_strings(d, r, units, blocks), "minimiser long, text binary, least long, block long, places binary"))

    stored = strings
    crowded = tables.save(strings.groupBy("minimiser").agg(F.count("*").alias("n")).where(F.col("n") > CROWDED).select("minimiser"))
    if not crowded.isEmpty():
        apart = _single_windows(strings.join(crowded, "minimiser", "left_semi"), units)
        strings = strings.join(crowded, "minimiser", "left_anti").unionByName(apart)

    def search(group: pa.Table) -> pa.Table:
        found = np.array(find(group), dtype=np.int64).reshape(-1, 4)
        found = found[np.argsort(found[:, 0], kind="stable")]
        block, first = np.unique(found[:, 0], return_index=True)
        places = np.split(found[:, 1:].astype("<i4"), first[1:])[:len(block)]
        return pa.table({"block": pa.array(block), "places": pa.array([p.tobytes() for p in places], pa.binary())})

    places = strings.withColumn("bucket", F.pmod(F.xxhash64("minimiser"), F.lit(blocks))) \
        .groupBy("bucket").applyInArrow(search, "block long, places binary")
    places = tables.save(places)
    tables.drop(stored)

    def remove(docs: pa.Table, places: pa.Table) -> pa.Table:
        block = read_block(docs, units)
        change = np.zeros(int(block.count.sum()) + 1, dtype=np.int32)
        for packed in places.column("places").to_pylist():
            doc, start, number = np.frombuffer(packed, dtype="<i4").reshape(-1, 3).T
            start = block.first[doc] + start
            np.add.at(change, start, 1)
            np.add.at(change, start + number + units.window - 1, -1)
        covered = np.cumsum(change[:-1]) > 0
        found = finish(block, np.split(covered, block.first[1:]))
        return pa.table({"id": block.docs.column("id"), **found, "carried": block.docs.column("carried")})

    result = StructType.fromDDL(f"id long, {schema}").add(whole.schema["carried"])
    return whole.groupBy("block").cogroup(places.groupBy("block")).applyInArrow(remove, result)
