"""Near-duplicate documents by MinHash banding, exact verification and components.

A document's set is that of its distinct word shingles.  Many universal hash
functions each keep the least value over the set; documents that agree in a
whole band of these minima share a bucket.  Within buckets the signatures are
compared, and pairs that may be similar enough are verified on their full
shingle sets.  Links at or above the threshold form components.

Documents with equal sets are represented by one of them.  A document is first
verified against the first member of the bucket it shares most.  Documents of
components that are still apart and whose signatures resemble each other then
form groups, in which all sets are intersected, block by block.  Only the pairs
that join components are passed on, so no link between different texts is lost
and the number of pairs grows with the documents, not with their square.

Words are the runs of bytes other than ASCII white space, with A-Z lowered.  A
text of fewer words than a shingle has one shingle, all of it; a null, empty
or blank text has none and is linked with nothing.  Each input row gives one
result row; rows that share an id are compared by one of their texts, and a
row without an id is always kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstop.llm.batches import text_slices, texts_of
from pitstop.llm.buckets import compare_in_buckets, fitting_pairs, local_roots
from pitstop.llm.components import connected_components
from pitstop.llm.stored import StoredTables
from pitstop.llm.word_hashes import mixed, word_hashes, word_spans

BANDS, BAND_ROWS = 24, 5
ROW_BYTES = 1000  # small groups of texts are compared some 20,000 times this many bytes at a time
DOUBT = 0.15  # how far below the threshold an estimate may be for a pair to be verified
_STEP = np.uint64(0x2545F4914F6CDD1D)
_COLUMNS = 1 << 13  # distinct shingles in one product of matrices


def shingle_set(text: str | None, words: int) -> frozenset[tuple[bytes, ...]]:
    """The distinct shingles of a text."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return frozenset()
    return frozenset(zip(*(found[i:] for i in range(words)))) if len(found) >= words else frozenset([tuple(found)])


def _shingle_hashes(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, text by text, and the number that each text has."""
    data = [t.encode("utf-8", "replace").lower() for t in texts]
    joined = np.frombuffer(b"\n".join(data), dtype=np.uint8)
    starts, ends = word_spans(joined)
    hashes = word_hashes(joined, starts, ends)
    text_ends = np.cumsum([len(d) + 1 for d in data])
    text = np.searchsorted(text_ends, starts, side="right")
    n_words = np.bincount(text, minlength=len(texts))
    used = np.minimum(n_words, words)[text]  # words in the shingle that starts here
    place = np.arange(len(text)) - np.repeat(np.cumsum(n_words) - n_words, n_words)
    first = np.flatnonzero(place + used <= n_words[text])
    shingles = np.zeros(len(first), dtype=np.uint64)
    for i in range(words):
        inside = i < used[first]
        shingles[inside] = mixed(shingles[inside] * _STEP + hashes[first[inside] + i])
    text = text[first]
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.bincount(text[new], minlength=len(texts))


def _sketch(docs: DataFrame, words: int, seed: int) -> DataFrame:
    """Per document: set size, a 128-bit mark of the set, its bands' hashes and its signature."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draws = np.random.default_rng(seed).integers(0, 2**63, (BANDS * BAND_ROWS, 2), dtype=np.uint64)
        for batch in text_slices(batches, "text"):
            shingles, sizes = _shingle_hashes(texts_of(batch, "text"), words)
            some = np.flatnonzero(sizes)
            first = (np.cumsum(sizes) - sizes)[some]
            minima = np.zeros((len(sizes), BANDS * BAND_ROWS), dtype=np.uint64)
            marks = np.zeros((len(sizes), 2), dtype=np.uint64)
            if len(some):
                for i, (factor, shift) in enumerate(draws):
                    minima[some, i] = np.minimum.reduceat(shingles * (factor | np.uint64(1)) + shift, first) >> np.uint64(16)
                marks[some, 0] = np.add.reduceat(mixed(shingles), first)
                marks[some, 1] = np.bitwise_xor.reduceat(mixed(shingles * _STEP), first)
            bands = np.zeros((len(sizes), BANDS), dtype=np.uint64)
            for i in range(BAND_ROWS):
                bands = mixed(bands * _STEP + minima[:, i::BAND_ROWS])
            signature = (mixed(minima) >> np.uint64(56)).astype(np.uint8)
            yield pa.record_batch([
                batch.column("id"), pa.array(sizes.astype(np.int64)), pa.array([m.tobytes() for m in marks], pa.binary()),
                pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())), pa.array([s.tobytes() for s in signature], pa.binary()),
            ], names=["id", "n_shingles", "mark", "bands", "signature"])

    return docs.mapInArrow(run, "id long, n_shingles long, mark binary, bands array<long>, signature binary")


def _resembling(rows: DataFrame, n_rows: int, least: float) -> DataFrame:
    """Links ``a``, ``b`` that join the documents of one bucket whose signatures agree in a share ``least``.

    Only documents of different components are compared.  Each document of a
    group that hangs together is linked to the smallest one, not to all others.
    """

    def compare(group: pa.Table) -> pa.Table:
        ids, component = group.column("id").to_numpy(), group.column("component").to_numpy()
        signs = np.frombuffer(b"".join(group.column("signature").to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
        i, j = fitting_pairs(group, lambda i, j: (component[i] != component[j])
                             & ((signs[i] == signs[j]).sum(axis=-1) >= least * signs.shape[1]))
        root = local_roots(len(ids), i, j, ids)
        return pa.table({"a": ids, "b": root}).filter(pa.array(ids != root))

    return compare_in_buckets(rows, n_rows, compare, "a long, b long").distinct()


def _common(shingles: np.ndarray, text: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of shingles that each text of ``left`` has in common with each of ``right``, both in ascending order.

    What a text has in common with itself is not counted in full.
    """
    common = np.zeros((len(left), len(right)))
    if not common.size:
        return common
    row = np.stack([np.minimum(np.searchsorted(side, text), len(side) - 1) for side in (left, right)])
    row[0, left[row[0]] != text] = row[1, right[row[1]] != text] = -1
    some = np.flatnonzero((row >= 0).any(axis=0))
    _, column, times = np.unique(shingles[some], return_inverse=True, return_counts=True)
    some, column = some[times[column] > 1], column[times[column] > 1]
    order = np.argsort(column)
    some, column = some[order], np.cumsum(np.diff(column[order], prepend=column[order[:1]]) > 0)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        low, high = np.searchsorted(column, [start, start + _COLUMNS])
        held = [np.zeros((len(side), min(_COLUMNS, int(column[-1]) + 1 - start)), dtype=np.float32) for side in (left, right)]
        for side in (0, 1):
            at = row[side, some[low:high]]
            held[side][at[at >= 0], column[low:high][at >= 0] - start] = 1
        common += held[0] @ held[1].T
    return common


def _joining_pairs(rows: DataFrame, n_rows: int, words: int, percent: int) -> DataFrame:
    """Similar pairs ``a``, ``b`` that join all components of a bucket which any similar pair joins.

    All sets of two blocks are intersected at once, as a product of matrices.
    Pairs that would join what others have joined already are left out.
    """

    def compare(group: pa.Table) -> pa.Table:
        ids, component = group.column("id").to_numpy(), group.column("component").to_numpy()
        shingles, sizes = _shingle_hashes(group.column("text").to_pylist(), words)
        text = np.repeat(np.arange(len(ids)), sizes)
        if (low := group.column("low")[0].as_py()) is None:
            order = np.argsort(group.column("bucket").to_numpy(), kind="stable")
            first = np.flatnonzero(np.diff(group.column("bucket").to_numpy()[order])) + 1
            sides = [(rows, rows) for rows in np.split(order, first)]
            where = np.split(np.argsort(np.argsort(order)[text], kind="stable"), np.cumsum(sizes[order])[first - 1])
        else:
            block = group.column("block").to_numpy()
            sides = [(np.flatnonzero(block == low), np.flatnonzero(block == group.column("high")[0].as_py()))]
            where = [slice(None)]
        joined: dict[int, int] = {}

        def top(c: int) -> int:
            while c in joined:
                c = joined[c]
            return c

        pairs = []
        for (left, right), own in zip(sides, where):
            common = _common(shingles[own], text[own], left, right)
            fits = 100 * common >= percent * (sizes[left][:, None] + sizes[right] - common)
            i, j = np.nonzero(fits & (component[left][:, None] != component[right]))
            for x, y in zip(left[i].tolist(), right[j].tolist()):
                one, two = top(int(component[x])), top(int(component[y]))
                if one != two:
                    joined[max(one, two)] = min(one, two)
                    pairs.append((max(ids[x], ids[y]), min(ids[x], ids[y])))
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})

    return compare_in_buckets(rows, n_rows, compare, "a long, b long").distinct()


def _split_buckets(rows: DataFrame) -> DataFrame:
    """The rows of buckets that hold several components; ``alike`` marks those of the largest one."""
    split = rows.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket") \
        .agg(F.count("*").alias("parts"), F.max(F.struct("n", "component")).alias("most")).where("parts > 1")
    return rows.join(split, "bucket").withColumn("alike", F.col("component") == F.col("most.component")).drop("parts", "most")


@lru_cache(maxsize=64)
def _cached_set(text: str, words: int) -> frozenset:
    return shingle_set(text, words)


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    one, two = (texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ba")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = []
            for a, b in zip(batch.column("text_a"), batch.column("text_b")):
                x, y = shingle_set(a.as_py(), words), _cached_set(b.as_py(), words)
                both = len(x & y)
                fits.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(fits, pa.bool_()))

    return pairs.join(one, "b").join(two, "a").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def link_similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                           text_column: str = "text", seed: int = 5) -> DataFrame:
    """Return ``id_column``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Documents are linked when ``100 * intersection >= percent * union`` holds
    for their sets of shingles of ``words`` words.  ``kept`` marks the document
    with the smallest id of each component.
    """
    tables = StoredTables(docs.sparkSession, "minhash-dedup")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = tables.save(_sketch(rows, words, seed))
    sets = tables.save(sketches.where("n_shingles > 0 AND id IS NOT NULL").groupBy("n_shingles", "mark").agg(
        F.min("id").alias("id"), F.min_by(F.struct("bands", "signature"), "id").alias("sketch"))
        .select("id", "n_shingles", "mark", "sketch.bands", "sketch.signature"))
    dealt = sets.select("id", "signature", F.posexplode("bands").alias("band", "hash")) \
        .select("id", "signature", F.xxhash64("band", "hash").alias("bucket"))
    shared = dealt.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1").drop("n")
    dealt = tables.save(dealt.join(shared, "bucket"))
    texts = rows.join(dealt.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.min("text").alias("text"))
    texts = tables.save(texts)

    pairs = dealt.where("id > first").groupBy("id").agg(F.mode("first", True).alias("b")).select(F.col("id").alias("a"), "b")
    links = tables.save(_verified(pairs, texts, words, percent))
    found = connected_components(links)
    component = F.coalesce("component_id", "id").alias("component")
    open_rows = tables.save(_split_buckets(dealt.join(found, "id", "left").select("id", "signature", "bucket", component)))
    near = connected_components(_resembling(open_rows, open_rows.count(), percent / 100 - DOUBT))
    near = near.unionByName(near.select(F.col("component_id").alias("id"), "component_id").distinct())
    near = near.withColumnRenamed("component_id", "bucket").join(found, "id", "left").select("id", "bucket", component)
    near = tables.save(_split_buckets(near).join(texts, "id"))
    size = near.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    more = tables.save(_verified(_joining_pairs(near, size // ROW_BYTES, words, percent), texts, words, percent))
    if not more.isEmpty():
        found = connected_components(links.unionByName(more))

    known = sets.join(found, "id", "left").select("n_shingles", "mark", F.coalesce("component_id", "id").alias("component_id"))
    return sketches.join(known, ["n_shingles", "mark"], "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))
