"""The documents that fit each of many short texts best, ranked by the words they share.

Each document is reduced to the terms that occur in the search texts.  Sorted
by how many documents hold them, rarest first, these terms are a path in a
tree; documents with a common beginning share it.  For any part of the tree,
the greatest number of occurrences of each term and the smallest length factor
bound every score in it.  The search goes depth first and leaves out a part
once no search text can find a better document there than it already has, so
the ranking is exact.

Each task keeps a tree for one batch of documents at a time and carries its
best documents over to the next.  Search texts are taken in blocks whose
number of terms is bounded; each block reads the documents once.

Null and empty documents fit nothing.  Search texts without terms, or whose
terms no document holds, have no result.  Repeated documents are ranked each by
itself, and so are repeated search texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitstop.llm.batches import text_slices
from pitstop.llm.stored import StoredTables

TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")  # letters and digits, and all characters beyond ASCII
_PART = re.compile(rb"(?s).{1,1048576}[0-9A-Za-z\x80-\xff]*")
BLOCK_TERMS = 200_000  # terms of the search texts that are looked for at once


def terms_of(text: bytes | None) -> Counter[bytes]:
    """Occurrences of each term of a text in UTF-8, of which A to Z count as lower case."""
    found: Counter[bytes] = Counter()
    for part in _PART.finditer(text or b""):
        found.update(TERM.findall(part.group().lower()))
    return found


class SearchTexts:
    """A block of search texts: its distinct terms, and how often each text holds which."""

    def __init__(self, texts: list[Counter[bytes]]):
        self.number = {t: i for i, t in enumerate(sorted(set(chain.from_iterable(texts))))}
        self.terms = np.array([self.number[t] for text in texts for t in text], dtype=np.int64)
        self.times = np.array([n for text in texts for n in text.values()], dtype=np.int64)
        self.first = np.cumsum([0, *map(len, texts[:-1])])

    def totals(self, worth: np.ndarray) -> np.ndarray:
        """Sum for each text of what its terms are worth."""
        return np.add.reduceat(worth[self.terms] * self.times, self.first)


def _restrict(docs: DataFrame, texts: SearchTexts) -> DataFrame:
    """Each document's number of terms, and the occurrences of those that the search texts hold."""
    id_type = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = texts.number
        for batch in text_slices(batches, "text"):
            lengths, terms, times = [], [], []
            for text in batch.column("text"):
                found = terms_of(text.as_py())
                lengths.append(found.total())
                shared = number.keys() & found.keys()
                terms.append([number[t] for t in shared])
                times.append([found[t] for t in shared])
            yield pa.record_batch([batch.column("id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                   pa.array(times, pa.list_(pa.int64()))], names=["id", "length", "terms", "times"])

    return docs.mapInArrow(run, f"id {id_type}, length long, terms array<int>, times array<long>").where("length > 0")


class TermTree:
    """Documents sorted by their terms, so that each part of the tree is a range of neighbours."""

    def __init__(self, batch: pa.RecordBatch, rank: np.ndarray, weight: np.ndarray, factor: np.ndarray):
        first, terms, times = self._flat(batch)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        order = np.lexsort([rank[terms], owner])
        ranks, terms, times = rank[terms][order].astype(">u4"), terms[order], times[order]
        data, ends = ranks.tobytes(), (4 * first).tolist()
        keys = [data[a:b] for a, b in zip(ends, ends[1:])]
        self.docs = np.array(sorted(range(len(keys)), key=keys.__getitem__), dtype=np.int64)
        lengths = np.diff(first)[self.docs]
        self.first = np.concatenate([[0], np.cumsum(lengths)])
        places = np.arange(self.first[-1]) + np.repeat(first[self.docs] - self.first[:-1], lengths)
        self.ranks, self.terms, self.times = ranks[places].astype(np.int64), terms[places], times[places]
        self.weight, self.factor = weight, factor[self.docs]

    @staticmethod
    def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms, times = batch.column("terms"), batch.column("times")
        first = np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy())]).astype(np.int64)
        return first, terms.flatten().to_numpy().astype(np.int64), times.flatten().to_numpy()

    def worth(self, low: int, high: int) -> np.ndarray:
        """What each term is worth at most in the documents of a range; exact for one document."""
        a, b = self.first[low], self.first[high]
        times = np.zeros(len(self.weight), dtype=np.int64)
        np.maximum.at(times, self.terms[a:b], self.times[a:b])
        return self.weight * ((1_000_000_000 * times) // np.maximum(1000 * times + 12 * self.factor[low:high].min(), 1))

    def branches(self, low: int, high: int, depth: int) -> tuple[int, list[int]]:
        """Where the common path of a range ends, and where the branches there start."""
        a, b = (self.ranks[self.first[i] + depth:self.first[i + 1]] for i in (low, high - 1))
        shared = min(len(a), len(b))
        other = np.flatnonzero(a[:shared] != b[:shared])
        depth += int(other[0]) if len(other) else shared
        at = self.first[low:high] + depth
        inside = at < self.first[low + 1:high + 1]
        term = np.where(inside, self.ranks[np.minimum(at, len(self.ranks) - 1)], -1)
        return depth, [low, *(low + 1 + np.flatnonzero(np.diff(term))).tolist()]


class BestDocuments:
    """The highest scores so far of each search text, and the documents that have them."""

    def __init__(self, texts: SearchTexts, top: int):
        self.texts, self.top = texts, top
        self.found: list[list[tuple]] = [[] for _ in texts.first]
        self.least = np.ones(len(texts.first), dtype=np.int64)  # what a document needs to count

    def search(self, tree: TermTree, ids: list[int]) -> None:
        """Go through a tree depth first, leaving out parts where no search text can find anything."""
        parts = [(0, len(tree.docs), 0)] if len(tree.docs) else []
        while parts:
            low, high, depth = parts.pop()
            total = self.texts.totals(tree.worth(low, high))
            fitting = np.flatnonzero(total >= self.least)
            if not len(fitting):
                continue
            if high - low == 1:
                for i, score in zip(fitting.tolist(), total[fitting].tolist()):
                    self._add(i, score, ids[tree.docs[low]])
                continue
            depth, starts = tree.branches(low, high, depth)
            if len(starts) == 1:  # the same terms in all: look at each document
                starts = range(low, high)
            parts += [(a, b, depth) for a, b in zip(starts, [*starts[1:], high])][::-1]

    def _add(self, text: int, score: int, doc: int) -> None:
        best = self.found[text]
        best.append((-score, doc is None, doc))
        best.sort()
        del best[self.top:]
        if len(best) == self.top:
            self.least[text] = -best[-1][0]


def _blocks(items: DataFrame) -> Iterator[list]:
    """The search texts in blocks of a bounded number of terms."""
    block, held = [], 0
    for row in items.toLocalIterator():
        terms = terms_of(row.text)
        if not terms:
            continue
        if block and held + len(terms) > BLOCK_TERMS:
            yield block
            block, held = [], 0
        block.append((row.id, terms))
        held += len(terms)
    if block:
        yield block


def _search_block(tables: StoredTables, docs: DataFrame, block: list, item_type: str, top: int) -> DataFrame:
    texts = SearchTexts([terms for _, terms in block])
    rows = tables.save(_restrict(docs, texts))
    n_docs, n_terms = rows.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(texts.number), dtype=np.int64)
    for term, n in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    rank = np.empty(len(holding), dtype=np.int64)
    rank[np.lexsort([np.arange(len(holding)), holding])] = np.arange(len(holding))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, id_type = BestDocuments(texts, top), None
        for batch in batches:
            id_type = batch.schema.field("id").type
            factor = 75 + (25 * n_docs * batch.column("length").to_numpy()) // n_terms
            best.search(TermTree(batch, rank, weight, factor), batch.column("id").to_pylist())
        found = [(i, -score, doc) for i, docs in enumerate(best.found) for score, _, doc in docs]
        for start in range(0, len(found), 10_000):
            text, score, doc = zip(*found[start:start + 10_000])
            yield pa.record_batch([pa.array(text, pa.int32()), pa.array(score, pa.int64()), pa.array(doc, id_type)], names=["at", "score", "doc_id"])

    found = rows.mapInArrow(run, f"at int, score long, doc_id {rows.schema['id'].dataType.simpleString()}")
    order = Window.partitionBy("at").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = rows.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"at int, item_id {item_type}")
    saved = tables.save(ranked.join(F.broadcast(names), "at").select("item_id", "rank", "doc_id", "score"))
    tables.drop(rows)
    return saved


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20, id_column: str = "doc_id", item_column: str = "item_id",
                   text_column: str = "text") -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` best documents of each search text.

    Documents without a shared term are left out; of equal scores the smaller ``doc_id`` comes first.
    """
    def read(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.col(name).alias("id"), F.col(text_column).cast("binary").alias("text"))

    tables = StoredTables(docs.sparkSession, "search")
    doc_type, item_type = docs.schema[id_column].dataType.simpleString(), items.schema[item_column].dataType.simpleString()
    found = [_search_block(tables, read(docs, id_column), block, item_type, top) for block in _blocks(read(items, item_column))]
    if not found:
        return docs.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id {doc_type}, score long")
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
