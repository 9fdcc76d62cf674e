"""Groups of words that are spelled almost alike, each under its most frequent form.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  A word ends in a mark and is written in all its rotations.  The
rotation that ends in the edited letter begins with everything else, so near
words meet at the same beginning: after a replacement both lack their last
letter there, after an insertion only the longer one does.  Sorted, these
beginnings form groups that hold one word per letter of the alphabet at most,
whatever the number of words, and each pair of near words meets once.

A word's form is the most frequent word near it, if that is much more frequent
than the word itself.  Forms may have forms of their own; the last is the root.

Null and empty texts have no words.  Repeated rows count as often as they
occur.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstop.llm.batches import text_slices, texts_of
from pitstop.llm.stored import StoredTables

LETTERS = "[A-Za-zÀ-ÿ]"
_PART = re.compile(f"(?s).{{1,1048576}}{LETTERS}*")
_HELD_WORDS = 200_000
END = " "  # marks a word's end in its rotations


def count_words(docs: DataFrame, min_letters: int = 7, text_column: str = "text") -> DataFrame:
    """Return ``word`` and ``n``: how often each run of Latin letters occurs, with A to Z in lower case."""
    pattern = re.compile(f"{LETTERS}{{{min_letters},}}")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(counts: Counter[str]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        counts: Counter[str] = Counter()
        for batch in text_slices(batches, "text"):
            for text in texts_of(batch, "text"):
                for part in _PART.finditer(text):
                    counts.update(pattern.findall(part.group().encode().lower().decode()))
            if len(counts) > _HELD_WORDS:
                yield batch_of(counts)
                counts.clear()
        yield batch_of(counts)

    found = docs.select(F.col(text_column).alias("text")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _rotations(words: DataFrame) -> DataFrame:
    """All beginnings at which words meet: ``start``, the letter that it lacks (or none), and the word's ``n``.

    Of equal neighbouring letters only the first is ``leading``: lacking any of them leaves the same word.
    """
    at = words.select("word", "n", F.explode(F.sequence(F.lit(1), F.length("word") + 1)).alias("i"))
    head, letter, rest = F.substring("word", F.lit(1), F.col("i") - 1), F.substring("word", F.col("i"), F.lit(1)), \
        F.substring("word", F.col("i") + 1, F.length("word"))
    leading = (F.col("i") == 1) | (letter != F.substring("word", F.col("i") - 1, F.lit(1)))
    whole = F.struct(F.concat(letter, rest, F.lit(END), head).alias("start"), F.lit("").alias("letter"), F.lit(False).alias("leading"))
    lacking = F.struct(F.concat(rest, F.lit(END), head).alias("start"), letter.alias("letter"), leading.alias("leading"))
    return at.select("n", F.inline(F.array(whole, F.when(letter != "", lacking)))).where("start IS NOT NULL")


def _near(rows: pa.Table, group: np.ndarray) -> pa.Table:
    """For each row that meets near words in its group: their number, and the most frequent of them."""
    order = pc.sort_indices(rows.append_column("group", pa.array(group)), [("group", "ascending"), ("n", "descending"), ("letter", "ascending")])
    rows, group = rows.take(order), group[order.to_numpy()]
    whole = pc.equal(rows.column("letter"), "").to_numpy()
    leading = rows.column("leading").to_numpy()
    n_groups = int(group[-1]) + 1

    def first_two(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of chosen rows in each group, and the first and second of them."""
        at = np.flatnonzero(chosen)
        count = np.bincount(group[at], minlength=n_groups)
        start = np.minimum(np.cumsum(count) - count, max(len(at) - 1, 0))
        return count, at[start] if len(at) else start, at[np.minimum(start + 1, len(at) - 1)] if len(at) else start

    lacking, best, second = first_two(~whole)
    longer, best_longer, _ = first_two(leading)
    shorter, word, _ = first_two(whole)
    replaced = np.flatnonzero(~whole & (lacking[group] > 1))
    inserted = np.flatnonzero(leading & (shorter[group] > 0))
    deleted = np.flatnonzero(whole & (longer[group] > 0))
    g = group[replaced]
    near = np.concatenate([np.where(best[g] == replaced, second[g], best[g]), word[group[inserted]], best_longer[group[deleted]]])
    count = np.concatenate([lacking[g] - 1, np.ones(len(inserted), dtype=np.int64), longer[group[deleted]]])
    found, near = rows.take(np.concatenate([replaced, inserted, deleted])), rows.take(near)
    return pa.table({"start": found.column("start"), "letter": found.column("letter"), "n_near": pa.array(count, pa.int64()),
                     "near_letter": near.column("letter"), "near_n": near.column("n")})


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through sorted rotations group by group."""
    held: list[pa.RecordBatch] = []  # the last group may go on in the next batch
    for batch in chain(batches, [None]):
        held = [b for b in (*held, batch) if b is not None and b.num_rows]
        if not held:
            continue
        rows = pa.Table.from_batches(held).combine_chunks()
        start = rows.column("start").chunk(0)
        new = np.concatenate([[True], pc.not_equal(start.slice(1), start.slice(0, len(start) - 1)).to_numpy(zero_copy_only=False)])
        end = len(rows) if batch is None else int(np.flatnonzero(new)[-1])
        held = rows.slice(end).to_batches()
        group = np.cumsum(new[:end]) - 1
        together = np.flatnonzero(np.bincount(group)[group] > 1) if end else []
        if len(together):
            yield from _near(rows.take(together), np.unique(group[together], return_inverse=True)[1]).to_batches()


def near_words(words: DataFrame) -> DataFrame:
    """Return ``word``, ``n_near`` and the most frequent near word, ``near``, with its ``near_n``, for words that have any.

    ``words`` holds distinct words without spaces, and how often each occurs, ``n``.  Of equally frequent words the
    smallest in code-point order is taken.
    """
    found = _rotations(words).repartition("start").sortWithinPartitions("start") \
        .mapInArrow(_scan, "start string, letter string, n_near long, near_letter string, near_n long")
    head, rest = F.substring_index("start", END, -1), F.substring_index("start", END, 1)
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.concat(head, "near_letter", rest).alias("word")))
    return found.groupBy(F.concat(head, "letter", rest).alias("word")).agg(F.sum("n_near").alias("n_near"), best.alias("best")) \
        .select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.n")).alias("near_n"))


def _roots(tables: StoredTables, forms: DataFrame) -> DataFrame:
    """Follow forms to the last; each round doubles the steps taken, and forms grow too fast for many."""
    roots = tables.save(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        longer = tables.save(longer)
        tables.drop(roots)
        roots = longer.drop("moved")
        roots.stored_at = longer.stored_at
        if longer.where("moved").isEmpty():
            return roots


def group_spellings(docs: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10, text_column: str = "text") -> DataFrame:
    """Return all words of at least ``min_letters`` letters and ``min_count`` occurrences with their spelling groups.

    Columns: ``word``, ``form`` (its near word of largest count, if that is at least ``ratio`` times its own, else
    null), ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    tables = StoredTables(docs.sparkSession, "spelling")
    words = tables.save(count_words(docs, min_letters, text_column).where(F.col("n") >= min_count))
    is_form = F.col("near_n") >= ratio * F.col("n")
    forms = tables.save(words.join(near_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n")))
    roots = _roots(tables, forms.where("form IS NOT NULL"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
