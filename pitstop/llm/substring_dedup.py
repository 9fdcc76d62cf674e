"""Removal of word sequences that occur more than once in a corpus.

Every word covered by a window of consecutive words that also starts anywhere
else, in the same document or another, is removed.  Windows travel packed: all
consecutive windows that share a minimiser go to its bucket as one string,
where the windows are sorted and counted exactly.

Words are the runs of characters other than ASCII white space and are compared
unchanged.  Null, empty and shorter texts lose nothing.  Each input row gives
one result row; a repeated row is one more occurrence of its words.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitstop.llm.shared_windows import Block, Units, covered_units, windows_of

INNER_WORDS = 7


def _repeated_windows(strings: pa.Table, units: Units) -> list[tuple[int, int, int, int]]:
    """Sort the windows of each minimiser and return the places of those that occur twice or more."""
    texts, blocks = strings.column("text").to_pylist(), strings.column("block").to_pylist()
    places = [np.frombuffer(p, dtype="<i4").reshape(-1, 2).tolist() for p in strings.column("places").to_pylist()]
    groups: dict[int, dict[bytes, list[int]]] = defaultdict(lambda: defaultdict(list))
    for row, minimiser in enumerate(strings.column("minimiser").to_pylist()):
        groups[minimiser][texts[row]].append(row)
    found = []
    for rows_by_text in groups.values():
        windows = []
        for text, rows in rows_by_text.items():
            times = sum(len(places[r]) for r in rows)
            if len(rows_by_text) == 1 and times > 1:  # all windows are repeated with their string
                number = text.count(b" ") + 2 - units.window
                found += [(blocks[r], d, s, number) for r in rows for d, s in places[r]]
            else:
                windows += [(w, i, text, times) for i, w in enumerate(windows_of(text, units))]
        windows.sort()
        for _, same in groupby(windows, key=lambda w: w[0]):
            same = list(same)
            if len(same) > 1 or same[0][3] > 1:
                found += [(blocks[r], d, s + i, 1) for _, i, text, _ in same for r in rows_by_text[text] for d, s in places[r]]
    return found


def _remove_words(block: Block, covered: list[np.ndarray]) -> dict[str, pa.Array]:
    kept = [b" ".join([w for w, c in zip(t.split(b" "), gone.tolist()) if not c]) if gone.any() else t
            for t, gone in zip(block.texts, covered)]
    return {"n_words": pa.array(block.count, pa.int64()),
            "n_removed": pa.array([int(c.sum()) for c in covered], pa.int64()), "kept": pa.array(kept, pa.binary())}


def remove_repeated_words(docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return ``id_column``, ``n_words``, ``n_removed`` and ``kept``, the words left, one space apart."""
    units = Units(window, min(window, INNER_WORDS), words=True)
    return covered_units(docs, units, lambda s: _repeated_windows(s, units), _remove_words,
                         "n_words long, n_removed long, kept binary", id_column, text_column) \
        .selectExpr(f"id AS `{id_column}`", "n_words", "n_removed", "CAST(kept AS STRING) AS kept")
