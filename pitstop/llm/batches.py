"""Bounded slices of Arrow batches for operators that work in Python tasks."""

from __future__ import annotations

from collections.abc import Container, Iterable, Iterator
from itertools import chain, filterfalse

import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of ``column``, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, n in enumerate(sizes):
            if held + n > limit and i > start:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < batch.num_rows:
            yield batch.slice(start)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a column; null reads as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def unknown(words: Iterable[list[str]], known: Container[str]) -> set[str]:
    """The distinct words of many texts that are not known yet."""
    return set(filterfalse(known.__contains__, chain.from_iterable(words)))
