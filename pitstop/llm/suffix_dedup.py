"""Removal of byte strings that an earlier document holds too, by suffix arrays.

Every byte covered by a string of ``window`` bytes that also starts in a
document with a smaller id is removed.  Strings that may be repeated meet in
the bucket of their minimiser; where different ones meet, their suffixes are
sorted, and suffixes that share their first ``window`` bytes stand together.

The suffix array is built by grouping in linear time.  Suffixes are first
grouped by their longest Lyndon prefix: groups are taken in descending order,
and each moves the nearest earlier suffixes of lower groups, found by
previous-smaller pointers, into groups of their own.  Then the final order
within the groups follows from the order of the suffixes after those prefixes.

Texts are compared as UTF-8 bytes; null and empty texts lose nothing.  Rows
that share an id follow each other in the order of their texts, and a row
without an id comes before all others.  Each input row gives one result row.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitstop.llm.shared_windows import Block, Units, covered_units, string_hashes

INNER_BYTES = 20


def suffix_array(text: list[int]) -> list[int]:
    """Order of the suffixes of ``text``, whose last item must be its only smallest."""
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)  # suffixes, group by group
    place, group, size = [0] * n, [0] * n, [0] * n  # group: where a suffix's group begins; size: by that place
    start = 0
    for i, suffix in enumerate(order):
        if text[suffix] != text[order[start]]:
            start = i
        place[suffix], group[suffix] = i, start
        size[start] += 1
    smaller = [-1] * n  # nearest earlier suffix of a lower group
    end = n
    while end:
        start = group[order[end - 1]]
        pointers: dict[int, int] = {}
        members = order[start:end]
        if len(members) > 1:
            members.sort()
        for suffix in members:
            before = suffix - 1
            while before >= 0 and group[before] >= start:
                before = smaller[before]
            smaller[suffix] = before
            if before >= 0:
                pointers[before] = pointers.get(before, 0) + 1
        end = start
        # Those with most pointers go last; each set forms a new group right after its old one.
        moved: dict[tuple[int, int], list[int]] = {}
        for suffix, times in pointers.items():
            moved.setdefault((-times, group[suffix]), []).append(suffix)
        for (_, old), suffixes in sorted(moved.items()) if len(moved) > 1 else moved.items():
            new = old + size[old]
            for suffix in suffixes:
                new -= 1
                at, other = place[suffix], order[new]
                order[at], order[new] = other, suffix
                place[other], place[suffix] = at, new
            size[old] = new - old
            size[new] = len(suffixes)
            for suffix in suffixes:
                group[suffix] = new
    free, done, order = list(range(n)), [False] * n, [0] * n
    order[0], done[n - 1] = n - 1, True
    for i in range(n):
        suffix = order[i] - 1
        while suffix >= 0 and not done[suffix]:
            start = group[suffix]
            order[free[start]] = suffix
            free[start] += 1
            done[suffix] = True
            suffix = smaller[suffix]
    return order


def _least_documents(least: dict[bytes, int], window: int) -> dict[bytes, np.ndarray]:
    """For each string, the least document that holds each of its windows, by sorting all suffixes."""
    joined, begin = [], {}
    for text in least:
        begin[text] = len(joined)
        joined += [b + 2 for b in text]
        joined.append(1)
    joined.append(0)
    raw = b"\0".join(least) + b"\0\0"
    n_windows = np.zeros(len(joined), dtype=bool)
    owner = np.zeros(len(joined), dtype=np.int64)
    for text, at in begin.items():
        n_windows[at:at + len(text) - window + 1] = True
        owner[at:at + len(text)] = least[text]
    order = np.array(suffix_array(joined))
    order = order[n_windows[order]]
    starts = order.tolist()
    new = np.array([True, *(raw[a:a + window] != raw[b:b + window] for a, b in zip(starts, starts[1:]))])
    first = np.flatnonzero(new)
    found = np.zeros(len(joined), dtype=np.int64)
    found[order] = np.minimum.reduceat(owner[order], first)[np.cumsum(new) - 1]
    return {text: found[at:at + len(text) - window + 1] for text, at in begin.items()}


def _shared_runs(texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows whose hash occurs more than once: string, first window in the joined texts, place after the last."""
    raw, lengths = b"".join(texts), np.array([len(t) for t in texts], dtype=np.int64)
    begin = np.cumsum(lengths) - lengths
    hashes = string_hashes(np.frombuffer(raw + bytes(window + 8), dtype=np.uint8), len(raw), window)
    windows = lengths - window + 1
    before = np.cumsum(windows) - windows
    at = np.arange(int(windows.sum())) + np.repeat(begin - before, windows)
    hashes = hashes[at]
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    again = np.zeros(len(raw) + 2, dtype=np.int8)
    again[at[order[1:][same]] + 1] = again[at[order[:-1][same]] + 1] = 1
    edges = np.flatnonzero(np.diff(again))
    return np.searchsorted(begin, edges[::2], side="right") - 1, edges[::2], edges[1::2]


def _earlier_windows(strings: pa.Table, window: int) -> np.ndarray:
    """Places of the windows that a document with a smaller id holds too.

    A string's first place in a block is that of its least document there.
    Windows whose hash occurs once are held by no other string.  Of the others,
    equal runs are looked up, and suffix arrays compare different runs that meet.
    """
    texts, packed = strings.column("text").to_pylist(), strings.column("places").to_pylist()
    minimiser, block, least = (strings.column(c).to_numpy() for c in ("minimiser", "block", "least"))
    raw, lengths = b"".join(texts), np.array([len(t) for t in texts])
    begin = np.cumsum(lengths) - lengths
    row, start, end = _shared_runs(texts, window)

    numbers: dict[tuple[int, bytes], int] = {}
    run = np.array([numbers.setdefault((m, raw[a:b]), len(numbers)) for m, a, b in
                    zip(minimiser[row].tolist(), start.tolist(), (end + window - 1).tolist())], dtype=np.int64)
    first = np.full(len(numbers), np.iinfo(np.int64).max)
    np.minimum.at(first, run, least[row])
    meeting: dict[int, dict[bytes, int]] = defaultdict(dict)
    runs = list(numbers)
    for i in np.unique(_shared_runs([text for _, text in runs], window)[0]).tolist():
        m, text = runs[i]
        meeting[m][text] = int(first[i])
    by_window = {}
    for m, documents in meeting.items():
        if len(documents) > 1:
            by_window.update({numbers[m, text]: held for text, held in _least_documents(documents, window).items()})

    whole = first[run] < least[row]  # an earlier document holds the whole run
    parts = [np.stack([row, start - begin[row], end - start], axis=1)[whole]]
    different = np.zeros(len(numbers), dtype=bool)
    different[list(by_window)] = True
    for i in np.flatnonzero(different[run] & ~whole).tolist():
        edges = np.flatnonzero(np.diff(np.concatenate([[0], by_window[run[i]] < least[row[i]], [0]])))
        if len(edges):
            parts.append(np.stack([np.full(len(edges) // 2, row[i]), edges[::2] + start[i] - begin[row[i]], edges[1::2] - edges[::2]], axis=1))
    part = np.concatenate(parts)
    part = part[np.argsort(part[:, 0], kind="stable")]

    places = np.frombuffer(b"".join(packed), dtype="<i4").reshape(-1, 2).astype(np.int64)
    n_places = np.array([len(p) // 8 for p in packed])
    of = np.repeat(np.arange(len(texts)), n_places)
    own = places[:, 0] == places[np.cumsum(n_places) - n_places, 0][of]
    copies = np.column_stack([block[of], places, lengths[of] - window + 1])[~own]
    of, places = of[own], places[own]
    low, high = np.searchsorted(part[:, 0], of), np.searchsorted(part[:, 0], of, side="right")
    times = high - low
    held = part[np.arange(int(times.sum())) + np.repeat(low - np.cumsum(times) + times, times)]
    of, places = np.repeat(of, times), np.repeat(places, times, axis=0)
    return np.concatenate([copies, np.column_stack([block[of], places[:, 0], places[:, 1] + held[:, 1], held[:, 2]])])


def _whole_characters(text: bytes, gone: np.ndarray) -> np.ndarray:
    """The marks of ``gone`` on characters of which every byte is marked."""
    starts = np.flatnonzero((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)
    return np.repeat(np.logical_and.reduceat(gone, starts), np.diff(np.append(starts, len(text))))


def _remove_bytes(block: Block, covered: list[np.ndarray], whole_characters: bool) -> dict[str, pa.Array]:
    if whole_characters:
        covered = [_whole_characters(text, gone) if gone.any() else gone for text, gone in zip(block.texts, covered)]
    kept, spans = [], []
    for text, gone in zip(block.texts, covered):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).tolist()
        spans.append(len(edges) // 2)
        kept.append(b"".join([text[a:b] for a, b in zip([0, *edges[1::2]], [*edges[::2], len(text)])]) if edges else text)
    return {"n_bytes": pa.array(block.count, pa.int64()),
            "n_removed": pa.array([int(c.sum()) for c in covered], pa.int64()),
            "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())}


def remove_earlier_strings(docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text",
                           carry: tuple[str, ...] = (), whole_characters: bool = False) -> DataFrame:
    """Return ``id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` (the bytes left) and ``carried``.

    ``kept`` is binary, as a removed string may end within a character.  With
    ``whole_characters``, characters that are repeated only in part stay.
    ``carried`` is a struct with the columns of ``docs`` named in ``carry``.
    """
    units = Units(window, min(window, INNER_BYTES), words=False)
    return covered_units(docs, units, lambda s: _earlier_windows(s, window),
                         lambda block, covered: _remove_bytes(block, covered, whole_characters),
                         "n_bytes long, n_removed long, n_spans long, kept binary", id_column, text_column, carry)
