"""Removal of repeated words and bytes, compared with a look at every window."""

from __future__ import annotations

from collections import Counter

import pytest

from pitstop.llm import shared_windows
from pitstop.llm.substring_dedup import remove_repeated_words
from pitstop.llm.suffix_dedup import remove_earlier_strings, suffix_array
from tests.llm.cases import documents, invented_texts, words_of

WINDOW = 12


def repeated_words_removed(rows: list[tuple[int, str | None]], window: int) -> dict[int, tuple[int, int, str]]:
    words = {i: words_of(t) for i, t in rows}
    seen = Counter(tuple(w[k:k + window]) for w in words.values() for k in range(len(w) - window + 1))
    out = {}
    for i, w in words.items():
        gone = {j for k in range(len(w) - window + 1) if seen[tuple(w[k:k + window])] > 1 for j in range(k, k + window)}
        out[i] = len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()
    return out


def earlier_bytes_removed(rows: list[tuple[int, str | None]], window: int) -> dict[int, tuple[int, int, int, bytes]]:
    out, seen = {}, set()
    for i, t in sorted(rows):
        data = (t or "").encode()
        starts = range(len(data) - window + 1)
        gone = {j for k in starts if data[k:k + window] in seen for j in range(k, k + window)}
        out[i] = len(data), len(gone), sum(j - 1 not in gone for j in gone), bytes(b for j, b in enumerate(data) if j not in gone)
        seen |= {data[k:k + window] for k in starts}
    return out


@pytest.fixture(params=["one block", "many blocks", "crowded minimisers"])
def layout(request, monkeypatch):
    if request.param != "one block":
        monkeypatch.setattr(shared_windows, "BLOCK_BYTES", 6000)
    if request.param == "crowded minimisers":
        monkeypatch.setattr(shared_windows, "CROWDED", 2)


def test_words_match_a_count_of_every_window(spark, layout):
    docs = documents(spark, invented_texts())
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_words(docs, WINDOW).collect()}
    assert found == repeated_words_removed([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], WINDOW)


def test_bytes_match_a_look_at_all_earlier_documents(spark, layout):
    docs = documents(spark, invented_texts(4))
    left = remove_earlier_strings(docs, 50, carry=("row",)).collect()
    found = {r.id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in left}
    assert found == earlier_bytes_removed([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], 50)
    assert all(r.carried.row == f"row{r.id}" for r in left)


def test_every_row_of_an_odd_table_gives_one(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None)], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeated_words(docs, 35).collect()) == [0, 40, 40, 40]
    assert sorted(r.n_removed for r in remove_earlier_strings(docs, 50).collect()) == [0, 0, len(text), len(text)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_words(docs).count() == remove_earlier_strings(docs).count() == 0


@pytest.mark.parametrize("text", [b"", b"a", b"banana", b"a" * 60, b"ab" * 40 + b"a", b"mississippi" * 5, bytes(range(50, 0, -1))])
def test_suffix_array_is_sorted(text):
    values = [b + 1 for b in text] + [0]
    assert suffix_array(values) == sorted(range(len(values)), key=lambda i: values[i:])
