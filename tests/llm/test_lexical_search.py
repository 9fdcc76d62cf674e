"""Ranked search finds what scoring every document against every search text finds."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from pitstop.llm import lexical_search
from pitstop.llm.lexical_search import rank_documents
from tests.llm.cases import documents, invented_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> Counter[str]:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda c: c.group().lower(), text or "")))


def _every_score(docs: dict[int, str | None], items: list[tuple[int, str | None]], top: int) -> list[tuple[int, int, int, int]]:
    terms = {i: t for i, text in docs.items() if (t := _terms(text))}
    total = sum(t.total() for t in terms.values())
    holding = Counter(t for found in terms.values() for t in found)
    weight = {t: math.floor(1000 * math.log((2 * len(terms) + 2) / (2 * n + 1))) for t, n in holding.items()}
    out = []
    for item, text in items:
        scores = []
        for doc, found in terms.items():
            m = 75 + 25 * found.total() * len(terms) // total
            score = sum(n * weight[t] * (10**9 * found[t] // (1000 * found[t] + 12 * m)) for t, n in _terms(text).items() if t in found)
            scores += [(-score, doc)] if score else []
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_terms", [lexical_search.BLOCK_TERMS, 50])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, block_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    docs = documents(spark, invented_texts())
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    items = [(i, t) for i, t in enumerate(invented_texts(4, 12)[:20])] + [(50, None), (51, ""), (52, "nowhere to be found"), (53, "bara BARA bara!")]
    asked = spark.createDataFrame([(i, t, "x", 1.0) for i, t in items], "item_id long, text string, id string, score double")
    found = sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in rank_documents(docs, asked, 7).collect())
    assert found == _every_score(texts, items, 7)


def test_repeated_rows_are_ranked_each_by_itself(spark):
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (None, "red fox"), (2, "blue")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "fox"), ("a", "fox")], "item_id string, text string")
    found = sorted((r.item_id, r["rank"], str(r.doc_id)) for r in rank_documents(docs, items).collect())
    assert found == [("a", 1, "1"), ("a", 1, "1"), ("a", 2, "1"), ("a", 2, "1"), ("a", 3, "None"), ("a", 3, "None")]


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "x")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert rank_documents(docs, none).collect() == []
    assert rank_documents(docs.limit(0), spark.createDataFrame([(1, "x")], none.schema)).collect() == []
