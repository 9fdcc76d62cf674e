"""Spelling groups equal those found by comparing all words with each other."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from pitstop.llm.spelling import count_words, group_spellings
from tests.llm.cases import documents, invented_texts


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _compare_all(texts: list[str | None], letters: int, ratio: int) -> set[tuple]:
    found = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda c: c.group().lower(), t or "")))
    n = {w: k for w, k in found.items() if len(w) >= letters and k > 1}
    near = {w: [v for v in n if _one_edit(v, w)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def _misspelled(seed: int) -> list[str | None]:
    """Words at very different frequencies, with a letter more, less or other, and runs of equal letters (made up for the test)."""
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list("abéÉ"), k)) for k in rng.integers(3, 7, 60)] + ["aaaa", "aaaaa", "aaaaaa", "aabaa", "abbba"]
    often = rng.permutation([2 ** (i % 10) for i in range(len(words))])
    chain = ["qqaa"] * 2 + ["qqab"] * 10 + ["qqbb"] * 60  # a form that has a form of its own
    text = rng.permutation([*np.repeat(words, often), *chain]).tolist()
    return [" ".join(text[i:i + 200]) for i in range(0, len(text), 200)]


def test_groups_equal_comparing_all_words(spark):
    for seed in range(3):
        texts = _misspelled(seed) + invented_texts(seed)
        found = group_spellings(documents(spark, texts), min_letters=4, ratio=4).collect()
        expected = _compare_all(texts, 4, 4)
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected
        assert ("qqaa", "qqab", "qqbb", 2, 1, 10) in expected


def test_words_end_where_letters_do_and_long_texts_are_read_whole(spark):
    docs = spark.createDataFrame([("Straße-straße STRAßE",), ("ab" * 700_000 + " straße " * 200_000,), (None,), ("",)], "text string")
    assert {r.word: r.n for r in count_words(docs, 6).where("length(word) < 100").collect()} == {"straße": 200_003}


def test_empty_table(spark):
    assert group_spellings(spark.createDataFrame([], "text string")).collect() == []
