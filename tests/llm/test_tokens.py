"""Token ids, counts and packing, compared with the tokenizer libraries themselves."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from pitstop.llm import byte_bpe, packing
from pitstop.llm.byte_bpe import PATTERN, MergeReplay, decode_ids, encode_texts, read_ranks
from pitstop.llm.packing import cut_pieces, pack_pieces
from pitstop.llm.token_counts import count_tokens, longest_prefix, tokens_in_prefix
from tests.llm.cases import documents, invented_texts

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
# Made up for the tests: spellings and spaces that tokenizers treat apart.
ODD = ["don't  STOP\n\nit's 3,000.50 €!!", "ΣΑΣ İstanbul ſ ǅ ﬁ", "tabs\tand wide　spaces end ", "🙂🙂 á é 漢字かな",
       "<|startoftext|>hi<|endoftext|>there <|ENDOFTEXT|>", "x" * 3000, "!?" * 500, "  leading", "trailing  ", "\r\n \r\n", "a\x1cb\x1fc"]
# Capitals with accents that have no character of their own, though the small letter may have one.
ACCENTED = ["".join(f"x{chr(c)}{chr(m)}n, " for c in range(65, 91) for m in range(0x300, 0x370)), "H\u0331anukkah <|ENDOFTEXT|>J\u030c"]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, invented_texts(7) + ODD + ACCENTED).select("doc_id", "text", "length", "n", "kept").cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def test_token_counts_equal_the_library(docs, texts):
    library = Tokenizer.from_file(WORD_BPE)
    found = {r.doc_id: r for r in count_tokens(docs, WORD_BPE).collect()}
    assert {i: r.n_tokens for i, r in found.items()} == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}


def test_counts_of_prefixes_need_no_encoding(spark):
    text = "unbelievable stories, retold by 1234 storytellers"
    steps = count_tokens(spark.createDataFrame([(1, text)], "doc_id long, text string"), WORD_BPE).first().steps
    library = Tokenizer.from_file(WORD_BPE)
    exact = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
    assert [tokens_in_prefix(steps, i) for i in range(len(text) + 1)] == exact
    for budget in range(max(exact) + 1):
        assert longest_prefix(steps, budget) == max(i for i, n in enumerate(exact) if n <= budget)


def test_byte_level_ids_equal_the_library_and_decode_to_the_text(docs, texts):
    ranks = {t: i for i, t in enumerate(read_ranks(RANKS)) if t}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in decode_ids(encode_texts(docs, RANKS), RANKS).collect():
        assert r.ids == library.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded).decode() == texts[r.doc_id]


def test_few_remembered_words_give_the_same_ids(monkeypatch):
    texts = [f"word{i} and another{i % 7}" for i in range(60)]
    expected = MergeReplay(RANKS).encode(texts)
    monkeypatch.setattr(byte_bpe, "CACHED_WORDS", 10)
    monkeypatch.setattr(byte_bpe, "CACHED_PAIRS", 10)
    replay = MergeReplay(RANKS)
    assert [replay.encode([t])[0] for t in texts] == expected
    assert len(replay.known) <= 13


def test_short_pieces_merge_as_rows_in_the_order_of_the_library(monkeypatch):
    replay = MergeReplay(RANKS)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=replay.ranks, special_tokens={})
    monkeypatch.setattr(replay, "merge_all", None)  # short pieces do without the index of long ones
    pieces = ["a" * n for n in range(1, 49)] + [x * 4 for x in ("banana", "anna", "nanab", "é漢")] + ["x", " the", "mississippi"]
    for piece, ids in replay.merge([p.encode() for p in pieces]).items():
        assert np.frombuffer(ids, dtype="<i4").tolist() == library.encode_ordinary(piece.decode())


def test_packing_remembers_frequent_words_only(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 10)
    encoder, library = packing._WordIds(WORD_BPE), Tokenizer.from_file(WORD_BPE)
    for i in range(40):
        text = f"often seen word{i} rare{i}"
        ids = np.frombuffer(encoder.encode([text])[0], dtype="<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert len(encoder.known) <= 10 and "often" in encoder.known


def test_packing_places_every_token_once(docs, texts):
    library, capacity = Tokenizer.from_file(WORD_BPE), 256
    rows = pack_pieces(cut_pieces(docs, WORD_BPE, capacity), capacity).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) == r.piece * capacity and r.length == len(r.ids) // 4
        ids[r.doc_id] += np.frombuffer(r.ids, dtype="<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    assert ids == {i: library.encode(t, add_special_tokens=False).ids + [0] for i, t in texts.items()}
    for placed in sequences.values():
        placed.sort()
        assert [o for o, _ in placed] == [sum(n for _, n in placed[:k]) for k in range(len(placed))]
        assert sum(n for _, n in placed) <= capacity
    least = -(-sum(r.length for r in rows) // capacity)
    assert len(sequences) <= 1.05 * least + 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(docs, WORD_BPE).count() == decode_ids(encode_texts(docs, RANKS), RANKS).count() == 0
    assert pack_pieces(cut_pieces(docs, WORD_BPE)).count() == 0
