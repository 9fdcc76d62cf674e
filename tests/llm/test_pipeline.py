"""The corpus pipeline keeps clean documents and drops what its stages find."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pitstop.llm.queries import WORD_TOKENIZER
from tests.llm.cases import CLASHING, documents, invented_texts

SCALE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES[:-1]])
def test_stages_return_the_columns_of_documents(spark, stage):
    docs = documents(spark, invented_texts())
    docs = docs.select("doc_id", "text", *CLASHING)
    for rows in (docs, docs.limit(0)):
        out = stage(spark, rows, SCALE)
        assert out.dtypes == docs.dtypes
        assert all(r["row"] == f"row{r.doc_id}" for r in out.collect())


def test_copies_leave_one_document(spark):
    text = " ".join(f"word{i}" for i in range(60))
    other = " ".join(f"other{i}" for i in range(60))
    rows = [(1, text), (2, text), (3, f"{text} more"), (4, other), (5, None), (6, ""), (None, other + " own end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_equal_texts(spark, docs, SCALE).collect()} == {None, 2, 3, 4, 6}
    assert {r.doc_id for r in corpus_pipeline.drop_similar_texts(spark, docs, SCALE).collect()} >= {1, 4, 5, 6}
    assert {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_strings(spark, docs, SCALE).collect()}[4] == ""


def test_cuts_leave_characters_whole(spark):
    passage = " ".join(f"word{i}" for i in range(20))
    # Made up for the test: the replacement character stands in the source text; "ä" and "ö" share their first byte.
    rows = [(1, f"{passage}ä one"), (2, f"a \ufffd b {passage}ö two"), (3, f"語{passage}"), (4, f"誟{passage}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_strings(spark, docs, SCALE).collect()}
    assert found == {1: rows[0][1], 2: "a \ufffd b ö two", 3: "語", 4: "誟"}


def test_packed_pieces_hold_the_tokens_of_their_documents(spark):
    docs = documents(spark, invented_texts())
    ids = defaultdict(list)
    for r in sorted(corpus_pipeline.pack_texts(spark, docs, SCALE).collect(), key=lambda r: (r.doc_id, r.piece)):
        ids[r.doc_id] += np.frombuffer(r.ids, dtype="<u4").tolist()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    assert ids == {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids + [0] for r in docs.collect()}


def test_whole_run_packs_what_is_left(spark):
    packed = corpus_pipeline.run(spark, SCALE)
    assert packed.count() > 0 and packed.agg({"length": "max"}).first()[0] <= 2048
