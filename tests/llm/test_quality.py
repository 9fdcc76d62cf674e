"""Quality scores agree with labels that the model has not seen."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitstop.llm import queries
from pitstop.llm.quality import fit_quality_model, score_quality, train_attention
from tests.llm.cases import documents, invented_texts

SCALE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_held_out_documents_are_judged_as_labelled(spark):
    labels = spark.read.parquet(f"{SCALE}/labels.parquet").where("quality IS NOT NULL")
    found = queries.document_quality(spark, SCALE).where("held_out").join(labels, "doc_id")
    right = found.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double")).alias("share")).collect()
    assert len(right) == 2 and min(r.share for r in right) >= 0.9


def test_odd_texts_have_a_score_and_columns_stay(spark):
    docs = documents(spark, invented_texts())
    ids = [r.doc_id for r in docs.select("doc_id").collect()]
    labels = spark.createDataFrame([(i, i % 2) for i in ids[:40]] + [(ids[0], None), (None, 1)], "doc_id long, quality int")
    found = score_quality(docs, fit_quality_model(docs, labels)).collect()
    assert len(found) == len(ids) and all(0 <= r.quality_score <= 1 and r.score == f"score{r.doc_id}" for r in found)


def test_one_kind_of_label_decides_nothing(spark):
    docs = documents(spark, ["good text", None])
    model = fit_quality_model(docs, spark.createDataFrame([(0, 1)], "doc_id long, quality int"))
    assert {r.quality_score for r in score_quality(docs, model).collect()} == {0.5}
    assert score_quality(docs.limit(0), model).count() == 0


@pytest.mark.parametrize(("letters", "space"), [("abcdefghijklmnopqrstuvwxyz", " "), ("天地人山水火木金土日月星風雨雲雪", "")])
def test_labels_that_depend_on_wording_are_learned(letters, space):
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list(letters), 5)) for _ in range(90)]  # made up for the test
    labels = rng.integers(0, 2, 900)
    texts = [space.join(rng.choice(words[30 * k:30 * k + 60], 80)) for k in labels]
    score = train_attention(texts[:600], labels[:600].astype(float)).score(texts[600:])
    assert ((score > 0.5) == labels[600:]).mean() >= 0.95


def test_scores_do_not_depend_on_the_texts_around():
    texts = [t or "" for t in invented_texts()]
    model = train_attention(texts, np.arange(len(texts)) % 2.0, epochs=2)
    assert np.allclose(model.score(texts), [model.score([t])[0] for t in texts])
