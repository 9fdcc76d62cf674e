"""Toxicity scores agree with labels that the model has not seen, and its gradients with finite differences."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from pitstop.llm import queries, toxicity
from pitstop.llm.toxicity import RecurrentModel, fit_toxicity_model, read_words, score_toxicity, train_recurrent, windows_of
from tests.llm.cases import documents, invented_texts

SCALE = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_held_out_documents_are_judged_as_labelled(spark):
    labels = spark.read.parquet(f"{SCALE}/labels.parquet").where("toxic IS NOT NULL")
    found = queries.document_toxicity(spark, SCALE).where("held_out").join(labels, "doc_id")
    right = dict(found.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double"))).collect())
    assert right[0] >= 0.98 and right[1] >= 0.85  # some labels have no ground in the text


def test_one_passage_decides_however_long_the_text_is():
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(300)]  # made up for the test
    labels = rng.integers(0, 2, 400)
    texts = [" ".join(rng.choice(words, 150)) + (" grumblefoot" if k else "") for k in labels]
    model = train_recurrent(texts, labels.astype(float), steps=80)
    clean = " ".join(rng.choice(words, 60_000))
    middle = len(clean) // 2
    assert model.score([clean])[0] < 0.5 < model.score([clean[:middle] + " grumblefoot " + clean[middle:]])[0]


def test_gradients_equal_finite_differences():
    model, labels = RecurrentModel(1), np.array([1.0, 0, 0, 1])
    model.weights = {k: v.astype(np.float64) * 3 for k, v in model.weights.items()}
    vocabulary, number, n_words = read_words(["one two three " * 20, "four five", "", "six seven " * 9])
    windows, first = windows_of(number, n_words, len(vocabulary.words))

    def loss() -> float:
        logit = np.logaddexp.reduceat(model._read(model._word_inputs(vocabulary)[1], windows)["logit"].astype(float), first)
        return float(np.mean(np.logaddexp(0, logit) - labels * logit))

    for name, gradient in model.gradients(vocabulary, windows, first, labels).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before, losses = model.weights[name][at], []
        for change in (-1e-2, 1e-2):
            model.weights[name][at] = before + change
            losses.append(loss())
        model.weights[name][at] = before
        assert np.isclose((losses[1] - losses[0]) / 2e-2, gradient[at], rtol=0.02, atol=1e-5), name


def test_odd_texts_have_a_score_of_their_own_and_columns_stay(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_CHARACTERS", 500)
    docs = documents(spark, [*invented_texts(), "語" * 5000, "!" * 500])
    ids = [r.doc_id for r in docs.select("doc_id").collect()]
    labels = spark.createDataFrame([(i, i % 2) for i in ids[:40]] + [(ids[0], None), (None, 1)], "doc_id long, toxic int")
    model = fit_toxicity_model(docs, labels)
    found = score_toxicity(docs, model).collect()
    assert len(found) == len(ids) and all(r.score == f"score{r.doc_id}" for r in found)
    for r in found:
        assert 0 <= r.toxicity_score <= 1 and np.isclose(r.toxicity_score, model.score([r.text or ""])[0], atol=1e-4)


def test_one_kind_of_label_decides_nothing(spark):
    docs = documents(spark, ["a text", None])
    model = fit_toxicity_model(docs, spark.createDataFrame([(0, 1)], "doc_id long, toxic int"))
    assert {r.toxicity_score for r in score_toxicity(docs, model).collect()} == {0.5}
    assert score_toxicity(docs.limit(0), model).count() == 0
    assert fit_toxicity_model(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int")).score(["x"])[0] == 0.5
