"""Model training takes its features from order versions that were resolved once."""

from __future__ import annotations

import pytest

from pitstop.plans import models
from tests.conftest import data_dir


@pytest.mark.parametrize("job", ["fraud_model_training", "credit_default_model_training"])
def test_training_reads_stored_order_versions(spark, monkeypatch, job):
    monkeypatch.setattr(models, "train_and_score", lambda spark, training, *_, **__: training)
    files = getattr(models, job)(spark, data_dir("sf0.001")).inputFiles()
    assert any("order_versions" in f for f in files) and not any("fact_orders" in f for f in files)
