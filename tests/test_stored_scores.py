"""Reports on scores compute features once and read the scores back."""

from __future__ import annotations

import pytest

from pitstop.plans import scoring
from tests.conftest import data_dir


@pytest.mark.parametrize("job", ["model_evaluation_auc", "score_distribution_drift"])
def test_a_report_reads_only_stored_scores(spark, job):
    files = getattr(scoring, job)(spark, data_dir("sf0.001")).inputFiles()
    assert files and all(f"/{job}/scores/" in f for f in files)
