"""The evaluation plan stores the ranked table and the best-model report."""

from __future__ import annotations

import os

from attendflow.operators import metrics
from attendflow.plans import evaluation
from attendflow.sources.tables import read_table
from tests.conftest import data_root


def test_reports_are_stored_and_consistent(spark, scratch_dir):
    predictions = read_table(spark, os.path.join(data_root(), "sf0.001"), "predictions")
    out = os.path.join(scratch_dir, "evaluation")
    table = {r["model"]: r for r in evaluation.evaluate_and_report(spark, predictions, out).collect()}
    expected = {r["model"]: r for r in metrics.evaluate_models(predictions).collect()}
    assert table == expected
    best = spark.read.parquet(os.path.join(out, "best_model")).collect()[0]
    top = min(table.values(), key=lambda r: r["rank_auc"])
    bottom = max(table.values(), key=lambda r: r["rank_auc"])
    assert best["best_model"] == top["model"]
    assert best["auc_gap"] == top["auc_roc"] - bottom["auc_roc"]
