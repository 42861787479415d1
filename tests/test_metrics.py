"""Metrics on fixed scores, checked against hand values and MLlib."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors

from attendflow.operators import metrics

LABELS = [1, 0, 1, 0, 0, 1, 0, 0]
SCORES = [0.9, 0.8, 0.7, 0.7, 0.4, 0.3, 0.2, 0.1]


def predictions(spark, rows):
    """rows: (model, label, score, prediction)."""
    data = [(m, 1000 + i, lab, float(pred), [1 - s, s], [-s, s]) for i, (m, lab, s, pred) in enumerate(rows)]
    return spark.createDataFrame(
        data,
        "model string, appointment_id bigint, label int, prediction double, "
        "probability array<double>, raw_prediction array<double>",
    )


def fixed(spark, always_zero=False):
    rows = []
    for lab, s in zip(LABELS, SCORES):
        rows.append(("A", lab, s, 0.0 if always_zero else (1.0 if s > 0.5 else 0.0)))
    return predictions(spark, rows)


def one(df, col):
    return df.collect()[0][col]


def test_fixed_scores_threshold_metrics(spark):
    t = metrics.threshold_metrics(metrics.confusion_counts(fixed(spark))).collect()[0]
    assert (t["tn"], t["fp"], t["fn"], t["tp"]) == (3, 2, 1, 2)
    assert t["accuracy"] == pytest.approx(0.625)
    assert t["weighted_precision"] == pytest.approx(0.65625)
    assert t["weighted_recall"] == pytest.approx(0.625)
    assert t["weighted_f1"] == pytest.approx(0.630952, abs=1e-6)


def test_always_zero_predictions(spark):
    t = metrics.threshold_metrics(metrics.confusion_counts(fixed(spark, True))).collect()[0]
    assert (t["tn"], t["fp"], t["fn"], t["tp"]) == (5, 0, 3, 0)
    assert t["weighted_precision"] == pytest.approx(0.390625)
    assert t["weighted_f1"] == pytest.approx(0.480769, abs=1e-6)


def test_fixed_scores_areas(spark):
    areas = metrics.auc_table(fixed(spark)).collect()[0]
    assert areas["auc_roc"] == pytest.approx(0.7)
    assert areas["auc_pr"] == pytest.approx(0.65)


def test_confusion_matrix_has_four_cells_with_zeros(spark):
    cells = metrics.confusion_matrix(fixed(spark, True)).collect()
    assert sorted((r["label"], r["predicted"], r["row_count"]) for r in cells) == [
        (0, 0, 5), (0, 1, 0), (1, 0, 3), (1, 1, 0)
    ]


def test_one_label_gives_null_areas(spark):
    df = predictions(spark, [("A", 0, 0.3, 0.0), ("A", 0, 0.6, 1.0)])
    areas = metrics.auc_table(df).collect()[0]
    assert areas["auc_roc"] is None and areas["auc_pr"] is None


def test_exact_areas_equal_mllib_without_bins(spark):
    rng = random.Random(7)
    rows = []
    for m in ("A", "B"):
        for _ in range(3000):
            lab = 1 if rng.random() < 0.2 else 0
            s = round(rng.gauss(0.3 * lab, 1.0), 3)  # rounding makes ties
            rows.append((m, lab, s, 1.0 if s > 0 else 0.0))
    df = predictions(spark, rows)
    ours = {r["model"]: r for r in metrics.auc_table(df, rows_per_bucket=40).collect()}
    for m in ("A", "B"):
        data = [(Vectors.dense([-s, s]), float(lab)) for mm, lab, s, _ in rows if mm == m]
        mdf = spark.createDataFrame(data, ["rawPrediction", "label"])
        for metric, col in (("areaUnderROC", "auc_roc"), ("areaUnderPR", "auc_pr")):
            ev = BinaryClassificationEvaluator(metricName=metric, numBins=0)
            assert ours[m][col] == pytest.approx(ev.evaluate(mdf), abs=1e-9)


def test_binned_areas_close_to_exact(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(20000):
        lab = 1 if rng.random() < 0.25 else 0
        s = rng.gauss(0.5 * lab, 1.0)
        rows.append(("A", lab, s, 1.0 if s > 0 else 0.0))
    df = predictions(spark, rows)
    exact = metrics.auc_table(df).collect()[0]
    binned = metrics.binned_auc(df, num_bins=1000).collect()[0]
    assert binned["auc_roc"] == pytest.approx(exact["auc_roc"], abs=0.005)
    assert binned["auc_pr"] == pytest.approx(exact["auc_pr"], abs=0.01)


def test_binned_is_exact_with_few_scores(spark):
    exact = metrics.auc_table(fixed(spark)).collect()[0]
    binned = metrics.binned_auc(fixed(spark), num_bins=1000).collect()[0]
    assert binned["auc_roc"] == pytest.approx(exact["auc_roc"], abs=1e-12)
    assert binned["auc_pr"] == pytest.approx(exact["auc_pr"], abs=1e-12)


def test_curves_are_monotone_and_end_at_one(spark):
    points = metrics.score_points(metrics.scored_rows(fixed(spark)), rows_per_bucket=2, min_buckets=2)
    roc = sorted(metrics.roc_curve(points).collect(), key=lambda r: -r["threshold"])
    assert [r["tpr"] for r in roc] == sorted(r["tpr"] for r in roc)
    assert [r["fpr"] for r in roc] == sorted(r["fpr"] for r in roc)
    assert roc[-1]["tpr"] == 1.0 and roc[-1]["fpr"] == 1.0
    pr = sorted(metrics.pr_curve(points).collect(), key=lambda r: -r["threshold"])
    assert pr[-1]["precision"] == pytest.approx(3 / 8)


def test_best_model_ties_follow_model_order(spark):
    rows = []
    for m in ("GBT", "Random Forest", "Logistic Regression"):
        for lab, s in zip(LABELS, SCORES):
            rows.append((m, lab, s, 1.0 if s > 0.5 else 0.0))
    comparison = metrics.model_comparison(predictions(spark, rows))
    best = metrics.best_model(comparison).collect()[0]
    assert best["best_model"] == "Logistic Regression"
    assert best["worst_model"] == "Logistic Regression"
    assert best["auc_gap"] == 0.0
    ranks = {r["model"]: r["rank_auc"] for r in metrics.evaluate_models(predictions(spark, rows)).collect()}
    assert ranks == {"Logistic Regression": 1, "Random Forest": 2, "GBT": 3}


def test_positive_class_metrics(spark):
    r = metrics.positive_class_metrics(fixed(spark)).collect()[0]
    assert r["precision_miss"] == pytest.approx(0.5)
    assert r["recall_miss"] == pytest.approx(2 / 3)
    assert r["f1_miss"] == pytest.approx(4 / 7)
    z = metrics.positive_class_metrics(fixed(spark, True)).collect()[0]
    assert z["precision_miss"] is None and z["f1_miss"] == 0.0
