"""Evaluate stored held-out scores and store the reports.

Writes, under a new folder ``out_dir``::

    models/      one row per model: areas, threshold metrics, confusion
                 counts and AUC rank
    best_model/  one row: best and worst model by AUC-ROC, the winner's
                 AUC-PR and F1, and the AUC gap

and returns the per-model table read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attendflow.operators import metrics
from attendflow.sources.tables import materialize


def evaluate_and_report(spark: SparkSession, predictions: DataFrame, out_dir: str) -> DataFrame:
    """Store the per-model evaluation and the best-model report; return the former."""
    table = materialize(metrics.evaluate_models(predictions))
    table.write.mode("errorifexists").parquet(f"{out_dir}/models")
    comparison = table.select(
        "model", "auc_roc", "auc_pr", "weighted_f1", "weighted_precision", "weighted_recall", "accuracy"
    )
    metrics.best_model(comparison).write.mode("errorifexists").parquet(f"{out_dir}/best_model")
    return spark.read.parquet(f"{out_dir}/models")
