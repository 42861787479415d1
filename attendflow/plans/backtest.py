"""Backtest: train on all earlier runs, score the next one, for every run.

This measures the models as they are used, on appointments that arrive after
training. Runs are independent, so a few are trained at the same time to keep
the cluster busy during the many short jobs of model fitting.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attendflow.operators import features, metrics, models
from attendflow.plans.training import MOST_SINGLE_ROWS, ROW_IDENTITY, TrainingSet, pipelines, spread_rows
from attendflow.schema import APPOINTMENTS, KEY, Preset

SCORE_SCHEMA = f"model string, {KEY} bigint, label int, prediction double, raw_prediction array<double>, run_id int"


def _score_run(
    earlier: DataFrame, fresh: DataFrame, run_id: int, specs: dict[str, Pipeline], scores: str, preset: Preset
) -> None:
    """Train every model on ``earlier`` rows and store the scores of ``fresh`` ones."""
    weights = features.class_weights(earlier).select("label", models.WEIGHT)
    weighted = earlier.join(F.broadcast(weights), "label")
    if weighted.count() <= MOST_SINGLE_ROWS:  # more are merged, wherever they lie
        weighted = spread_rows(weighted)
    train = TrainingSet(weighted, preset.features)
    try:
        for number, (name, pipeline) in enumerate(specs.items()):
            scored = models.score(train.fit(pipeline), fresh, name, [KEY, "label"]).drop("probability")
            scored.write.parquet(f"{scores}/run_id={run_id}/spec={number}")
    finally:
        train.unpersist()


def backtest_by_run(
    spark: SparkSession,
    history: DataFrame,
    out_dir: str,
    preset: Preset = APPOINTMENTS,
    specs: dict[str, Pipeline] | None = None,
    runs_at_once: int = 4,
) -> DataFrame:
    """Per run after the first and model: rows used, missed visits and both areas.

    Training rows are all usable rows of earlier runs; test rows are those of
    the run whose appointment no earlier run knows. Areas are NULL if either
    side lacks a label. Scores are stored under the new folder ``out_dir``.
    """
    specs = specs or pipelines(preset)
    columns = dict.fromkeys([KEY, "label", *preset.features, *ROW_IDENTITY])
    rows = features.usable_rows(history, preset.features).select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    first = rows.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min("run_id").alias("first_run"))
    try:
        # A row is new if its appointment has no row in an earlier run.
        flagged = rows.join(first, KEY, "left").where(F.col(KEY).isNull() | (F.col("first_run") == F.col("run_id")))
        fresh = flagged.drop("first_run").persist(StorageLevel.MEMORY_AND_DISK)
        missed = F.sum("label")
        per_run = {r.run_id: r for r in rows.groupBy("run_id").agg(F.count("*").alias("n"), missed.alias("missed")).collect()}
        new = {r.run_id: r for r in fresh.groupBy("run_id").agg(F.count("*").alias("n"), missed.alias("missed")).collect()}
        counts, due = [], []
        for run_id in sorted(per_run)[1:]:
            before = [r for r in per_run.values() if r.run_id < run_id]
            n, misses = sum(r.n for r in before), sum(r.missed for r in before)
            tested = new.get(run_id)
            counts.append((run_id, n, tested.n if tested else 0, tested.missed if tested else 0))
            if 0 < misses < n and tested and 0 < tested.missed < tested.n:
                due.append(run_id)

        def score(run_id: int) -> None:
            own = fresh.where(F.col("run_id") == run_id)
            _score_run(rows.where(F.col("run_id") < run_id), own, run_id, specs, f"{out_dir}/scores", preset)

        if due:
            with ThreadPool(min(runs_at_once, len(due))) as pool:
                list(pool.imap_unordered(inheritable_thread_target(spark)(score), due))
        fresh.unpersist()
    finally:
        rows.unpersist()

    table = spark.createDataFrame(counts, "run_id int, train_rows bigint, test_rows bigint, missed_rows bigint")
    names = spark.createDataFrame([(name,) for name in specs], "model string")
    result = table.crossJoin(F.broadcast(names))  # one row per run and model
    if not due:
        return result.select("run_id", "model", "train_rows", "test_rows", "missed_rows", *(F.lit(None).cast("double").alias(c) for c in ("auc_roc", "auc_pr")))
    scores = spark.read.schema(SCORE_SCHEMA).parquet(f"{out_dir}/scores")
    # One curve per run and model.
    curve = F.concat_ws(":", "run_id", "model")
    areas = metrics.auc_table(scores.withColumn("model", curve)).withColumnRenamed("model", "curve")
    return result.join(areas, curve == F.col("curve"), "left").select(
        "run_id", "model", "train_rows", "test_rows", "missed_rows", "auc_roc", "auc_pr"
    )
