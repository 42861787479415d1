"""A daily call list: visits still to come, those most likely to be missed first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attendflow.functions.dates import stamp_date
from attendflow.operators import clean, metrics, models
from attendflow.operators.ranking import with_rank
from attendflow.plans.training import load_models, read_predictions
from attendflow.schema import APPOINTMENTS, KEY, Preset


def chosen_model(spark: SparkSession, models_dir: str) -> str:
    """Name of the saved model with the highest area under the ROC curve on held-out rows."""
    return metrics.best_model(metrics.model_comparison(read_predictions(spark, models_dir))).first()["best_model"]


def reminder_call_list(
    spark: SparkSession, lines: DataFrame, received_at: DataFrame, models_dir: str, preset: Preset = APPOINTMENTS
) -> DataFrame:
    """Every visit of one delivery that lies after the day it was received, ranked within its day.

    ``lines`` are the raw lines of the delivery and ``received_at`` a table
    with its row of the delivery log. The best saved model scores all visits;
    one that lacks a feature has no ``p_miss`` and comes last in its day.
    """
    cleaned = clean.clean_lines(lines, ("delivery_id",), preset, carry=["appointment_day"])
    received = F.to_date(F.to_utc_timestamp("received_at", F.current_timezone()))
    log = received_at.select("delivery_id", received.alias("received"))
    visits = (
        cleaned.where(F.col(KEY).isNotNull())
        .withColumn("visit_date", stamp_date("appointment_day"))
        .join(log, "delivery_id")
        .where(F.col("visit_date") > F.col("received"))
    )
    complete = F.lit(True)
    for feature in preset.features:
        complete &= F.col(feature).isNotNull()
    # Incomplete rows pass through the model with zeros, and lose their score afterwards.
    filled = visits.withColumn("complete", complete).fillna(0, list(preset.features))
    name = chosen_model(spark, models_dir)
    keep = ["visit_date", KEY, "complete"]
    scored = models.miss_probability(models.score(load_models(models_dir, [name])[name], filled, name, keep), keep)
    listed = scored.select("visit_date", KEY, "model", F.when(F.col("complete"), F.col("p_miss")).alias("p_miss"))
    ranked = with_rank(listed, "visit_date", [F.col("p_miss").desc_nulls_last(), F.col(KEY)], "call_rank")
    return ranked.select("visit_date", KEY, "model", "p_miss", F.col("call_rank").cast("int").alias("call_rank"))
