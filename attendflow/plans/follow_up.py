"""Check of the scores given to visits still to come, once the next delivery tells how they went."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attendflow.functions.dates import stamp_date
from attendflow.operators import clean, features, metrics, models
from attendflow.plans.training import load_models
from attendflow.schema import APPOINTMENTS, KEY, Preset
from attendflow.sources.tables import materialize


def score_follow_up(
    spark: SparkSession, lines: DataFrame, deliveries: DataFrame, models_dir: str, out_dir: str, preset: Preset = APPOINTMENTS
) -> DataFrame:
    """Per delivery with a next one and saved model: visits scored, what became of them, and both areas.

    Every visit after the day its delivery was received is scored and the scores
    are stored under the new folder ``out_dir`` before any outcome is looked up.
    A visit is settled if the next delivery has it with a date before its own
    receipt; it is absent if that delivery does not have it. Areas are NULL
    unless the settled visits have both outcomes.
    """
    arrival = Window.partitionBy().orderBy("received_at", "delivery_id")  # the log has one row per delivery
    received = F.to_date(F.to_utc_timestamp("received_at", F.current_timezone()))
    log = deliveries.select("delivery_id", received.alias("received"), F.lead("delivery_id").over(arrival).alias("next_id"))
    visits = materialize(
        clean.clean_lines(lines, ("delivery_id",), preset, carry=["appointment_day"])
        .where(F.col(KEY).isNotNull())
        .withColumn("visit_date", stamp_date("appointment_day"))
        .join(log, "delivery_id")
    )
    to_come = visits.where(F.col("next_id").isNotNull() & (F.col("visit_date") > F.col("received")))
    due = features.usable_rows(to_come, preset.features)
    loaded = load_models(models_dir)
    keep = ["delivery_id", "next_id", KEY]
    scores = models.score_each(loaded, due, keep).drop("probability")
    scores.write.parquet(f"{out_dir}/scores")

    outcomes = visits.select(
        F.col("delivery_id").alias("next_id"),
        KEY,
        "label",
        F.coalesce(F.col("visit_date") < F.col("received"), F.lit(False)).alias("settled"),
    )
    stored = spark.read.schema(scores.schema).parquet(f"{out_dir}/scores")
    followed = materialize(stored.join(outcomes, ["next_id", KEY], "left"))
    by = ["delivery_id", "model"]
    counts = followed.groupBy(*by).agg(
        F.count("*").alias("scored"),
        F.count_if(F.col("settled").isNull()).alias("absent"),
        F.count_if("settled").alias("settled"),
        F.count_if(F.col("settled") & (F.col("label") == 1)).alias("missed"),
    )
    areas = metrics.auc_table(followed.where("settled"), by=by)
    names = F.explode(F.array(*map(F.lit, loaded))).alias("model")
    return (
        log.where(F.col("next_id").isNotNull())
        .select("delivery_id", names)
        .join(counts, by, "left")
        .join(areas, by, "left")
        .select(
            *by,
            *(F.coalesce(c, F.lit(0)).alias(c) for c in ("scored", "absent", "settled", "missed")),
            "auc_roc",
            F.when(F.col("auc_roc").isNotNull(), F.col("auc_pr")).alias("auc_pr"),
        )
    )
