"""Comparisons between groups: how models serve patients, and what reminders change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attendflow.operators.features import usable_rows
from attendflow.operators.history import latest_per_appointment
from attendflow.operators.joins import salted_join
from attendflow.operators.metrics import curve_areas, score_points
from attendflow.schema import FEATURES, KEY
from attendflow.sources.tables import materialize


def metrics_by_patient_group(predictions: DataFrame, history: DataFrame) -> DataFrame:
    """Each model's hits, false alarms and area within every group of patients.

    Groups are the values of gender, welfare, handicap and age (by decade) in the
    latest version of the appointment; NULL is a group of its own and takes
    predictions whose appointment is not in the history. Equal predictions are
    counted before they meet the history.
    """
    values = {
        "gender_encoded": F.col("gender_encoded"),
        "scholarship": F.col("scholarship"),
        "handcap": F.col("handcap"),
        "age": F.floor(F.col("age") / 10) * 10,
    }
    groups = F.array(*[F.struct(F.lit(trait).alias("trait"), value.cast("bigint").alias("value")) for trait, value in values.items()])
    score = F.col("raw_prediction")[1].alias("score")
    counted = predictions.groupBy("model", KEY, "label", "prediction", score).agg(F.count("*").alias("copies"))
    patients = latest_per_appointment(history).select(KEY, *values)
    joined = salted_join(counted, patients, [KEY], "left", spread_by=["model", "score"], null_safe=True)
    rows = materialize(
        joined.select("model", "label", "prediction", "score", "copies", F.explode(groups).alias("group"))
        .groupBy("model", "group", "label", "prediction", "score")
        .agg(F.sum("copies").alias("copies"))
    )

    def copies(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("copies")).otherwise(0))

    by = ["model", "group"]
    counts = rows.groupBy(*by).agg(
        F.sum("copies").alias("row_count"),
        copies("label = 1").alias("missed"),
        F.try_divide(copies("label = 1 AND prediction = 1"), copies("label = 1")).alias("recall_miss"),
        F.try_divide(copies("label = 0 AND prediction = 1"), copies("label = 0")).alias("false_alarm_rate"),
    )
    areas = curve_areas(score_points(rows, by=by, copies=F.col("copies")), by)
    return counts.join(areas, by).select(
        "model", "group.trait", "group.value", "row_count", "missed", "recall_miss", "false_alarm_rate", "auc_roc"
    )


def reminder_effect(history: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Miss rates with and without a reminder, also among otherwise equal appointments.

    Reminders go mostly to long waits, so the plain rates do not compare like
    with like. A reminded appointment is matched if unreminded ones equal it in
    all other features; their miss rate is what it is compared with. One row
    per wait with reminders and one for all waits (``wait_days`` NULL).
    Appointments are counted per combination of features, never paired.
    """
    reminded, missed = F.col("sms_received") == 1, F.col("label") == 1
    latest = usable_rows(latest_per_appointment(history), features).where(F.col("sms_received").isin(0, 1))
    cells = latest.groupBy(*[f for f in features if f != "sms_received"]).agg(
        F.count_if(reminded).alias("reminded"),
        F.count_if(~reminded).alias("unreminded"),
        F.count_if(reminded & missed).alias("reminded_missed"),
        F.count_if(~reminded & missed).alias("unreminded_missed"),
    )
    has_twins = F.col("unreminded") > 0
    twin_misses = F.col("reminded") * F.try_divide("unreminded_missed", "unreminded")
    sums = [
        *(F.sum(c).alias(c) for c in ("reminded", "unreminded", "reminded_missed", "unreminded_missed")),
        F.sum(F.when(has_twins, F.col("reminded"))).alias("matched"),
        F.sum(F.when(has_twins, F.col("reminded_missed"))).alias("matched_missed"),
        F.sum(twin_misses).alias("twin_misses"),
    ]
    by_wait = cells.groupBy("wait_days").agg(*sums).where(F.col("reminded") > 0)
    overall = cells.agg(*sums).select(F.lit(None).cast("int").alias("wait_days"), "*")

    return by_wait.unionByName(overall).select(
        F.col("wait_days").cast("int").alias("wait_days"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("reminded", "unreminded")),
        F.try_divide("reminded_missed", "reminded").alias("reminded_miss_rate"),
        F.try_divide("unreminded_missed", "unreminded").alias("unreminded_miss_rate"),
        F.coalesce("matched", F.lit(0)).alias("matched"),
        F.try_divide("matched_missed", "matched").alias("matched_miss_rate"),
        F.try_divide("twin_misses", "matched").alias("twin_miss_rate"),
    )
