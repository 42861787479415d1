"""Data-quality profiles and summaries of deliveries and of the history."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attendflow.functions.dates import stamp_ok, wait_days_raw
from attendflow.operators.clean import age_ok, clean_lines
from attendflow.schema import APPOINTMENTS, FEATURES, KEY, Preset



def _is_not(c: str, *values: str) -> Column:
    col = F.col(c)
    return ~(col.isNotNull() & col.isin(*values))


def batch_quality_report(batched: DataFrame, preset: Preset = APPOINTMENTS) -> DataFrame:
    """Per delivery and batch: counts of lines failing each check, before cleaning."""
    flags = {
        "null_keys": F.col(KEY).isNull(),
        "bad_age": ~age_ok(preset),
        "bad_dates": ~stamp_ok("scheduled_day") | ~stamp_ok("appointment_day"),
        "null_dates": F.col("scheduled_day").isNull() | F.col("appointment_day").isNull(),
        "negative_waits": F.coalesce(wait_days_raw("scheduled_day", "appointment_day") < 0, F.lit(False)),
        "odd_gender": _is_not("gender", "F", "M"),
        "odd_outcome": _is_not("no_show", "Yes", "No"),
    }
    per_key = batched.groupBy("delivery_id", "batch_no", KEY).agg(
        F.count("*").alias("_n"), *[F.count_if(expr).alias(name) for name, expr in flags.items()]
    )
    return per_key.groupBy("delivery_id", "batch_no").agg(
        F.sum("_n").alias("line_count"),
        *[F.sum(name).alias(name) for name in flags],
        (F.sum("_n") - F.count("*")).alias("repeated_keys"),
    )


@F.pandas_udf(T.StringType())
def _nfc(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def normalised_name(c: str) -> Column:
    """Upper-cased and trimmed text; NULL when nothing is left (NFC added later)."""
    trimmed = F.upper(F.trim(F.col(c)))
    return F.when(F.length(trimmed) > 0, trimmed)


def neighbourhood_summary(lines: DataFrame, preset: Preset = APPOINTMENTS) -> DataFrame:
    """Appointments, patients and miss rate per normalised neighbourhood.

    Rows are the cleaned lines (one per delivery and key) of the given lines,
    normally those of a single delivery. Rows are first counted per raw name
    and patient; Unicode normalisation runs in Python on those counts only.
    """
    kept = clean_lines(lines, ("delivery_id",), preset, carry=("neighbourhood", "patient_id"))
    counted = kept.groupBy("neighbourhood", "patient_id").agg(F.count("*").alias("_n"), F.sum("label").alias("_missed"))
    named = counted.withColumn("_norm", _nfc(normalised_name("neighbourhood")))
    per_patient = named.groupBy("_norm", "patient_id").agg(F.sum("_n").alias("_n"), F.sum("_missed").alias("_missed"))
    return per_patient.groupBy(F.col("_norm").alias("neighbourhood")).agg(
        F.sum("_n").alias("appointments"),
        F.count("patient_id").alias("patients"),
        F.sum("_missed").alias("missed"),
        (F.sum("_missed") / F.sum("_n")).alias("miss_rate"),
    )


def label_distribution(cleaned: DataFrame, history: DataFrame) -> DataFrame:
    """Rows per label for each delivery's cleaned rows and for the history."""
    per_delivery = cleaned.groupBy(
        F.concat(F.lit("delivery_"), F.col("delivery_id").cast("string")).alias("source"), "label"
    ).agg(F.count("*").alias("row_count"))
    in_history = history.groupBy(F.lit("history").alias("source"), "label").agg(
        F.count("*").alias("row_count")
    )
    return per_delivery.unionByName(in_history).orderBy("source", "label")


def _stack(features: Sequence[str], value_type: str = "bigint") -> Column:
    pairs = ", ".join(f"'{f}', {i + 1}, cast(`{f}` as {value_type})" for i, f in enumerate(features))
    return F.expr(f"stack({len(features)}, {pairs}) as (feature, position, value)")


def feature_statistics(history: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Count, mean, sample stddev, min and max of each feature, in one pass."""
    aggs = []
    for f in features:
        aggs += [
            F.count(f).alias(f"{f}__n"),
            F.avg(f).alias(f"{f}__mean"),
            F.stddev_samp(f).alias(f"{f}__sd"),
            F.min(f).cast("bigint").alias(f"{f}__min"),
            F.max(f).cast("bigint").alias(f"{f}__max"),
        ]
    one_row = history.agg(*aggs)
    rows = ", ".join(
        f"'{f}', {i + 1}, `{f}__n`, `{f}__mean`, `{f}__sd`, `{f}__min`, `{f}__max`"
        for i, f in enumerate(features)
    )
    return one_row.select(
        F.expr(
            f"stack({len(features)}, {rows}) as "
            "(feature, position, non_null, mean, stddev, min_value, max_value)"
        )
    ).select(
        "feature",
        F.col("position").cast("int"),
        F.col("non_null").cast("bigint"),
        F.col("mean").cast("double"),
        F.col("stddev").cast("double"),
        F.col("min_value").cast("bigint"),
        F.col("max_value").cast("bigint"),
    )


def label_rate_by_feature(history: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Miss rate for every value (NULL included) of every feature."""
    long = history.select("label", _stack(features))
    return (
        long.groupBy("feature", "value")
        .agg(F.count("*").alias("row_count"), F.sum("label").alias("missed"))
        .withColumn("miss_rate", F.col("missed") / F.col("row_count"))
    )
