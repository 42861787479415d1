"""Validation, derived columns and deduplication of raw delivery lines.

A line is valid when its age lies in ``[age_min, age_max]`` (NULL is invalid)
and each date text is NULL or a real ``yyyy-MM-ddTHH:mm:ssZ`` time. Validity
is decided before deduplication, so an invalid line never displaces a valid
one. Among valid lines of a scope (delivery, or delivery and batch) the line
with the lowest ``line_no`` wins per appointment key; all NULL keys form one
group.

Deduplication is an aggregation, ``min(struct(line_no, ...))``, not a window:
it is combined map-side, so a hot key (a third of all rows under one key, or
the NULL key) costs one partial row per map task instead of one huge task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attendflow.functions.dates import clamp_lower, stamp_ok, visit_weekday, wait_days_raw
from attendflow.functions.encode import exact_indicator
from attendflow.schema import APPOINTMENTS, CLEAN_COLUMNS, FLAG_COLUMNS, KEY, POSITION, Preset


def age_ok(preset: Preset = APPOINTMENTS) -> Column:
    """Age present and within the preset's bounds."""
    age = F.col("age")
    return age.isNotNull() & age.between(preset.age_min, preset.age_max)


def is_valid(preset: Preset = APPOINTMENTS) -> Column:
    """The full validity rule of a raw line."""
    return age_ok(preset) & stamp_ok("scheduled_day") & stamp_ok("appointment_day")


def rejection_reason(preset: Preset = APPOINTMENTS) -> Column:
    """First failed rule of a line, or NULL for a valid line."""
    age = F.col("age")
    return (
        F.when(age.isNull(), F.lit("age_missing"))
        .when(~age.between(preset.age_min, preset.age_max), F.lit("age_out_of_range"))
        .when(~stamp_ok("scheduled_day"), F.lit("bad_scheduled_day"))
        .when(~stamp_ok("appointment_day"), F.lit("bad_appointment_day"))
    )


def derived_columns(preset: Preset = APPOINTMENTS) -> dict[str, Column]:
    """Expressions of the cleaned columns, from the raw ones."""
    return {
        "age": F.col("age"),
        **{c: F.col(c) for c in FLAG_COLUMNS},
        "wait_days": clamp_lower(wait_days_raw("scheduled_day", "appointment_day"), 0),
        "label": exact_indicator("no_show", preset.positive_outcome),
        "gender_encoded": exact_indicator("gender", preset.indicator_gender),
        "appointment_weekday": visit_weekday("appointment_day"),
    }


def with_clean_columns(lines: DataFrame, preset: Preset = APPOINTMENTS) -> DataFrame:
    """Add ``is_valid`` and the cleaned columns (raw columns stay)."""
    derived = derived_columns(preset)
    return lines.select(
        "*",
        is_valid(preset).alias("is_valid"),
        *[expr.alias(f"_c_{name}") for name, expr in derived.items()],
    )


def first_per_key(
    rows: DataFrame,
    scope: Sequence[str],
    payload: Sequence[str],
    position: str = POSITION,
    key: str = KEY,
    count_col: str = "valid_lines",
) -> DataFrame:
    """Per ``scope`` and key: the row with the lowest position, and the row count.

    Returns ``scope``, key, ``position``, ``count_col`` and ``payload``.
    """
    best = F.min(F.struct(F.col(position).alias(position), *[F.col(c) for c in payload]))
    return (
        rows.groupBy(*scope, key)
        .agg(best.alias("_best"), F.count(F.lit(1)).alias(count_col))
        .select(*scope, key, f"_best.{position}", count_col, *[f"_best.{c}" for c in payload])
    )


def clean_lines(
    lines: DataFrame,
    scope: Sequence[str] = ("delivery_id",),
    preset: Preset = APPOINTMENTS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Cleaned rows: one per ``scope`` and key, from the earliest valid line.

    Output columns: ``scope``, ``appointment_id``, ``line_no``, ``valid_lines``,
    the cleaned columns, then the ``carry`` columns of the winning line.
    """
    tagged = with_clean_columns(lines, preset).where(F.col("is_valid"))
    payload = [f"_c_{c}" for c in CLEAN_COLUMNS if c not in carry] + list(carry)
    firsts = first_per_key(tagged, scope, payload)
    return firsts.select(
        *scope,
        KEY,
        POSITION,
        "valid_lines",
        *[F.col(f"_c_{c}").alias(c) for c in CLEAN_COLUMNS if c not in carry],
        *carry,
    )


def clean_table(lines: DataFrame, preset: Preset = APPOINTMENTS) -> DataFrame:
    """Each delivery cleaned on its own, one row per delivery and key."""
    cleaned = clean_lines(lines, ("delivery_id",), preset)
    return cleaned.select("delivery_id", KEY, *CLEAN_COLUMNS)


def dedup_by_key(lines: DataFrame, preset: Preset = APPOINTMENTS) -> DataFrame:
    """Winning valid line per delivery and key, with the number of valid lines."""
    valid = lines.where(is_valid(preset))
    return first_per_key(valid, ["delivery_id"], []).select(
        "delivery_id", KEY, POSITION, "valid_lines"
    )


def dedup_per_batch(lines_with_batch: DataFrame, preset: Preset = APPOINTMENTS) -> DataFrame:
    """Winning valid line per delivery, batch and key."""
    valid = lines_with_batch.where(is_valid(preset))
    return first_per_key(valid, ["delivery_id", "batch_no"], []).select(
        "delivery_id", "batch_no", KEY, POSITION, "valid_lines"
    )


def age_range_filter(lines: DataFrame, preset: Preset = APPOINTMENTS) -> DataFrame:
    """Lines with a plausible age; repeated lines are each kept."""
    return lines.where(age_ok(preset)).select("delivery_id", POSITION, "age")


def quarantine(lines: DataFrame, preset: Preset = APPOINTMENTS) -> DataFrame:
    """Invalid lines with all their columns and the first failed rule."""
    return lines.withColumn("reason", rejection_reason(preset)).where(
        F.col("reason").isNotNull()
    )
