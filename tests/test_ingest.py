"""Multi-run ingest scenarios, checked against brute-force Python."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from attendflow.functions.dates import parse_stamp
from attendflow.schema import RAW_COLUMNS
from attendflow.sources.tables import read_table
from tests.conftest import data_root


def day_lines(spark):
    """Two full snapshots derived from delivery 1 of the smallest data set."""
    base = read_table(spark, os.path.join(data_root(), "sf0.001"), "appointments").where("delivery_id = 1")
    day1 = base.where(F.col("line_no") % 10 != 3).withColumn("delivery_id", F.lit(1))
    flipped = F.when(F.col("line_no") % 50 == 7, F.lit(1) - F.coalesce(F.col("sms_received"), F.lit(0))).otherwise(
        F.col("sms_received")
    )
    day2 = (
        base.where(F.col("line_no") % 97 != 0)
        .withColumn("sms_received", flipped.cast("int"))
        .withColumn("delivery_id", F.lit(2))
    )
    return day1, day2


def contents(df):
    return [tuple(r[c] for c in RAW_COLUMNS) for r in df.select(*RAW_COLUMNS).collect()]


def test_exact_values(spark):
    from attendflow.operators.batching import _floor_div

    row = spark.range(1).select(
        _floor_div(F.lit(1_999_999).cast("long"), 2_000_000).alias("batch"),
        parse_stamp(F.lit("2026-01-05T10:00:00Z\n")).alias("stamp"),
    ).first()
    assert (row.batch, row.stamp) == (0, None)
