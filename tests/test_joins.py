"""Salted and size-checked joins equal plain joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from attendflow.operators.joins import salted_join


@pytest.fixture()
def sides(spark):
    # Invented rows: key 1 holds half of the left side, NULL another tenth.
    left = spark.range(0, 5000).select(
        F.when(F.col("id") % 2 == 0, F.lit(1))
        .when(F.col("id") % 5 == 1, F.lit(None))
        .otherwise(F.col("id"))
        .cast("long")
        .alias("k"),
        F.col("id").alias("pos"),
    )
    right = spark.createDataFrame([(1, "one"), (None, "nul"), (7, "seven"), (99999, "x")], "k long, v string")
    return left, right


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_equals_plain_join(spark, sides, how, null_safe):
    left, right = sides
    got = salted_join(left, right, ["k"], how, spread_by=["pos"], null_safe=null_safe, hot_rows=100, salts=8)
    if null_safe:
        ref = left.join(right, left.k.eqNullSafe(right.k), how)
        if how in ("inner", "left"):
            ref = ref.select(left.k, left.pos, right.v)
    else:
        ref = left.join(right, ["k"], how)
    assert got.columns == ref.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, ref.collect()), key=str)
