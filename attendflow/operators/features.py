"""Training inputs: usable rows, feature arrays, class weights, split, scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attendflow.schema import APPOINTMENTS, FEATURES, KEY



def usable_rows(history: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows without a NULL in any feature (MLlib cannot assemble NULLs)."""
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return history.where(cond)


def feature_array(features: Sequence[str] = FEATURES) -> Column:
    """The features as an array of doubles, in order."""
    return F.array(*[F.col(f).cast("double") for f in features])


def assemble_features(history: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """``run_id``, ``batch_no``, key, ``label`` and the feature array per usable row."""
    return usable_rows(history, features).select(
        "run_id", "batch_no", KEY, "label", feature_array(features).alias("features")
    )


def class_weights(rows: DataFrame, labels: Sequence[int] = (0, 1)) -> DataFrame:
    """``label``, ``row_count``, ``class_weight = N / (2 * row_count)``, ``weight_total``.

    A label without rows makes the job fail with an error naming it.
    """
    counts = rows.groupBy("label").agg(F.count("*").alias("row_count"))
    expected = rows.sparkSession.createDataFrame([(int(x),) for x in labels], "label int")
    # Both inputs have one row per label, so the unpartitioned window is tiny.
    total = F.sum("row_count").over(Window.partitionBy())
    joined = expected.join(counts, "label", "left").withColumn("_n", total)
    missing = F.raise_error(
        F.concat(F.lit("class_weights: no rows with label "), F.col("label").cast("string"))
    )
    # In a filter, so that no later column pruning drops the check.
    present = F.when(F.col("row_count").isNull(), missing.cast("boolean")).otherwise(F.lit(True))
    weight = F.col("_n") / (F.lit(len(labels)) * F.col("row_count"))
    return joined.where(present).select(
        "label",
        F.col("row_count").cast("bigint").alias("row_count"),
        weight.cast("double").alias("class_weight"),
    ).withColumn("weight_total", F.col("class_weight") * F.col("row_count"))


def split_bucket(key: str = KEY, seed: int = 42, buckets: int = 10_000) -> Column:
    """Stable bucket of a key: first 8 hex digits of MD5(key ':' seed) mod buckets."""
    digest = F.md5(F.concat(F.col(key).cast("string"), F.lit(f":{seed}")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(buckets))


def with_split_side(
    rows: DataFrame, fraction: float = APPOINTMENTS.split_fraction, seed: int = APPOINTMENTS.split_seed
) -> DataFrame:
    """Add ``side``: 'train' or 'test', a function of the key and seed only.

    All rows of a key share a side; NULL keys train. Unlike ``randomSplit`` the
    result does not depend on partitioning or row order.
    """
    threshold = int(round(fraction * 10_000))
    side = F.when(F.col(KEY).isNull(), F.lit("train")).when(
        split_bucket(KEY, seed) < F.lit(threshold), F.lit("train")
    ).otherwise(F.lit("test"))
    return rows.withColumn("side", side)


def train_test_split(
    history: DataFrame, fraction: float = APPOINTMENTS.split_fraction, seed: int = APPOINTMENTS.split_seed
) -> DataFrame:
    """Side of every history row."""
    return with_split_side(history, fraction, seed).select("row_hash", "run_id", "batch_no", KEY, "side")


def scale_factors(train_rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature: sample stddev and ``1 / stddev`` (0 for a constant feature)."""
    one_row = train_rows.agg(*[F.stddev_samp(F.col(f).cast("double")).alias(f) for f in features])
    pairs = ", ".join(f"'{f}', {i + 1}, `{f}`" for i, f in enumerate(features))
    stacked = one_row.select(F.expr(f"stack({len(features)}, {pairs}) as (feature, position, stddev)"))
    factor = F.when(F.col("stddev") == 0, F.lit(0.0)).otherwise(F.lit(1.0) / F.col("stddev"))
    return stacked.select(
        "feature", F.col("position").cast("int"), F.col("stddev").cast("double"), factor.alias("factor")
    )
