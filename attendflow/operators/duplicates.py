"""Repeated lines and repeated keys within a delivery.

Every count here is a two-level aggregation: first per (delivery, key[, ...]),
then per delivery or key. Both levels combine map-side, so a key or a content
copied onto a third of all lines is pre-aggregated before any shuffle.
Contents are compared through ``row_hash`` (see ``functions.fingerprint``),
which is equal exactly when the fourteen raw values are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendflow.schema import KEY, POSITION



def exact_duplicate_rows(hashed: DataFrame) -> DataFrame:
    """Contents on two or more lines of a delivery, with the first line."""
    return (
        hashed.groupBy("delivery_id", "row_hash")
        .agg(F.min(POSITION).alias("first_line_no"), F.count("*").alias("copies"))
        .where(F.col("copies") >= 2)
        .select("delivery_id", "first_line_no", "copies")
    )


def conflicting_duplicates(hashed: DataFrame) -> DataFrame:
    """Non-NULL keys carrying two or more distinct contents in a delivery."""
    per_content = (
        hashed.where(F.col(KEY).isNotNull())
        .groupBy("delivery_id", KEY, "row_hash")
        .agg(F.count("*").alias("_n"))
    )
    return (
        per_content.groupBy("delivery_id", KEY)
        .agg(F.sum("_n").alias("line_count"), F.count("*").alias("versions"))
        .where(F.col("versions") >= 2)
    )


def cross_batch_duplicates(batched: DataFrame) -> DataFrame:
    """Non-NULL keys found in two or more batches of a delivery."""
    per_batch = (
        batched.where(F.col(KEY).isNotNull())
        .groupBy("delivery_id", KEY, "batch_no")
        .agg(F.count("*").alias("_n"))
    )
    return (
        per_batch.groupBy("delivery_id", KEY)
        .agg(F.count("*").alias("batch_count"), F.sum("_n").alias("line_count"))
        .where(F.col("batch_count") >= 2)
    )


def duplicate_count(lines: DataFrame) -> DataFrame:
    """Lines, distinct keys (NULL is one key) and their difference per delivery."""
    per_key = lines.groupBy("delivery_id", KEY).agg(F.count("*").alias("_n"))
    return (
        per_key.groupBy("delivery_id")
        .agg(F.sum("_n").alias("line_count"), F.count("*").alias("distinct_keys"))
        .withColumn("duplicates", F.col("line_count") - F.col("distinct_keys"))
    )


def approx_duplicate_count(lines: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Exact line count and a HyperLogLog++ estimate of distinct non-NULL keys.

    One pass, no shuffle of keys: each task keeps a fixed-size sketch. The
    sketch is deterministic, so the estimate repeats exactly on every run.
    """
    return lines.groupBy("delivery_id").agg(
        F.count("*").alias("line_count"),
        F.approx_count_distinct(KEY, rsd).cast("double").alias("approx_distinct_keys"),
    )
