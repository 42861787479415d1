"""Joins that stay balanced when one key holds a large share of the rows.

``salted_join`` joins a large left side to a right side that has at most one
row per key, when a few keys of the left side may be very hot (a line copied
millions of times, or the NULL key). Keys with more than ``hot_rows`` left
rows are found with a map-side-combined count; there are at most
``left rows / hot_rows`` of them, so that list is broadcast. Rows of a hot key
are spread over ``salts`` buckets (by a hash of ``spread_by``) and the
matching right row is copied into every bucket; all other keys join as usual
with bucket 0. The result equals the plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with more left rows than this is split over several tasks.
HOT_KEY_ROWS = 1_000_000
SALT_BUCKETS = 64


def _key_columns(df: DataFrame, keys: Sequence[str], null_safe: bool) -> list[Column]:
    cols = []
    for i, k in enumerate(keys):
        if null_safe:
            cols.append(F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"_jk{i}"))
            cols.append(F.col(k).isNull().alias(f"_jn{i}"))
        else:
            cols.append(F.col(k).alias(f"_jk{i}"))
    return cols


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    null_safe: bool = False,
    hot_rows: int = HOT_KEY_ROWS,
    salts: int = SALT_BUCKETS,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Equi-join on ``keys`` (NULL equal to NULL if ``null_safe``), hot keys salted.

    ``right`` must hold at most one row per key. ``how`` is one of ``inner``,
    ``left``, ``left_semi`` or ``left_anti``. Output columns are those of
    ``left`` followed by the non-key columns of ``right`` (none for semi and
    anti joins). ``hot_keys`` (the ``keys`` columns of the keys to salt, a
    bounded list) skips counting ``left`` when the caller already knows them.
    """
    lk = left.select("*", *_key_columns(left, keys, null_safe))
    rk = right.select(
        *[c for c in right.columns if c not in keys], *_key_columns(right, keys, null_safe)
    )
    join_cols = [c for c in lk.columns if c.startswith("_jk") or c.startswith("_jn")]
    if hot_keys is None:
        hot = (
            lk.groupBy(*join_cols)
            .agg(F.count("*").alias("_rows"))
            .where(F.col("_rows") > F.lit(hot_rows))
            .select(*join_cols, F.lit(True).alias("_hot"))
        )
    else:
        hot = hot_keys.select(*_key_columns(hot_keys, keys, null_safe)).distinct().withColumn(
            "_hot", F.lit(True)
        )
    salted_left = lk.join(F.broadcast(hot), join_cols, "left").withColumn(
        "_salt",
        F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(salts))).otherwise(
            F.lit(0)
        ),
    ).drop("_hot")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_right = (
        rk.join(F.broadcast(hot), join_cols, "left")
        .withColumn("_salt", F.explode(copies))
        .drop("_hot")
    )
    joined = salted_left.join(salted_right, [*join_cols, "_salt"], how)
    return joined.drop(*join_cols, "_salt")
