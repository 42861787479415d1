"""Ranks within groups of any size, without putting a group into one task.

Rows are sorted over all tasks by group and order. Each task then numbers its
own rows, and a small table of counts per task and group adds how many rows of
the group lie in the tasks before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attendflow.sources.tables import materialize


def with_rank(rows: DataFrame, group: str, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Add ``rank``, from 1, of each row within ``group``; ``order`` should leave no ties."""
    ranged = rows.repartitionByRange(F.col(group), *order).withColumn("_task", F.spark_partition_id())
    # Stored, because another sort could deal the rows differently.
    ranged = materialize(ranged)
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(group, "_task").agg(F.count("*").alias("_n"))
    counts = counts.select(F.col(group).alias("_group"), F.col("_task").alias("_at"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(group, "_task").orderBy(*order))
    matched = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_task") == F.col("_at"))
    numbered = ranged.withColumn("_own", own).join(counts, matched)
    return numbered.withColumn(rank, F.col("_before") + F.col("_own")).drop("_task", "_own", "_group", "_at", "_before")
