"""Fixed-size batches by line position, computed without a global sort.

A delivery is cut into batches of ``size`` consecutive lines: the line of rank
``r`` (0-based, by ``line_no`` within its delivery) belongs to batch
``r // size + 1``. A rank over a whole delivery would put the delivery in one
task, so ranks are built in two steps:

1. line numbers are cut into fixed-width blocks; a small per-block count table
   gives each block's offset (lines of the same delivery in earlier blocks),
   itself summed in two bounded levels (blocks within runs of blocks, runs
   within the delivery);
2. inside a block, a window numbers the lines. A block holds at most
   ``block_width`` lines because ``(delivery, line_no)`` is unique, so no task
   ever sees more than one block regardless of skew or gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_WIDTH = 1 << 16


def _floor_div(value: Column, divisor: int) -> Column:
    """Exact integer floor division: without its remainder, the value divides evenly."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def _running_offsets(counts: DataFrame, group: str, order: str, n: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``n`` over earlier ``order`` values within ``group``."""
    upto = Window.partitionBy(group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn(out, F.sum(n).over(upto) - F.col(n))


def block_offsets(
    lines: DataFrame, group: str, position: str, block_width: int, fan_out: int = 4096
) -> DataFrame:
    """Lines of the same group in earlier blocks, per (group, block).

    Offsets come from two small windows: blocks within a run of ``fan_out``
    blocks, and runs within the group. Each window partition holds at most
    ``fan_out`` rows or ``lines / (block_width * fan_out)`` rows, never a
    whole group.
    """
    blocks = lines.groupBy(group, "_blk").agg(F.count("*").alias("_n")).withColumn(
        "_run", _floor_div(F.col("_blk"), fan_out)
    )
    runs = blocks.groupBy(group, "_run").agg(F.sum("_n").alias("_rn"))
    runs = _running_offsets(runs, group, "_run", "_rn", "_run_offset").drop("_rn")
    in_run = Window.partitionBy(group, "_run").orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    blocks = blocks.withColumn("_in_run", F.sum("_n").over(in_run) - F.col("_n"))
    return blocks.join(runs, [group, "_run"]).select(
        group, "_blk", (F.col("_run_offset") + F.col("_in_run")).alias("_offset")
    )


def with_line_rank(
    lines: DataFrame,
    group: str = "delivery_id",
    position: str = "line_no",
    block_width: int = DEFAULT_BLOCK_WIDTH,
    rank_col: str = "line_rank",
    fan_out: int = 4096,
    tasks: int | None = None,
) -> DataFrame:
    """Add the 0-based rank of each line by ``position`` within ``group``.

    The blocks are shared out among ``tasks`` (default: the session's number of
    shuffle partitions).
    """
    blk = _floor_div(F.col(position).cast("long"), block_width)
    tagged = lines.withColumn("_blk", blk)
    offsets = block_offsets(tagged, group, position, block_width, fan_out)
    if tasks:
        tagged = tagged.repartition(tasks, group, "_blk")
    inside = Window.partitionBy(group, "_blk").orderBy(position)
    return (
        tagged.join(offsets, [group, "_blk"], "inner")
        .withColumn(rank_col, F.col("_offset") + F.row_number().over(inside) - F.lit(1))
        .drop("_blk", "_offset")
    )


def with_batch_numbers(
    lines: DataFrame,
    size: int = 10_000,
    group: str = "delivery_id",
    position: str = "line_no",
    block_width: int = DEFAULT_BLOCK_WIDTH,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``batch_no`` (1-based): ``rank // size + 1`` within ``group``."""
    ranked = with_line_rank(lines, group, position, block_width, "_rank", tasks=tasks)
    batch = _floor_div(F.col("_rank"), size) + F.lit(1)
    return ranked.withColumn("batch_no", batch.cast("int")).drop("_rank")
