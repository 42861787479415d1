"""Mix the sources of a corpus to target weights by repeating or thinning documents.

Sizes are summed per source and turned into targets; target over size is the
source's repetition rate. Each document is taken ``floor(rate)`` times, and
once more with a probability equal to the fraction, decided by a seeded hash
of the document, so that every run takes the same copies. Tables with one row
per source are stored, so Spark knows their size when it joins them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attendflow.llm.text import stored, word_count

MAX_REPEATS = 3
SEEDS = 32


def measured(docs: DataFrame) -> DataFrame:
    """``source``, ``size`` in words and ``draw_key`` of every document, stored once."""
    return stored(docs.select("source", word_count(F.col("text")).alias("size"), draw_key("doc_id", "text")), "sizes")


def draw_key(*columns: str) -> Column:
    """What the random draws of a document depend on: its id and text."""
    return F.xxhash64(*columns).alias("draw_key")


def source_sizes(sizes: DataFrame) -> DataFrame:
    """``source`` and ``source_size``, its number of words; NULL is a source of its own."""
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``source_size``, ``weight`` above 0).

    All sizes together are shared out by weight. A target stops at
    ``max_repeats`` times the source's size and the excess is shared out again
    among the others. In order of limit by weight, the sources that stop come
    first, so one pass finds the level (target by weight) of the others. The
    window spans one row per source.
    """
    limit = F.col("source_size") * max_repeats
    whole = Window.partitionBy()
    ordered = whole.orderBy(F.col("ratio"), F.col("source").asc_nulls_last())
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    levels = (
        sources.withColumn("limit", limit)
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("free", F.when(F.col("ratio") > F.col("level"), F.struct("ratio", "level")))
        .withColumn("shared", F.min("free").over(whole)["level"])
    )
    target = F.coalesce(F.least("limit", F.col("weight") * F.col("shared")), F.col("limit"))
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def copies(key: Column, seed: Column) -> Column:
    """Copies of a document at the rate ``target / source_size``; 1 in a source without words."""
    rate = F.col("target") / F.col("source_size")
    draw = F.xxhash64(seed, key).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    taken = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return F.when(F.col("source_size") > 0, taken).otherwise(1).cast("long")


def with_seeds(sizes: DataFrame, targets: DataFrame, tries: int = SEEDS) -> DataFrame:
    """Add to ``targets`` the ``seed`` with which each source comes nearest to its target.

    A few long documents can carry a source far from its target by chance, so
    ``tries`` seeds are compared by the words they take, in one pass over the sizes.
    """
    joined = sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    miss = [
        F.struct(
            F.abs(F.sum(F.col("size") * copies(F.col("draw_key"), F.lit(seed))) - F.first("target")).alias("miss"),
            F.lit(seed).alias("seed"),
        )
        for seed in range(tries)
    ]
    best = joined.groupBy("source").agg(F.array_min(F.array(*miss))["seed"].alias("seed"))
    kept = targets.withColumnRenamed("source", "name")
    return best.join(kept, F.col("source").eqNullSafe(F.col("name"))).drop("name")


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc`` with ``source_size``, ``target`` and ``copies``.

    ``plan`` comes from ``with_seeds``. Rows that are equal in id and text get
    the same number of copies.
    """
    plan = plan.withColumnRenamed("source", "name")
    return (
        docs.select(F.struct("*").alias("doc"))
        .join(plan, F.col("doc.source").eqNullSafe(F.col("name")))
        .select("doc", "source_size", "target", copies(draw_key("doc.doc_id", "doc.text"), F.col("seed")).alias("copies"))
    )


def mix_sources(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with the same columns.

    Documents of a source without any words are kept once. An empty table
    gives an empty result.
    """
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return with_copies(docs, plan).select("doc", repeats.alias("copy")).select("doc.*")
