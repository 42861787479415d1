"""From raw documents to packed training sequences.

The stages run in order. Each gets the documents that the one before it kept,
written as Parquet and read again, and all but the last return the columns of
the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attendflow.llm import mixing, near_duplicates, packing, passages, quality, queries
from attendflow.llm.text import stored
from attendflow.sources.tables import read_table

LEAST_QUALITY = 0.7


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier scores at 0.7 or more; all, if it had nothing to learn from."""
    scored = queries.with_quality(docs, read_table(spark, sf_dir, "labels"))
    return scored.where((F.col("score") >= LEAST_QUALITY) | (F.col("score") == quality.NEUTRAL)).select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.one_of_each_class(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand earlier, in the same or another document; ``n_chars`` follows the new text."""
    return passages.clean_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin documents so that each source comes near its share of the words."""
    return mixing.mix_sources(docs, queries.cyclic_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece and its place in training sequences of 4,096 tokens."""
    return packing.pack_documents(docs, queries.word_tokenizer(spark))


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
