"""Each operator applied to the whole ``documents`` table of a data folder.

Every function takes a session and the folder with the Parquet tables.
Tokenizer files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attendflow.llm import filter_audit, language, mixing, near_duplicates, nearest, packing, passages, quality, repetition, token_counts
from attendflow.llm.text import stored, word_count
from attendflow.llm.vocabulary import SharedTokenizer, read_tokenizer
from attendflow.sources.tables import new_work_dir, read_table


def word_tokenizer(spark: SparkSession) -> SharedTokenizer:
    """The vocabulary used for training data; it drops white space, so words are encoded one by one."""
    return read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), by_word=True)


def cyclic_mix(docs: DataFrame) -> DataFrame:
    """The mix in which the sources weigh 1, 2, 3, 1, ... in order of their names."""
    sizes = mixing.measured(docs)
    rank = F.row_number().over(Window.partitionBy().orderBy(F.col("source").asc_nulls_last()))
    weighted = mixing.source_sizes(sizes).withColumn("weight", (rank - 1) % 3 + 1)
    targets = stored(mixing.source_targets(weighted), "targets")
    return stored(mixing.with_seeds(sizes, targets), "mix")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    docs = read_table(spark, folder, "documents")
    size = word_count(F.col("doc.text"))
    return mixing.with_copies(docs, cyclic_mix(docs)).select(
        "doc.doc_id", size.alias("size"), "source_size", "target", (size * F.col("copies")).alias("taken"), "copies"
    )


def near_duplicates_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates of every document, with its numbers of links and copies."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text after removal of passages that stand earlier, in it or in another document."""
    found = passages.without_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc.doc_id", "text", "doc.lang", "doc.source", "doc.n_chars", "removed")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return repetition.apply_rules(read_table(spark, folder, "documents"))


def fold(folds: int) -> Column:
    """A document's fold for training and testing, from its id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with the scores of a model that never saw the labels of one fold of four."""
    known = labels.where((fold(4) != 2) & F.col("quality").isin(0, 1))
    model = quality.train(docs, known.select("doc_id", F.col("quality").alias("label")))
    return quality.with_scores(docs, model)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; one fold of four is held out from training."""
    scores = with_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    scores = scores.select("doc.doc_id", "score")
    return scores.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one fold of five is held out from training."""
    docs = read_table(spark, folder, "documents")
    models = language.train(docs.where(fold(5) != 0))
    return language.with_language(docs, models).withColumn("held_out", fold(5) == 0)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens.

    The cache is new for each call; pass a lasting folder to
    ``token_counts.count_tokens`` to keep it between runs.
    """
    docs = read_table(spark, folder, "documents")
    counts = token_counts.count_tokens(docs, word_tokenizer(spark), new_work_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4,096 tokens."""
    docs = read_table(spark, folder, "documents")
    pieces = packing.token_pieces(docs, word_tokenizer(spark))
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.place_pieces(digests, docs.count())


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the highest products for every id divisible by 20, among all of them."""
    vector = nearest.whole_components(F.col("embedding")).alias("vector")
    embeddings = read_table(spark, folder, "embeddings").select("vec_id", vector)
    return nearest.highest_products(embeddings, F.col("vec_id") % 20 == 0)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order of the filters."""
    failures = filter_audit.failed_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return filter_audit.audit_filters(failures, filter_audit.TEXT_FILTERS)
