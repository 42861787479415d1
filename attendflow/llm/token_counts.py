"""Token counts of documents, encoding each content once per tokenizer version.

A cache table holds counts by the digest of the normalised content and the
digest of the tokenizer. Contents that the cache lacks are made distinct,
encoded, and appended to it; all documents then take their counts from it.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attendflow.llm.text import WORD, utf8_texts
from attendflow.llm.vocabulary import SharedTokenizer, token_ids
from attendflow.sources.tables import path_exists

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens bigint"
SPACE = WORD.replace("^", "")


def normalised(text: Column, tokenizer: SharedTokenizer) -> Column:
    """The text as far as it matters for its tokens; NULL counts as empty.

    Tokenizers that work word by word see any white space as one space.
    """
    text = F.coalesce(text, F.lit(""))
    return F.trim(F.regexp_replace(text, SPACE, " ")) if tokenizer.by_word else text


def count_tokens(docs: DataFrame, tokenizer: SharedTokenizer, cache: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    ``cache`` is a folder that this function creates or appends to. Repeated
    rows and NULL ids are kept; other columns than ``doc_id`` and ``text`` are
    left out. After a crash while appending, the next run encodes the missing
    contents again.
    """
    spark = docs.sparkSession

    @F.arrow_udf("bigint")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return pa.array([len(ids) // 4 for ids in token_ids(tokenizer).of(utf8_texts(texts))], pa.int64())

    def known() -> DataFrame:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache)
        return stored.where(F.col("tokenizer") == tokenizer.digest).select("content", "n_tokens")

    content = normalised(F.col("text"), tokenizer)
    digest = F.unhex(F.sha2(content, 256)).alias("content")
    misses = docs.select(digest, content.alias("text"))
    if path_exists(spark, cache):
        misses = misses.join(known(), "content", "left_anti")
    (
        misses.dropDuplicates(["content"])
        .select("content", F.lit(tokenizer.digest).alias("tokenizer"), n_tokens("text").alias("n_tokens"))
        .write.mode("append")
        .parquet(cache)
    )
    # Two runs at the same time may both have appended a content.
    counts = known().groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")
    return docs.select("doc_id", size, digest).join(counts, "content").select("doc_id", "n_bytes", "n_tokens")
