"""What each filter of a corpus removes, in every order of the filters.

The ids of documents that fail a filter form a sorted posting list, one per
part of the corpus, filter and range of ids. Unions of these lists give what
earlier filters removed, differences what the next one still removes. Lists are
merged from the shorter one, whose ids are looked up in the longer one by
galloping search. Only the sizes of the merged lists leave a range; their sums
answer for any order of filters, since the ids of different ranges never meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import combinations, permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attendflow.llm.text import stored, utf8_texts

SIZES = ["failing", "removed", "gone", "good_lost", "toxic_lost"]


def gallop(values: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value belongs in a longer sorted list, and whether it is there."""
    places = np.searchsorted(longer, values)
    found = np.zeros(len(values), bool)
    inside = places < len(longer)
    found[inside] = longer[places[inside]] == values[inside]
    return places, found


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All ids of two sorted lists, each once."""
    shorter, longer = sorted((a, b), key=len)
    places, found = gallop(shorter, longer)
    return np.insert(longer, places[~found], shorter[~found])


def common(a: np.ndarray, b: np.ndarray) -> int:
    """How many ids two sorted lists share."""
    shorter, longer = sorted((a, b), key=len)
    return int(gallop(shorter, longer)[1].sum())


def difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ids of ``a`` that are not in ``b``."""
    if len(a) <= len(b):
        return a[~gallop(a, b)[1]]
    places, found = gallop(b, a)
    return np.delete(a, places[found])


def list_sizes(lists: list[np.ndarray], good: np.ndarray, toxic: np.ndarray) -> Iterator[tuple]:
    """For each filter after each set of earlier ones: both (sets as bits) and the sizes of the merged lists."""
    unions = {0: np.zeros(0, np.int64)}
    for count in range(len(lists)):
        for earlier in combinations(range(len(lists)), count):
            key = sum(1 << i for i in earlier)
            if earlier:
                last = earlier[-1]
                unions[key] = union(unions[key - (1 << last)], lists[last])
            for i, failing in enumerate(lists):
                if i not in earlier:
                    removed = difference(failing, unions[key])
                    gone = len(unions[key]) + len(removed)
                    yield i, key, len(failing), len(removed), gone, common(removed, good), common(removed, toxic)


def merged_lists(filters: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` over rows in order of part and id."""

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            parts = batch["part"].to_pylist()
            fails = batch["fails"].to_numpy(zero_copy_only=False)
            good, toxic = (batch[name].to_numpy(zero_copy_only=False) for name in ("good", "toxic"))
            starts = [0, *(i for i in range(1, len(parts)) if parts[i] != parts[i - 1]), len(parts)]
            rows = []
            for start, end in zip(starts, starts[1:]):
                # Inside a range, ids are numbered in their order, so repeated and NULL ids stay apart.
                lists = [np.flatnonzero(fails[start:end] >> i & 1) for i in range(filters)]
                marks = np.flatnonzero(good[start:end]), np.flatnonzero(toxic[start:end])
                rows += [(parts[start], end - start, *sizes) for sizes in list_sizes(lists, *marks)]
            names = ["part", "documents", "filter", "earlier", *SIZES]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    return merge


def orders(spark: SparkSession, names: str) -> DataFrame:
    """Every step of every order of the filters; its size depends on their number alone."""
    rows = []
    for order in permutations(range(len(names))):
        for step, i in enumerate(order):
            rows.append(("".join(names[j] for j in order), step + 1, i, sum(1 << j for j in order[:step])))
    return spark.createDataFrame(rows, "filter_order string, step int, filter int, earlier int")


def audit_filters(failures: DataFrame, names: str) -> DataFrame:
    """Per part, order of filters and step, what the step removes and what it costs.

    ``failures`` has ``part``, ``doc_id``, ``fails`` (bit i: the document fails
    filter i of ``names``, one letter each), ``good`` and ``toxic``. Returns
    ``part``, ``filter_order``, ``step``, ``kept``, ``removed``, ``redundant``
    (failing, but removed earlier), ``unique_fails`` (failing no other filter),
    ``good_lost``, ``toxic_lost`` and ``shapley``, the filter's removed
    documents summed over all orders. A NULL part counts as empty text, each
    of repeated rows counts, and an empty table gives an empty result.
    """
    spark, n = failures.sparkSession, len(names)
    rows = failures.select(
        F.coalesce("part", F.lit("")).alias("part"),
        "doc_id",
        F.col("fails").cast("int").alias("fails"),
        *(F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("good", "toxic")),
    )
    ranges = rows.repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id")
    schema = "part string, documents bigint, filter bigint, earlier bigint, " + ", ".join(f"{c} bigint" for c in SIZES)
    sums = ranges.mapInArrow(merged_lists(n), schema).groupBy("part", "filter", "earlier").agg(
        *(F.sum(c).alias(c) for c in ["documents", *SIZES])
    )
    # A set of k earlier filters leads k! * (n - k - 1)! orders on to this filter.
    before = F.bit_count("earlier")
    weight = F.element_at(F.array(*[F.lit(factorial(k) * factorial(n - k - 1)) for k in range(n)]), before + 1)
    per_filter = sums.groupBy("part", "filter").agg(
        F.collect_list(F.struct("earlier", "documents", *SIZES)).alias("sets"),
        F.sum(F.col("removed") * weight).alias("shapley"),
        F.max(F.when(before == n - 1, F.col("removed"))).alias("unique_fails"),
    )
    sizes = F.filter("sets", lambda s: s["earlier"] == F.col("set"))[0].alias("s")
    steps = per_filter.join(F.broadcast(orders(spark, names).withColumnRenamed("earlier", "set")), "filter")
    return steps.select("part", "filter_order", "step", "unique_fails", "shapley", sizes).select(
        "part",
        "filter_order",
        "step",
        (F.col("s.documents") - F.col("s.gone")).alias("kept"),
        "s.removed",
        (F.col("s.failing") - F.col("s.removed")).alias("redundant"),
        "unique_fails",
        "s.good_lost",
        "s.toxic_lost",
        "shapley",
    )


# ------------------------------------------------------- filters of texts

CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"
TEXT_FILTERS = "ABCDE"


def text_failures(texts: pa.Array) -> pa.Array:
    """Bits of the failed text filters A to D, and a digest of each whole text; NULL is an empty text."""
    fails, digests = [], []
    for text in utf8_texts(texts):
        words = text.split()
        few = len(words) < 200
        poor = 100 * len(set(words)) < 50 * len(words)
        characters = len(text) - np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
        loud = 100 * (len(text) - len(text.translate(None, CAPITALS))) > 2 * characters
        marked = len(text.translate(None, SYMBOLS)) < len(text)
        fails.append(few | poor << 1 | loud << 2 | marked << 3)
        digests.append(sha256(text).digest())
    return pa.StructArray.from_arrays([pa.array(fails, pa.int32()), pa.array(digests, pa.binary())], ["fails", "digest"])


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Which of five filters each document fails, with its part and labels.

    A: under 200 words. B: under half of the words are distinct. C: over 2% of
    the characters are capitals from A to Z. D: it holds one of ``#$%&*|``. E: a
    document of lower id has the same text. A NULL id is neither lower nor
    higher than another; rows of one id and text do not fail E for each other.
    """
    tested = F.arrow_udf(text_failures, "struct<fails:int, digest:binary>")
    found = stored(docs.select("doc_id", F.col("source").alias("part"), tested("text").alias("t")).select("doc_id", "part", "t.*"), "failures")
    # The lowest id of each text is joined by id, so many copies of one text never meet in a task.
    firsts = found.where(F.col("doc_id").isNotNull()).groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    firsts = firsts.select("doc_id", "digest", F.lit(0).alias("copy"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copied = F.when(F.col("doc_id").isNotNull() & F.col("copy").isNull(), 16).otherwise(0)
    joined = found.join(firsts, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
    return joined.select("part", "doc_id", F.col("fails").bitwiseOR(copied).alias("fails"), "good", "toxic")
