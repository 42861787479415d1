"""Similarity join on word shingles: MinHash candidates, Bayesian pruning, exact check.

1. Each distinct text gets MinHash values over its shingles of five words.
   Bands of these values put texts that may be similar into common buckets;
   texts with a bucket in common, directly or through others, form a group.
2. Inside a group all pairs are compared value by value in steps. A pair is
   dropped as soon as the posterior probability that its Jaccard similarity
   reaches the threshold falls below a tolerance.
3. The remaining pairs are checked exactly on their shingle sets.

Pairs never become rows: tasks return each text's number of links and one
link that connects it to the rest of its class. Groups too large for one task
are split into blocks, and each pair of blocks is a task. With the default
bands a pair at the threshold is missed with a probability of 0.00006.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendflow.llm.components import components
from attendflow.llm.text import WordHashes, bound_batches, row_hashes, stored, utf8_texts, window_hashes

SHINGLE = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 32, 6
TOLERANCE = 1e-5

# Size of the filter that keeps texts without candidates out of the exchange: 8 MB.
FILTER_BITS = 1 << 26

# Shingles (8 bytes each) that one block of a group holds.
BLOCK_SHINGLES = 1_000_000

_random = np.random.default_rng(7)
FACTORS = (_random.integers(1, 1 << 31, BANDS * BAND_ROWS, np.uint32) * 2 + 1).astype(np.uint32)
SHIFTS = _random.integers(0, 1 << 32, BANDS * BAND_ROWS, np.uint32)


def shingles(text: bytes, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of five words; of all words if there are fewer."""
    words = hashes.of(text.split())
    return np.unique(window_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def minhashes(items: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set that is not empty."""
    short = (items >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(FACTORS), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(short), 1024):
        part = short[start : start + 1024] * FACTORS[:, None]
        part += SHIFTS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


@cache
def least_matches(similarity: float, tolerance: float, step: int) -> np.ndarray:
    """How many values must match after 1, 2, ... steps for a pair to stay.

    The posterior follows from a uniform prior on the similarity.
    """
    grid = (np.arange(2000) + 0.5) / 2000
    bounds = []
    for seen in range(step, len(FACTORS) + 1, step):
        for matches in range(seen + 1):
            log = matches * np.log(grid) + (seen - matches) * np.log1p(-grid)
            weight = np.exp(log - log.max())
            if weight[grid >= similarity].sum() >= tolerance * weight.sum():
                break
        bounds.append(matches)
    return np.array(bounds)


def count_links(
    sets: list[np.ndarray],
    blocks: np.ndarray | None = None,
    similarity: float = SIMILARITY,
    tolerance: float = TOLERANCE,
    step: int = 32,
) -> tuple[np.ndarray, np.ndarray]:
    """Links of each set, and the lowest number of a set it is connected to.

    If the sets come from two ``blocks``, only pairs across them are compared.
    """
    n = len(sets)
    links, roots = np.zeros(n, np.int64), np.arange(n)
    values = np.array([minhashes(items) for items in sets])
    sizes = np.fromiter(map(len, sets), np.int64, n)
    vocabulary, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(numbers, np.cumsum(sizes)[:-1])
    marks = np.zeros(len(vocabulary), bool)
    bounds = least_matches(similarity, tolerance, step)
    for i in range(n - 1):
        others = np.arange(i + 1, n)
        if blocks is not None:
            others = others[blocks[others] != blocks[i]]
        matches = np.zeros(len(others), np.int64)
        for k, bound in enumerate(bounds):
            columns = slice(k * step, (k + 1) * step)
            matches += (values[others, columns] == values[i, columns]).sum(axis=1)
            others, matches = others[matches >= bound], matches[matches >= bound]
        if not len(others):
            continue
        marks[parts[i]] = True
        shared = np.fromiter((np.count_nonzero(marks[parts[j]]) for j in others), np.int64, len(others))
        marks[parts[i]] = False
        linked = others[shared >= similarity * (sizes[i] + sizes[others] - shared)]
        if len(linked):
            links[i] += len(linked)
            links[linked] += 1
            joined = np.unique(roots[np.r_[i, linked]])
            roots[np.isin(roots, joined)] = joined[0]
    return links, roots


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Per ``node`` (a text's hash): lowest ``doc_id``, ``copies``, ``size`` and ``bands``."""

    @F.arrow_udf("struct<size:bigint,bands:array<bigint>>")
    def sign(texts: pa.Array) -> pa.Array:
        hashes, sizes, bands = WordHashes(), [], []
        for text in utf8_texts(texts):
            items = shingles(text, hashes)
            sizes.append(len(items))
            if len(items):
                values = np.column_stack([np.arange(BANDS), minhashes(items).reshape(BANDS, BAND_ROWS)])
                bands.append(row_hashes(values.astype(np.uint64)).view(np.int64))
            else:
                bands.append([])
        columns = [pa.array(sizes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, ["size", "bands"])

    signed = docs.select("node", "doc_id", sign("text").alias("signs"))
    found = signed.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("signs").alias("signs")
    )
    return found.select("node", "doc_id", "copies", "signs.*")


def candidate_groups(texts: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every text that shares a bucket with another one."""
    rows = texts.select("node", F.explode("bands").alias("bucket"))
    buckets = rows.groupBy("bucket").agg(F.min("node").alias("least"), F.max("node").alias("most"))
    shared = buckets.where(F.col("least") < F.col("most")).select("bucket", "least")
    return with_roots(components(rows.join(shared, "bucket").select("node", "least")))


def with_roots(found: DataFrame) -> DataFrame:
    """Add the roots of components themselves."""
    return found.union(found.select("root", "root").distinct())


def in_blocks(members: DataFrame) -> DataFrame:
    """Deal groups out to tasks: one row for every ``task`` in which a text is compared.

    Small groups share tasks. A group of several blocks has one task for each
    pair of them, and ``across`` tells that the two blocks differ.
    """
    sizes = members.groupBy("root").agg(F.sum("size").alias("total"))
    total = sizes.agg(F.sum("total")).first()[0] or 0
    shared = F.pmod(F.xxhash64("root"), F.lit(1 + total // BLOCK_SHINGLES))
    dealt = (
        members.join(sizes.withColumn("blocks", F.ceil(F.col("total") / BLOCK_SHINGLES)), "root")
        .withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    )
    pair = F.concat_ws(" ", "root", F.least("block", "other"), F.greatest("block", "other"))
    task = F.when(F.col("blocks") == 1, shared.cast("string")).otherwise(pair)
    return dealt.select("node", "root", "block", (F.col("block") != F.col("other")).alias("across"), task.alias("task"))


def likely_among(rows: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """``rows`` without most of those whose ``keys`` are not in ``wanted``; none that is there goes.

    Each key marks one bit of a table of fixed size, which is sent to all tasks.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS)) + 1
    bits = wanted.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    )
    within = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", F.floor(within / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = byte.bitwiseAND(F.pow(F.lit(2), within % 8).cast("int")) != 0
    return rows.join(F.broadcast(bits), F.bitmap_bucket_number(place) == F.col("part")).where(marked).select(*rows.columns)


def verified_links(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``node``, ``links`` and ``root`` from every task; links are checked exactly."""

    @F.arrow_udf("binary")
    def shingle_sets(texts: pa.Array) -> pa.Array:
        hashes = WordHashes()
        return pa.array([shingles(text, hashes).tobytes() for text in utf8_texts(texts)], pa.binary())

    def verify(table: pa.Table) -> pa.Table:
        node, group, block = (table[name].to_numpy() for name in ("node", "root", "block"))
        across, items = table["across"][0].as_py(), table["items"]
        order = np.lexsort((node, group))
        order = order[np.r_[True, np.diff(node[order]) != 0]]  # repeated rows of a document
        links, roots = np.zeros(len(node), np.int64), node.copy()
        for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            sets = [np.frombuffer(items[int(row)].as_py(), np.uint64) for row in rows]
            links[rows], connected = count_links(sets, block[rows] if across else None)
            roots[rows] = node[rows[connected]]
        return pa.table({"node": node[order], "links": links[order], "root": roots[order]})

    own = members.select(F.col("node").alias("own_node"), F.col("doc_id").alias("own_id"))
    likely = likely_among(docs, members, "node", "doc_id")
    # Not a semi join: Spark would move that one before the filter, and shuffle all texts.
    chosen = likely.join(own, (F.col("node") == F.col("own_node")) & F.col("doc_id").eqNullSafe(F.col("own_id")))
    sets = chosen.select("node", shingle_sets("text").alias("items"))
    return (
        in_blocks(members)
        .join(sets, "node")
        .groupBy("task")
        .applyInArrow(verify, "node bigint, links bigint, root bigint")
    )


def keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("node"), text.alias("text"))


def text_classes(docs: DataFrame) -> DataFrame:
    """Per distinct text of ``docs``: ``node``, ``doc_id``, ``copies``, ``n_links`` and ``class_id``."""
    bound_batches(docs.sparkSession)
    docs = keyed(docs)
    texts = stored(distinct_texts(docs), "texts")
    rows = texts.select("node", "doc_id", "size")
    members = stored(candidate_groups(texts).join(rows, "node"), "members")
    found = stored(verified_links(docs, members), "links")
    links = found.groupBy("node").agg(F.sum("links").alias("n_links"))
    classes = stored(with_roots(components(found.select("node", "root"))).join(rows.drop("size"), "node"), "classes")
    ids = classes.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    named = classes.join(ids, "root").select("node", "class_id").join(links, "node")
    return texts.join(named, "node", "left").select(
        "node", "doc_id", "copies", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("class_id", "doc_id").alias("class_id")
    )


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id``, ``n_links`` and ``n_copies`` of each row of ``docs``.

    Classes connect texts whose shingle sets have a Jaccard similarity of 0.8
    or more; ``class_id`` is the lowest ``doc_id`` of the class. ``n_links``
    counts the other texts that a text is similar to, ``n_copies`` the other
    rows with the same text. NULL counts as the empty text, and a text without
    words is similar to its copies only. Texts are told apart by a 64-bit
    hash. Other columns than ``doc_id`` and ``text`` are left out.
    """
    classes = text_classes(docs).select("node", "class_id", "n_links", (F.col("copies") - 1).alias("n_copies"))
    return keyed(docs).select("doc_id", "node").join(classes, "node").drop("node")


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each class the row with the lowest ``doc_id`` stays.

    All columns are kept. Rows that repeat both id and text count as one.
    """
    kept = text_classes(docs).where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(
        F.struct("node", "doc_id").alias("key")
    )
    key = F.struct(F.xxhash64(F.coalesce("text", F.lit(""))).alias("node"), "doc_id").alias("key")
    return docs.select(F.struct("*").alias("doc"), key).join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")
