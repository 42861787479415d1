"""SimHash fingerprints of texts and the search for near ones, in Spark expressions alone.

Terms are pairs of neighbouring words, weighted by their length: long terms
tell texts apart, short ones occur everywhere. Each term votes with its weight
for the bits set in its hash and against the others. Texts that share most
terms get fingerprints that differ in few of their 128 bits.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attendflow.llm.text import WORD

HALVES = 2  # 64-bit numbers that make up a fingerprint
BITS = 64 * HALVES
LANES = 0x0000000100000001  # two 32-bit counters in one number
MOST_WEIGHT = 15

# Bits in which edited copies may differ: texts that share 80% of their runs of five
# words are mostly 3 to 20 bits apart, unrelated ones mostly more than 35.
EDITED = 20


def fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and the ``fingerprint`` (two 64-bit numbers) of each row's ``text``.

    ``keys`` identify a row; rows that repeat them and the text count once in
    the result. Case is ignored. A text without words (or NULL) has all bits 0.
    A sum holds the votes for two bits, which is exact up to 280 million words.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), WORD.replace("^", ""), " ")), " ")
    terms = texts.select(*keys, F.explode(F.arrays_zip(words.alias("a"), F.slice(words, 2, 1 << 30).alias("b"))).alias("term"))
    length = F.length("term.a") + F.coalesce(F.length("term.b"), F.lit(0))
    hashed = terms.select(
        *keys,
        F.least(length, F.lit(MOST_WEIGHT)).cast("long").alias("weight"),
        *[F.xxhash64(F.lit(half), "term.a", "term.b").alias(f"hash{half}") for half in range(HALVES)],
    )
    votes = [
        F.sum(F.shiftrightunsigned(f"hash{half}", bit).bitwiseAND(F.lit(LANES)) * F.col("weight")).alias(f"votes{half}_{bit}")
        for half in range(HALVES)
        for bit in range(32)
    ]
    summed = hashed.groupBy(*keys).agg(F.sum("weight").alias("weight"), *votes)

    def number(half: int) -> Column:
        total = F.lit(0).cast("long")
        for bit in range(32):
            counted = F.col(f"votes{half}_{bit}")
            for place, votes in ((bit, counted.bitwiseAND(F.lit(0xFFFFFFFF))), (bit + 32, F.shiftrightunsigned(counted, 32))):
                total = total.bitwiseOR(F.shiftleft((2 * votes > F.col("weight")).cast("long"), place))
        return total

    return summed.select(*keys, F.array(*[number(half) for half in range(HALVES)]).alias("fingerprint"))


def as_text(fingerprint: Column) -> Column:
    """32 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(fingerprint[half]), 16, "0") for half in range(HALVES)]))


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return sum((F.bit_count(a[half].bitwiseXOR(b[half])) for half in range(1, HALVES)), F.bit_count(a[0].bitwiseXOR(b[0])))


def likeness(a: Column, b: Column) -> Column:
    """Cosine of the angle between the texts' terms that the distance stands for, from 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * (3.141592653589793 / BITS)))


def _tables(blocks: int) -> list[tuple[int, int]]:
    """The two halves of a bit mask for each of the ``blocks`` that all bits are dealt out to."""
    places = list(range(BITS))
    random.Random(0).shuffle(places)
    return [_halves(*places[block::blocks]) for block in range(blocks)]


def _halves(*places: int) -> tuple[int, int]:
    """The fingerprint with these bits set, as two signed numbers."""
    value = sum(1 << place for place in places)
    return tuple(int.from_bytes(value.to_bytes(16, "little")[i : i + 8], "little", signed=True) for i in (0, 8))


def _keys(df: DataFrame, name: str, tables: list[tuple[int, int]], flipped: bool) -> DataFrame:
    """One ``key`` for each table from the bits in its mask and, if ``flipped``, one more for each of these bits inverted."""
    rows = []
    for number, mask in enumerate(tables):
        bits = [_halves(place) for place in range(BITS)] if flipped else []
        changes = [(0, 0), *[bit for bit in bits if bit[0] & mask[0] or bit[1] & mask[1]]]
        rows += [f"struct({number}, {', '.join(f'{half}L' for half in (*mask, *change))})" for change in changes]
    probes = df.select("fingerprint", F.inline(F.expr(f"array({', '.join(rows)})")).alias("table", "mask0", "mask1", "flip0", "flip1"))
    parts = [F.col("fingerprint")[half].bitwiseXOR(F.col(f"flip{half}")).bitwiseAND(F.col(f"mask{half}")) for half in range(HALVES)]
    return probes.select(F.col("fingerprint").alias(name), "table", F.xxhash64(*parts).alias("key"))


def _compared(queries: DataFrame, index: DataFrame, radius: int) -> DataFrame:
    """``near_fingerprints`` for any radius: each task compares a part of ``index`` with all ``queries``, 16 bytes each."""
    halves = range(HALVES)
    asked = queries.select(*[F.col("fingerprint")[half].alias(f"a{half}") for half in halves])
    # Spread evenly: the table is small, but the comparisons are many.
    spread = index.repartition(4 * index.sparkSession.sparkContext.defaultParallelism)
    known = spread.select(*[F.col("fingerprint")[half].alias(f"b{half}") for half in halves])
    differing = [F.bit_count(F.col(f"a{half}").bitwiseXOR(F.col(f"b{half}"))) for half in halves]
    apart = sum(differing[1:], differing[0])
    return known.join(F.broadcast(asked), apart <= radius).select(
        F.array(*[f"a{half}" for half in halves]).alias("fingerprint"),
        F.array(*[f"b{half}" for half in halves]).alias("near"),
        apart.alias("distance"),
    )


def near_fingerprints(queries: DataFrame, index: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """Pairs of a ``fingerprint`` in ``queries`` and one in ``index`` within ``radius`` bits.

    Both tables hold distinct fingerprints. Returns ``fingerprint``, ``near``
    and ``distance``. Up to a radius of ``2 * blocks - 1`` at most one bit
    differs in one of the ``blocks`` that the bits are dealt out to, and pairs
    meet there. Fewer blocks give longer keys, and fewer candidates for each.
    Beyond this radius, every query is compared with every fingerprint.
    """
    if radius >= 2 * blocks:
        return _compared(queries, index, radius)
    tables = _tables(blocks)
    a, b = F.col("fingerprint"), F.col("near")
    # A pair can meet in several tables; the first one returns it.
    first = F.lit(None)
    for number, mask in reversed(list(enumerate(tables))):
        differing = [F.bit_count(a[half].bitwiseXOR(b[half]).bitwiseAND(F.lit(mask[half]))) for half in range(HALVES)]
        first = F.when(sum(differing[1:], differing[0]) <= 1, number).otherwise(first)
    probes = _keys(queries, "fingerprint", tables, True).withColumnRenamed("table", "probed").withColumnRenamed("key", "probe")
    met = (F.col("probe") == F.col("key")) & (F.col("probed") == F.col("table")) & (distance(a, b) <= radius) & (F.col("table") == first)
    return probes.join(_keys(index, "near", tables, False), met).select("fingerprint", "near", distance(a, b).alias("distance"))
