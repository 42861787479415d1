"""Whole texts, their words and word hashes, for functions inside Spark tasks.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attendflow.sources.tables import new_work_dir

# The pattern of a word for Spark's own functions.
WORD = r"[^\x20\x09-\x0D]+"

# Words remembered by one hash table, about 200 bytes each.
REMEMBERED_WORDS = 200_000

# Size of the batches in which texts reach Python.
BATCH_BYTES = 4 << 20

# Odd multiplier that combines the hashes of neighbouring words.
STEP = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def bound_batches(spark: SparkSession) -> None:
    """Send texts to Python in batches of about 4 MB, unless the session sets its own bound.

    A task holds several copies of a batch beside the executor's heap.
    """
    bound = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(bound, None) is None:
        spark.conf.set(bound, BATCH_BYTES)


@cache
def _trim() -> Callable[[int], int]:
    try:
        return ctypes.CDLL(None).malloc_trim
    except (AttributeError, OSError, TypeError):  # only some systems have it
        return lambda keep: 0


def return_memory() -> None:
    """Give memory that earlier batches used back to the system.

    Workers live on from one function to the next, and several share a machine.
    """
    pa.default_memory_pool().release_unused()
    _trim()(0)


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text, empty for NULL."""
    return_memory()
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


class WordHashes(dict):
    """64-bit hashes of words, equal on every machine; frequent ones are remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` neighbouring words; none if there are fewer."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total *= STEP
        total += hashes[i : i + count]
    return mixed(total)


def row_hashes(rows: np.ndarray) -> np.ndarray:
    """One hash for every row of a matrix of integers."""
    total = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        total = total * STEP + column + np.uint64(1)
    return mixed(total)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def lists(items: Iterable[int], values: pa.Array) -> pa.ListArray:
    """A list column from the number of items of each row and all items in a row."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(list(items))]), pa.int32()), values)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the session's shared folder and read it back.

    Later plans do not compute it again, survive the loss of executors, and
    know its size, so that Spark itself broadcasts it only if it is small.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
