"""Quality rules on word counts and on repetition found with suffix arrays.

The words of many texts are sorted as suffixes at once, by doubling the
compared length until every suffix has its own rank. Neighbours in that order
share the longest prefixes, so their common prefix lengths give the longest
repeated stretch of words from each position on. The union of these stretches
is what a text repeats; a document is rejected when it covers too much of the
text or when one stretch is too long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attendflow.llm.text import STEP, WordHashes, utf8_texts

# Shortest repeated stretch that counts, in words.
MIN_REPEAT = 8

# Words sorted together, to keep a task's memory small. A longer text is sorted alone.
SORTED_WORDS = 100_000

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"


def repeat_lengths(words: np.ndarray, texts: np.ndarray, shortest: int = MIN_REPEAT) -> np.ndarray:
    """Length of the longest stretch from each word on that its text holds twice.

    ``words`` are word hashes of several texts one after the other, ``texts``
    the ascending number of each word's text. Lengths under ``shortest`` may be
    given as 0.
    """
    n = len(words)
    if n == 0:
        return np.zeros(0, np.int64)
    # Ranks number the suffixes by their first `width` words; equal ones share the lowest place.
    by = words + texts.astype(np.uint64) * STEP  # equal words of different texts differ
    order = np.argsort(by)
    by = by[order]
    fresh = np.r_[True, by[1:] != by[:-1]]
    starts = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    rank = np.empty(n, np.int64)
    rank[order] = starts
    levels, width = [rank], 1
    tied = order[~(fresh & np.r_[fresh[1:], True])]
    while len(tied):
        # A suffix that ends within `width` words, or runs into the next text, comes first.
        later = tied + width
        inside = later < n
        later[~inside] = 0
        inside &= texts[later] == texts[tied]
        then = np.where(inside, rank[later] + 1, 0)
        by = rank[tied] * (n + 1) + then
        order = np.argsort(by)
        tied, by, old = tied[order], by[order], rank[tied[order]]
        fresh = np.r_[True, by[1:] != by[:-1]]
        first = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], np.arange(len(by)), 0))
        starts = np.maximum.accumulate(np.where(fresh, np.arange(len(by)), 0))
        rank = rank.copy()
        rank[tied] = old + starts - first
        levels.append(rank)
        tied = tied[~(fresh & np.r_[fresh[1:], True])]
        width *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    # Common prefixes of neighbours, from the widest level down.
    least = min(len(levels) - 1, int(np.log2(shortest)))
    near = np.flatnonzero(levels[least][suffixes[1:]] == levels[least][suffixes[:-1]])
    left, right, common = suffixes[near].copy(), suffixes[near + 1].copy(), np.zeros(len(near), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        inside = np.maximum(left, right) < n
        same = inside.copy()
        same[inside] = levels[level][left[inside]] == levels[level][right[inside]]
        for position in (left, right, common):
            position[same] += 1 << level
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, suffixes[near], common)
    np.maximum.at(longest, suffixes[near + 1], common)
    return longest


def covered(longest: np.ndarray, shortest: int = MIN_REPEAT) -> np.ndarray:
    """Whether each word lies in a repeated stretch of at least ``shortest`` words."""
    starts = np.flatnonzero(longest >= shortest)
    change = np.zeros(len(longest) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + longest[starts], -1)
    return np.cumsum(change[:-1]) > 0


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]


def text_statistics(column: pa.Array) -> pa.Array:
    """Counts of each whole text; all 0 for NULL. Repeats are in words."""
    texts = utf8_texts(column)
    hashes = WordHashes()
    found = np.zeros((len(texts), 6), np.int64)
    waiting: list[np.ndarray] = []
    numbers: list[int] = []

    def sort_waiting() -> None:
        sizes = [len(words) for words in waiting]
        longest = repeat_lengths(np.concatenate(waiting), np.repeat(np.arange(len(sizes)), sizes))
        starts = np.cumsum([0, *sizes[:-1]])
        found[numbers, 4] = np.add.reduceat(covered(longest).astype(np.int64), starts)
        found[numbers, 5] = np.maximum.reduceat(np.where(longest >= MIN_REPEAT, longest, 0), starts)
        waiting.clear()
        numbers.clear()

    for i, text in enumerate(texts):
        words = text.split()
        if not words:
            continue
        joined = b"".join(words)
        # Bytes 128 to 191 continue a character.
        kinds = np.bincount(np.frombuffer(joined, np.uint8), minlength=256)
        found[i, :4] = len(words), len(joined) - kinds[128:192].sum(), kinds[list(SYMBOLS)].sum(), _duplicate_lines(text)
        if len(words) >= 2 * MIN_REPEAT or len(set(words)) < len(words):
            if waiting and sum(map(len, waiting)) + len(words) > SORTED_WORDS:
                sort_waiting()
            waiting.append(hashes.of(words))
            numbers.append(i)
    if waiting:
        sort_waiting()
    return pa.StructArray.from_arrays([pa.array(counts) for counts in found.T.copy()], STATISTICS)


def repetition_verdict(
    most_covered: float = 0.3, longest: int = 100, longest_share: float = 0.15, stats: str = "stats"
) -> Column:
    """Whether repeats cover at most a fraction of the words, and no single one is too long.

    A repeat may have ``longest`` words and make up ``longest_share`` of its text.
    """
    share = F.col(f"{stats}.n_repeat_words") <= most_covered * F.col(f"{stats}.n_words")
    most = F.least(F.lit(longest), longest_share * F.col(f"{stats}.n_words"))
    return share & (F.col(f"{stats}.longest_repeat") <= most)


def apply_rules(docs: DataFrame, least_words: int = 20, most_repeated: float = 0.3) -> DataFrame:
    """``doc_id``, the statistics of ``docs``, ``base_failed`` and ``kept``.

    The base rules reject texts of fewer than ``least_words`` words (NULL and
    empty ones too) and those that repeat more than ``most_repeated`` of their
    words; the others are judged by ``repetition_verdict``. Repeated rows are
    kept and other columns than ``doc_id`` and ``text`` are left out.
    """
    statistics = F.arrow_udf(text_statistics, f"struct<{','.join(f'{name}:bigint' for name in STATISTICS)}>")
    stats = docs.select("doc_id", statistics("text").alias("stats"))
    failed = (F.col("stats.n_words") < least_words) | (
        F.col("stats.n_repeat_words") * 100 > F.col("stats.n_words") * round(100 * most_repeated)
    )
    return stats.select("doc_id", "stats.*", failed.alias("base_failed"), (~failed & repetition_verdict()).alias("kept"))
