"""Remove passages that an earlier document, or the same one further up, already holds.

Three kinds of passages are compared as a whole over all documents, by digests of
their words: lines, paragraphs, and stretches of ``LEAST_WORDS`` words. Lines and
paragraphs go completely. Stretches find what stands inside a line or is wrapped
differently in another text: texts are cut into units of about seven words at places
that depend on the surrounding words alone, so that a shared passage is cut alike
wherever it stands, and neighbouring units that just hold ``LEAST_WORDS`` words form
a stretch.

The document with the lowest id keeps a passage, at its first place there, and the
others are removed, so nothing goes that only stands in pieces in several texts. A run
of one word inside a line is a single passage, not repeats of itself. A repeated
passage of 50 words has at least 20 of them in whole units; shorter repeats, such as
common headings, stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attendflow.llm.text import STEP, WordHashes, bound_batches, lists, mixed, stored, utf8_texts, window_hashes

LEAST_WORDS = 20

# A unit starts where no hash of two words within this many places is lower. Ties
# start units too, so that a run of one repeated word is cut alike at any length.
REACH = 3

# STEP times this is 1 in 64 bits.
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))

SPACE = np.zeros(256, bool)
SPACE[list(b" \t\n\v\f\r")] = True


def unit_starts(hashes: np.ndarray) -> np.ndarray:
    """Numbers of the words that start a unit; the first word always does."""
    values = window_hashes(hashes, 2)
    if len(values) <= 2 * REACH:
        return np.zeros(min(1, len(hashes)), np.int64)
    middle = values[REACH:-REACH]
    lowest = np.ones(len(middle), bool)
    for i in range(2 * REACH + 1):
        if i != REACH:
            lowest &= middle <= values[i : i + len(middle)]
    return np.r_[0, np.flatnonzero(lowest) + REACH]


def run_digests(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One digest for each run of words from ``first`` up to ``last``, alike wherever the run stands."""
    powers = np.cumprod(np.r_[np.uint64(1), np.full(len(hashes), STEP)])
    sums = np.cumsum(np.r_[np.uint64(0), hashes * powers[:-1]])
    back = np.cumprod(np.r_[np.uint64(1), np.full(len(hashes), BACK)])
    return mixed((sums[last] - sums[first]) * back[first]).view(np.int64)


def word_places(text: bytes) -> np.ndarray:
    """Byte at which each word starts."""
    blank = SPACE[np.frombuffer(text, np.uint8)]
    return np.flatnonzero(~blank & np.r_[True, blank[:-1]])


def written_units(text: bytes, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word, and word after the last, of all lines and paragraphs with words."""
    line_ends = np.searchsorted(places, np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n")))
    # A line without words ends a paragraph.
    paragraph_ends = line_ends[1:][line_ends[1:] == line_ends[:-1]]
    lines, paragraphs = (np.unique(np.r_[0, ends, len(places)]) for ends in (line_ends, paragraph_ends))
    return np.r_[lines[:-1], paragraphs[:-1]], np.r_[lines[1:], paragraphs[1:]]


def stretches(starts: np.ndarray, words: int, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word, and word after the last, of the shortest stretches of units with ``least_words`` words.

    There is one from each unit on and one up to each unit, so that they cover
    every longer passage of whole units. ``words`` is the length of the text.
    """
    ends = np.r_[starts, words][1:]
    last = np.searchsorted(ends, starts + least_words)
    first = np.searchsorted(starts, ends - least_words, side="right") - 1
    onward, back = last < len(ends), first >= 0
    return np.r_[starts[onward], starts[first[back]]], np.r_[ends[last[onward]], ends[back]]


def text_passages(text: bytes, places: np.ndarray, hashes: WordHashes, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, word after the last and digest of every passage of a text, in order; case of ASCII letters is ignored."""
    words = hashes.of(text.lower().split())
    spans = [written_units(text, places), stretches(unit_starts(words), len(words), least_words)]
    first, last = (np.concatenate(ends) for ends in zip(*spans))
    long = last - first >= least_words
    first, last = np.divmod(np.unique(first[long] * (len(words) + 1) + last[long]), len(words) + 1)
    return first, last, run_digests(words, first, last)


def repeated_within(first: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Whether each passage, by its first word and digest, stands further up in the text; a run of one word counts from its start."""
    order = np.argsort(digests, kind="stable")
    same = np.r_[False, np.diff(digests[order]) == 0][: len(order)]
    gaps = np.cumsum(same & np.r_[False, np.diff(first[order]) > 1][: len(order)])
    repeated = np.empty(len(order), bool)
    repeated[order] = gaps > np.maximum.accumulate(np.where(same, 0, gaps))
    return repeated


def repeated_spans(text: bytes, repeated: np.ndarray, hashes: WordHashes, least_words: int) -> list[tuple[int, int]]:
    """Byte offsets of what to remove, up to the next word that stays."""
    places = word_places(text)
    first, last, digests = text_passages(text, places, hashes, least_words)
    known = np.isin(digests, repeated) | repeated_within(first, digests)
    size = len(places) + 1
    covered = np.cumsum(np.bincount(first[known], minlength=size) - np.bincount(last[known], minlength=size)) > 0
    edges = np.flatnonzero(np.diff(np.r_[False, covered]))
    places = np.r_[places, len(text)]
    return [(int(places[a]), int(places[b])) for a, b in edges.reshape(-1, 2)]


def repeated_digests(docs: DataFrame, least_words: int) -> DataFrame:
    """``id`` of each document that repeats something, with the digests of its passages that an earlier one holds."""

    @F.arrow_udf("struct<digests:array<bigint>,within:boolean>")
    def cut(texts: pa.Array) -> pa.Array:
        hashes, found, within = WordHashes(), [np.zeros(0, np.int64)], []
        for text in utf8_texts(texts):
            first, _, digests = text_passages(text, word_places(text), hashes, least_words)
            found.append(np.unique(digests))
            within.append(len(found[-1]) < len(digests) and bool(repeated_within(first, digests).any()))
        digests = lists(map(len, found[1:]), pa.array(np.concatenate(found)))
        return pa.StructArray.from_arrays([digests, pa.array(within, pa.bool_())], ["digests", "within"])

    found = stored(docs.select(_rank().alias("id"), cut("text").alias("cut")).select("id", "cut.*"), "passages")
    rows = found.select("id", F.explode("digests").alias("digest"))
    holders = rows.groupBy("digest").agg(F.min("id").alias("keeper"), F.max("id").alias("last"))
    shared = holders.where(F.col("keeper") < F.col("last")).select("digest", "keeper")
    later = rows.join(shared, "digest").where(F.col("id") > F.col("keeper"))
    alone = found.where("within").select("id", F.lit(None).cast("long").alias("digest"))
    return later.select("id", "digest").union(alone).groupBy("id").agg(F.collect_set("digest").alias("repeated"))


def _rank() -> Column:
    return F.coalesce(F.col("doc_id"), F.lit((1 << 63) - 1))


def without_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Each row of ``docs`` as ``doc``, its remaining ``text`` and what was ``removed``.

    ``removed`` lists the start and end of each removed part in characters
    of the original text. A text that repeats earlier ones altogether becomes
    empty; NULL stays NULL. Of a passage that a text repeats itself, the first
    occurrence stays. Rows with the same ``doc_id`` count as one document and do
    not remove each other's text; a NULL id comes last.
    """

    @F.arrow_udf("struct<text:string,removed:array<struct<start:bigint,end:bigint>>>")
    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        hashes, kept, removed = WordHashes(), [], []
        for text, digests in zip(texts.cast(pa.binary()).to_pylist(), repeated):
            spans = []
            if text and digests.is_valid:
                spans = repeated_spans(text, digests.values.to_numpy(), hashes, least_words)
            if spans:
                # Bytes 128 to 191 continue a character.
                characters = np.r_[0, np.cumsum((np.frombuffer(text, np.uint8) & 192) != 128)]
                ends = [0, *(place for span in spans for place in span), len(text)]
                text = b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2]))
                spans = [{"start": int(characters[a]), "end": int(characters[b])} for a, b in spans]
            kept.append(text)
            removed.append(spans)
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(removed, span)], ["text", "removed"]
        )

    bound_batches(docs.sparkSession)
    found = repeated_digests(docs, least_words)
    rows = docs.select(F.struct("*").alias("doc"), _rank().alias("id")).join(found, "id", "left")
    return rows.select("doc", cut("doc.text", "repeated").alias("cut")).select("doc", "cut.*")


def clean_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages removed from ``text`` and all other columns as they are."""
    found = without_repeated_passages(docs)
    return found.select(*[F.col("text") if name == "text" else F.col(f"doc.`{name}`") for name in docs.columns])
