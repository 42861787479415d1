"""Exact search for the highest inner products, with elimination by pivots.

Distances from every vector to a table of pivots are computed once. The
triangle inequality turns them into a lower bound of the distance between a
query and a candidate, the largest over all pivots, and so into an upper bound
of their inner product. Candidates are evaluated from the highest bound down;
those whose bound lies under the query's k-th best score so far are never
evaluated, so the result is exact.

Queries and candidates are cut into blocks of fixed size, and blocks meet, not
rows. The blocks lie in the shared folder: memory is bounded by two blocks, and
a lost executor costs only the pairs of blocks that it was working on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attendflow.llm.text import stored

PIVOTS = 32

# Vectors from which pivots are chosen, and among which each query finds its first scores.
SAMPLE = 2048

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 4096

# Queries compared at once, and candidates of each that are evaluated first.
QUERIES_AT_ONCE = 128
FIRST_WAVE = 256

# Components are clipped to this size, so that every score fits a 64-bit integer.
LARGEST = 1 << 24

BLOCK_SCHEMA = "ids array<bigint>, vectors binary, distances binary, norms binary, least binary"


def whole_components(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of every component; NULL if one is NULL or not finite."""
    x = vector.cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    whole = F.transform(x, lambda v: F.greatest(F.least(F.floor(v * scale), F.lit(LARGEST)), F.lit(-LARGEST)))
    return F.when(finite, whole)


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors of the sample that lie far from each other, each the farthest from those before it."""
    chosen = [0]
    gap = ((sample - sample[0]) ** 2).sum(1)
    while len(chosen) < count and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, ((sample - sample[chosen[-1]]) ** 2).sum(1))
    return sample[chosen]


def best(owners: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each owner, ties to the smaller id, in that order."""
    order = np.lexsort((ids, -scores, owners))
    owners, ids, scores = owners[order], ids[order], scores[order]
    starts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]]) if len(owners) else np.zeros(0, np.int64)
    place = np.arange(len(owners)) - np.repeat(starts, np.diff(np.r_[starts, len(owners)]))
    return owners[place < k], ids[place < k], scores[place < k]


class Searcher:
    """What all tasks know: pivots, a sample, and the number type in which scores are exact."""

    def __init__(self, sample_ids: np.ndarray, sample: np.ndarray, width: int, longest: int, k: int) -> None:
        # Partial sums of a product never exceed the longest squared norm.
        self.kind = np.float32 if longest < 1 << 24 else np.float64 if longest < 1 << 53 else np.int64
        self.width, self.k = width, k
        self.sample_ids, self.sample = sample_ids, sample.astype(self.kind)
        self.pivots = choose_pivots(sample.astype(np.float64))
        # Covers the rounding of distances and bounds.
        self.slack = 1e-5 * longest + 1

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """One row per vector; shorter vectors end in zeros."""
        sizes = np.diff(vectors.offsets.to_numpy())
        rows = np.zeros((len(vectors), self.width), self.kind)
        rows[np.arange(self.width) < sizes[:, None]] = vectors.flatten().to_numpy()
        return rows

    def distances(self, rows: np.ndarray) -> np.ndarray:
        """Distance of every row to every pivot, one line per pivot."""
        rows = rows.astype(np.float64)
        squares = (rows**2).sum(1) + (self.pivots**2).sum(1)[:, None] - 2 * self.pivots @ rows.T
        return np.sqrt(np.maximum(squares, 0)).astype(np.float32)

    def least_scores(self, ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The k-th best score of each query within the sample, which its result will reach."""
        if len(self.sample) <= self.k:
            return np.full(len(rows), -np.inf)
        scores = (rows @ self.sample.T).astype(np.float64)
        scores[ids[:, None] == self.sample_ids] = -np.inf
        return np.partition(scores, -self.k, axis=1)[:, -self.k]

    def block(self, table: pa.Table) -> pa.Table:
        """All rows of a block as one row."""
        ids = table["vec_id"].combine_chunks().to_numpy(zero_copy_only=False).astype(np.int64)
        rows = self.matrix(table["vector"].combine_chunks())
        least = self.least_scores(ids, rows) if table["asked"][0].as_py() else np.zeros(0)
        norms = (rows.astype(np.float64) ** 2).sum(1)
        columns = [[ids], [rows.tobytes()], [self.distances(rows).tobytes()], [norms.tobytes()], [least.tobytes()]]
        types = [pa.list_(pa.int64()), *[pa.binary()] * 4]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["ids", "vectors", "distances", "norms", "least"])

    def opened(self, block: dict) -> tuple[np.ndarray, ...]:
        ids = np.array(block["ids"], np.int64)
        return (
            ids,
            np.frombuffer(block["vectors"], self.kind).reshape(len(ids), self.width),
            np.frombuffer(block["distances"], np.float32).reshape(-1, len(ids)),
            np.frombuffer(block["norms"]),
            np.frombuffer(block["least"]),
        )

    def compare(self, asked: dict, held: dict) -> Iterator[tuple[np.ndarray, ...]]:
        """Query ids, vector ids and scores that may belong to the result, at most k per query."""
        query_ids, queries, query_distances, query_norms, least_scores = self.opened(asked)
        ids, rows, distances, norms, _ = self.opened(held)
        for start in range(0, len(query_ids), QUERIES_AT_ONCE):
            part = slice(start, start + QUERIES_AT_ONCE)
            own, wanted, least = query_ids[part], queries[part], least_scores[part].copy()
            gap = np.zeros((len(own), len(ids)), np.float32)
            for one, other in zip(query_distances[:, part], distances):
                np.maximum(gap, np.abs(one[:, None] - other), out=gap)
            highest = (query_norms[part, None] + norms - gap.astype(np.float64) ** 2) / 2 + self.slack
            highest[own[:, None] == ids] = -np.inf
            if len(ids) > 2 * FIRST_WAVE:
                first = np.argpartition(highest, -FIRST_WAVE, axis=1)[:, -FIRST_WAVE:]
                scores = np.einsum("qd,qcd->qc", wanted, rows[first]).astype(np.float64)
                scores[np.take_along_axis(highest, first, 1) == -np.inf] = -np.inf
                least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k]) if self.k <= FIRST_WAVE else least
            open_pairs = (highest >= least[:, None]) & (highest > -np.inf)
            left = np.flatnonzero(open_pairs.any(0))
            scores = wanted @ rows[left].T
            query, candidate = np.nonzero((scores >= least[:, None]) & open_pairs[:, left])
            yield best(own[query], ids[left[candidate]], scores[query, candidate].astype(np.int64), self.k)


def _blocks(vectors: DataFrame, searcher: Searcher, rows: int, size: int, asked: bool) -> DataFrame:
    """The vectors in blocks of about ``size`` rows, dealt by a hash, in the shared folder."""
    count = -(-rows // size)
    number = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(count)).alias("block")
    dealt = vectors.select("vec_id", "vector", F.lit(asked).alias("asked"), number)
    # A stated number of partitions keeps small tables in several files, which are searched in parallel.
    groups = dealt.repartition(count, "block").groupBy("block")
    return stored(groups.applyInArrow(lambda table: searcher.block(table), BLOCK_SCHEMA), "blocks")


def highest_products(vectors: DataFrame, asked: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row where ``asked`` holds.

    ``vectors`` has ``vec_id`` and ``vector``, whole numbers as made by
    ``whole_components``; other columns are left out. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller id. Rows
    with a NULL id or vector take no part, a query never finds rows of its own
    id, and a shorter vector counts as filled up with zeros. Without queries
    or without other rows the result is empty. Of repeated rows, each counts.
    """
    vectors = vectors.select("vec_id", "vector", F.coalesce(asked, F.lit(False)).alias("asked"))
    vectors = stored(vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()), "vectors")
    norm = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    facts = vectors.agg(F.count("*"), F.count_if("asked"), F.max(F.size("vector")), F.max(norm)).first()
    result = "query_id bigint, vec_id bigint, score bigint"
    if not facts[1]:
        found = vectors.sparkSession.createDataFrame([], result)
    else:
        sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "vector").toArrow()
        ids = sample["vec_id"].to_numpy()
        rows = np.zeros((len(ids), facts[2]))
        for row, vector in zip(rows, sample["vector"].to_pylist()):
            row[: len(vector)] = vector
        searcher = Searcher(ids, rows, facts[2], int(facts[3]), k)
        queries = _blocks(vectors.where("asked"), searcher, facts[1], QUERY_BLOCK, True)
        candidates = _blocks(vectors, searcher, facts[0], CANDIDATE_BLOCK, False)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pair in batch.to_pylist():
                    for found in searcher.compare(pair["asked"], pair["held"]):
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

        # Every block of the stated queries meets every block of candidates.
        pairs = candidates.select(F.struct("*").alias("held")).crossJoin(queries.select(F.struct("*").alias("asked")))
        found = pairs.mapInArrow(search, result)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
