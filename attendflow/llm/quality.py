"""Quality classifier: regularised quadratic discriminant analysis of text statistics.

Each document becomes a short vector of language-independent statistics. Per
class, the labelled vectors give a mean and a covariance, which is shrunk
towards the pooled covariance and its diagonal. A document's score compares
the two Gaussian log densities; their Mahalanobis distances use the Cholesky
factors computed once with the model. Sums over the labelled rows are made in
Spark, and one small matrix per class reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendflow.llm.text import bound_batches, utf8_texts

UPPER, LOWER, DIGIT, SPACE, MARK, SYMBOL, OTHER = range(7)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, OTHER)
    for kind, characters in {
        UPPER: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        LOWER: b"abcdefghijklmnopqrstuvwxyz",
        DIGIT: b"0123456789",
        SPACE: b" \t\n\v\f\r",
        MARK: b".,;:!?'\"()-",
        SYMBOL: b"#$%&*+/<=>@[\\]^_`{|}~",
    }.items():
        kinds[list(characters)] = kind
    return kinds


KINDS = _byte_kinds()
STATISTICS = 11


def statistics(text: bytes) -> list[float]:
    """Transformed statistics of one whole text; an empty text has its own fixed values."""
    words = text.split()
    n = len(words)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    kinds = np.bincount(KINDS, counts, minlength=7)
    letters = kinds[UPPER] + kinds[LOWER] + kinds[OTHER]
    shown = max(1.0, len(text) - kinds[SPACE])
    distinct = len(set(words))
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    lines = [line for line in text.split(b"\n") if line]
    return [
        np.log1p(n),
        np.log1p(shown / max(1, n)),
        np.sqrt(kinds[UPPER] / max(1.0, letters)),
        np.sqrt(kinds[DIGIT] / shown),
        np.sqrt(kinds[MARK] / shown),
        np.sqrt(kinds[SYMBOL] / shown),
        np.sqrt(counts[ord("!")] / shown),
        np.log1p(distinct) / np.log1p(max(1, n)),
        np.sqrt(repeats / max(1, n)),
        np.sqrt((len(lines) - len(set(lines))) / max(1, len(lines))),
        np.log1p(n / max(1, len(lines))),
    ]


def all_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for every text; NULL counts as empty."""
    return np.array([statistics(text) for text in utf8_texts(texts)]).reshape(-1, STATISTICS)


# The score of a model that knows only one class, or none.
NEUTRAL = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Per class (0 low, 1 high): mean, inverse Cholesky factor, half log determinant."""

    means: np.ndarray
    factors: np.ndarray
    half_logs: np.ndarray
    prior: float
    scale: float

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 of the rows of ``stats``; higher means class 1 is likelier."""
        density = [
            -0.5 * np.square((stats - mean) @ factor.T).sum(axis=1) - half_log
            for mean, factor, half_log in zip(self.means, self.factors, self.half_logs)
        ]
        odds = (density[1] - density[0]) / self.scale + self.prior
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def moments(labelled: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Per label: number of rows, sum and sum of outer products of ``stats``."""
    width = STATISTICS
    size = 1 + width + width * width

    def partial(batches):
        total = np.zeros((2, size))
        for batch in batches:
            stats = batch["stats"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            label = batch["label"].to_numpy(zero_copy_only=False)
            for k in (0, 1):
                rows = stats[label == k]
                total[k] += np.concatenate([[len(rows)], rows.sum(axis=0), (rows.T @ rows).ravel()])
        yield pa.RecordBatch.from_pydict(
            {"label": np.repeat([0, 1], size), "place": np.tile(np.arange(size), 2), "total": total.ravel()}
        )

    sums = labelled.mapInArrow(partial, "label bigint, place bigint, total double")
    found = np.zeros((2, size))
    for row in sums.groupBy("label", "place").agg(F.sum("total").alias("total")).collect():
        found[row["label"], row["place"]] = row["total"]
    return {k: (found[k, 0], found[k, 1 : 1 + width], found[k, 1 + width :].reshape(width, width)) for k in (0, 1)}


def fit(labelled: DataFrame, shrinkage: float = 0.3, ridge: float = 1e-3, scale: float = 4.0) -> QualityModel:
    """Fit the model on rows of ``stats`` and ``label`` (0 or 1).

    If one of the labels does not occur, nothing can be told apart and every
    text scores ``NEUTRAL``.

    Each class covariance is mixed with the pooled one (``shrinkage``), and
    ``ridge`` is added to its diagonal, so constant statistics do no harm.
    ``scale`` tempers the log density difference, which is too sure of itself
    as the statistics depend on each other.
    """
    sums = moments(labelled)
    if not all(count for count, _, _ in sums.values()):
        return QualityModel(np.zeros((2, STATISTICS)), np.zeros((2, STATISTICS, STATISTICS)), np.zeros(2), 0.0, scale)
    means = np.array([total / count for count, total, _ in sums.values()])
    spreads = [
        outer / count - np.outer(mean, mean) for (count, _, outer), mean in zip(sums.values(), means)
    ]
    counts = np.array([count for count, _, _ in sums.values()])
    pooled = np.tensordot(counts / counts.sum(), spreads, 1)
    factors, half_logs = [], []
    for spread in spreads:
        lower = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * pooled + ridge * np.eye(len(pooled)))
        factors.append(np.linalg.inv(lower))
        half_logs.append(np.log(np.diag(lower)).sum())
    return QualityModel(means, np.array(factors), np.array(half_logs), float(np.log(counts[1] / counts[0])), scale)


def train(docs: DataFrame, labels: DataFrame, most_documents: int = 20_000) -> QualityModel:
    """Fit the model on the documents of ``docs`` that ``labels`` (``doc_id``, ``label``) names.

    About ``most_documents`` of them are used, chosen by a hash of their ids;
    if there are fewer labels, all are. NULL ids match nothing.
    """

    @F.arrow_udf("array<double>")
    def stats(texts: pa.Array) -> pa.Array:
        return pa.array(list(all_statistics(texts)), pa.list_(pa.float64()))

    bound_batches(docs.sparkSession)
    share = min(1.0, most_documents / max(1, labels.count()))
    draw = F.pmod(F.xxhash64(F.lit("quality"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = docs.where(draw < share).select("doc_id", stats("text").alias("stats"))
    return fit(chosen.join(labels, "doc_id").select("stats", F.col("label").cast("bigint").alias("label")))


def with_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Each row of ``docs`` as ``doc`` with its ``score``; empty and NULL texts get one too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(all_statistics(texts)))

    bound_batches(docs.sparkSession)
    return docs.select(F.struct("*").alias("doc"), score("text").alias("score"))
