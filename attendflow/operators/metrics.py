"""Held-out metrics of binary classifiers, one row per model.

Threshold metrics (accuracy, weighted precision / recall / F1, positive-class
metrics) all derive from one confusion aggregate per model: a single pass with
map-side combining, instead of one evaluator pass per metric.

Exact ROC and PR curves need, for every distinct score, the number of
positives and negatives scoring at least as high: a prefix sum in descending
score order. A window over a model's scores would run in one task, so the sum
is built in parts:

1. rows are aggregated per (model, score) with map-side combining;
2. approximate quantiles of each model's distinct scores cut them into
   ranges of about equal size, one range per million distinct scores (at
   least 16), assigned by binary search;
3. a small per-bucket total table gives each bucket's offset (the
   per-score table feeds three branches, so it is checkpointed once);
4. a window inside each (model, bucket) adds the running part.

Areas are then sums of per-point terms, so no lag over the curve is needed:
AUC-ROC is ``sum(n_i * (2 * P_i - p_i)) / (2 * P * N)`` and AUC-PR sums
trapezoids between a point and its predecessor, whose counts are
``P_i - p_i`` and ``N_i - n_i``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attendflow.schema import MODEL_NAMES
from attendflow.sources.tables import materialize


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def model_order(c: str = "model", names: Sequence[str] = MODEL_NAMES) -> Column:
    """Tie-break position of a model name: listed names first, others after."""
    pos = F.array_position(F.array(*[F.lit(n) for n in names]), F.col(c))
    return F.when(pos > 0, pos).otherwise(F.lit(len(names) + 1))


# ---------------------------------------------------------------- confusion


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """``model``, ``tn``, ``fp``, ``fn``, ``tp`` (zero when absent)."""
    label = F.col("label")
    pred = F.col("prediction")
    return predictions.groupBy("model").agg(
        F.count_if((label == 0) & (pred == 0)).alias("tn"),
        F.count_if((label == 0) & (pred == 1)).alias("fp"),
        F.count_if((label == 1) & (pred == 0)).alias("fn"),
        F.count_if((label == 1) & (pred == 1)).alias("tp"),
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Four rows per model: label, predicted class and their row count."""
    counts = confusion_counts(predictions)
    return counts.select(
        "model",
        F.expr("stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) as (label, predicted, row_count)"),
    ).select("model", F.col("label").cast("int"), F.col("predicted").cast("int"), "row_count")


def threshold_metrics(counts: DataFrame) -> DataFrame:
    """Accuracy and class-size-weighted precision, recall and F1 per model.

    Precision of a class never predicted is 0; a class with no rows has
    weight 0. Weighted F1 averages per-class F1, so it is not the harmonic
    mean of weighted precision and recall.
    """
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    n0, n1 = tn + fp, fn + tp
    prec0 = F.coalesce(_ratio(tn, tn + fn), F.lit(0.0))
    prec1 = F.coalesce(_ratio(tp, tp + fp), F.lit(0.0))
    rec0 = F.coalesce(_ratio(tn, n0), F.lit(0.0))
    rec1 = F.coalesce(_ratio(tp, n1), F.lit(0.0))

    def f1(p: Column, r: Column) -> Column:
        return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))

    return counts.select(
        "model",
        _ratio(tn + tp, total).alias("accuracy"),
        _ratio(n0 * prec0 + n1 * prec1, total).alias("weighted_precision"),
        _ratio(n0 * rec0 + n1 * rec1, total).alias("weighted_recall"),
        _ratio(n0 * f1(prec0, rec0) + n1 * f1(prec1, rec1), total).alias("weighted_f1"),
        "tn",
        "fp",
        "fn",
        "tp",
    )


def positive_class_metrics(predictions: DataFrame) -> DataFrame:
    """Precision, recall and F1 of the missed-visit class alone."""
    c = confusion_counts(predictions)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return c.select(
        "model",
        _ratio(tp, tp + fp).alias("precision_miss"),
        _ratio(tp, tp + fn).alias("recall_miss"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1_miss"),
    )


# ------------------------------------------------------------------- curves


def scored_rows(predictions: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """``by``, ``score`` (second raw score), ``label`` of every row."""
    return predictions.select(*by, F.col("raw_prediction")[1].alias("score"), "label")


def _bucketed(per_score: DataFrame, rows_per_bucket: int, min_buckets: int) -> DataFrame:
    """Add ``_bucket`` (0 for the highest scores) from per-model score quantiles.

    Each model gets ``max(min_buckets, distinct scores / rows_per_bucket)``
    buckets. The cut points (a few per million distinct scores, one small
    list per model) come back to the driver and MLlib's ``Bucketizer``
    assigns buckets by binary search on the executors.
    """
    sizes = {r["model"]: r["n"] for r in per_score.groupBy("model").agg(F.count("*").alias("n")).collect()}
    parts = []
    for model, distinct in sorted(sizes.items()):
        buckets = max(min_buckets, -(-distinct // rows_per_bucket))
        cuts = [i / buckets for i in range(1, buckets)]
        rows = per_score.where(F.col("model") == F.lit(model))
        bounds = rows.agg(F.percentile_approx("score", cuts, max(10_000, 10 * buckets))).collect()[0][0]
        splits = [float("-inf")] + sorted(set(float(b) for b in bounds)) + [float("inf")]
        top = len(splits) - 2
        index = Bucketizer(splits=splits, inputCol="score", outputCol="_index", handleInvalid="keep").transform(rows)
        parts.append(index.withColumn("_bucket", (F.lit(top) - F.col("_index")).cast("int")).drop("_index"))
    if not parts:
        return per_score.withColumn("_bucket", F.lit(0))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def score_points(
    scored: DataFrame,
    rows_per_bucket: int = 1_000_000,
    min_buckets: int = 16,
    by: Sequence[str] = ("model",),
    copies: Column | None = None,
) -> DataFrame:
    """One row per curve and distinct score, with cumulative counts.

    There is one curve for each value of the ``by`` columns, which include
    ``model`` and hold no NULL. A row counts ``copies`` times, once by default.

    Columns: ``by``, ``score``, ``p``/``n`` (positives / negatives at the
    score), ``cum_p``/``cum_n`` (at or above it), ``cum_d`` (distinct scores at
    or above it) and the curve's totals ``tot_p``, ``tot_n``, ``tot_d``.
    """
    times = F.lit(1) if copies is None else copies
    per_score = materialize(
        scored.groupBy(*by, "score").agg(
            *(F.sum(F.when(F.col("label") == label, times).otherwise(0)).alias(c) for label, c in ((1, "p"), (0, "n")))
        )
    )
    bucketed = _bucketed(per_score, rows_per_bucket, min_buckets)
    totals = bucketed.groupBy(*by, "_bucket").agg(
        F.sum("p").alias("_bp"), F.sum("n").alias("_bn"), F.count("*").alias("_bd")
    )
    upto = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*by)
    offsets = totals.select(
        *by,
        "_bucket",
        (F.sum("_bp").over(upto) - F.col("_bp")).alias("_op"),
        (F.sum("_bn").over(upto) - F.col("_bn")).alias("_on"),
        (F.sum("_bd").over(upto) - F.col("_bd")).alias("_od"),
        F.sum("_bp").over(whole).alias("tot_p"),
        F.sum("_bn").over(whole).alias("tot_n"),
        F.sum("_bd").over(whole).alias("tot_d"),
    )
    inside = Window.partitionBy(*by, "_bucket").orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return bucketed.join(offsets, [*by, "_bucket"]).select(
        *by,
        "score",
        "p",
        "n",
        (F.col("_op") + F.sum("p").over(inside)).alias("cum_p"),
        (F.col("_on") + F.sum("n").over(inside)).alias("cum_n"),
        (F.col("_od") + F.count("*").over(inside)).alias("cum_d"),
        "tot_p",
        "tot_n",
        "tot_d",
    )


def curve_areas(points: DataFrame, by: Sequence[str] = ("model",)) -> DataFrame:
    """Exact trapezoid AUC-ROC and AUC-PR per curve from ``score_points`` rows."""
    p, n = F.col("p").cast("double"), F.col("n").cast("double")
    cp, cn = F.col("cum_p").cast("double"), F.col("cum_n").cast("double")
    prev_p, prev_n = cp - p, cn - n
    precision = cp / (cp + cn)
    prev_precision = F.when(prev_p + prev_n == 0, precision).otherwise(
        F.try_divide(prev_p, prev_p + prev_n)
    )
    return points.groupBy(*by).agg(
        F.sum(n * (2 * cp - p)).alias("_roc"),
        F.sum(p * (precision + prev_precision) / 2).alias("_pr"),
        F.first("tot_p").alias("_P"),
        F.first("tot_n").alias("_N"),
    ).select(
        *by,
        F.when(
            (F.col("_P") > 0) & (F.col("_N") > 0), F.col("_roc") / (2.0 * F.col("_P") * F.col("_N"))
        ).alias("auc_roc"),
        F.when(F.col("_P") > 0, F.col("_pr") / F.col("_P")).alias("auc_pr"),
    )


def binned_points(points: DataFrame, num_bins: int = 1000) -> DataFrame:
    """Merge adjacent distinct scores into at most ``num_bins`` bins.

    Bins hold about equal row counts; with ``num_bins`` or fewer distinct
    scores every score keeps its own point, so areas stay exact. ``points`` has
    the few rows per model of ``score_histogram``, so each window is small.
    """
    upto = Window.partitionBy("model").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("model")
    summed = points.select(
        "*",
        *(F.sum(c).over(upto).alias(f"cum_{c}") for c in ("p", "n")),
        *(F.sum(c).over(whole).alias(f"tot_{c}") for c in ("p", "n")),
        F.row_number().over(upto).alias("cum_d"),
        F.count("*").over(whole).alias("tot_d"),
    )
    rows_before = F.col("cum_p") + F.col("cum_n") - F.col("p") - F.col("n")
    by_rows = F.floor(rows_before * F.lit(num_bins) / (F.col("tot_p") + F.col("tot_n")))
    binned = summed.withColumn("_bin", F.when(F.col("tot_d") <= num_bins, F.col("cum_d")).otherwise(by_rows))
    return binned.groupBy("model", "_bin").agg(
        *(F.sum(c).alias(c) for c in ("p", "n")),
        *(F.max(c).alias(c) for c in ("score", "cum_p", "cum_n", "tot_p", "tot_n")),
    )


def roc_curve(points: DataFrame) -> DataFrame:
    """One ROC point per model and distinct score."""
    return points.select(
        "model",
        F.col("score").alias("threshold"),
        _ratio(F.col("cum_n"), F.col("tot_n")).alias("fpr"),
        _ratio(F.col("cum_p"), F.col("tot_p")).alias("tpr"),
    )


def pr_curve(points: DataFrame) -> DataFrame:
    """One precision-recall point per model and distinct score."""
    return points.select(
        "model",
        F.col("score").alias("threshold"),
        _ratio(F.col("cum_p"), F.col("tot_p")).alias("recall"),
        _ratio(F.col("cum_p"), F.col("cum_p") + F.col("cum_n")).alias("precision"),
    )


def auc_table(predictions: DataFrame, rows_per_bucket: int = 1_000_000, by: Sequence[str] = ("model",)) -> DataFrame:
    """Exact ``auc_roc`` and ``auc_pr`` per model, or per value of the ``by`` columns (``model`` among them)."""
    return curve_areas(score_points(scored_rows(predictions, by), rows_per_bucket, by=by), by)


# Points of a histogram that one task sends on for each model.
HISTOGRAM_POINTS = 8000


def merge_neighbours(scores: np.ndarray, counts: np.ndarray, points: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge equal scores, then neighbours until about ``points`` are left.

    ``counts`` has one column per kind of row. Merged neighbours hold at most
    a ``points``-th of all rows together and take the highest of their scores.
    With ``points`` or fewer distinct scores, none are merged.
    """
    order = np.argsort(scores, kind="stable")
    scores, counts = scores[order], counts[order]
    starts = np.flatnonzero(np.r_[True, scores[1:] != scores[:-1]])
    scores, counts = scores[starts], np.add.reduceat(counts, starts)
    if len(scores) <= points:
        return scores, counts
    group = (np.cumsum(counts.sum(1)) - 1) * points // counts.sum()
    last = np.r_[group[1:] != group[:-1], True]
    starts = np.r_[0, np.flatnonzero(last)[:-1] + 1]
    return scores[last], np.add.reduceat(counts, starts)


def _histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One histogram per model from rows ``model``, ``score``, ``p`` and ``n``."""
    found: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        names = batch["model"].dictionary_encode()
        codes = names.indices.to_numpy(zero_copy_only=False)
        scores = batch["score"].to_numpy(zero_copy_only=False)
        counts = np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in ("p", "n")])
        for code, name in enumerate(names.dictionary.to_pylist()):
            own = codes == code
            old = found.get(name, (np.zeros(0), np.zeros((0, 2), np.int64)))
            found[name] = merge_neighbours(np.r_[old[0], scores[own]], np.r_[old[1], counts[own]], HISTOGRAM_POINTS)
    for name, (scores, counts) in found.items():
        columns = [pa.array([name] * len(scores)), pa.array(scores), *(pa.array(c) for c in counts.T.copy())]
        yield pa.RecordBatch.from_arrays(columns, ["model", "score", "p", "n"])


def score_histogram(predictions: DataFrame, merging_tasks: int = 32) -> DataFrame:
    """``model``, ``score`` and its rows with (``p``) and without (``n``) the label, in bounded size.

    Each task reduces its rows to a histogram of fixed size, and a few tasks
    merge these, so distinct scores are never shuffled.
    """
    schema = "model string, score double, p bigint, n bigint"
    positive = (F.col("label") == 1).cast("bigint")
    rows = scored_rows(predictions).select("model", "score", positive.alias("p"), (1 - positive).alias("n"))
    merged = rows.mapInArrow(_histograms, schema).repartition(merging_tasks).mapInArrow(_histograms, schema)
    return merged.groupBy("model", "score").agg(F.sum("p").alias("p"), F.sum("n").alias("n"))


def binned_auc(predictions: DataFrame, num_bins: int = 1000) -> DataFrame:
    """Areas on at most ``num_bins`` score bins."""
    return curve_areas(binned_points(score_histogram(predictions), num_bins))


# --------------------------------------------------------------- comparison


def model_comparison(predictions: DataFrame) -> DataFrame:
    """All six held-out metrics per model."""
    thresholds = threshold_metrics(confusion_counts(predictions))
    areas = auc_table(predictions)
    return thresholds.join(areas, "model", "left").select(
        "model",
        "auc_roc",
        "auc_pr",
        "weighted_f1",
        "weighted_precision",
        "weighted_recall",
        "accuracy",
    )


def rank_by_auc(table: DataFrame) -> DataFrame:
    """Add ``rank_auc``: 1 for the highest AUC-ROC, ties by model order, then name.

    The window has no partition key, but its input has one row per model.
    """
    order = Window.orderBy(F.desc_nulls_last("auc_roc"), model_order(), F.col("model"))
    return table.withColumn("rank_auc", F.row_number().over(order).cast("int"))


def evaluate_models(predictions: DataFrame) -> DataFrame:
    """Areas, threshold metrics, confusion counts and AUC rank per model."""
    thresholds = threshold_metrics(confusion_counts(predictions))
    areas = auc_table(predictions)
    table = thresholds.join(areas, "model", "left").select(
        "model",
        "auc_roc",
        "auc_pr",
        "accuracy",
        "weighted_precision",
        "weighted_recall",
        "weighted_f1",
        "tn",
        "fp",
        "fn",
        "tp",
    )
    return rank_by_auc(table)


def best_model(comparison: DataFrame) -> DataFrame:
    """Best and worst model by AUC-ROC, the winner's AUC-PR and F1, and the gap."""
    order = model_order()
    auc = F.col("auc_roc")
    best_key = F.struct(F.coalesce(-auc, F.lit(float("inf"))), order, F.col("model"))
    worst_key = F.struct(F.coalesce(auc, F.lit(float("inf"))), order, F.col("model"))
    row = F.struct("model", "auc_roc", "auc_pr", "weighted_f1")
    picked = comparison.agg(
        F.min_by(row, best_key).alias("_best"), F.min_by(row, worst_key).alias("_worst")
    )
    return picked.select(
        F.col("_best.model").alias("best_model"),
        F.col("_worst.model").alias("worst_model"),
        F.col("_best.auc_roc").alias("best_auc_roc"),
        F.col("_best.auc_pr").alias("best_auc_pr"),
        F.col("_best.weighted_f1").alias("best_weighted_f1"),
        (F.col("_best.auc_roc") - F.col("_worst.auc_roc")).alias("auc_gap"),
    )


def calibration_table(predictions: DataFrame, bands: int = 10) -> DataFrame:
    """Predicted against observed miss rate per model and probability band.

    Band ``b`` holds rows whose predicted miss probability lies in
    ``[b / bands, (b + 1) / bands)`` (the last band includes 1). A
    well-calibrated model has ``mean_predicted`` close to ``observed_rate``.
    Fixed-width bands make this one aggregation with map-side combining.
    """
    p = F.col("probability")[1]
    band = F.least(F.floor(p * F.lit(bands)), F.lit(bands - 1)).cast("int")
    return predictions.groupBy("model", band.alias("band")).agg(
        F.count("*").alias("row_count"),
        F.avg(p).alias("mean_predicted"),
        F.avg(F.col("label").cast("double")).alias("observed_rate"),
    )
