"""Entry points over a data folder: each takes ``(spark, folder)``.

``folder`` holds the Parquet tables ``appointments`` (raw delivery lines),
``deliveries`` (the delivery log), ``appointment_history`` (cleaned rows of
earlier runs) and ``predictions`` (held-out scores). Each function reads what
it needs and returns a lazy DataFrame; jobs that write (landing, ingest,
training) put their files in a fresh folder under the session's checkpoint
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attendflow.functions.dates import clamp_lower, parse_stamp, stamp_ok, visit_weekday, wait_days_raw
from attendflow.functions.encode import exact_indicator
from attendflow.operators import changes, clean, duplicates, features, groups, history, metrics, profile, trends
from attendflow.operators import models as model_ops
from attendflow.operators.batching import with_batch_numbers
from attendflow.plans import backtest, compaction, current, evaluation, follow_up, ingest, reminders, training
from attendflow.plans import end_to_end as pipeline_run
from attendflow.schema import APPOINTMENTS, KEY, POSITION
from attendflow.sources import landing
from attendflow.sources.tables import new_work_dir, read_table, table_version
from attendflow.streaming import ingest_stream as stream


def appointments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "appointments")


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "deliveries")


def appointment_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "appointment_history")


def predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "predictions")


def _hashed(spark: SparkSession, folder: str) -> DataFrame:
    return changes.with_row_hash(appointments(spark, folder))


def _batched(spark: SparkSession, folder: str) -> DataFrame:
    return with_batch_numbers(appointments(spark, folder), APPOINTMENTS.batch_size)


def latest_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """One-row table with the id of the most recently received delivery."""
    log = deliveries(spark, folder)
    return log.orderBy(F.desc("received_at"), F.desc("delivery_id")).limit(1).select("delivery_id")


# ------------------------------------------------------------ line checks


def age_range_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose age is a plausible 0..115."""
    return clean.age_range_filter(appointments(spark, folder))


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Booking and visit instants, with flags for present-but-malformed texts."""
    return appointments(spark, folder).select(
        "delivery_id",
        POSITION,
        parse_stamp("scheduled_day").alias("scheduled_at"),
        parse_stamp("appointment_day").alias("appointment_at"),
        stamp_ok("scheduled_day").alias("scheduled_ok"),
        stamp_ok("appointment_day").alias("appointment_ok"),
    )


def wait_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days from booking to visit, raw and clamped at zero."""
    raw = wait_days_raw("scheduled_day", "appointment_day")
    return appointments(spark, folder).select(
        "delivery_id", POSITION, raw.alias("raw_wait"), clamp_lower(raw, 0).alias("wait_days")
    )


def appointment_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday of each visit, 1 = Sunday to 7 = Saturday."""
    return appointments(spark, folder).select(
        "delivery_id", POSITION, visit_weekday("appointment_day").alias("appointment_weekday")
    )


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Training label: 1 for an outcome of exactly 'Yes'."""
    return appointments(spark, folder).select(
        "delivery_id", POSITION, exact_indicator("no_show", APPOINTMENTS.positive_outcome).alias("label")
    )


def gender_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Gender indicator: 1 for exactly 'F'."""
    return appointments(spark, folder).select(
        "delivery_id",
        POSITION,
        exact_indicator("gender", APPOINTMENTS.indicator_gender).alias("gender_encoded"),
    )


def row_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Content fingerprint of every raw line."""
    return changes.row_fingerprints(appointments(spark, folder))


def quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store invalid lines with all their columns; returns the first failed rule of each."""
    stored = ingest.write_quarantine(appointments(spark, folder), new_work_dir(spark, "quarantine"))
    return stored.select("delivery_id", POSITION, KEY, "reason")


# ----------------------------------------------------- cleaning and dedup


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery cleaned on its own, one row per delivery and key."""
    return clean.clean_table(appointments(spark, folder))


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest valid line per delivery and key."""
    return clean.dedup_by_key(appointments(spark, folder))


def dedup_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest valid line per delivery, batch and key."""
    return clean.dedup_per_batch(_batched(spark, folder))


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Lines minus distinct keys per delivery."""
    return duplicates.duplicate_count(appointments(spark, folder))


def approx_duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Cheap distinct-key estimate per delivery."""
    return duplicates.approx_duplicate_count(appointments(spark, folder))


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Contents repeated on several lines of a delivery."""
    return duplicates.exact_duplicate_rows(_hashed(spark, folder))


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Keys with several distinct contents in a delivery."""
    return duplicates.conflicting_duplicates(_hashed(spark, folder))


def cross_batch_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Keys spread over several batches of a delivery."""
    return duplicates.cross_batch_duplicates(_batched(spark, folder))


def batch_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch profile of raw lines before cleaning."""
    return profile.batch_quality_report(_batched(spark, folder))


# -------------------------------------------------------- change detection


def changed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each delivery absent from the previous delivery."""
    return changes.changed_rows(_hashed(spark, folder))


def state_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Store the distinct contents of each delivery as a version of the change-detection state."""
    root, lines = new_work_dir(spark, "state"), appointments(spark, folder)
    order = ingest.delivery_order(deliveries(spark, folder))
    for run_id, delivery_id in enumerate(order, start=1):
        ingest.publish_state(spark, lines.where(F.col("delivery_id") == delivery_id), root, run_id)
    delivery_of_run = F.element_at(F.array(*map(F.lit, order)), F.col("run_id")).cast("int")
    return ingest.read_state(spark, root).select(
        delivery_of_run.alias("delivery_id"), "first_line_no", "line_count", "row_hash"
    )


def change_classification(spark: SparkSession, folder: str) -> DataFrame:
    """New, modified, unchanged and deleted keys of deliveries 2 onwards."""
    later = deliveries(spark, folder).where(F.col("delivery_id") >= 2)
    return changes.change_classification(_hashed(spark, folder), later)


def delivery_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Change counts of every delivery against its predecessor."""
    return changes.delivery_change_counts(_hashed(spark, folder), deliveries(spark, folder))


def late_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Keys first delivered late, with how late."""
    return changes.late_entries(appointments(spark, folder), deliveries(spark, folder))


def fingerprint_collision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How often the plain fingerprint merges different contents."""
    return changes.fingerprint_collision_audit(appointments(spark, folder))


# ------------------------------------------------------------------ trends


def appointment_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each appointment, with the period it was valid."""
    return trends.appointment_versions(appointments(spark, folder), deliveries(spark, folder))


def patient_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """The patient's visits and misses known when each appointment was booked."""
    return trends.patient_history(appointments(spark, folder))


def delivery_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Shares of feature values in each delivery against the one before it."""
    return trends.delivery_drift(appointments(spark, folder))


# ---------------------------------------------------------------- summaries


def neighbourhood_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Latest delivery summarised by normalised neighbourhood."""
    lines = appointments(spark, folder).join(latest_delivery(spark, folder), "delivery_id", "left_semi")
    return profile.neighbourhood_summary(lines)


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per label, per delivery (cleaned) and for the history."""
    return profile.label_distribution(clean_table(spark, folder), appointment_history(spark, folder))


def feature_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, stddev, min and max of each model feature."""
    return profile.feature_statistics(appointment_history(spark, folder))


def label_rate_by_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Miss rate per value of every model feature."""
    return profile.label_rate_by_feature(appointment_history(spark, folder))


# ----------------------------------------------------------------- history


def latest_per_appointment(spark: SparkSession, folder: str) -> DataFrame:
    """Latest history version of each appointment."""
    return history.latest_per_appointment(appointment_history(spark, folder))


def history_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First five history rows by appointment key."""
    return history.history_preview(appointment_history(spark, folder))


def upsert_current_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Current cleaned row per appointment after merging each delivery in turn."""
    log = deliveries(spark, folder)
    lines = appointments(spark, folder)
    root = new_work_dir(spark, "current")
    for delivery_id in ingest.delivery_order(log):
        current.upsert_delivery(spark, lines.where(F.col("delivery_id") == F.lit(delivery_id)), log, root)
    return current.current_table(spark, root)


# ---------------------------------------------------------------- features


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights over the whole history."""
    return features.class_weights(appointment_history(spark, folder))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-element feature array of every usable history row."""
    return features.assemble_features(appointment_history(spark, folder))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Key-hashed 80/20 split of the history."""
    return features.train_test_split(appointment_history(spark, folder))


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """Scaling factors fitted on all usable history rows."""
    return features.scale_factors(features.usable_rows(appointment_history(spark, folder)))


# ----------------------------------------------------------------- metrics


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of correctly classified held-out rows per model."""
    return metrics.threshold_metrics(metrics.confusion_counts(predictions(spark, folder))).select(
        "model", "accuracy"
    )


def weighted_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Class-size-weighted precision per model."""
    return metrics.threshold_metrics(metrics.confusion_counts(predictions(spark, folder))).select(
        "model", "weighted_precision"
    )


def weighted_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Class-size-weighted recall per model."""
    return metrics.threshold_metrics(metrics.confusion_counts(predictions(spark, folder))).select(
        "model", "weighted_recall"
    )


def weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Class-size-weighted F1 per model."""
    return metrics.threshold_metrics(metrics.confusion_counts(predictions(spark, folder))).select(
        "model", "weighted_f1"
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Two-by-two confusion counts per model."""
    return metrics.confusion_matrix(predictions(spark, folder))


def positive_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 of missed visits alone."""
    return metrics.positive_class_metrics(predictions(spark, folder))


def auc_roc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact area under the ROC curve per model."""
    return metrics.auc_table(predictions(spark, folder)).select("model", "auc_roc")


def auc_pr(spark: SparkSession, folder: str) -> DataFrame:
    """Exact area under the precision-recall curve per model."""
    return metrics.auc_table(predictions(spark, folder)).select("model", "auc_pr")


def metrics_by_patient_group(spark: SparkSession, folder: str) -> DataFrame:
    """How well each model serves patients by gender, age, welfare and handicap."""
    return groups.metrics_by_patient_group(predictions(spark, folder), appointment_history(spark, folder))


def reminder_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Miss rates of reminded appointments against otherwise equal ones, per wait and overall."""
    return groups.reminder_effect(appointment_history(spark, folder))


def binned_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Both areas on at most 1,000 score bins."""
    return metrics.binned_auc(predictions(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points per model and distinct score."""
    return metrics.roc_curve(metrics.score_points(metrics.scored_rows(predictions(spark, folder))))


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Precision-recall points per model and distinct score."""
    return metrics.pr_curve(metrics.score_points(metrics.scored_rows(predictions(spark, folder))))


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """All six held-out metrics per model."""
    return metrics.model_comparison(predictions(spark, folder))


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Best and worst model by AUC-ROC."""
    return metrics.best_model(metrics.model_comparison(predictions(spark, folder)))


def evaluate_models(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics, confusion counts and AUC rank per model; stored with a report on the best and worst model."""
    return evaluation.evaluate_and_report(spark, predictions(spark, folder), new_work_dir(spark, "evaluation"))


# ------------------------------------------------- landing and ingest jobs

_STORES: dict[tuple, str] = {}


def _memo_dir(spark: SparkSession, folder: str, kind: str, build) -> str:
    """Build a store once per session and state of the input files; later calls reuse it."""
    inputs = table_version(spark, folder, "appointments", "deliveries", "appointment_history")
    key = (spark.sparkContext.applicationId, folder, kind, inputs)
    if key not in _STORES:
        root = new_work_dir(spark, kind)
        build(root)
        _STORES[key] = root
    return _STORES[key]


def landed_folder(spark: SparkSession, folder: str) -> str:
    """Folder holding every delivery of ``folder`` landed as CSV batch files."""
    return _memo_dir(
        spark, folder, "landing", lambda root: landing.land_batches(appointments(spark, folder), root)
    )


def _replay(spark: SparkSession, folder: str, root: str) -> None:
    lines = landing.csv_scan(spark, landed_folder(spark, folder))
    ingest.replay(spark, lines, deliveries(spark, folder), root, batched=True)


def replayed_store(spark: SparkSession, folder: str) -> str:
    """Ingest store after replaying every delivery of ``folder`` in order."""
    return _memo_dir(spark, folder, "replay", lambda root: _replay(spark, folder, root))


def land_delivery_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Land every delivery as numbered CSV batch files; report what was landed."""
    root = new_work_dir(spark, "landing")
    landing.land_batches(appointments(spark, folder), root)
    return landing.landing_report(spark, root)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Landed batch files read back with the declared schema."""
    return landing.csv_scan(spark, landed_folder(spark, folder))


def batch_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Batch files of the landed deliveries, in numeric batch order."""
    return landing.batch_discovery(spark, landed_folder(spark, folder))


def batch_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Batch and line counts per delivery, as landing reports them."""
    return landing.batch_manifest(appointments(spark, folder), deliveries(spark, folder))


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed batches of the latest delivery against the state of the one before it."""
    order = ingest.delivery_order(deliveries(spark, folder))
    landed, root = landed_folder(spark, folder), new_work_dir(spark, "ingest")
    if len(order) > 1:
        ingest.publish_state(spark, landing.read_landed(spark, landed, order[-2]), root, len(order) - 1)
    ingest.ingest_delivery(spark, landing.read_landed(spark, landed, order[-1]), root, len(order), batched=True)
    return ingest.ingested_rows(spark, root)


def replay_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """History written by ingesting every delivery in arrival order."""
    return ingest.ingested_rows(spark, replayed_store(spark, folder))


def compact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the batch files of a replayed history; files and rows per delivery."""
    root = new_work_dir(spark, "compaction")
    _replay(spark, folder, root)
    return compaction.compact_history(spark, root)


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch audit of every delivery's ingest run."""
    audit = ingest.read_audit(spark, replayed_store(spark, folder))
    return audit.select(*ingest.AUDIT_COLUMNS)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per ingest run of the replay."""
    return ingest.run_summary(spark, replayed_store(spark, folder))


# ------------------------------------------------------------------ models


def trained_models(spark: SparkSession, folder: str) -> str:
    """Folder of the three models trained on the history of ``folder``."""
    return _memo_dir(
        spark,
        folder,
        "models",
        lambda root: training.train_all(spark, appointment_history(spark, folder), root),
    )


def _held_out(spark: SparkSession, folder: str, name: str) -> DataFrame:
    stored = training.read_predictions(spark, trained_models(spark, folder))
    return stored.where(F.col("model") == F.lit(name)).select(
        KEY, "label", "prediction", "probability", "raw_prediction"
    )


def train_all(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out scores of the three models trained on the history."""
    return training.read_predictions(spark, trained_models(spark, folder)).select(
        *training.PREDICTION_COLUMNS
    )


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out scores of the weighted, scaled logistic regression."""
    return _held_out(spark, folder, "Logistic Regression")


def train_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out scores of the weighted random forest."""
    return _held_out(spark, folder, "Random Forest")


def train_boosted(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out scores of the unweighted gradient-boosted trees."""
    return _held_out(spark, folder, "GBT")


def train_boosted_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out scores of gradient-boosted trees trained with class weights."""
    name = "GBT weighted"
    spec = {name: model_ops.boosted_pipeline(APPOINTMENTS, weight_col=model_ops.WEIGHT)}
    root = _memo_dir(
        spark,
        folder,
        "boosted-weighted",
        lambda r: training.train_all(spark, appointment_history(spark, folder), r, specs=spec),
    )
    return training.read_predictions(spark, root).select(
        KEY, "label", "prediction", "probability", "raw_prediction"
    )


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Importance and rank of the ten features in both tree models."""
    loaded = training.load_models(trained_models(spark, folder), ["Random Forest", "GBT"])
    parts = [model_ops.feature_importances(spark, m, n) for n, m in loaded.items()]
    return parts[0].unionByName(parts[1])


def logistic_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Intercept and scaled-feature coefficients of the logistic regression."""
    loaded = training.load_models(trained_models(spark, folder), ["Logistic Regression"])
    return model_ops.logistic_terms(spark, loaded["Logistic Regression"])


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows re-scored by each reloaded model, and how many differ."""
    return training.roundtrip_differences(
        spark, trained_models(spark, folder), appointment_history(spark, folder)
    )


def score_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable history row scored by the three saved models."""
    loaded = training.load_models(trained_models(spark, folder))
    rows = features.usable_rows(appointment_history(spark, folder))
    return training.score_rows(loaded, rows, ["run_id", "batch_no", KEY, "label"])


def score_new_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows of the latest delivery scored by the saved models."""
    loaded = training.load_models(trained_models(spark, folder))
    lines = appointments(spark, folder).join(latest_delivery(spark, folder), "delivery_id", "left_semi")
    rows = features.usable_rows(clean.clean_table(lines))
    return training.score_rows(loaded, rows, [KEY])


def score_changed_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each delivery's ingest wrote, scored by the saved models."""
    loaded = training.load_models(trained_models(spark, folder))
    rows = features.usable_rows(replay_deliveries(spark, folder))
    return training.score_rows(loaded, rows, ["delivery_id", "batch_no", KEY])


def backtest_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Each run of the history scored by models trained on the runs before it."""
    return backtest.backtest_by_run(spark, appointment_history(spark, folder), new_work_dir(spark, "backtest"))


def reminder_call_list(spark: SparkSession, folder: str) -> DataFrame:
    """Visits to come of the latest delivery, by day and predicted risk of a miss."""
    log = deliveries(spark, folder).join(latest_delivery(spark, folder), "delivery_id", "left_semi")
    lines = appointments(spark, folder).join(log, "delivery_id", "left_semi")
    return reminders.reminder_call_list(spark, lines, log, trained_models(spark, folder))


def score_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of visits to come, checked against the outcomes in the next delivery."""
    models_dir, out_dir = trained_models(spark, folder), new_work_dir(spark, "follow-up")
    return follow_up.score_follow_up(spark, appointments(spark, folder), deliveries(spark, folder), models_dir, out_dir)


def end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Land, ingest, train on the combined history, evaluate and rank."""
    return pipeline_run.run(
        spark,
        appointments(spark, folder),
        deliveries(spark, folder),
        appointment_history(spark, folder),
        new_work_dir(spark, "end-to-end"),
    )


# --------------------------------------------------------------- streaming


def streamed_store(spark: SparkSession, folder: str, with_models: bool = False) -> str:
    """Store written by streaming the landed batch files of ``folder``."""
    models_dir = trained_models(spark, folder) if with_models else None

    def build(root: str) -> None:
        stream.run_ingest_stream(
            spark,
            landed_folder(spark, folder),
            f"{root}/store",
            deliveries(spark, folder),
            f"{root}/checkpoint",
            models_dir=models_dir,
        )

    return _memo_dir(spark, folder, "stream-scored" if with_models else "stream", build) + "/store"


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """History appended by streaming every landed batch file."""
    return stream.stream_history(spark, streamed_store(spark, folder))


def stream_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit row of every streamed batch file."""
    return stream.stream_audit(spark, streamed_store(spark, folder))


def stream_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts of streamed rows per label, after the last file."""
    return stream.latest_label_counts(spark, streamed_store(spark, folder))


def stream_upsert_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current row per appointment, merged from every streamed batch file."""
    return stream.stream_current(spark, streamed_store(spark, folder))


def stream_score(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of streamed rows by the saved models."""
    return stream.stream_scores(spark, streamed_store(spark, folder, with_models=True))


def calibration_table(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted against observed miss rate per model and probability band."""
    return metrics.calibration_table(predictions(spark, folder))
