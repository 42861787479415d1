"""Change detection between consecutive full-snapshot deliveries.

A line's content is its fourteen raw values, compared through ``row_hash``.
Delivery ``K`` is compared with delivery ``K - 1`` only: a line is *changed*
when no line of ``K - 1`` has the same content. Contents of ``K - 1`` are
shifted to ``K`` (``delivery_id + 1``) so that every delivery is compared with
its predecessor in one join instead of a loop over deliveries.

The right side of each join is de-duplicated first (one row per content or
key), so it never multiplies rows; hot contents or keys on the left side are
salted over several tasks (see ``operators.joins.salted_join``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendflow.functions.dates import parse_stamp
from attendflow.functions.fingerprint import plain_fingerprint, row_fingerprint
from attendflow.operators.joins import HOT_KEY_ROWS, salted_join
from attendflow.sources.tables import materialize
from attendflow.schema import KEY, POSITION, RAW_COLUMNS


def with_row_hash(lines: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Add ``row_hash``, the fingerprint of the raw columns."""
    return lines.withColumn("row_hash", row_fingerprint(columns))


def row_fingerprints(lines: DataFrame) -> DataFrame:
    """``delivery_id``, ``line_no``, ``row_hash`` of every line."""
    return with_row_hash(lines).select("delivery_id", POSITION, "row_hash")


def _shift_to_next(df: DataFrame) -> DataFrame:
    return df.withColumn("delivery_id", (F.col("delivery_id") + F.lit(1)).cast("int"))


def content_counts(hashed: DataFrame) -> DataFrame:
    """One row per delivery and content: its key and how many lines carry it."""
    return hashed.groupBy("delivery_id", "row_hash").agg(
        F.min(KEY).alias(KEY), F.count("*").alias("copies")
    )


def changed_contents(contents: DataFrame) -> DataFrame:
    """Contents of each delivery absent from its predecessor, with ``existing_key``.

    ``contents`` is ``content_counts``: one row per delivery and content, so
    both sides of the anti join are unique and copies never skew it.
    """
    previous = _shift_to_next(contents.select("delivery_id", "row_hash"))
    changed = contents.join(previous, ["delivery_id", "row_hash"], "left_anti")
    earlier_keys = _shift_to_next(contents.select("delivery_id", KEY).distinct()).withColumn(
        "_prev_hit", F.lit(True)
    )
    flagged = salted_join(
        changed, earlier_keys, ["delivery_id", KEY], "left", spread_by=["row_hash"], null_safe=True
    )
    return flagged.select(
        "delivery_id", "row_hash", KEY, "copies", F.col("_prev_hit").isNotNull().alias("existing_key")
    )


def changed_rows(hashed: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Changed lines of every delivery against its predecessor.

    The comparison runs on distinct contents (copies of a line collapse
    map-side; the per-content table is computed once and checkpointed since
    four branches read it); only the final step maps the changed contents
    back to their lines, salting the contents carried by more than
    ``hot_rows`` lines.
    """
    contents = materialize(content_counts(hashed))
    flagged = changed_contents(contents).select("delivery_id", "row_hash", "existing_key")
    hot = contents.where(F.col("copies") > F.lit(hot_rows)).select("delivery_id", "row_hash")
    lines = hashed.select("delivery_id", POSITION, KEY, "row_hash")
    out = salted_join(lines, flagged, ["delivery_id", "row_hash"], "inner", spread_by=[POSITION], hot_keys=hot)
    return out.select("delivery_id", POSITION, KEY, "existing_key")


def change_classification(hashed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Status of every key of ``K`` or ``K - 1``: new, deleted, unchanged, modified.

    Only deliveries listed in ``deliveries`` are reported. A key is unchanged
    when the set of its distinct contents is the same in both deliveries.
    """
    return classify_keys(materialize(content_counts(hashed)), deliveries)


def classify_keys(contents: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``change_classification`` from per-content rows (``content_counts``)."""
    keyed = contents.where(F.col(KEY).isNotNull()).select("delivery_id", KEY, "row_hash")
    current = keyed.select("delivery_id", KEY, "row_hash", F.lit(1).alias("in_cur"), F.lit(0).alias("in_prev"))
    earlier = _shift_to_next(keyed).select(
        "delivery_id", KEY, "row_hash", F.lit(0).alias("in_cur"), F.lit(1).alias("in_prev")
    )
    per_content = (
        current.unionByName(earlier)
        .groupBy("delivery_id", KEY, "row_hash")
        .agg(F.max("in_cur").alias("c"), F.max("in_prev").alias("p"))
    )
    per_key = per_content.groupBy("delivery_id", KEY).agg(
        F.sum("c").alias("nc"), F.sum("p").alias("np"), F.sum(F.col("c") * F.col("p")).alias("nb")
    )
    status = (
        F.when(F.col("np") == 0, F.lit("new"))
        .when(F.col("nc") == 0, F.lit("deleted"))
        .when((F.col("nb") == F.col("nc")) & (F.col("nb") == F.col("np")), F.lit("unchanged"))
        .otherwise(F.lit("modified"))
    )
    known = deliveries.select("delivery_id")
    return per_key.join(known, "delivery_id", "left_semi").select(
        "delivery_id", KEY, status.alias("status")
    )


def delivery_change_counts(hashed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per delivery: lines, changed lines and key statuses against ``K - 1``.

    Everything derives from one per-content aggregate, computed once and
    checkpointed: a changed content contributes its number of copies to the
    changed-line counts, so no join touches individual lines.
    """
    contents = materialize(content_counts(hashed))
    lines = contents.groupBy("delivery_id").agg(F.sum("copies").alias("line_count"))
    changed = changed_contents(contents).groupBy("delivery_id").agg(
        F.sum("copies").alias("changed_lines"),
        F.sum(F.when(F.col("existing_key"), F.col("copies")).otherwise(0)).alias("changed_existing_key"),
    )
    statuses = classify_keys(contents, deliveries).groupBy("delivery_id").agg(
        *[
            F.count_if(F.col("status") == F.lit(s)).alias(f"{s}_keys")
            for s in ("new", "modified", "unchanged", "deleted")
        ]
    )
    counts = [
        "line_count",
        "changed_lines",
        "changed_existing_key",
        "new_keys",
        "modified_keys",
        "unchanged_keys",
        "deleted_keys",
    ]
    joined = (
        deliveries.select("delivery_id")
        .join(lines, "delivery_id", "left")
        .join(changed, "delivery_id", "left")
        .join(statuses, "delivery_id", "left")
    )
    return joined.select(
        "delivery_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def late_entries(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Keys first seen in ``K`` although booked before ``K - 1`` was received.

    A line without a valid booking time still shows that its key was there.
    """
    keyed = lines.where(F.col(KEY).isNotNull()).withColumn("_at", parse_stamp("scheduled_day"))
    per_delivery = keyed.groupBy(KEY, "delivery_id").agg(F.min("_at").alias("_at"))
    first = per_delivery.groupBy(KEY).agg(
        F.min(F.struct("delivery_id", "_at")).alias("_first")
    ).select(KEY, F.col("_first.delivery_id").alias("delivery_id"), F.col("_first._at").alias("scheduled_at"))
    received_prev = _shift_to_next(
        deliveries.select("delivery_id", F.col("received_at").alias("_prev_received"))
    )
    seconds = F.unix_timestamp("_prev_received") - F.unix_timestamp("scheduled_at")
    return (
        first.where(F.col("delivery_id") >= 2)
        .join(received_prev, "delivery_id", "inner")
        .where(F.col("scheduled_at") < F.col("_prev_received"))
        .select(
            "delivery_id",
            KEY,
            "scheduled_at",
            F.floor(seconds / F.lit(86400)).cast("int").alias("days_late"),
        )
    )


def fingerprint_collision_audit(lines: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Distinct contents, distinct plain fingerprints and merged fingerprints."""
    pairs = lines.select(
        "delivery_id",
        row_fingerprint(columns).alias("_content"),
        plain_fingerprint(columns).alias("_plain"),
    ).distinct()
    per_plain = pairs.groupBy("delivery_id", "_plain").agg(F.count("*").alias("_contents"))
    return per_plain.groupBy("delivery_id").agg(
        F.sum("_contents").alias("distinct_contents"),
        F.count("*").alias("distinct_plain"),
        F.count_if(F.col("_contents") >= 2).alias("colliding_fingerprints"),
    )
