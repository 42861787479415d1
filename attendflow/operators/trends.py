"""How appointments, patients and exports develop over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attendflow.functions.dates import stamp_date
from attendflow.operators.clean import clean_lines, clean_table, derived_columns
from attendflow.schema import CLEAN_COLUMNS, FEATURES, KEY
from attendflow.sources.tables import materialize


def delivery_drift(lines: DataFrame) -> DataFrame:
    """Share of every feature value in a delivery and in the one before it.

    All lines count, valid or not, so that faults of an export show up. Values
    are counted first; each count then serves its own delivery and the next.
    Shares of the previous delivery are NULL if it has no lines.
    """
    derived = derived_columns()
    names = [*FEATURES, "label"]
    values = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), derived[n].cast("bigint").alias("value")) for n in names]))
    counts = lines.select("delivery_id", values.alias("of")).groupBy("delivery_id", "of.feature", "of.value").count()
    none = F.lit(0).cast("bigint")
    uses = F.array(
        F.struct(F.col("delivery_id"), F.col("count").alias("now"), none.alias("before")),
        F.struct((F.col("delivery_id") + 1).alias("delivery_id"), none.alias("now"), F.col("count").alias("before")),
    )
    both = (
        counts.select("feature", "value", F.explode(uses).alias("use"))
        .groupBy("use.delivery_id", "feature", "value")
        .agg(F.sum("use.now").alias("row_count"), F.sum("use.before").alias("before"))
    )
    feature = Window.partitionBy("delivery_id", "feature")  # holds one row per value
    return (
        both.withColumn("lines", F.sum("row_count").over(feature))
        .withColumn("lines_before", F.sum("before").over(feature))
        .where(F.col("lines") > 0)
        .withColumn("share", F.col("row_count") / F.col("lines"))
        .withColumn("previous_share", F.when(F.col("lines_before") > 0, F.col("before") / F.col("lines_before")))
        .withColumn("share_change", F.col("share") - F.col("previous_share"))
        .drop("before", "lines", "lines_before")
    )


def patient_history(lines: DataFrame) -> DataFrame:
    """Visits and misses of the same patient that were past when an appointment was booked.

    Counts are per cleaned delivery. They are NULL without a patient or a
    booking date. Visits are summed by day before they are ordered, so a
    patient has at most one row per day there, however many visits.
    """
    patient = F.when(F.col("patient_id") != "", F.regexp_replace("patient_id", r"\.0\z", ""))
    cleaned = clean_lines(lines, carry=["patient_id", "scheduled_day", "appointment_day"])
    kept = materialize(
        cleaned.select(
            "delivery_id",
            KEY,
            "label",
            patient.alias("patient"),
            stamp_date("scheduled_day").alias("day"),
            stamp_date("appointment_day").alias("visit"),
        )
    )
    events = F.array(
        F.struct("day", F.lit(0).alias("visits"), F.lit(0).alias("misses")),
        F.struct(F.col("visit").alias("day"), F.lit(1).alias("visits"), F.col("label").alias("misses")),
    )
    days = (
        kept.where(F.col("patient").isNotNull())
        .select("delivery_id", "patient", F.explode(events).alias("event"))
        .where(F.col("event.day").isNotNull())
        .groupBy("delivery_id", "patient", "event.day")
        .agg(F.sum("event.visits").alias("visits"), F.sum("event.misses").alias("misses"))
    )
    earlier = Window.partitionBy("delivery_id", "patient").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    past = days.select(
        "delivery_id",
        "patient",
        "day",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("visits", "misses")],
    )
    # An appointment whose visit precedes its booking does not count for itself.
    own = F.coalesce(F.col("visit") < F.col("day"), F.lit(False)).cast("int")
    return kept.join(past, ["delivery_id", "patient", "day"], "left").select(
        "delivery_id",
        KEY,
        (F.col("visits") - own).alias("earlier_visits"),
        (F.col("misses") - own * F.col("label")).alias("earlier_misses"),
    )


def appointment_versions(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every version of an appointment with the period in which deliveries held it.

    A version lasts while consecutive deliveries have the same cleaned values.
    ``ended_by`` tells whether other values or an absence followed.
    """
    arrival = Window.partitionBy().orderBy("received_at", "delivery_id")  # the log has one row per delivery
    log = deliveries.select(
        "delivery_id",
        F.row_number().over(arrival).alias("place"),
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(arrival).alias("valid_to"),
    )
    rows = clean_table(lines).where(F.col(KEY).isNotNull()).join(log, "delivery_id")
    rows = rows.withColumn("values", F.struct(*CLEAN_COLUMNS))
    history = Window.partitionBy(KEY).orderBy("place")  # at most one row per delivery
    goes_on = (F.lag("place").over(history) == F.col("place") - 1) & F.lag("values").over(history).eqNullSafe(F.col("values"))
    marked = rows.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn(
        "followed", F.coalesce(F.lead("place").over(history) == F.col("place") + 1, F.lit(False))
    )
    numbered = marked.withColumn("version_no", F.sum("starts").over(history).cast("int"))
    versions = numbered.groupBy(KEY, "version_no", *CLEAN_COLUMNS).agg(
        F.min_by("valid_from", "place").alias("valid_from"),
        F.max_by(F.struct("valid_to", "followed"), "place").alias("last"),
    )
    ended = F.when(F.col("last.valid_to").isNotNull(), F.when(F.col("last.followed"), "changed").otherwise("absent"))
    return versions.select(
        KEY, "version_no", "valid_from", "last.valid_to", ended.alias("ended_by"), *CLEAN_COLUMNS
    )
