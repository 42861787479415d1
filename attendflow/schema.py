"""Column names, declared schemas and the appointment preset.

All operators take column names and bounds as arguments; the values here are
the defaults for the appointment no-show data set.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The fourteen raw columns of one delivery line, in export order.
RAW_COLUMNS: list[str] = [
    "patient_id",
    "appointment_id",
    "gender",
    "scheduled_day",
    "appointment_day",
    "age",
    "neighbourhood",
    "scholarship",
    "hipertension",
    "diabetes",
    "alcoholism",
    "handcap",
    "sms_received",
    "no_show",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("appointment_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("scheduled_day", T.StringType()),
        T.StructField("appointment_day", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("neighbourhood", T.StringType()),
        T.StructField("scholarship", T.IntegerType()),
        T.StructField("hipertension", T.IntegerType()),
        T.StructField("diabetes", T.IntegerType()),
        T.StructField("alcoholism", T.IntegerType()),
        T.StructField("handcap", T.IntegerType()),
        T.StructField("sms_received", T.IntegerType()),
        T.StructField("no_show", T.StringType()),
    ]
)

# A landed batch file holds the line position followed by the raw columns.
LANDED_SCHEMA = T.StructType([T.StructField("line_no", T.LongType())] + RAW_SCHEMA.fields)

# Pass-through 0/1 (handcap 0..4) flags, spelled as in the source export.
FLAG_COLUMNS: list[str] = [
    "scholarship",
    "hipertension",
    "diabetes",
    "alcoholism",
    "handcap",
    "sms_received",
]

# Model features in their fixed vector order.
FEATURES: list[str] = [
    "age",
    "scholarship",
    "hipertension",
    "diabetes",
    "alcoholism",
    "handcap",
    "sms_received",
    "wait_days",
    "gender_encoded",
    "appointment_weekday",
]

# Cleaned columns derived from one raw line (after the key).
CLEAN_COLUMNS: list[str] = [
    "age",
    *FLAG_COLUMNS,
    "wait_days",
    "label",
    "gender_encoded",
    "appointment_weekday",
]

HISTORY_COLUMNS: list[str] = ["row_hash", "run_id", "batch_no", "appointment_id", *CLEAN_COLUMNS]

# Display names of the three classifiers, in their tie-break order.
MODEL_NAMES: list[str] = ["Logistic Regression", "Random Forest", "GBT"]

KEY = "appointment_id"
POSITION = "line_no"
DELIVERY = "delivery_id"


@dataclass(frozen=True)
class Preset:
    """Validation rules and model hyper-parameters of the appointment job."""

    age_min: int = 0
    age_max: int = 115
    batch_size: int = 10_000
    positive_outcome: str = "Yes"
    indicator_gender: str = "F"
    split_fraction: float = 0.8
    split_seed: int = 42
    lr_max_iter: int = 100
    lr_reg_param: float = 0.01
    lr_elastic_net: float = 0.0
    rf_num_trees: int = 100
    rf_max_depth: int = 10
    gbt_max_iter: int = 50
    gbt_max_depth: int = 5
    gbt_step_size: float = 0.1
    seed: int = 42
    features: tuple[str, ...] = field(default_factory=lambda: tuple(FEATURES))


APPOINTMENTS = Preset()
