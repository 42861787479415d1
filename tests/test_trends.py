"""Drift, patient history and versions on small deliveries made up for the tests."""

from __future__ import annotations

from datetime import datetime

from attendflow.operators.trends import appointment_versions, delivery_drift, patient_history
from attendflow.schema import RAW_SCHEMA

SCHEMA = "delivery_id int, line_no bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA)


def line(delivery, number, key, age=30, patient="7", booked="2024-01-10", visit="2024-01-20", missed="No"):
    stamps = [day and f"{day}T08:00:00Z" for day in (booked, visit)]
    return (delivery, number, patient, key, "F", *stamps, age, "Centro", 0, 0, 0, 0, 0, 0, missed)


def test_drift_compares_all_lines_with_the_delivery_before(spark):
    rows = [line(1, 0, 1), line(1, 1, 2, age=-5), line(2, 0, 1), line(2, 1, 1), line(2, 2, 3, age=None), line(2, 3, 4, age=40)]
    found = delivery_drift(spark.createDataFrame([*rows, line(4, 0, 1)], SCHEMA)).where("feature = 'age'").collect()
    assert {(r.delivery_id, r.value): (r.row_count, r.share, r.previous_share, r.share_change) for r in found} == {
        (1, 30): (1, 0.5, None, None),
        (1, -5): (1, 0.5, None, None),
        (2, 30): (2, 0.5, 0.5, 0.0),
        (2, -5): (0, 0.0, 0.5, -0.5),
        (2, None): (1, 0.25, 0.0, 0.25),
        (2, 40): (1, 0.25, 0.0, 0.25),
        (4, 30): (1, 1.0, None, None),
    }


def test_patient_history_counts_only_visits_before_the_booking_day(spark):
    rows = [
        line(1, 0, 1, booked="2024-01-01", visit="2024-01-05", missed="Yes"),
        line(1, 1, 2, patient="7.0", booked="2024-01-01", visit="2024-01-10"),
        line(1, 2, 3, booked="2024-01-10", visit="2024-01-12"),
        line(1, 3, 4, booked="2024-01-11", visit="2024-01-02", missed="Yes"),
        line(1, 4, 5, patient=""),
        line(1, 5, 6, booked=None),
        line(1, 6, 7, patient="8"),
        line(2, 0, 3),
    ]
    found = patient_history(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.delivery_id, r.appointment_id): (r.earlier_visits, r.earlier_misses) for r in found} == {
        (1, 1): (0, 0),
        (1, 2): (0, 0),
        (1, 3): (2, 2),
        (1, 4): (2, 1),
        (1, 5): (None, None),
        (1, 6): (None, None),
        (1, 7): (0, 0),
        (2, 3): (0, 0),
    }


def test_versions_end_by_change_or_absence(spark):
    ages = {1: {1: 30, 2: 30}, 2: {1: 30, 2: 31}, 3: {2: 31}, 4: {1: 30, 2: 31}}
    rows = [line(d, i, key, age=age) for d, held in ages.items() for i, (key, age) in enumerate(held.items())]
    log = spark.createDataFrame([(d, datetime(2024, 1, d)) for d in ages], "delivery_id int, received_at timestamp")
    found = appointment_versions(spark.createDataFrame([*rows, line(1, 9, None)], SCHEMA), log).collect()
    day = lambda at: at and at.day
    assert sorted((r.appointment_id, r.version_no, r.age, day(r.valid_from), day(r.valid_to) or 0, r.ended_by) for r in found) == [
        (1, 1, 30, 1, 3, "absent"),
        (1, 2, 30, 4, 0, None),
        (2, 1, 30, 1, 2, "changed"),
        (2, 2, 31, 2, 0, None),
    ]
