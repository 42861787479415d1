"""Cleaning rules, fingerprints and batch numbers on rows built here."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from attendflow.functions.fingerprint import plain_fingerprint, row_fingerprint
from attendflow.operators import clean
from attendflow.operators.batching import with_batch_numbers, with_line_rank
from attendflow.schema import RAW_SCHEMA

# Invented appointment lines; only the columns under test vary.
EDGE_ROWS = [
    # line_no, key, gender, scheduled, visit, age, no_show
    (0, 1, "F", "2020-03-02T18:30:00Z", "2020-03-02T00:00:00Z", 0, "No"),
    (1, 2, "M", "2020-03-02T23:59:59Z", "2020-03-03T00:00:00Z", 115, "Yes"),
    (2, 3, "F", "2020-03-05T08:00:00Z", "2020-03-01T00:00:00Z", 40, "No"),
    (3, 4, "F", "2020-03-02T08:00:00Z", "2020-03-04T00:00:00Z", -1, "No"),
    (4, 5, "M", "2020-03-02T08:00:00Z", "2020-03-04T00:00:00Z", 116, "No"),
    (5, 6, "M", "2020-03-02T08:00:00Z", "2020-03-04T00:00:00Z", None, "No"),
    (6, 7, "f", "2020-02-28T08:00:00Z", "2020-03-07T00:00:00Z", 30, "yes"),
    (7, 2, "F", "2020-03-02T08:00:00Z", "2020-03-04T00:00:00Z", 20, "No"),
    (8, 4, "F", "2020-03-02T08:00:00Z", "2020-03-04T00:00:00Z", 20, "Yes"),
    (9, 8, None, None, "2020-03-04T00:00:00Z", 50, None),
    (10, 9, "F", "2020-02-30T08:00:00Z", "2020-03-04T00:00:00Z", 50, "No"),
    (11, 10, "F", "2020-03-02 08:00:00", "2020-03-04T00:00:00Z", 50, "No"),
    (12, 11, "F", "", "2020-03-04T00:00:00Z", 50, "No"),
]

# key -> (wait_days, weekday, label, gender_encoded); None means dropped
EXPECTED = {
    1: (0, 2, 0, 1),
    2: (1, 3, 1, 0),
    3: (0, 1, 0, 1),
    7: (8, 7, 0, 0),
    4: (2, 4, 1, 1),
    8: (None, 4, 0, 0),
}


def edge_lines(spark):
    rows = []
    for line_no, key, gender, sched, visit, age, outcome in EDGE_ROWS:
        rows.append(
            (1, line_no, "p", key, gender, sched, visit, age, "AREA", 0, 0, 0, 0, 0, 0, outcome)
        )
    schema = "delivery_id int, line_no bigint, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields
    )
    return spark.createDataFrame(rows, schema)


def test_edge_rows_clean_as_specified(spark):
    out = clean.clean_table(edge_lines(spark)).collect()
    got = {
        r["appointment_id"]: (r["wait_days"], r["appointment_weekday"], r["label"], r["gender_encoded"])
        for r in out
    }
    assert got == EXPECTED


def test_invalid_line_never_displaces_valid_one(spark):
    winners = {r["appointment_id"]: r["line_no"] for r in clean.dedup_by_key(edge_lines(spark)).collect()}
    assert winners[4] == 8
    assert winners[2] == 1


def test_quarantine_reasons_in_order(spark):
    reasons = {r["line_no"]: r["reason"] for r in clean.quarantine(edge_lines(spark)).collect()}
    assert reasons == {
        3: "age_out_of_range",
        4: "age_out_of_range",
        5: "age_missing",
        10: "bad_scheduled_day",
        11: "bad_scheduled_day",
        12: "bad_scheduled_day",
    }


def test_results_do_not_depend_on_session_time_zone(spark):
    before = sorted(map(tuple, clean.clean_table(edge_lines(spark)).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        after = sorted(map(tuple, clean.clean_table(edge_lines(spark)).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_fingerprint_separates_values_the_plain_form_merges(spark):
    df = spark.createDataFrame(
        [("a", None, "b"), ("a", "b", None), ("a|b", "c", None), ("a", "b|c", None), ("", None, None)],
        "x string, y string, z string",
    )
    out = df.select(
        row_fingerprint(["x", "y", "z"]).alias("robust"), plain_fingerprint(["x", "y", "z"]).alias("plain")
    ).collect()
    robust = [r["robust"] for r in out]
    plain = [r["plain"] for r in out]
    assert len(set(robust)) == 5
    assert plain[0] == plain[1] and plain[2] == plain[3]
    assert plain[0] == "d0726241020676b14aa6298ce6a18b21"
    assert plain[0] == hashlib.md5(b"a|b").hexdigest()


def test_fingerprint_tells_null_from_empty_and_moved_values(spark):
    df = spark.createDataFrame(
        [(None, "x"), ("", "x"), ("x", None), ("x", "")], "a string, b string"
    )
    hashes = [r[0] for r in df.select(row_fingerprint(["a", "b"])).collect()]
    assert len(set(hashes)) == 4


def test_line_rank_matches_brute_force_across_blocks_and_gaps(spark):
    # Invented positions with gaps, spread over many small blocks and two groups.
    positions = [(1, p) for p in range(0, 300, 3)] + [(2, p) for p in (5, 6, 7, 100, 101, 5000, 5001)]
    df = spark.createDataFrame(positions, "delivery_id int, line_no bigint")
    ranked = with_line_rank(df, block_width=8, fan_out=3).collect()
    got = {(r["delivery_id"], r["line_no"]): r["line_rank"] for r in ranked}
    expected = {}
    for d in (1, 2):
        for i, p in enumerate(sorted(p for dd, p in positions if dd == d)):
            expected[(d, p)] = i
    assert got == expected


def test_batch_numbers_are_numeric_past_999(spark):
    df = spark.range(0, 1205).select(F.lit(1).alias("delivery_id"), F.col("id").alias("line_no"))
    batched = with_batch_numbers(df, size=1, block_width=64)
    top = batched.orderBy(F.desc("batch_no")).first()
    assert top["batch_no"] == 1205 and top["line_no"] == 1204
    assert batched.where("line_no = 999").first()["batch_no"] == 1000


def test_batches_are_consecutive_lines(spark):
    df = spark.range(0, 25).select(F.lit(3).alias("delivery_id"), (F.col("id") * 7).alias("line_no"))
    rows = with_batch_numbers(df, size=10, block_width=16).orderBy("line_no").collect()
    assert [r["batch_no"] for r in rows] == [1] * 10 + [2] * 10 + [3] * 5
