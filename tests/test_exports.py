"""Numbering, parsing and landing of raw CSV exports."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from attendflow.schema import RAW_COLUMNS
from attendflow.sources.exports import EXPORT_NAMES, land_exports, numbered_records, read_export
from attendflow.sources.landing import csv_scan

HEADER = list(EXPORT_NAMES)
LINE = ["123", "5", "F", "2026-01-02T08:00:00Z", "2026-01-05T00:00:00Z", "40", "CENTRO", "0", "0", "0", "0", "0", "1", "No"]


def quoted(text):
    return "" if text is None else '"' + text.replace('"', '""') + '"'


def write(folder, name, records, header=HEADER, end="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write(end.join([",".join(header), *records]) + end)
    return os.path.join(folder, name)


def log(spark, *names):
    rows = [(i, name, dt.datetime(2026, i, 1)) for i, name in enumerate(names, 1)]
    return spark.createDataFrame(rows, "delivery_id int, file_name string, received_at timestamp")


@pytest.mark.parametrize("block", ["64m", "700"])
def test_records_keep_their_order_and_text(spark, scratch_dir, block):
    # Names made up for the test, with line breaks, quotes, commas and odd spaces.
    r = random.Random(1)
    pieces = ["A", " ", ",", '"', "\n", "\r\n", "é", "\\", "\\N", "''", "\n\n"]
    names = [None, "", '"', "\n", *("".join(r.choices(pieces, k=r.randint(1, 12))) for _ in range(400))]
    records = [",".join([*LINE[:6], quoted(name), *LINE[7:]]) for name in names]
    path = write(scratch_dir, "a.csv", records)
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > (1 if block == "700" else 0)
        rows = read_export(spark, path, 100).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    found = {r.line_no: (r.batch_no, r.neighbourhood) for r in rows}
    assert found == {i: (i // 100 + 1, name) for i, name in enumerate(names)} and len(rows) == len(names)


def test_columns_in_any_order_and_windows_line_ends(spark, scratch_dir):
    order = list(range(len(HEADER)))[::-1]
    records = [",".join(LINE[i] for i in order)] * 2
    path = write(scratch_dir, "a.csv", records, ["\ufeff" + HEADER[order[0]], *(HEADER[i] for i in order[1:])], "\r\n")
    rows = read_export(spark, path).select(*RAW_COLUMNS).collect()
    assert [[str(v) for v in row] for row in rows] == [LINE, LINE]


@pytest.mark.parametrize("header", [HEADER[:-1], [*HEADER[:-1], "Show"], [*HEADER, "Age"], [*HEADER[:-1], "Age"], []])
def test_a_wrong_header_names_the_file(spark, scratch_dir, header):
    path = write(scratch_dir, "wrong.csv", [",".join(LINE)], header)
    with pytest.raises(ValueError, match="wrong.csv"):
        read_export(spark, path)


@pytest.mark.parametrize(
    "record", [",".join(LINE[:-1]), ",".join([*LINE, "x"]), ",".join([*LINE[:5], "old", *LINE[6:]]), ",".join([*LINE[:5], '""', *LINE[6:]]), ""]
)
def test_a_record_that_does_not_fit_names_the_file(spark, scratch_dir, record):
    path = write(scratch_dir, "wrong.csv", [",".join(LINE), record, ",".join(LINE)])
    with pytest.raises(Exception, match="wrong.csv: record 1 does not fit"):
        read_export(spark, path).collect()


def test_an_open_quote_names_the_file(spark, scratch_dir):
    path = write(scratch_dir, "wrong.csv", [",".join(LINE), '"' + ",".join(LINE), ",".join(LINE)])
    with pytest.raises(ValueError, match="wrong.csv"):
        numbered_records(spark, path)


def test_a_logged_export_that_is_missing_fails(spark, scratch_dir):
    with pytest.raises(FileNotFoundError, match="gone.csv"):
        land_exports(spark, scratch_dir, log(spark, "gone.csv"), f"{scratch_dir}/landed")
