"""CSV landing round trip, header checks and batch discovery."""

from __future__ import annotations

import os

import pytest

from attendflow.operators.batching import with_batch_numbers
from attendflow.schema import POSITION, RAW_COLUMNS
from attendflow.sources import landing
from attendflow.sources.tables import read_table, write_marker
from tests.conftest import data_root


def test_round_trip_keeps_every_value_of_the_odd_rows(spark, scratch_dir):
    lines = read_table(spark, os.path.join(data_root(), "odd"), "appointments")
    root = os.path.join(scratch_dir, "landed")
    landing.land_batches(lines, root)
    back = landing.csv_scan(spark, root)
    expected = with_batch_numbers(lines).select("delivery_id", "batch_no", POSITION, *RAW_COLUMNS)
    assert back.columns == expected.columns
    assert back.exceptAll(expected).count() == 0
    assert expected.exceptAll(back).count() == 0


def test_each_batch_is_one_file(spark, scratch_dir):
    lines = read_table(spark, os.path.join(data_root(), "sf0.001"), "appointments")
    root = os.path.join(scratch_dir, "landed")
    landing.land_batches(lines, root, size=500)
    for delivery in os.listdir(root):
        if not delivery.startswith("delivery_id="):
            continue
        for batch in os.listdir(os.path.join(root, delivery)):
            files = [f for f in os.listdir(os.path.join(root, delivery, batch)) if f.endswith(".csv")]
            assert len(files) == 1


def test_many_lines_are_dealt_out_to_more_tasks(spark, scratch_dir, monkeypatch):
    assert landing.tasks_for(spark, 1_000) is None
    assert landing.tasks_for(spark, 100_000_000) == 400
    monkeypatch.setattr(landing, "LINES_PER_TASK", 100)
    lines = read_table(spark, os.path.join(data_root(), "sf0.001"), "appointments")
    landing.land_batches(lines, os.path.join(scratch_dir, "landed"), size=50)
    back = landing.csv_scan(spark, os.path.join(scratch_dir, "landed"))
    expected = with_batch_numbers(lines, 50).select(*back.columns)
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_landing_refuses_an_existing_folder(spark, scratch_dir):
    lines = read_table(spark, os.path.join(data_root(), "sf0.001"), "appointments").limit(10)
    root = os.path.join(scratch_dir, "landed")
    landing.land_batches(lines, root)
    with pytest.raises(Exception):
        landing.land_batches(lines, root)


def test_swapped_header_is_refused_naming_the_file(spark, scratch_dir):
    root = os.path.join(scratch_dir, "landed")
    folder = os.path.join(root, "delivery_id=1", "batch_no=1")
    os.makedirs(folder)
    header = [POSITION, *RAW_COLUMNS]
    header[2], header[3] = header[3], header[2]
    path = os.path.join(folder, "part-00000.csv")
    with open(path, "w") as f:
        f.write(",".join(header) + "\n")
        f.write("0,p,1,F,2020-03-02T18:30:00Z,2020-03-02T00:00:00Z,1,A,0,0,0,0,0,0,No\n")
    with pytest.raises(Exception) as err:
        landing.csv_scan(spark, root).collect()
    assert "part-00000.csv" in str(err.value)


def test_discovery_ignores_strays_and_handles_empty_folders(spark, scratch_dir):
    lines = read_table(spark, os.path.join(data_root(), "sf0.001"), "appointments")
    root = os.path.join(scratch_dir, "landed")
    landing.land_batches(lines, root, size=700)
    write_marker(spark, os.path.join(root, "delivery_id=1", "notes.txt"), "notes")
    write_marker(spark, os.path.join(root, "delivery_id=1", "batch_no=1", "part-9.csv.tmp"), "x,y\n1,")
    os.makedirs(os.path.join(root, "delivery_id=7"))
    found = landing.batch_discovery(spark, root).collect()
    counts = {(r["delivery_id"], r["batch_no"]): r["line_count"] for r in found}
    expected = {
        (r["delivery_id"], r["batch_no"]): r["n"]
        for r in with_batch_numbers(lines, 700).groupBy("delivery_id", "batch_no").count().withColumnRenamed("count", "n").collect()
    }
    assert counts == expected
    assert [(r["delivery_id"], r["batch_no"]) for r in found] == sorted(counts)
    assert landing.batch_discovery(spark, os.path.join(scratch_dir, "missing")).count() == 0
    os.makedirs(os.path.join(scratch_dir, "empty"))
    assert landing.batch_discovery(spark, os.path.join(scratch_dir, "empty")).count() == 0
