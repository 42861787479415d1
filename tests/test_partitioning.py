"""Results do not depend on the number of shuffle partitions or input splits."""

from __future__ import annotations

import os

from attendflow.operators import changes, clean
from attendflow.operators.batching import with_batch_numbers
from attendflow.sources.tables import read_table
from tests.conftest import data_root


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def run_with_partitions(spark, n, build):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        return rows(build())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_cleaning_batches_and_changes_ignore_partitioning(spark):
    lines = read_table(spark, os.path.join(data_root(), "odd"), "appointments")
    builds = {
        "clean": lambda src: clean.clean_table(src),
        "batches": lambda src: with_batch_numbers(src, size=1000).select("delivery_id", "line_no", "batch_no"),
        "changes": lambda src: changes.changed_rows(changes.with_row_hash(src)),
    }
    for name, build in builds.items():
        few = run_with_partitions(spark, 3, lambda: build(lines))
        many = run_with_partitions(spark, 17, lambda: build(lines.repartition(11)))
        assert few == many, name
