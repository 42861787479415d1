"""The backtest over runs and the daily call list."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from attendflow.operators.ranking import with_rank
from attendflow.plans.backtest import backtest_by_run
from attendflow.plans.reminders import reminder_call_list
from attendflow.schema import FEATURES, KEY
from attendflow.sources.tables import read_table
from tests.conftest import data_root


def tree():
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), DecisionTreeClassifier(labelCol="label", weightCol="class_weight")]
    return {"Tree": Pipeline(stages=stages)}


@pytest.fixture(scope="module")
def history(spark):
    return read_table(spark, os.path.join(data_root(), "sf0.001"), "appointment_history")


def test_counts_and_areas_of_each_run(spark, history, scratch_dir):
    rows = [r for r in history.collect() if all(r[f] is not None for f in FEATURES)]
    result = {r.run_id: r for r in backtest_by_run(spark, history, f"{scratch_dir}/all", specs=tree()).collect()}
    assert sorted(result) == sorted({r.run_id for r in rows})[1:]
    for run_id, found in result.items():
        train = [r for r in rows if r.run_id < run_id]
        known = {r[KEY] for r in train} - {None}
        test = [r for r in rows if r.run_id == run_id and r[KEY] not in known]
        assert (found.train_rows, found.test_rows) == (len(train), len(test))
        assert found.missed_rows == sum(r.label for r in test)
        assert 0 <= found.auc_roc <= 1
    # Later runs change nothing.
    early = backtest_by_run(spark, history.where("run_id <= 4"), f"{scratch_dir}/early", specs=tree()).collect()
    assert {r.run_id: r for r in early} == {i: r for i, r in result.items() if i <= 4}


def test_runs_without_one_of_the_labels_have_no_areas(spark, history, scratch_dir):
    label = F.when(F.col("run_id").isin(1, 3), 0).otherwise(F.col("label")).cast("int")
    found = backtest_by_run(spark, history.where("run_id <= 4").withColumn("label", label), scratch_dir, specs=tree())
    assert {r.run_id: r.auc_roc is None and r.auc_pr is None for r in found.collect()} == {2: True, 3: True, 4: False}
    assert backtest_by_run(spark, history.where("run_id = 1"), scratch_dir, specs=tree()).count() == 0


def test_rank_over_several_tasks(spark):
    r = random.Random(3)
    rows = [(r.choice(["a", "a", "a", "b", None]), i, r.randint(0, 9)) for i in range(2000)]
    ranked = with_rank(spark.createDataFrame(rows, "g string, i int, v int").repartition(5), "g", [F.col("v").desc(), F.col("i")])
    expected = set()
    for group in ("a", "b", None):
        own = sorted((row for row in rows if row[0] == group), key=lambda row: (-row[2], row[1]))
        expected |= {(*row, n) for n, row in enumerate(own, 1)}
    assert {tuple(row) for row in ranked.collect()} == expected
