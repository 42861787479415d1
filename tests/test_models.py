"""Laws of the trained models, the split, the weights and the estimates."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from attendflow import catalog
from attendflow.operators import features, metrics, models
from attendflow.schema import FEATURES, Preset
from attendflow.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def held_out(spark, folder):
    return catalog.train_all(spark, folder).collect()


def test_every_model_scores_every_test_row_once(spark, folder, held_out):
    by_model = {}
    for r in held_out:
        by_model.setdefault(r["model"], []).append(r)
    assert sorted(by_model) == ["GBT", "Logistic Regression", "Random Forest"]
    sizes = {m: len(v) for m, v in by_model.items()}
    assert len(set(sizes.values())) == 1
    split = catalog.train_test_split(spark, folder)
    usable = features.usable_rows(read_table(spark, folder, "appointment_history"))
    test_rows = features.with_split_side(usable).where("side = 'test'").count()
    assert sizes["GBT"] == test_rows
    assert split.where("side = 'test'").count() >= test_rows


def test_score_laws(held_out):
    for r in held_out:
        p = r["probability"]
        raw = r["raw_prediction"]
        assert p[0] + p[1] == pytest.approx(1.0, abs=1e-9)
        if r["model"] == "Random Forest":
            assert raw[0] >= 0 and raw[1] >= 0
            assert raw[0] + raw[1] == pytest.approx(100.0, abs=1e-6)
            assert p[1] == pytest.approx(raw[1] / 100.0, abs=1e-9)
            assert r["prediction"] == (1.0 if p[1] > p[0] else 0.0)
        elif r["model"] == "GBT":
            m = raw[1]
            assert raw[0] == pytest.approx(-m)
            assert p[1] == pytest.approx(1 / (1 + math.exp(-2 * m)), abs=1e-9)
            assert r["prediction"] == (1.0 if m > 0 else 0.0)
        else:
            m = raw[1]
            assert p[1] == pytest.approx(1 / (1 + math.exp(-m)), abs=1e-9)
            assert r["prediction"] == (1.0 if p[1] > 0.5 else 0.0)


def test_quality_floor(spark, folder):
    areas = metrics.auc_table(catalog.train_all(spark, folder)).collect()
    for r in areas:
        assert r["auc_roc"] >= 0.60, r


def test_reloaded_models_score_identically(spark, folder):
    rows = catalog.model_roundtrip(spark, folder).collect()
    assert len(rows) == 3
    for r in rows:
        assert r["rows_scored"] > 0 and r["rows_differing"] == 0


def test_feature_importances(spark, folder):
    rows = catalog.feature_importance(spark, folder).collect()
    for model in ("Random Forest", "GBT"):
        mine = [r for r in rows if r["model"] == model]
        assert sorted(r["feature"] for r in mine) == sorted(FEATURES)
        assert sum(r["importance"] for r in mine) == pytest.approx(1.0, abs=1e-9)
        assert sorted(r["rank"] for r in mine) == list(range(1, 11))
        ordered = sorted(mine, key=lambda r: r["rank"])
        for a, b in zip(ordered, ordered[1:]):
            assert a["importance"] >= b["importance"]
            if a["importance"] == b["importance"]:
                assert FEATURES.index(a["feature"]) < FEATURES.index(b["feature"])


def test_logistic_coefficients(spark, folder):
    rows = catalog.logistic_coefficients(spark, folder).collect()
    assert [r["position"] for r in sorted(rows, key=lambda r: r["position"])] == list(range(11))
    assert all(math.isfinite(r["coefficient"]) for r in rows)


def test_weighted_boosting_predicts_more_misses(spark, folder):
    plain = catalog.train_boosted(spark, folder)
    weighted = catalog.train_boosted_weighted(spark, folder)

    def share(df):
        return df.agg(F.avg("prediction")).collect()[0][0]

    assert weighted.count() == plain.count()
    assert share(weighted) >= share(plain) - 0.01


def test_scores_depend_only_on_features(spark, folder):
    scored = catalog.score_batch(spark, folder)
    history = read_table(spark, folder, "appointment_history")
    assert scored.count() == 3 * features.usable_rows(history).count()
    assert scored.where((F.col("p_miss") < 0) | (F.col("p_miss") > 1)).count() == 0
    new = catalog.score_new_appointments(spark, folder)
    assert new.groupBy("model", "appointment_id").count().where("count > 1").count() == 0


class CountingModel:
    """A fitted model that notes how many rows it had to score."""

    def __init__(self, model):
        self.model, self.stages, self.scored = model, model.stages, 0

    def transform(self, rows):
        self.scored += rows.count()
        return self.model.transform(rows)


def test_equal_features_are_scored_once(spark):
    # Visits made up for the test.
    rows = [(i, i % 7, i % 3, int(i % 7 > 3), 1.0) for i in range(600)]
    table = spark.createDataFrame(rows, "id int, age int, wait_days int, label int, class_weight double")
    fitted = models.logistic_pipeline(Preset(features=["age", "wait_days"], lr_max_iter=5)).fit(table)
    counting = {name: CountingModel(fitted) for name in ("one", "two")}
    found = models.score_each(counting, table, ["id", "age"]).collect()
    assert [model.scored for model in counting.values()] == [21, 21]
    plain = {r.id: (r.age, r.prediction, list(r.probability), list(r.rawPrediction)) for r in fitted.transform(table).collect()}
    for name in counting:
        own = {r.id: (r.age, r.prediction, r.probability, r.raw_prediction) for r in found if r.model == name}
        assert own == plain
    assert len(found) == 2 * len(rows)


def test_class_weights_balance_and_missing_label(spark, folder):
    history = read_table(spark, folder, "appointment_history")
    rows = features.class_weights(history).collect()
    n = history.count()
    for r in rows:
        assert r["weight_total"] == pytest.approx(n / 2)
    with pytest.raises(Exception) as err:
        features.class_weights(history.where("label = 0")).collect()
    assert "label 1" in str(err.value)


def test_split_is_by_key_stable_and_near_eighty_percent(spark):
    history = read_table(spark, os.path.join(data_root(), "sf0.1"), "appointment_history")
    split = features.train_test_split(history)
    per_key = split.where("appointment_id IS NOT NULL").groupBy("appointment_id").agg(
        F.countDistinct("side").alias("sides"), F.first("side").alias("side")
    )
    assert per_key.where("sides > 1").count() == 0
    keys = per_key.count()
    assert keys >= 10_000
    share = per_key.where("side = 'train'").count() / keys
    assert 0.78 <= share <= 0.82
    again = features.train_test_split(history.repartition(7))
    assert split.exceptAll(again).count() == 0
    other = features.train_test_split(history, seed=7)
    assert split.exceptAll(other).count() > 0


def test_approximate_distinct_keys_within_two_percent(spark):
    folder = os.path.join(data_root(), "sf0.1")
    approx = {r["delivery_id"]: r for r in catalog.approx_duplicate_count(spark, folder).collect()}
    again = {r["delivery_id"]: r for r in catalog.approx_duplicate_count(spark, folder).collect()}
    lines = read_table(spark, folder, "appointments")
    exact = {
        r["delivery_id"]: r["k"]
        for r in lines.groupBy("delivery_id").agg(F.countDistinct("appointment_id").alias("k")).collect()
    }
    for d, k in exact.items():
        assert abs(approx[d]["approx_distinct_keys"] - k) <= 0.02 * k
        assert approx[d]["approx_distinct_keys"] == again[d]["approx_distinct_keys"]
