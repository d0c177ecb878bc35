"""The model search and the jobs built on it, with small grids and few trees."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from granary.operators import ranking
from granary.operators.ranking import column_medians
from granary.plans import modelling, models
from tests.conftest import data_dir


@pytest.fixture()
def folder(monkeypatch):
    monkeypatch.setattr(models, "BOOSTING_SETTINGS", models.BOOSTING_SETTINGS | {"trees": 30, "rate": 0.1})
    monkeypatch.setattr(models, "SEARCHES", {
        "forest": (models.FOREST_GRID | {"trees": [10, 20]}, 5, "balanced"), "boosting": (models.BOOSTING_GRID | {"trees": [10, 20]}, 6, "boost")})
    monkeypatch.setattr(models, "C_VALUES", (0.01, 1.0))
    return os.path.join(data_dir(), "sf0.001")


def test_random_search(spark, folder):
    rows = modelling.random_search(spark, folder, folds=3).collect()
    assert [(r["model"], r["setting"]) for r in rows] == [("forest", i) for i in range(1, 6)] + [("boosting", i) for i in range(1, 7)]
    for model in ("forest", "boosting"):
        own = [r for r in rows if r["model"] == model]
        best = max(r["mean_auroc"] for r in own)
        assert [r["setting"] for r in own if r["best"]] == [next(r["setting"] for r in own if r["mean_auroc"] == best)]
        assert len({json.dumps(json.loads(r["params"])) for r in own}) == len(own)


def test_selection_and_bundle(spark, folder, tmp_path):
    out = str(tmp_path / "model")
    rows = modelling.train_select_calibrate(spark, folder, out, folds=3).collect()
    assert {r["model"] for r in rows} == {"logit", "forest", "boosting"} and sum(r["chosen"] for r in rows) == 1
    assert all(r["auroc_low"] <= r["auroc"] <= r["auroc_high"] for r in rows)
    assert {"holdout_scores", "comparison", "calibrator", "inputs", "bundle"} <= set(os.listdir(out))
    held = models.stratified_split(spark, folder).filter("split = 'holdout'").count()
    assert spark.read.parquet(f"{out}/holdout_scores").groupBy("model").count().filter(F.col("count") != held).count() == 0


@pytest.mark.parametrize("n", [1, 2, 5, 1001, 3000])
def test_column_medians(spark, n):
    draw = np.random.default_rng(n)
    columns = {"even": draw.normal(size=n), "few": draw.integers(0, 2, n).astype(float), "skewed": np.exp(3 * draw.normal(size=n)).round(1)}
    rows = [tuple(map(float, r)) + (None,) for r in zip(*columns.values())] + [(None,) * 4]
    table = spark.createDataFrame(rows, "even double, few double, skewed double, none double")
    assert column_medians(table, table.columns) == pytest.approx({c: np.median(v) for c, v in columns.items()}, rel=1e-15)


def test_medians_hold_when_the_drawn_rows_miss_them(spark, monkeypatch):
    monkeypatch.setattr(ranking, "around_median", lambda values: (5.0, 6.0))
    table = spark.range(1, 102).select(F.col("id").cast("double").alias("high"), (-F.col("id")).cast("double").alias("low"))
    assert column_medians(table, table.columns) == {"high": 51.0, "low": -51.0}


def test_training_rows_are_stored_not_checkpointed(spark, folder):
    frame, names = models.training_frame(spark, folder)
    assert frame.inputFiles() and all(f.endswith(".parquet") for f in frame.inputFiles())
    assert frame.select("features").first()["features"].size == len(names)
