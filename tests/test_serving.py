"""The saved model: round trip, uploads against a plain-Python scorer, and the risk map's laws."""

from __future__ import annotations

import csv
import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from granary.operators.isotonic import apply_isotonic, fit_isotonic
from granary.operators.trees import bin_features, boost
from granary.operators.treeshap import leaf_shares, shapley_values
from granary.plans import models, modelling, serving
from granary.plans.bundles import load_bundle, save_bundle
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="module")
def saved(spark, folder, tmp_path_factory):
    """A bundle of few trees, trained on the survey."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(models, "BOOSTING_SETTINGS", models.BOOSTING_SETTINGS | {"trees": 40, "rate": 0.1})
        return modelling.train_bundle(spark, folder, str(tmp_path_factory.mktemp("bundle") / "saved"))


def test_loading_changes_no_risk(spark, tmp_path):
    # made-up rows of two features
    draw = np.random.default_rng(2)
    x = draw.normal(size=(800, 2))
    y = (draw.random(800) < 1 / (1 + np.exp(-x[:, 0]))).astype(float)
    trees = boost(bin_features(x), y, np.ones(800), 1, trees=30, rate=0.1, features=["a", "g_1"])
    scored = spark.createDataFrame([(i, float(p), float(v)) for i, (p, v) in enumerate(zip(trees.probability(x), y))], "menage long, score double, y double")
    steps = fit_isotonic(scored, "score", "y", 4)
    inputs = spark.createDataFrame([(0, "a", None, None, 0.5), (1, "g_1", "g", "1", 0.0)], "position int, name string, group string, level string, default double")
    save_bundle(spark, str(tmp_path / "b"), trees, steps, inputs, "boosting")
    bundle = load_bundle(spark, str(tmp_path / "b"))
    assert np.array_equal(bundle.trees.probability(x), trees.probability(x))
    want = apply_isotonic(scored, steps, "score", "cal", 4).orderBy("menage").toPandas()["cal"]
    assert np.allclose(bundle.risk(x), want, atol=1e-12)
    assert [t.default for t in bundle.inputs.terms] == [0.5, 0.0]


def plain_inputs(header: str, line: str, terms) -> tuple[list, np.ndarray]:
    """Fields and model inputs of one line, by Python's own CSV reader."""
    names = [c.strip(" ") for c in next(csv.reader([header.lstrip("﻿").rstrip("\r")]))]
    values = next(csv.reader([line.rstrip("\r")]), [])
    values += [None] * (len(names) - len(values))
    given = dict(reversed(list(zip(names, values))))
    out = []
    for t in terms:
        if t.group is None:
            text = (given.get(t.name) or "").strip(" ")
            out.append(float(text) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text) else t.default)
        elif t.group in given:
            out.append(float(re.sub(r"\.0$", "", (given[t.group] or "").strip(" ")) == t.level))
        else:
            out.append(t.default)
    return list(zip(names, values)), np.array(out)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_uploads_equal_plain_scorer(spark, saved, name):
    folder = os.path.join(data_dir(), name)
    bundle = load_bundle(spark, saved)
    got = {(r.upload_id, r.line_no): r for r in serving.score_uploads_with_saved_model(spark, folder, saved).collect()}
    lines = pd.read_parquet(f"{folder}/score_uploads.parquet").drop_duplicates(["upload_id", "line_no"])
    assert len(got) == len(lines)
    leaves, names = leaf_shares(bundle.trees), np.array(bundle.trees.features)
    for row in lines.itertuples():
        fields, x = plain_inputs(row.header, row.line, bundle.inputs.terms)
        found = got[row.upload_id, row.line_no]
        assert [tuple(f) for f in found.fields] == fields
        risk = bundle.risk(x[None])[0]
        assert abs(found.risk - risk) < 5.1e-5
        assert found.band == ["low", "moderate", "high", "very_high"][sum(risk >= c for c in (0.08, 0.14, 0.23))]
        phi = shapley_values(x[None], leaves, len(names))[0]
        order = np.lexsort((names, -np.abs(phi)))[:10]
        assert [r.feature for r in found.reasons] == names[order].tolist()
        assert np.allclose([r.value for r in found.reasons], phi[order])


def test_scored_files_have_the_highest_risk_first(spark, saved, folder, tmp_path):
    out = str(tmp_path / "scored")
    serving.write_uploads_with_reasons(spark, folder, saved, out)
    whole = serving.score_uploads_with_saved_model(spark, folder, saved)
    assert spark.read.parquet(out).count() == whole.count()
    for own in os.listdir(out):
        if own.startswith("upload_id="):
            files = sorted(f for f in os.listdir(f"{out}/{own}") if f.endswith(".parquet"))
            risks = pd.concat([pd.read_parquet(f"{out}/{own}/{f}") for f in files])["risk"]
            assert risks.is_monotonic_decreasing


def test_risk_map(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "BOOSTING_SETTINGS", models.BOOSTING_SETTINGS | {"trees": 40, "rate": 0.1})
    out = str(tmp_path / "map")
    rows = serving.refresh_risk_map(spark, folder, out).toPandas()
    households = spark.read.parquet(f"{out}/household_risk")
    shapes = pd.read_parquet(f"{folder}/area_shapes.parquet")
    assert set(rows["feature_id"].dropna()) == set(shapes["feature_id"])
    assert rows.dropna(subset=["commune"]).drop_duplicates("commune")["n"].sum() == households.count()
    assert households.filter(~F.col("risk").between(0, 1)).count() == 0
    assert set(os.listdir(out)) >= {"households", "quarantine", "model", "match_report", "features", "clustering"}
    assert spark.read.text(f"{out}/features").count() == len(shapes)
