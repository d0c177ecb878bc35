"""Fieldwork, small-area, targeting and drift jobs against plain pandas versions."""

import numpy as np
import pandas as pd
import pytest

from granary.plans import drift, scoring, small_areas, targeting


def current(folder: str) -> pd.DataFrame:
    raw = pd.read_parquet(f"{folder}/survey_raw.parquet")
    rows = raw.sort_values(["uploaded_at", "submission_id"]).groupby("menage").tail(1).copy()
    rows["y"] = rows["severity"].map({1: 0.0, 2: 0.0, 3: 1.0, 4: 1.0})
    return rows.set_index("menage", drop=False)


def same(got, expected):
    np.testing.assert_allclose(np.array(got, float), np.array(expected, float), rtol=1e-9, atol=1e-9)


def test_targeting_errors(spark, odd):
    got = targeting.targeting_errors(spark, odd).toPandas()
    scores = pd.read_parquet(f"{odd}/model_scores.parquet").query("model == 'boosting'")
    rows = current(odd).drop(columns="menage").join(
        scores.drop_duplicates("menage").set_index("menage")["score"]).dropna(subset=["y", "weight", "score"])
    region = rows["departement"].iloc[0]
    for part, found in ((rows, got[got["departement"].isna()]),
                        (rows[rows["departement"] == region], got[got["departement"] == region])):
        assert sorted(found["threshold"]) == list(range(101))
        for r in found.itertuples():
            hit, poor = part["score"] >= r.threshold / 100, part["y"] == 1
            w = part["weight"]
            same([r.reached_pct, r.missed_pct], [100 * w[hit].sum() / w.sum(),
                                                 100 * w[poor & ~hit].sum() / w[poor].sum()])
            if hit.any():
                same([r.leaked_pct], [100 * w[hit & ~poor].sum() / w[hit].sum()])


def test_small_areas(spark, odd):
    got = small_areas.area_prevalence_estimates(spark, odd).toPandas()
    rows = current(odd).dropna(subset=["y", "weight"])
    part = rows[rows["commune"] == got["commune"].iloc[0]]
    same([got["n"].iloc[0], got["direct"].iloc[0]], [len(part), np.average(part["y"], weights=part["weight"])])
    assert got["estimate"].between(0, 1).all() and (got.loc[got["se"].isna(), "share"] == 0).all()


def test_shrinkage_meets_its_equation():
    draw = np.random.default_rng(1)
    x, se = draw.uniform(0, 0.5, 60), draw.uniform(0.01, 0.05, 60)
    d = 0.1 + 0.8 * x + draw.normal(0, 0.05, 60) + draw.normal(0, se)
    out = small_areas.combine_estimates(pd.DataFrame({"direct": d, "risk": x, "se": se}))
    between = (out["share"] * se**2 / (1 - out["share"])).to_numpy()
    assert between.std() < 1e-9 < between.mean()
    same([np.sum((d - out["fitted"]) ** 2 / (between + se**2))], [58])
    few = small_areas.combine_estimates(pd.DataFrame({"direct": d[:2], "risk": x[:2], "se": se[:2]}))
    assert few["estimate"].isna().all()


def test_form_explanations(spark, odd):
    got = scoring.explain_form_requests(spark, odd).toPandas()
    scores = scoring.score_form_requests(spark, odd).toPandas().set_index("request_id")
    assert set(got["request_id"]) == set(scores.index) and (got.groupby("request_id").size() == 10).all()
    assert (got["risk"].to_numpy() == scores.loc[got["request_id"], "risk"].to_numpy()).all()
    size = got.sort_values(["request_id", "rank"]).groupby("request_id")["value"]
    assert size.apply(lambda v: v.abs().is_monotonic_decreasing).all()
    assert got.loc[got["term"].str.startswith("departement_"), "label"].str.startswith("Département : ").all()


def test_bundle_versions(spark, odd):
    got = scoring.compare_bundle_versions(spark, odd).toPandas().set_index(["band_a", "band_b"])
    back = scoring.compare_bundle_versions(spark, odd, "v2", "v1").toPandas().set_index(["band_b", "band_a"])
    assert len(got) == 16 and (got["n"] == back.loc[got.index, "n"]).all()
    a, b = (scoring.score_uploaded_batches(spark, odd, v).toPandas().set_index(["upload_id", "line_no"]) for v in ("v1", "v2"))
    both = a.join(b, lsuffix="_a", rsuffix="_b").groupby(["band_a", "band_b"])
    assert (got.loc[both.size().index, "n"] == both.size()).all() and got["n"].sum() == len(a)
    same(got.loc[both.size().index, "mean_b"], both["risk_b"].mean())


def test_drift(spark, odd):
    got = drift.upload_drift_report(spark, odd).toPandas()
    uploads = got["upload_id"].nunique()
    assert len(got) == 7 * uploads and got["defaulted_pct"].between(0, 100).all()
    classes = drift.survey_classes(spark, odd).toPandas().set_index("feature")
    age = current(odd)["q1_02"].dropna().sort_values().to_numpy()
    cuts = sorted({age[int(np.ceil(k * len(age) / 10)) - 1] for k in range(1, 10)})
    assert list(classes.loc["age_cm", "cuts"]) == cuts
    counts = np.bincount(np.searchsorted(cuts, age), minlength=10)
    assert list(classes.loc["age_cm", "surveyed"]) == list(counts)
