"""Needs, hotspots, interventions, bundle checks and data release against plain pandas versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from granary.operators.scoring import load_bundle
from granary.plans import bundle_checks, needs, release
from granary.plans.households import ingest_survey_submissions
from granary.plans.spatial import mapped_areas, queen_neighbors
from tests.helpers import compare, duck


@pytest.fixture(scope="module")
def households(spark, request):
    return ingest_survey_submissions(spark, request.getfixturevalue("odd")).toPandas()


def test_people(spark, odd, households):
    got = needs.people_in_need(spark, odd)
    expected = duck(odd).sql(needs.PEOPLE_SQL).df()
    assert not compare(got.drop("margin"), expected, ["departement", "commune", "status"])
    rows = households.assign(size=households["q1_08_tcalculate"].fillna(households["q1_08_tcalculate"].median()),
                             rural=households["milieu"] == 2)
    for place in got.toPandas().sample(40, random_state=1).itertuples():
        here = {"insecure": rows["severity"].isin([3, 4]), "severe": rows["severity"] == 4,
                "unknown": ~rows["severity"].isin([1, 2, 3, 4])}[place.status]
        for c in ("departement", "commune"):
            if not pd.isna(getattr(place, c)):
                here = here & (rows[c] == getattr(place, c))
        variance = 0.0
        for _, stratum in rows.groupby(["departement", "rural"]):
            t = (stratum["weight"] * stratum["size"] * here[stratum.index]).groupby(stratum["grappe"]).sum()
            variance += len(t) * t.var() if len(t) > 1 else 0.0
        assert np.isclose(place.margin, 1.96 * np.sqrt(variance), rtol=1e-6, atol=1e-3)


def test_hotspots(spark, odd):
    got = needs.find_risk_hotspots(spark, odd, alpha=0.9).toPandas().set_index("feature_id")
    areas = mapped_areas(spark, odd).select("feature_id", "risk").toPandas().set_index("feature_id")["risk"]
    links = queen_neighbors(spark, odd).toPandas().groupby("src")["dst"].apply(set).to_dict()
    n, m, s = len(areas), areas.mean(), areas.std(ddof=0)
    for i, risk in areas.items():
        own = {i} | links.get(i, set())
        z = (areas[list(own)].sum() - len(own) * m) / (s * np.sqrt((n * len(own) - len(own) ** 2) / (n - 1)))
        assert np.isclose(got.loc[i, "z"], z)
        kind = got.loc[i, "kind"]
        assert kind == ("none" if got.loc[i, "p_adjusted"] >= 0.9 else "hot" if z > 0 else "cold")
        if kind != "none":
            assert got.loc[got.loc[i, "pocket"], "kind"] == kind
            assert all(got.loc[j, "pocket"] == got.loc[i, "pocket"] for j in own if got.loc[j, "kind"] == kind)
    assert (got["kind"] != "none").any()


def test_pockets_take_their_smallest_area():
    areas = pd.DataFrame({"feature_id": [5, 1, 2, 3, 4, 9], "kind": ["hot", "hot", "none", "hot", "cold", "cold"]})
    links = pd.DataFrame({"src": [1, 5, 2, 3, 4, 9, 4, 5], "dst": [5, 1, 3, 2, 9, 4, 5, 4]})
    assert needs.pockets(areas, links).tolist() == [1, 1, pd.NA, 3, 4, 4]


def test_interventions(spark, odd):
    got = needs.choose_interventions(spark, odd).toPandas()
    assert np.allclose(got["gain"], got["before"] - got["after"])
    for _, rows in got.groupby("commune"):
        assert rows["before"].nunique() == 1 and len(rows) == 4
        best = rows.sort_values(["gain", "scenario"], ascending=[False, True]).iloc[0]
        assert rows.loc[rows["chosen"], "scenario"].tolist() == ([best["scenario"]] if best["gain"] > 0 else [])
    bundle = load_bundle(spark, odd)
    hh = bundle_checks.household_inputs(spark, odd, bundle).toPandas()
    x = hh[[t.name for t in bundle.terms]].copy()
    beta = np.array([t.coefficient for t in bundle.terms])

    def mean() -> pd.Series:
        risk = 1 / (1 + np.exp(-(bundle.intercept + x.to_numpy() @ beta)))
        return 100 * (risk * hh["weight"]).groupby(hh["commune"]).sum() / hh["weight"].groupby(hh["commune"]).sum()

    own = got[got["scenario"] == "sanitation"].set_index("commune").sort_index()
    assert np.allclose(own["before"], mean())
    x["toilette_amelioree"] = 1.0
    assert np.allclose(own["after"], mean())


def test_backtest(spark, odd, households):
    got = bundle_checks.backtest_bundle(spark, odd).toPandas().set_index(["model_version", "band"])
    known = households[households["severity"].isin([1, 2, 3, 4])]
    limits = {"low": (0, 8), "moderate": (8, 14), "high": (14, 23), "very_high": (23, 100)}
    for version, rows in got.groupby("model_version"):
        bands, whole = rows.drop((version, "all")), rows.loc[(version, "all")]
        assert len(bands) == 4 and bands["n"].sum() == whole["n"] == len(known)
        assert np.isclose(whole["observed_pct"], 100 * np.average(known["severity"] >= 3, weights=known["weight"]))
        assert rows["auroc"].notna().sum() == 1
        assert all(limits[b][0] <= v <= limits[b][1] for (_, b), v in bands["predicted_pct"].dropna().items())


@pytest.mark.parametrize("k", [2, 5])
def test_release(spark, odd, tmp_path, households, k):
    got = release.release_microdata(spark, odd, k).toPandas()
    assert sorted(got["menage"]) == sorted(households["menage"])
    shown = got[got["level"] != "withheld"]
    places = ["departement", "commune", *release.TRAITS]
    assert shown.groupby(places, dropna=False).size().min() >= k
    assert got.loc[got["level"] == "withheld", places].isna().all(axis=None)
    public, key = str(tmp_path / "public"), str(tmp_path / "key")
    release.write_release(spark, odd, public, key, k)
    files, keys = spark.read.parquet(public).toPandas(), spark.read.parquet(key).toPandas()
    assert len(files) == len(shown) and set(keys["menage"]) == set(shown["menage"])
    assert not {"menage", "grappe", "enumerator", "note", "q1_02", "uploaded_at"} & set(files.columns)
    joined = files.merge(keys, on="record").merge(shown, on="menage", suffixes=("", "_own"))
    assert all((joined[c].isna() & joined[f"{c}_own"].isna() | (joined[c] == joined[f"{c}_own"])).all() for c in places)
