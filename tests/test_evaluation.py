"""Rank-based evaluation and isotonic calibration against brute-force versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from granary.operators import evaluation as ev
from granary.operators.isotonic import apply_isotonic, fit_isotonic


def _rows(rng, n=400):
    models = []
    y = rng.integers(0, 2, n)
    for model, decimals in (("a", 6), ("b", 2), ("c", 1)):
        score = np.round(np.clip(0.3 * y + rng.random(n) * 0.7, 0, 1), decimals)
        models.append(pd.DataFrame({"model": model, "menage": np.arange(n), "score": score,
                                    "y": y}))
    return pd.concat(models, ignore_index=True)


def _placements(score, y):
    pos, neg = score[y == 1], score[y == 0]
    v1 = np.array([(np.sum(neg < s) + 0.5 * np.sum(neg == s)) / len(neg) for s in pos])
    v0 = np.array([(np.sum(pos > s) + 0.5 * np.sum(pos == s)) / len(pos) for s in neg])
    return v1, v0


@pytest.fixture(scope="module")
def scored(spark):
    return _rows(np.random.default_rng(7))


def test_auroc_delong_matches_pairwise_placements(spark, scored):
    got = ev.auroc_delong(ev.score_counts(spark.createDataFrame(scored))).toPandas()
    for model, g in scored.groupby("model"):
        v1, v0 = _placements(g["score"].to_numpy(), g["y"].to_numpy())
        row = got[got.model == model].iloc[0]
        assert row.auroc == pytest.approx(v1.mean(), rel=1e-12)
        se = np.sqrt(v1.var(ddof=1) / len(v1) + v0.var(ddof=1) / len(v0))
        assert row.se == pytest.approx(se, rel=1e-9)


def test_delong_paired_matches_brute_force(spark, scored):
    got = ev.delong_paired(spark.createDataFrame(scored)).toPandas()
    assert len(got) == 3
    wide = scored.pivot(index="menage", columns="model", values="score")
    y = scored[scored.model == "a"].set_index("menage")["y"].loc[wide.index].to_numpy()
    for _, row in got.iterrows():
        a1, a0 = _placements(wide[row.model_a].to_numpy(), y)
        b1, b0 = _placements(wide[row.model_b].to_numpy(), y)
        var = np.var(a1 - b1, ddof=1) / len(a1) + np.var(a0 - b0, ddof=1) / len(a0)
        assert row["diff"] == pytest.approx(a1.mean() - b1.mean(), abs=1e-12)
        assert row.z == pytest.approx((a1.mean() - b1.mean()) / np.sqrt(var), rel=1e-9)


def test_roc_points_count_every_distinct_threshold(spark, scored):
    got = ev.roc_points(ev.score_counts(spark.createDataFrame(scored))).toPandas()
    g = scored[scored.model == "b"]
    pts = got[(got.model == "b") & got.threshold.notna()].sort_values("threshold")
    assert len(pts) == g.score.nunique()
    for _, r in pts.iterrows():
        sel = g.score >= r.threshold
        assert r.tpr == pytest.approx((sel & (g.y == 1)).sum() / (g.y == 1).sum())
        assert r.fpr == pytest.approx((sel & (g.y == 0)).sum() / (g.y == 0).sum())


def _pav(x, y):
    order = np.argsort(x, kind="stable")
    xs, ys = x[order], y[order].astype(float)
    ux = np.unique(xs)
    sums = np.array([ys[xs == u].sum() for u in ux])
    cnts = np.array([(xs == u).sum() for u in ux], dtype=float)
    blocks = []
    for i in range(len(ux)):
        cur = [i, i, sums[i], cnts[i]]
        while blocks and blocks[-1][2] / blocks[-1][3] >= cur[2] / cur[3]:
            p = blocks.pop()
            cur = [p[0], cur[1], p[2] + cur[2], p[3] + cur[3]]
        blocks.append(cur)
    fitted = np.empty(len(ux))
    for lo, hi, s, c in blocks:
        fitted[lo:hi + 1] = s / c
    return ux, fitted


@pytest.mark.parametrize("buckets", [1, 4, 64])
def test_isotonic_matches_single_pass_pav(spark, buckets):
    rng = np.random.default_rng(3)
    n = 600
    x = np.round(rng.random(n), 2)
    y = (rng.random(n) < x).astype(int)
    fit = spark.createDataFrame(pd.DataFrame({"x": x, "y": y}))
    intervals = fit_isotonic(fit, "x", "y", buckets=buckets)
    queries = np.concatenate([x, rng.random(50), [-1.0, 2.0]])
    rows = spark.createDataFrame(pd.DataFrame({"id": np.arange(len(queries)), "x": queries}))
    got = apply_isotonic(rows, intervals, "x", "cal", buckets=buckets).toPandas()
    assert len(got) == len(queries)
    ux, fitted = _pav(x, y)
    expected = np.interp(queries, ux, fitted)
    got = got.sort_values("id")
    np.testing.assert_allclose(got["cal"].to_numpy(), expected, rtol=1e-9, atol=1e-12)
