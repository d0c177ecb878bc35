"""Shapiro-Wilk statistic on samples of known shape and the exact three-value case."""

from __future__ import annotations

import numpy as np
import pytest

from granary.operators.normality import shapiro_w


def test_w_of_evenly_spaced_values_is_high():
    w, p = shapiro_w(np.arange(1, 51, dtype=float))
    assert 0.95 < w < 1.0
    assert p > 0.05


def test_skewed_sample_is_rejected():
    rng = np.random.default_rng(1)
    w, p = shapiro_w(rng.exponential(size=500))
    assert w < 0.95 and p < 1e-6


def test_normal_sample_is_kept():
    rng = np.random.default_rng(2)
    w, p = shapiro_w(rng.normal(size=2000))
    assert w > 0.99 and p > 0.01


def test_three_values_exact():
    # n = 3 has exact weights ±√½: W = ½(x₃ − x₁)² / Σ(x − x̄)² = 4.5 / (42/9)
    w, _ = shapiro_w(np.array([1.0, 2.0, 4.0]))
    assert w == pytest.approx(4.5 * 9 / 42, rel=1e-12)


def test_order_positions_match_a_sort(spark):
    from granary.operators.ranking import order_positions

    rng = np.random.default_rng(4)
    values = np.round(rng.normal(size=300), 1)  # many ties
    df = spark.createDataFrame([(int(g), float(v)) for g, v in
                                zip(rng.integers(0, 3, 300), values)], "g int, v double")
    got = order_positions(df, ["g"], "v").toPandas()
    pdf = df.toPandas()
    for g, part in pdf.groupby("g"):
        mine = got[got.g == g].sort_values("i")
        assert list(mine.i) == list(range(1, len(part) + 1))
        assert np.allclose(mine.v.to_numpy(), np.sort(part.v.to_numpy()))


def test_kth_row_matches_a_sort(spark):
    from granary.operators.ranking import kth_row

    rng = np.random.default_rng(6)
    rows = [(float(rng.integers(0, 5)), int(rng.integers(0, 4)), i) for i in range(200)]
    df = spark.createDataFrame(rows, "raw double, upload_id long, line_no int")
    ordered = sorted(rows)
    for k in (0, 57, 100, 199):
        r = kth_row(df, ["raw", "upload_id", "line_no"], k).first()
        assert (r.raw, r.upload_id, r.line_no) == ordered[k]
