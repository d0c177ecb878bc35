"""Contiguity, Moran's I and natural breaks on small grids built by the tests."""

from __future__ import annotations

import itertools
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from granary.operators import spatial as sp


def _grid(spark, size=5):
    rows = []
    for r in range(size):
        for c in range(size):
            ring = [[c, r], [c + 1, r], [c + 1, r + 1], [c, r + 1], [c, r]]
            geom = {"type": "Polygon", "coordinates": [[[float(x), float(y)] for x, y in ring]]}
            rows.append((r * size + c + 1, json.dumps(geom), float(r * size + c + 1)))
    df = spark.createDataFrame(rows, "feature_id long, geometry string, risk double")
    return df.select("feature_id", "risk",
                     sp.multipolygon_coords(F.col("geometry")).alias("coords"))


def test_queen_grid_degrees(spark):
    graph = sp.queen_graph(_grid(spark)).toPandas()
    degree = graph.groupby("src").size()
    assert degree[1] == 3 and degree[2] == 5 and degree[7] == 8
    assert np.allclose(graph.groupby("src")["w"].sum(), 1.0)


def test_morans_i_known_grid_value(spark):
    areas = _grid(spark)
    out = sp.moran_terms(areas.select("feature_id", "risk"), sp.queen_graph(areas)).first()
    assert out.n == 25
    assert out.moran_i == pytest.approx(0.749333, abs=1e-6)


def test_permutation_p_value_for_strong_clustering(spark):
    areas = _grid(spark)
    out = sp.moran_permutation(areas.select("feature_id", "risk"), sp.queen_graph(areas),
                               permutations=199).first()
    assert out.p_value == pytest.approx(1 / 200)
    assert out.expected == pytest.approx(-1 / 24)
    assert out.clustered


def test_multipolygon_vertices_counted(spark):
    geom = json.dumps({"type": "MultiPolygon", "coordinates": [
        [[[0, 0], [1, 0], [1, 1], [0, 0]]], [[[5, 5], [6, 5], [6, 6], [5, 6], [5, 5]]]]})
    df = spark.createDataFrame([(geom,)], "g string").select(
        sp.vertex_count(sp.multipolygon_coords(F.col("g"))).alias("n"))
    assert df.first().n == 9


def _best_partition(values, k):
    xs = sorted(values)
    best = None
    for cuts in itertools.combinations(range(1, len(xs)), k - 1):
        bounds = (0,) + cuts + (len(xs),)
        cost = sum(np.var(xs[a:b]) * (b - a) for a, b in zip(bounds, bounds[1:]))
        if best is None or cost < best[0] - 1e-12:
            best = (cost, bounds)
    return best


def test_natural_breaks_is_optimal(spark):
    rng = np.random.default_rng(5)
    values = np.round(rng.random(11), 3)
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)],
                               "commune int, risk double")
    got = sp.natural_breaks(df).toPandas().sort_values("risk")
    cost = sum(((g.risk - g.risk.mean()) ** 2).sum() for _, g in got.groupby("class"))
    assert cost == pytest.approx(_best_partition(values, 4)[0], abs=1e-12)
    assert sorted(got["class"].unique()) == [1, 2, 3, 4]
