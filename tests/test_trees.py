"""Tree ensembles and their attributions: learning, cut-off depths, and subset enumeration."""

from __future__ import annotations

import itertools
import math
import time
from dataclasses import replace

import numpy as np
import pytest
from granary.operators.trees import bin_features, boost, random_forest
from granary.operators.treeshap import alike, leaf_shares, shapley_values


@pytest.fixture(scope="module")
def rows():
    # made-up rows: normal, whole and constant features
    draw = np.random.default_rng(5)
    x = np.column_stack([draw.normal(size=(1500, 3)), draw.integers(0, 3, (1500, 2)), np.ones(1500)])
    odds = 1.2 * x[:, 0] - 0.8 * x[:, 1] * (x[:, 3] > 0) - 0.7
    return x, (draw.random(1500) < 1 / (1 + np.exp(-odds))).astype(float), 0.5 + draw.random(1500)


def test_first_split_is_the_best_one(rows):
    x, y, w = rows
    model = boost(bin_features(x, 30), y, w, 1, trees=1, depth=1, rate=1.0, rows=1.0, columns=1.0, penalty=0.0)
    p = (w * y).sum() / w.sum()
    g, h = w * (y - p), w * p * (1 - p)
    gain = lambda on: g[on].sum() ** 2 / h[on].sum() + g[~on].sum() ** 2 / h[~on].sum()
    best = max((gain(x[:, f] <= c), f, c) for f, cuts in enumerate(bin_features(x, 30).cuts) for c in cuts)
    assert (model.feature[0], model.cut[0]) == best[1:]
    on = x[:, best[1]] <= best[2]
    assert np.allclose(model.value[1:], [g[on].sum() / h[on].sum(), g[~on].sum() / h[~on].sum()])


def test_a_tree_cut_off_is_the_tree_grown_less_deep(rows):
    x, y, w = rows
    data = bin_features(x)
    deep, flat = (boost(data, y, w, 3, trees=1, depth=d, rows=1.0, columns=1.0) for d in (6, 2))
    assert np.allclose(deep.outputs(x, (1, 2))[1], flat.outputs(x)[0])


def test_log_odds_are_the_sum_of_the_leaves_that_a_row_reaches(rows):
    x, y, w = rows
    model = boost(bin_features(x), y, w, 4, trees=60, depth=5, rate=0.1)
    x = np.vstack([x, x])  # more rows than one block
    assert np.allclose(model.margin(x), model.base + model.outputs(x)[0].sum(axis=0), rtol=0, atol=1e-12)
    assert model.margin(x[:0]).shape == (0,)
    stump = boost(bin_features(x[:, -1:]), np.tile(y, 2), np.tile(w, 2), 4, trees=3)  # a constant feature has no split
    assert np.allclose(stump.margin(x[:, -1:]), stump.base + stump.value.sum(), rtol=0, atol=1e-12)


def test_many_rows_are_scored_fast(rows):
    x, y, w = rows
    model = boost(bin_features(x), y, w, 4, trees=300, depth=5)
    many = np.tile(x, (7, 1))
    seconds = {}
    for way in (model.margin, model.total):
        start = time.perf_counter()
        way(many)
        seconds[way.__name__] = time.perf_counter() - start
    assert seconds["margin"] < 0.7 * seconds["total"]


def test_leaves_keep_enough_rows(rows):
    x, y, _ = rows
    model = random_forest(bin_features(x), y, np.ones(len(y)), 2, trees=20, per_node=2, min_rows=10)
    assert model.cover[model.feature < 0].min() >= 10


@pytest.mark.parametrize("y", [0.0, 1.0])
def test_one_label_only(rows, y):
    data = bin_features(rows[0])
    for fit in (boost, random_forest):
        p = fit(data, np.full(1500, y), rows[2], 1, trees=3).probability(rows[0])
        assert np.allclose(p, y, atol=1e-3)


def expected(trees, root, x, known):
    """Output of one tree following ``x`` where the feature is known, else the training cover."""
    f, left = trees.feature[root], trees.left[root]
    if f < 0:
        return trees.value[root]
    if f in known:
        return expected(trees, left + (x[f] > trees.cut[root]), x, known)
    return sum(trees.cover[k] * expected(trees, k, x, known) for k in (left, left + 1)) / trees.cover[root]


def test_attributions_match_enumeration(rows):
    x, y, w = rows
    trees = boost(bin_features(x), y, w, 4, trees=5, depth=4, rate=0.3)
    leaves = leaf_shares(trees)
    m = x.shape[1]
    value = lambda r, s: trees.base + sum(expected(trees, root, r, s) for root in trees.roots)
    for r, phi in zip(x[:8], shapley_values(x[:8], leaves, m), strict=True):
        want = np.zeros(m)
        for i in range(m):
            for size in range(m):
                for s in itertools.combinations([j for j in range(m) if j != i], size):
                    share = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                    want[i] += share * (value(r, {*s, i}) - value(r, {*s}))
        assert np.allclose(phi, want, atol=1e-10)
        assert math.isclose(leaves.base, value(r, set()), abs_tol=1e-10)


def test_attributions_add_up_and_are_quick(rows):
    x, y, w = rows
    trees = boost(bin_features(x), y, w, 4, trees=500, depth=5)
    leaves = leaf_shares(trees)
    began = time.thread_time()
    phi = shapley_values(x[:200], leaves, x.shape[1])
    assert (time.thread_time() - began) / 200 < 0.01
    assert np.allclose(phi.sum(axis=1) + leaves.base, trees.margin(x[:200]))


def test_attributions_of_many_rows_are_quick_and_the_same_without_tables(rows):
    x, y, w = rows
    leaves = leaf_shares(boost(bin_features(x), y, w, 4, trees=100, depth=5))
    began = time.thread_time()
    phi = shapley_values(x, leaves, x.shape[1])
    took = time.thread_time() - began
    began = time.thread_time()
    slow = shapley_values(x, replace(leaves, trees=[None] * len(leaves.trees)), x.shape[1])
    assert took < (time.thread_time() - began) / 3
    assert np.allclose(phi, slow, atol=1e-12)


def test_rows_between_the_same_cuts_are_looked_up_together():
    x = np.array([[0.0, 5.0], [0.5, 7.0], [2.0, 5.0], [1.0, 9.0]])
    one, kind = alike(x, np.array([[0, 1]]), np.array([[-np.inf, -np.inf]]), np.array([[1.0, np.inf]]))
    assert len(one) == 2 and kind.tolist() == [0, 0, 1, 0]
