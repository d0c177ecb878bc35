"""Exact path-dependent Shapley attributions of a boosted ensemble, per row.

Under the path-dependent value function a tree's expected output given the features in S
follows x at splits on features in S and the training cover elsewhere. What a leaf adds to the
attributions then depends on x only through which of its path's features meet all their tests.
These are few, so the shares are worked out once per leaf for every combination of met features.
Neighbouring leaves share most of their tests, so they are summed into common tables with one place
for every outcome of these tests, and a row only looks up a few tables per tree. Leaves with too many
tests for that are looked up one by one, for all rows that lie between the same cuts together.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from granary.operators.trees import Trees

ROW_BLOCK = 4096
#: Most tests that the leaves of one table may have; a table doubles with each.
TABLE_TESTS = 7


@dataclass
class TreeTables:
    """Lookup tables of one tree, each for a few neighbouring leaves."""

    tests: np.ndarray    # rows of the tests in ``LeafShares.tests``
    places: np.ndarray   # (tables, tests): what a passed test adds to a row's place in a table
    tables: list[tuple[int, int, np.ndarray]]  # table, feature, attribution at every place


@dataclass
class LeafShares:
    feature: np.ndarray  # (leaves, slots): the path's features, padded with tests that always hold
    lo: np.ndarray       # (leaves, slots): the tests hold for lo < x <= hi
    hi: np.ndarray
    share: np.ndarray    # (leaves, 2 ** slots, slots): attribution for each combination of held tests
    base: float          # expected log-odds under the training cover
    first: np.ndarray    # the first leaf of every tree, and the number of leaves
    tests: np.ndarray    # (tests, 2): all features and cuts; a row passes with x > cut
    trees: list[TreeTables | None]  # None for a tree with longer paths than a table can hold


def leaf_shares(trees: Trees) -> LeafShares:
    """Table of the leaves of ``trees``; made for shallow trees, as it doubles with every feature on a path."""
    leaves, base, first = [], trees.base, [0]
    for root in trees.roots.tolist():
        stack = [(root, {})]
        while stack:
            at, tests = stack.pop()
            f = int(trees.feature[at])
            if f < 0:
                leaves.append((float(trees.value[at]), tests))
                base += trees.value[at] * trees.cover[at] / trees.cover[root]
                continue
            left, cut = int(trees.left[at]), float(trees.cut[at])
            lo, hi, z = tests.get(f, (-math.inf, math.inf, 1.0))
            stack.append((left, tests | {f: (lo, min(hi, cut), z * trees.cover[left] / trees.cover[at])}))
            stack.append((left + 1, tests | {f: (max(lo, cut), hi, z * trees.cover[left + 1] / trees.cover[at])}))
        first.append(len(leaves))
    slots = max([len(tests) for _, tests in leaves] + [1])
    shape = (len(leaves), slots)
    feature, lo, hi, z = np.zeros(shape, np.int64), np.full(shape, -np.inf), np.full(shape, np.inf), np.ones(shape)
    for i, (_, tests) in enumerate(leaves):
        for s, (f, test) in enumerate(tests.items()):
            feature[i, s] = f
            lo[i, s], hi[i, s], z[i, s] = test
    value = np.array([v for v, _ in leaves])
    share = combinations(z) * value[:, None, None]
    ends = np.concatenate([np.stack([feature[np.isfinite(x)], x[np.isfinite(x)]], axis=1) for x in (lo, hi)])
    tests = np.unique(ends, axis=0)
    number = {(int(f), cut): i for i, (f, cut) in enumerate(tests.tolist())}
    tables = [tree_tables([t for _, t in leaves[a:b]], share[a:b], number) for a, b in zip(first, first[1:], strict=False)]
    return LeafShares(feature, lo, hi, share, float(base), np.array(first), tests, tables)


def tree_tables(leaves: list[dict], share: np.ndarray, number: dict[tuple[int, float], int]) -> TreeTables | None:
    """Tables of a tree whose ``leaves`` hold (lo, hi, ...) per feature; neighbours share a table while their tests fit."""
    parts: list[tuple[list[int], list[int]]] = []
    for i, own in enumerate(leaves):
        tests = {number[f, cut] for f, ends in own.items() for cut in ends[:2] if math.isfinite(cut)}
        if len(tests) > TABLE_TESTS:
            return None
        if parts and len(tests | set(parts[-1][1])) <= TABLE_TESTS:
            parts[-1][0].append(i)
            parts[-1][1].extend(tests - set(parts[-1][1]))
        else:
            parts.append(([i], list(tests)))
    tests = sorted({t for _, own in parts for t in own})
    places, tables = np.zeros((len(parts), len(tests)), np.float32), []
    for p, (held, own) in enumerate(parts):
        places[p, np.searchsorted(tests, own)] = 1 << np.arange(len(own))
        passed = dict(zip(own, (np.arange(1 << len(own)) >> np.arange(len(own))[:, None] & 1).astype(bool), strict=True))
        sums: dict[int, np.ndarray] = {}
        for i in held:
            met = np.full(1 << len(own), (1 << share.shape[2]) - (1 << len(leaves[i])))  # padded tests always hold
            for s, (f, (lo, hi, _)) in enumerate(leaves[i].items()):
                above, below = passed.get(number.get((f, lo)), True), passed.get(number.get((f, hi)), False)
                met |= (above & ~np.asarray(below)).astype(np.int64) << s
            found = share[i, met]
            for s, f in enumerate(leaves[i]):
                sums[f] = sums.get(f, 0.0) + found[:, s]
        tables += [(p, f, table) for f, table in sums.items()]
    return TreeTables(np.array(tests, np.int64), places, tables)


def combinations(z: np.ndarray) -> np.ndarray:
    """Shapley shares of a leaf of value 1 for every combination of held tests.

    With o = 1 for a held test and z for the share of training rows that pass it, feature i gets
    (o_i - z_i) times the sum over subsets S of the others of |S|! (n - |S| - 1)! / n! times the
    product of o in S and of z outside. That sum is read off the polynomial with factors z + o t.
    """
    slots = z.shape[1]
    held = (np.arange(1 << slots)[:, None] >> np.arange(slots) & 1).astype(float)
    weights = [math.factorial(s) * math.factorial(slots - s - 1) / math.factorial(slots) for s in range(slots)]
    out = np.empty((len(z), 1 << slots, slots))
    for i in range(slots):
        terms = np.zeros((slots, len(z), 1 << slots))
        terms[0] = 1
        for j in range(slots):
            if j != i:
                higher = terms[:-1] * held[:, j]
                terms *= z[:, j, None]
                terms[1:] += higher
        out[:, :, i] = np.tensordot(weights, terms, 1) * (held[:, i] - z[:, i, None])
    return out


def alike(x: np.ndarray, feature: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of each kind that the tests tell apart, and every row's kind."""
    kind, kinds = np.zeros(len(x), np.int64), 1
    for f in np.unique(feature):
        cuts = np.unique(np.concatenate([lo[feature == f], hi[feature == f]]))
        cuts = cuts[np.isfinite(cuts)]
        if not len(cuts):
            continue
        if kinds * (len(cuts) + 1) > 1 << 62:
            kinds, kind = len(x), np.unique(kind, return_inverse=True)[1]
        kind = kind * (len(cuts) + 1) + np.searchsorted(cuts, x[:, f])
        kinds *= len(cuts) + 1
    return np.unique(kind, return_index=True, return_inverse=True)[1:]


def shapley_values(x: np.ndarray, leaves: LeafShares, n_features: int) -> np.ndarray:
    """(rows, features) attributions to the log-odds; with ``base`` they add up to it."""
    slots = leaves.feature.shape[1]
    out = np.zeros((len(x), n_features))
    tested, cuts = leaves.tests[:, 0].astype(np.int64), leaves.tests[:, 1]
    for at in range(0, len(x), ROW_BLOCK):
        rows = np.ascontiguousarray(x[at:at + ROW_BLOCK].T)
        passed, sums = np.empty((len(cuts), rows.shape[1]), np.float32), np.zeros((n_features, rows.shape[1]))
        for f in np.unique(tested).tolist():
            passed[tested == f] = rows[f] > cuts[tested == f, None]
        for tree in filter(None, leaves.trees):
            place = (tree.places @ passed[tree.tests]).astype(np.int64)
            for table, f, values in tree.tables:
                sums[f] += values.take(place[table])
        out[at:at + ROW_BLOCK] = sums.T
    for start, end, tree in zip(leaves.first[:-1].tolist(), leaves.first[1:].tolist(), leaves.trees, strict=True):
        if tree:
            continue
        feature, lo, hi, share = (a[start:end] for a in (leaves.feature, leaves.lo, leaves.hi, leaves.share))
        flat = feature.ravel()
        order = np.argsort(flat, kind="stable")
        features, starts = np.unique(flat[order], return_index=True)
        for at in range(0, len(x), ROW_BLOCK):
            rows = x[at:at + ROW_BLOCK]
            one, kind = alike(rows, feature, lo, hi)
            own, held = rows[one], np.zeros((len(one), end - start), np.int64)
            for s in range(slots):
                value = own[:, feature[:, s]]
                held += ((value > lo[:, s]) & (value <= hi[:, s])).astype(np.int64) << s
            found = share[np.arange(end - start), held].reshape(len(one), -1)
            out[at:at + ROW_BLOCK, features] += np.add.reduceat(found[:, order], starts, axis=1)[kind]
    return out
