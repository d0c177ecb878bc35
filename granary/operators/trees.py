"""Decision-tree ensembles over binned features: boosting and random forests in numpy.

One task fits a whole ensemble on a bounded sample of rows, so many fits (settings, folds,
outcomes) run side by side as Spark tasks. A fitted ensemble is a set of flat arrays, small
enough to be sent to every task that scores rows with it.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np

BINS = 64
#: Draws of features for a node before it is left as a leaf for want of a split.
DRAWS = 4
#: Trees of a forest that are grown at once.
TOGETHER = 10


@dataclass
class Trees:
    """Nodes of all trees, one after the other.

    A row goes to ``left`` if its ``feature`` is at most ``cut``, else to the node after it;
    a leaf has feature -1. Every node has a value, so that trees can be cut off at any depth.
    ``cover`` is the training weight that reached the node. Boosted values add up to log-odds,
    starting from ``base``; those of a forest are probabilities, to be averaged.
    """

    kind: str
    base: float
    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    features: list[str] = field(default_factory=list)

    def outputs(self, x: np.ndarray, depths: tuple[int, ...] = (10**6,)) -> np.ndarray:
        """The value that each tree, cut off at each of the rising ``depths``, gives every row: (depths, trees, rows)."""
        node = np.repeat(self.roots.astype(np.int64), len(x))
        row = np.tile(np.arange(len(x)), len(self.roots))
        live, out = np.arange(len(node)), []
        for level in range(depths[-1] + 1):
            if level == depths[len(out)]:
                out.append(self.value[node])
                if len(out) == len(depths):
                    break
            feature = self.feature[node[live]]
            inner = feature >= 0
            if not inner.all():
                live, feature = live[inner], feature[inner]
            if not len(live):
                break
            at = node[live]
            node[live] = self.left[at] + (x[row[live], feature] > self.cut[at])
        out += [self.value[node]] * (len(depths) - len(out))
        return np.stack(out).reshape(len(depths), len(self.roots), len(x))

    def total(self, x: np.ndarray) -> np.ndarray:
        """Sum of all trees' values, over blocks of trees and rows that fit a core's cache."""
        out = np.zeros(len(x))
        for at in range(0, len(self.roots), 25):
            some = replace(self, roots=self.roots[at:at + 25])
            for i in range(0, len(x), 1000):
                out[i:i + 1000] += some.outputs(x[i:i + 1000])[0].sum(axis=0)
        return out

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of a boosted ensemble.

        Its many shallow trees share a few hundred tests, so every row takes each test once; the way
        down a tree then only looks up the outcomes. Leaves lead back to themselves by a test that always fails.
        """
        inner = self.feature >= 0
        tests, own = np.unique(np.stack([self.feature[inner], self.cut[inner]], axis=1), axis=0, return_inverse=True)
        test, left = np.full(len(inner), len(tests)), np.arange(len(inner))
        test[inner], left[inner] = own.ravel(), self.left[inner]
        levels, at = 0, self.roots
        while len(at := at[inner[at]]):
            levels, at = levels + 1, np.concatenate([left[at], left[at] + 1])
        out = np.full(len(x), self.base)
        for i in range(0, len(x), 1000):
            rows = np.ascontiguousarray(x[i:i + 1000].T)
            n, total = rows.shape[1], np.zeros(rows.shape[1])
            passed = np.zeros((len(tests) + 1, n), np.int8)
            passed[:-1] = rows[tests[:, 0].astype(np.int64)] > tests[:, 1, None]
            passed, first = passed.ravel(), test * n
            for k in range(0, len(self.roots), 25):
                node = np.repeat(self.roots[k:k + 25, None].astype(np.int64), n, axis=1)
                for _ in range(levels):
                    node = left.take(node) + passed.take(first.take(node) + np.arange(n))
                total += self.value.take(node).sum(axis=0)
            out[i:i + 1000] += total
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        if self.kind == "boosting":
            return 1 / (1 + np.exp(-self.margin(x)))
        return self.total(x) / max(len(self.roots), 1)


@dataclass
class Binned:
    """Features as small codes; ``cuts[f][c]`` parts codes up to ``c`` from those above."""

    codes: np.ndarray
    cuts: list[np.ndarray]
    bins: int


def bin_features(x: np.ndarray, bins: int = BINS) -> Binned:
    """At most ``bins`` codes per feature, one per distinct value where they are few enough."""
    codes, cuts = np.empty(x.shape, np.uint8), []
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        if len(values) > bins:
            values = np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins), method="nearest"))
        cuts.append((values[:-1] + values[1:]) / 2)
        codes[:, f] = np.searchsorted(cuts[-1], x[:, f], "left")
    return Binned(codes, cuts, max([len(c) + 1 for c in cuts], default=1))


class Grower:
    """Grows trees level by level on the sums of gradients and weights per node, feature and code."""

    def __init__(self, data: Binned, depth: int, min_weight: float = 0.0, min_rows: int = 1,
                 min_gain: float = 0.0, penalty: float = 0.0, per_node: int | None = None):
        self.data, self.depth, self.per_node = data, depth, per_node
        self.min_weight, self.min_rows, self.min_gain, self.penalty = min_weight, min_rows, min_gain, penalty
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.roots: list[int] = []
        self.size = 0
        self.sizes = np.array([len(c) + 1 for c in data.cuts])
        self.cuts = np.zeros((len(data.cuts), data.bins))
        for own, cuts in zip(self.cuts, data.cuts, strict=True):
            own[:len(cuts)] = cuts

    def grow(self, rows: np.ndarray, grad: np.ndarray, weight: np.ndarray, rng: np.random.Generator,
             columns: np.ndarray, times: np.ndarray | None = None, rate: float = 1.0,
             tree: np.ndarray | None = None, trees: int = 1) -> tuple[np.ndarray, ...]:
        """Adds ``trees`` trees at once; ``tree`` says which one each of the given rows is for.

        A node's value is ``rate`` times the sum of grad over that of weight. ``times`` says how
        often a row was drawn. Splits use ``columns``, or ``per_node`` of them drawn anew for each
        node. Returns feature, last code on the left, left child and value of the new nodes.
        """
        node = np.zeros(len(rows), np.int64) if tree is None else tree  # which open node each row is in
        totals = [np.stack([np.bincount(node, x, trees) for x in (grad, weight)], axis=1)]
        feature, last, left = np.full(trees, -1, np.int32), np.zeros(trees, np.int32), np.zeros(trees, np.int32)
        ids, depths, draws = np.arange(trees), np.zeros(trees, np.int64), np.zeros(trees, np.int64)
        codes = None if self.per_node else self.data.codes[rows].take(columns, axis=1)
        cells = None
        while len(ids) and len(rows):
            if self.per_node:
                drawn = np.argpartition(rng.random((len(ids), len(columns)), np.float32), self.per_node - 1, axis=1)
                chosen = columns[drawn[:, :self.per_node]]
                codes = self.data.codes[rows[:, None], chosen[node]]
            else:
                chosen = np.broadcast_to(columns, (len(ids), len(columns)))
            if cells is None:
                values = [grad, weight]
                if self.min_rows > 1:
                    values.append(np.ones(len(rows)) if times is None else times)
                cells = self.cells(codes, node, chosen, values)
            gain, which, code, lower, whole = self.best(cells, chosen)
            split = np.flatnonzero(gain > max(self.min_gain, 1e-9))
            first_kid = len(feature)
            feature[ids[split]] = chosen[split, which[split]]
            last[ids[split]] = code[split]
            left[ids[split]] = first_kid + 2 * np.arange(len(split))
            sums = np.stack([lower[split], whole[split] - lower[split]], axis=1).reshape(-1, 2)
            totals.append(sums)
            feature, last, left = (np.append(x, np.full(len(sums), fill, x.dtype)) for x, fill in ((feature, -1), (last, 0), (left, 0)))
            # Children that can be split are open next, and so are nodes whose drawn features had no split.
            kid_depths = np.repeat(depths[split] + 1, 2)
            kids = np.flatnonzero((kid_depths < self.depth) & self.mixed(sums))
            again = np.full(len(ids), bool(self.per_node))
            again[split] = False
            again = np.flatnonzero(again & (draws + 1 < DRAWS))
            of_kids = np.full(len(sums), -1)
            of_kids[kids] = np.arange(len(kids))
            place_of = np.full((len(ids), 2), -1)
            place_of[split] = of_kids.reshape(-1, 2)
            place_of[again] = len(kids) + np.arange(len(again))[:, None]
            ids = np.append(first_kid + kids, ids[again])
            depths = np.append(kid_depths[kids], depths[again])
            draws = np.append(np.zeros(len(kids), np.int64), draws[again] + 1)
            if not len(ids):
                break
            above = codes[np.arange(len(rows)), which[node]] > code[node]
            node = place_of.ravel()[2 * node + above]
            if self.min_rows > 1:  # nodes with too few rows for two children are closed
                held = np.bincount(node + 1, times, len(ids) + 1)[1:]
                kept = np.flatnonzero(held >= 2 * self.min_rows)
                renumber = np.full(len(ids) + 1, -1)
                renumber[kept] = np.arange(len(kept))
                node = renumber[node]
                ids, depths, draws = ids[kept], depths[kept], draws[kept]
            on = np.flatnonzero(node >= 0)
            if len(on) < len(rows):
                rows, grad, weight, node = rows[on], grad[on], weight[on], node[on]
                times = times if times is None else times[on]
                codes = None if self.per_node else codes[on]
            cells = None if self.per_node or self.min_rows > 1 else self.from_parents(
                [x.reshape(len(chosen), -1)[split] for x in cells], codes, node, chosen, grad, weight)
        g, h = np.concatenate(totals).T
        value = rate * g / np.maximum(h + self.penalty, 1e-300)
        cut = np.zeros(len(feature))
        inner = np.flatnonzero(feature >= 0)
        cut[inner] = self.cuts[feature[inner], last[inner]]
        self.parts.append((feature, cut, left + np.int32(self.size), value, h))
        self.roots += range(self.size, self.size + trees)
        self.size += len(feature)
        return feature, last, left, value

    def ends(self, feature: np.ndarray, last: np.ndarray, left: np.ndarray) -> np.ndarray:
        """The leaf of a single new tree that every row of the data reaches."""
        node = np.zeros(len(self.data.codes), np.int64)
        live = np.arange(len(node))
        while len(live := live[feature[node[live]] >= 0]):
            at = node[live]
            node[live] = left[at] + (self.data.codes[live, feature[at]] > last[at])
        return node

    def from_parents(self, parents: list[np.ndarray], codes: np.ndarray, node: np.ndarray, chosen: np.ndarray,
                     grad: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        """Cells of all children, two for each of the split ``parents``: the smaller child's are summed up, the other's are what is left."""
        pairs = len(parents[0])
        held = np.bincount(node, minlength=2 * pairs).reshape(-1, 2)
        small = 2 * np.arange(pairs) + (held[:, 1] < held[:, 0])
        on = np.flatnonzero(small[node >> 1] == node)
        out = []
        for parent, own in zip(parents, self.cells(codes[on], node[on] >> 1, chosen[:1].repeat(pairs, 0), [grad[on], weight[on]]), strict=True):
            both = np.empty((2 * pairs, parent.shape[1]))
            both[small] = own.reshape(pairs, -1)
            both[small ^ 1] = parent - both[small]
            out.append(both.ravel())
        return out

    def mixed(self, sums: np.ndarray) -> np.ndarray:
        """Whether nodes may hold both labels; known from the sums where values are shares of a label."""
        if not self.per_node:
            return np.ones(len(sums), bool)
        return (sums[:, 0] > 1e-9 * sums[:, 1]) & (sums[:, 0] < (1 - 1e-9) * sums[:, 1])

    def cells(self, codes: np.ndarray, node: np.ndarray, chosen: np.ndarray, values: list[np.ndarray]) -> list[np.ndarray]:
        """Sums of each of ``values`` in one row of cells: for every node its ``chosen`` features, for every feature its codes."""
        n, wide = chosen.shape
        ends = np.cumsum(self.sizes[chosen.ravel()])
        starts = np.append(0, ends[:-1]).reshape(n, wide)
        at = (codes + starts[node]).ravel()
        return [np.bincount(at, np.repeat(x, wide), ends[-1]) for x in values]

    def best(self, cells: list[np.ndarray], chosen: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each node: the largest gain, which of its ``chosen`` features and up to which code, and grad and weight up to there and in all."""
        n, wide = chosen.shape
        sizes = self.sizes[chosen.ravel()]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        firsts = starts[::wide]
        below = []
        for sums in map(np.cumsum, cells):
            before = np.append(0.0, sums)[starts]
            below.append((sums - np.repeat(before, sizes), sums[ends[::wide] - 1] - before[::wide]))
        per_node = np.add.reduceat(sizes, np.arange(0, len(sizes), wide))
        rest = [np.repeat(whole, per_node) - part for part, whole in below]
        (g, g_all), (h, h_all) = below[:2]
        least = max(self.min_weight, 1e-9)
        ok = (h >= least) & (rest[1] >= least)
        if self.min_rows > 1:
            ok &= (below[2][0] >= self.min_rows - 0.5) & (rest[2] >= self.min_rows - 0.5)
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where(ok, g * g / (h + self.penalty) + rest[0] * rest[0] / (rest[1] + self.penalty), -np.inf)
        most = np.maximum.reduceat(gain, firsts)
        cells = np.flatnonzero(gain == np.repeat(most, per_node))
        place = cells[np.searchsorted(cells, firsts)]
        which = np.searchsorted(ends, place, "right")
        own = g_all * g_all / np.maximum(h_all + self.penalty, 1e-300)
        return (most - own, which - np.arange(n) * wide, place - starts[which], np.stack([g[place], h[place]], axis=1), np.stack([g_all, h_all], axis=1))

    def trees(self, kind: str, base: float, features: list[str]) -> Trees:
        arrays = [np.concatenate(x) for x in zip(*self.parts, strict=True)]
        return Trees(kind, base, np.array(self.roots, np.int32), *arrays, features)


def boost(data: Binned, y: np.ndarray, w: np.ndarray, seed: int, trees: int = 500, depth: int = 5, rate: float = 0.01,
          rows: float = 0.7, columns: float = 0.7, min_gain: float = 0.0, penalty: float = 1.0,
          min_weight: float = 1.0, features: list[str] | None = None) -> Trees:
    """Gradient boosting of the logistic loss with second-order steps.

    Every tree sees a share of ``rows`` and of ``columns``. ``min_gain`` is the loss that a split
    must save, ``penalty`` the squared penalty on leaf values, ``min_weight`` the curvature each
    child must hold; all three are in units of the weights ``w``.
    """
    rng = np.random.default_rng(seed)
    share = np.clip((w * y).sum() / w.sum(), 1e-6, 1 - 1e-6)
    base = float(np.log(share / (1 - share)))
    margin = np.full(len(y), base)
    n, wide = len(y), data.codes.shape[1]
    grower = Grower(data, depth, min_weight, 1, 2 * min_gain, penalty)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        own = np.flatnonzero(rng.random(n) < rows) if rows < 1 else np.arange(n)
        some = np.sort(rng.permutation(wide)[:max(1, round(columns * wide))])
        *tests, value = grower.grow(own, (w * (y - p))[own], (w * p * (1 - p))[own], rng, some, rate=rate)
        margin += value[grower.ends(*tests)]
    return grower.trees("boosting", base, features or [])


def random_forest(data: Binned, y: np.ndarray, w: np.ndarray, seed: int, trees: int = 300, depth: int = 30,
                  per_node: int = 8, min_rows: int = 1, features: list[str] | None = None) -> Trees:
    """Trees on rows drawn with replacement, each split on the best of ``per_node`` features drawn for it."""
    rng = np.random.default_rng(seed)
    n, wide = data.codes.shape
    grower = Grower(data, depth, 0.0, min_rows, per_node=min(per_node, wide))
    for at in range(0, trees, TOGETHER):
        some = min(TOGETHER, trees - at)
        times = np.stack([np.bincount(rng.integers(0, n, n), minlength=n) for _ in range(some)])
        tree, rows = np.nonzero(times)
        times = times[tree, rows].astype(float)
        weight = w[rows] * times
        grower.grow(rows, weight * y[rows], weight, rng, np.arange(wide), times if min_rows > 1 else None, tree=tree, trees=some)
    return grower.trees("forest", 0.0, features or [])
