"""A small causal self-attention model over subword numbers, in numpy.

One attention layer and one hidden layer predict the class of the next subword; the subword's
share of its class comes from corpus counts. Frequent subwords are classes of their own; others share one with subwords
that stand in like company.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

STRIDE = 16
CLASSES, OWN_CLASSES, RARE_CLASSES = 192, 96, 4
ROWS, OWN_ROWS = 2048, 1800
PAD, START = ROWS, ROWS + 1
#: Subwords whose company is counted, and those that count as company.
KNOWN, FREQUENT = 8000, 300
#: Added to the scores of places that a subword must not see.
FUTURE = np.triu(np.full((STRIDE, 2 * STRIDE), -1e9, np.float32), STRIDE + 1)


def places(counts: np.ndarray) -> np.ndarray:
    """The place of each subword by falling count."""
    out = np.empty(len(counts), np.int64)
    out[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    return out


def company(place: np.ndarray, texts: list[np.ndarray]) -> np.ndarray:
    """A cell of a ``KNOWN`` x 2 ``FREQUENT`` table for each time that a frequent subword stands before or after a known one."""
    stream = place[np.concatenate([[len(place) - 1], *texts])]
    cells = []
    for side, (word, other) in enumerate(((stream[1:], stream[:-1]), (stream[:-1], stream[1:]))):
        keep = (word < KNOWN) & (other < FREQUENT)
        cells.append((word[keep] * 2 + side) * FREQUENT + other[keep])
    return np.concatenate(cells)


def grouped(counts: np.ndarray, beside: np.ndarray, own: int, groups: int, rounds: int = 15) -> np.ndarray:
    """A group for each subword, so that those of one group stand in like company.

    The ``own`` most frequent are alone; the next, up to ``KNOWN``, are clustered by the
    frequent subwords before and after them (``beside``, a row for each); the rest form
    ``RARE_CLASSES`` bands.
    """
    order = np.argsort(-counts, kind="stable")
    seen = np.flatnonzero(beside[own:].any(axis=1)) + own
    points = np.sqrt(beside[seen] / beside[seen].sum(axis=1, keepdims=True))
    clusters = groups - own - RARE_CLASSES
    out = np.empty(len(counts), np.int32)
    rare = np.arange(len(counts)) * RARE_CLASSES // len(counts)
    out[order] = groups - RARE_CLASSES + rare
    out[order[:own]] = np.arange(own)
    if len(points) > clusters:
        weight = counts[order[seen]] + 1
        centres = points[:clusters].copy()  # the most frequent of them
        for _ in range(rounds):
            nearest = (points @ centres.T - 0.5 * (centres**2).sum(axis=1)).argmax(axis=1)
            for c in np.unique(nearest):
                centres[c] = np.average(points[nearest == c], axis=0, weights=weight[nearest == c])
        out[order[seen]] = own + nearest
    return out


def windows(texts: list[np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping context windows of texts, given as subword numbers.

    A window is two strides long and scores the subwords of its second stride, so each one is
    scored once, from all that its window holds before it. Returns the input rows of each
    window, the subwords to score (-1: none) and the number of the text.
    """
    inputs, targets, owners = [], [], []
    for i, text in enumerate(texts):
        n, spare = len(text), -len(text) % STRIDE
        inputs += [np.full(STRIDE, PAD), [START], rows[text[:-1]], np.full(spare, PAD)]
        targets += [np.full(STRIDE, -1), text, np.full(spare, -1)]
        owners += [-1, *[i] * ((n + spare) // STRIDE)]
    chunks, owner = np.concatenate(inputs).astype(np.int32).reshape(-1, STRIDE), np.array(owners)
    scored = np.flatnonzero(owner >= 0)
    return (np.concatenate([chunks[scored - 1], chunks[scored]], axis=1),
            np.concatenate(targets).astype(np.int64).reshape(-1, STRIDE)[scored], owner[scored])


@dataclass
class AttentionModel:
    """Weights, the input row and class of each subword, and its log share of its class."""

    weights: dict[str, np.ndarray]
    rows: np.ndarray
    classes: np.ndarray
    shares: np.ndarray

    @classmethod
    def untrained(cls, counts: np.ndarray, beside: np.ndarray, width: int = 16, hidden: int = 32, seed: int = 3) -> AttentionModel:
        """A model for subwords with these corpus counts; their company ``beside`` them shows which are alike."""
        random = np.random.default_rng(seed)
        classes = grouped(counts, beside, OWN_CLASSES, CLASSES)
        totals = np.bincount(classes, counts + 1.0, minlength=CLASSES)
        sizes = {"embed": (ROWS + 2, width), "place": (2 * STRIDE, width), "query": (width, width), "key": (width, width),
                 "value": (width, width), "direct": (width, hidden), "context": (width, hidden), "out": (hidden, CLASSES)}
        weights = {k: (random.normal(size=s) * (0.3 if k in ("embed", "place") else s[0] ** -0.5)).astype(np.float32)
                   for k, s in sizes.items()}
        weights["hidden_bias"] = np.zeros(hidden, np.float32)
        weights["out_bias"] = np.log(totals / totals.sum()).astype(np.float32)
        return cls(weights, grouped(counts, beside, OWN_ROWS, ROWS), classes, np.log((counts + 1.0) / totals[classes]))

    def forward(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of all classes at each scored place, the log of their sum, and what the gradient needs."""
        w = self.weights
        x = w["embed"][inputs] + w["place"]
        last = x[:, STRIDE:]
        q, k, v = last @ w["query"], x @ w["key"], x @ w["value"]
        scores = q @ k.transpose(0, 2, 1) * np.float32(len(w["query"]) ** -0.5)
        scores += FUTURE
        scores += np.where(inputs == PAD, np.float32(-1e9), np.float32(0))[:, None, :]
        np.exp(scores, out=scores)  # both kinds of score stay far below the range of float32
        scores /= scores.sum(axis=2, keepdims=True)
        seen = scores @ v
        hidden = np.maximum(last @ w["direct"] + seen @ w["context"] + w["hidden_bias"], 0)
        logits = hidden.reshape(-1, hidden.shape[2]) @ w["out"] + w["out_bias"]
        odds = np.exp(logits)
        total = np.log(odds @ np.ones(logits.shape[1], np.float32))
        return {"x": x, "q": q, "k": k, "v": v, "attention": scores, "seen": seen, "hidden": hidden, "logits": logits, "odds": odds, "total": total}

    def gradient(self, inputs: np.ndarray, targets: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss of the class predictions and its gradient by weight."""
        w, f = self.weights, self.forward(inputs)
        known = targets.ravel() >= 0
        label = np.where(known, self.classes[targets.ravel()], 0)
        n, place = known.sum(), np.arange(len(label))
        loss = -float((f["logits"][place, label] - f["total"])[known].mean())
        slope = f["odds"]
        slope *= (known * np.exp(-f["total"]) / n).astype(np.float32)[:, None]
        slope[place, label] -= known / np.float32(n)
        flat = lambda a: a.reshape(-1, a.shape[-1])
        last = f["x"][:, STRIDE:]
        g = {"out": flat(f["hidden"]).T @ slope, "out_bias": slope.sum(0)}
        up = (slope @ w["out"].T).reshape(f["hidden"].shape) * (f["hidden"] > 0)
        g |= {"hidden_bias": flat(up).sum(0), "direct": flat(last).T @ flat(up), "context": flat(f["seen"]).T @ flat(up)}
        seen = up @ w["context"].T
        v = f["attention"].transpose(0, 2, 1) @ seen
        a = seen @ f["v"].transpose(0, 2, 1)
        a = f["attention"] * (a - (a * f["attention"]).sum(axis=2, keepdims=True)) * np.float32(len(w["query"]) ** -0.5)
        q, k = a @ f["k"], a.transpose(0, 2, 1) @ f["q"]
        g |= {"query": flat(last).T @ flat(q), "key": flat(f["x"]).T @ flat(k), "value": flat(f["x"]).T @ flat(v)}
        x = k @ w["key"].T + v @ w["value"].T
        x[:, STRIDE:] += up @ w["direct"].T + q @ w["query"].T
        g["place"] = x.sum(0)
        g["embed"] = np.stack([np.bincount(inputs.ravel(), column, minlength=ROWS + 2) for column in flat(x).T], axis=1)
        return loss, g

    def fit(self, parts: Iterable[tuple[float, list[np.ndarray]]], epochs: int = 1, batch: int = 256, rate: float = 4e-3,
            seed: int = 5) -> tuple[int, float]:
        """Adam over all windows of the texts, part by part, ``epochs`` times each.

        Each part comes with its share of ``rate``. Returns the number of windows and their mean loss.
        """
        random, step, learnt, lost = np.random.default_rng(seed), 0, 0, 0.0
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for share, texts in parts:
            inputs, targets, _ = windows(texts, self.rows)
            learnt += len(inputs)
            for _ in range(epochs):
                drawn = random.permutation(len(inputs))
                for at in range(0, len(drawn), batch):
                    some, step = drawn[at:at + batch], step + 1
                    loss, gradient = self.gradient(inputs[some], targets[some])
                    lost += loss * len(some) / epochs
                    for k, g in gradient.items():
                        first[k] = 0.9 * first[k] + 0.1 * g
                        second[k] = 0.98 * second[k] + 0.02 * g * g
                        change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.98**step)) + 1e-8)
                        self.weights[k] = (self.weights[k] - rate * share * change).astype(np.float32)
        return learnt, lost / max(1, learnt)

    def log_probabilities(self, texts: list[np.ndarray], batch: int = 48) -> np.ndarray:
        """Natural log-probability of every subword of the non-empty texts, one after the other."""
        return self.spelled(texts, np.ones(len(self.classes), bool), batch)[0]

    def spelled(self, texts: list[np.ndarray], begins: np.ndarray, batch: int = 48) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of every subword, and that of any subword that ``begins`` a word in its place."""
        inputs, targets, _ = windows(texts, self.rows)
        share = np.bincount(self.classes, np.exp(self.shares) * begins, CLASSES).astype(np.float32)
        own, new = [], []
        for at in range(0, len(inputs), batch):
            flat = targets[at:at + batch].ravel()
            found = self.forward(inputs[at:at + batch])
            each = found["logits"][np.arange(len(flat)), self.classes[flat]] - found["total"] + self.shares[flat]
            own.append(each[flat >= 0])
            new.append((np.log(found["odds"] @ share) - found["total"])[flat >= 0])
        return np.concatenate(own), np.concatenate(new)
