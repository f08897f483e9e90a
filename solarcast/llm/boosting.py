"""Gradient-boosted trees in NumPy: logistic loss, monotonic constraints, flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """All trees of a model as parallel node arrays; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds per row of ``x``; every tree of every row steps down together."""
        node = np.tile(self.roots, (len(x), 1))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            down = x[rows, self.feature[node]] <= self.threshold[node]
            node = np.where(down, self.left[node], self.right[node])
        return self.bias + self.value[node].sum(axis=1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-self.margin(x)))


def fit_forest(
    x: np.ndarray,
    y: np.ndarray,
    monotone: dict[int, int],
    trees: int = 40,
    depth: int = 3,
    bins: int = 32,
    rate: float = 0.3,
    l2: float = 1.0,
) -> Forest:
    """Fit boosted trees to 0/1 labels.

    ``monotone[j] = 1`` (or -1) makes the score never fall (never rise) as
    feature j grows: a split on j must order its two values that way, and the
    midpoint then bounds everything below either side.
    """
    n, width = x.shape
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(edges[j], x[:, j], side="left") for j in range(width)], axis=1)
    mean = min(max(float(y.mean()), 1e-3), 1 - 1e-3)
    bias = float(np.log(mean / (1 - mean)))
    margin = np.full(n, bias)
    feature, threshold, left, right, value, roots = [], [], [], [], [], []

    def node() -> int:
        k = len(feature)
        feature.append(0), threshold.append(0.0), left.append(k), right.append(k), value.append(0.0)
        return k

    def grow(rows: np.ndarray, low: float, high: float, level: int) -> int:
        k = node()
        g, h = grad[rows], hess[rows]
        best = None
        total_g, total_h = g.sum(), h.sum()
        own = float(np.clip(-total_g / (total_h + l2), low, high))
        gain_of = lambda gs, hs, v: -(gs * v + 0.5 * (hs + l2) * v * v)
        base = gain_of(total_g, total_h, own)
        if level < depth and len(rows) >= 20:
            for j in range(width):
                if not len(edges[j]):
                    continue
                gs = np.cumsum(np.bincount(binned[rows, j], g, len(edges[j]) + 1))[:-1]
                hs = np.cumsum(np.bincount(binned[rows, j], h, len(edges[j]) + 1))[:-1]
                lv = np.clip(-gs / (hs + l2), low, high)
                rv = np.clip(-(total_g - gs) / (total_h - hs + l2), low, high)
                gain = gain_of(gs, hs, lv) + gain_of(total_g - gs, total_h - hs, rv) - base
                bad = (hs < 1) | (total_h - hs < 1) | ((rv - lv) * monotone.get(j, 0) < 0)
                gain[bad] = -np.inf
                b = int(gain.argmax())
                if gain[b] > 1e-6 and (best is None or gain[b] > best[0]):
                    best = (float(gain[b]), j, b, float(lv[b]), float(rv[b]))
        if best is None:
            value[k] = own * rate
            margin[rows] += value[k]
            return k
        _, j, b, lv, rv = best
        down = binned[rows, j] <= b
        middle, way = (lv + rv) / 2, monotone.get(j, 0)
        bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}.get(way, ((low, high),) * 2)
        feature[k], threshold[k] = j, float(edges[j][b])
        left[k] = grow(rows[down], *bounds[0], level + 1)
        right[k] = grow(rows[~down], *bounds[1], level + 1)
        return k

    for _ in range(trees):
        p = 1.0 / (1.0 + np.exp(-margin))
        grad, hess = p - y, np.maximum(p * (1 - p), 1e-6)
        roots.append(grow(np.arange(n), -np.inf, np.inf, 0))
    as_int = lambda v: np.array(v, np.int32)
    return Forest(as_int(feature), np.array(threshold), as_int(left), as_int(right), np.array(value),
                  as_int(roots), depth, bias)
