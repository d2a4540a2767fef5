"""Small gradient-boosted trees with monotonic constraints, kept as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class BoostedTrees:
    """Complete binary trees: node ``i`` has children ``2i + 1`` and ``2i + 2``.

    ``feature`` and ``threshold`` have one row per tree and one column per inner
    node; a value above the threshold goes right. ``leaf`` holds log-odds.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float
    names: list[str] = field(default_factory=list)

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of the rows of ``x``, all rows of a tree level at a time."""
        total, inner = np.full(len(x), self.base), self.feature.shape[1]
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner] if len(node) else 0
        return total

    def margin_column(self, features: list[Column]) -> Column:
        """The same log-odds as a SQL expression over feature columns."""
        inner = self.feature.shape[1]

        def subtree(tree: int, node: int) -> Column:
            if node >= inner:
                return F.lit(float(self.leaf[tree, node - inner]))
            if not np.isfinite(self.threshold[tree, node]):
                return subtree(tree, 2 * node + 1)
            test = features[int(self.feature[tree, node])] > F.lit(float(self.threshold[tree, node]))
            return F.when(test, subtree(tree, 2 * node + 2)).otherwise(subtree(tree, 2 * node + 1))

        total = F.lit(float(self.base))
        for tree in range(len(self.leaf)):
            total = total + subtree(tree, 0)
        return total


def fit(
    x: np.ndarray,
    y: np.ndarray,
    *,
    monotone: list[int] | None = None,
    weight: np.ndarray | None = None,
    trees: int = 40,
    depth: int = 3,
    step: float = 0.2,
    bins: int = 64,
    l2: float = 1.0,
) -> BoostedTrees:
    """Fit boosted trees to 0/1 targets with the logistic loss.

    ``monotone`` gives 1, -1 or 0 per feature: the prediction may only rise, only
    fall, or do either as that feature grows. Every split keeps its two sides in
    the allowed order and passes the midpoint down as a bound for their leaves.
    """
    n, m = x.shape
    monotone = monotone or [0] * m
    weight = np.ones(n) if weight is None else weight
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(0) for j in range(m)]
    binned = np.stack([np.searchsorted(edges[j], x[:, j], "left") for j in range(m)], 1)
    share = min(max(float(np.average(y, weights=weight)) if n else 0.5, 1e-3), 1 - 1e-3)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    margin = np.full(n, base)
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    for tree in range(trees):
        p = 1 / (1 + np.exp(-margin))
        g, h = (y - p) * weight, p * (1 - p) * weight
        node, bounds = np.zeros(n, np.int64), {0: (-np.inf, np.inf)}
        for i in range(inner):
            rows, (low, high) = np.flatnonzero(node == i), bounds[i]
            bounds[2 * i + 1] = bounds[2 * i + 2] = (low, high)
            best = (1e-6, None)
            for j in range(m) if len(rows) > 1 else ():
                size = len(edges[j]) + 1
                gs = np.cumsum(np.bincount(binned[rows, j], g[rows], size))
                hs = np.cumsum(np.bincount(binned[rows, j], h[rows], size))
                gl, hl, gr, hr = gs[:-1], hs[:-1], gs[-1] - gs[:-1], hs[-1] - hs[:-1]
                left, right = np.clip(gl / (hl + l2), low, high), np.clip(gr / (hr + l2), low, high)
                value = lambda w, a, b: a * w - 0.5 * (b + l2) * w * w
                gain = value(left, gl, hl) + value(right, gr, hr)
                gain -= value(np.clip(gs[-1] / (hs[-1] + l2), low, high), gs[-1], hs[-1])
                gain[(hl < 1e-3) | (hr < 1e-3) | (monotone[j] * (right - left) < 0)] = -np.inf
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], (j, k, (left[k] + right[k]) / 2))
            if best[1]:
                j, k, middle = best[1]
                feature[tree, i], threshold[tree, i] = j, edges[j][k]
                if monotone[j] > 0:
                    bounds[2 * i + 1], bounds[2 * i + 2] = (low, middle), (middle, high)
                elif monotone[j] < 0:
                    bounds[2 * i + 1], bounds[2 * i + 2] = (middle, high), (low, middle)
                node[rows] = 2 * i + 1 + (binned[rows, j] > k)
            else:
                node[rows] = 2 * i + 1
        for k in range(inner + 1):
            rows, (low, high) = node == inner + k, bounds[inner + k]
            value = g[rows].sum() / (h[rows].sum() + l2)
            leaf[tree, k] = step * float(np.clip(value, low, high))
        margin += leaf[tree][node - inner]
    return BoostedTrees(feature, threshold, leaf, base)
