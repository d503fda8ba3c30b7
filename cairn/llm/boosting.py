"""Gradient-boosted trees for a few numeric features, with monotonic constraints."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """All trees in flat arrays, one row per tree; node ``k`` has the children ``2k + 1`` and ``2k + 2``.

    Inner nodes send rows with a value up to ``cut`` to the left. ``value`` holds
    the leaves of the last level.
    """

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    start: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """The chance of the positive class for each row."""
        total = np.full(len(features), self.start)
        rows = np.arange(len(features))
        inner = self.feature.shape[1]
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(features), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (features[rows, feature[node]] > cut[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(features: np.ndarray, positive: np.ndarray, monotone: np.ndarray, *, trees: int = 40, depth: int = 3,
        rate: float = 0.2, bins: int = 32, penalty: float = 1.0) -> Forest:
    """Boosted trees for log loss. ``monotone``: per feature 1, -1 or 0 for a rising, falling or free effect.

    A split on a constrained feature must order its two sides, and both sides are
    then held to their own side of the middle value.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in features.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, features.T)], axis=1)
    share = np.clip(positive.mean(), 1e-6, 1 - 1e-6)
    start = float(np.log(share / (1 - share)))
    total = np.full(len(features), start)
    inner = 2**depth - 1
    out = Forest(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = positive - chance, chance * (1 - chance)
        node = np.zeros(len(features), np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for k in range(inner):
            own = np.flatnonzero(node == k)
            low[[2 * k + 1, 2 * k + 2]], high[[2 * k + 1, 2 * k + 2]] = low[k], high[k]
            best = (1e-9, 0, None, 0.0)
            for f, places in enumerate(cuts):
                s = np.bincount(binned[own, f], slope[own], len(places) + 1).cumsum()
                b = np.bincount(binned[own, f], bend[own], len(places) + 1).cumsum()
                left, right = s[:-1] / (b[:-1] + penalty), (s[-1] - s[:-1]) / (b[-1] - b[:-1] + penalty)
                gain = left * s[:-1] + right * (s[-1] - s[:-1]) - s[-1] ** 2 / (b[-1] + penalty)
                gain[monotone[f] * (right - left) < 0] = 0
                if len(gain) and gain.max() > best[0]:
                    at = int(gain.argmax())
                    best = (gain[at], f, at, np.clip((left[at] + right[at]) / 2, low[k], high[k]))
            _, f, at, middle = best
            right = np.zeros(len(own), np.int64)
            if at is not None:
                out.feature[tree, k], out.cut[tree, k] = f, cuts[f][at]
                right = (binned[own, f] > at).astype(np.int64)
                if monotone[f]:
                    below, above = (1, 2) if monotone[f] > 0 else (2, 1)
                    high[2 * k + below] = low[2 * k + above] = middle
            node[own] = 2 * k + 1 + right
        leaf = node - inner
        value = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + penalty)
        out.value[tree] = rate * np.clip(value, low[inner:], high[inner:])
        total += out.value[tree][leaf]
    return out
