"""Gradient boosted trees for yes-or-no labels over a few features, small enough for any task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Split points that are tried per feature.
CUTS = 16


@dataclass
class Tree:
    """Two splits deep: a feature and cut at the root and for each side, and four leaf values."""

    features: tuple[int, int, int]
    cuts: tuple[float, float, float]
    leaves: np.ndarray

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        above = rows[:, self.features[0]] > self.cuts[0]
        low = rows[:, self.features[1]] > self.cuts[1]
        high = rows[:, self.features[2]] > self.cuts[2]
        return self.leaves[np.where(above, 2 + high, low.astype(int))]


def _split(rows: np.ndarray, slope: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """Feature and cut that lower the loss most."""
    best = (-1.0, 0, np.inf)
    for k in range(rows.shape[1]):
        values = rows[:, k]
        for cut in np.unique(np.quantile(values, np.linspace(0, 1, CUTS + 1)[:-1])) if len(rows) else ():
            right = values > cut
            gain = sum(
                slope[side].sum() ** 2 / (weight[side].sum() + 1.0) for side in (right, ~right)
            )
            if gain > best[0] + 1e-9:
                best = (gain, k, float(cut))
    return best[1:]


def fit(rows: np.ndarray, labels: np.ndarray, rounds: int = 40, rate: float = 0.3) -> list[Tree]:
    """Trees whose summed values are log odds of the label."""
    trees, score = [], np.zeros(len(rows))
    for _ in range(rounds if len(rows) else 0):
        chance = 1 / (1 + np.exp(-score))
        slope, weight = labels - chance, chance * (1 - chance)
        root = _split(rows, slope, weight)
        above = rows[:, root[0]] > root[1]
        sides = [_split(rows[x], slope[x], weight[x]) for x in (~above, above)]
        tree = Tree((root[0], sides[0][0], sides[1][0]), (root[1], sides[0][1], sides[1][1]), np.arange(4.0))
        leaf = tree(rows).astype(int)
        sums = np.bincount(leaf, slope, 4) / (np.bincount(leaf, weight, 4) + 1.0)
        tree.leaves = rate * sums
        trees.append(tree)
        score += tree(rows)
    return trees


def score(trees: list[Tree], rows: np.ndarray) -> np.ndarray:
    """Log odds of each row."""
    return sum((tree(rows) for tree in trees), np.zeros(len(rows)))


def threshold(scores: np.ndarray, labels: np.ndarray, precision: float) -> float:
    """Least score from which on at least this share of held-out rows is positive; else infinity."""
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(labels[order]) / np.arange(1, len(order) + 1)
    last = np.append(scores[order][1:] != scores[order][:-1], True) if len(order) else order > 0
    good = np.flatnonzero((right >= precision) & last)
    return float(scores[order][good[-1]]) if len(good) else np.inf
