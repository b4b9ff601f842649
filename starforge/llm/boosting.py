"""Gradient-boosted regression trees for a yes-or-no target, small enough to train while a job starts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

ROUNDS, DEPTH, RATE = 60, 4, 0.25
#: Cut points tried for each feature.
CUTS = 24


class Trees(NamedTuple):
    """Full binary trees of one depth; node i has the children 2i + 1 and 2i + 2."""

    features: np.ndarray  # tree, inner node
    cuts: np.ndarray
    values: np.ndarray  # tree, leaf

    def evidence(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of each row."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for features, cuts, values in zip(*self):
            at = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                at = 2 * at + 1 + (rows[every, features[at]] > cuts[at])
            total += values[at - len(features)]
        return total


def train(rows: np.ndarray, target: np.ndarray, weight: np.ndarray) -> Trees:
    """Fit the log odds of ``target`` step by step, each tree to the gradient that the last ones left."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, CUTS + 2)[1:-1])) for column in rows.T]
    bins = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)], 1)
    width, n_features = CUTS + 1, rows.shape[1]
    inner = 2**DEPTH - 1
    found = Trees(np.zeros((ROUNDS, inner), np.int64), np.full((ROUNDS, inner), np.inf), np.zeros((ROUNDS, inner + 1)))
    odds = np.zeros(len(rows))
    for tree in range(ROUNDS):
        p = 1 / (1 + np.exp(-odds))
        slope, curve = weight * (target - p), weight * p * (1 - p)
        at = np.zeros(len(rows), np.int64)
        for node in range(inner):
            here = np.flatnonzero(at == node)
            if len(here):
                flat = (bins[here] + np.arange(n_features) * width).ravel()
                sums = [np.bincount(flat, np.repeat(x[here], n_features), n_features * width).reshape(n_features, width).cumsum(axis=1)
                        for x in (slope, curve)]
                left, rest = [s[:, :-1] for s in sums], [s[:, -1:] - s[:, :-1] for s in sums]
                gain = left[0] ** 2 / (left[1] + 1) + rest[0] ** 2 / (rest[1] + 1)
                feature, cut = divmod(int(gain.argmax()), width - 1)
                if cut < len(cuts[feature]):
                    found.features[tree, node], found.cuts[tree, node] = feature, cuts[feature][cut]
            at[here] = 2 * node + 1 + (rows[here, found.features[tree, node]] > found.cuts[tree, node])
        leaf = at - inner
        found.values[tree] = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        odds += found.values[tree][leaf]
    return found
