"""Gradient-boosted trees for a yes-or-no label: fitted on a bounded sample, applied to arrays inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_N_BINS = 32
# Added to a leaf's curvature, this pulls the value of a leaf with few rows towards zero.
_L2_REGULARIZATION = 2.0


@dataclass(frozen=True)
class _Tree:
    """A complete binary tree. Node 1 is the root, and a row goes from n to 2n + 1 if it exceeds n's threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def predict(self, columns: np.ndarray) -> np.ndarray:
        cells = columns.ravel()
        starts = self.features * columns.shape[1]
        rows = np.arange(columns.shape[1])
        nodes = np.ones(columns.shape[1], np.int64)
        for _ in range(len(self.values).bit_length() - 1):
            nodes = 2 * nodes + (cells[starts[nodes] + rows] > self.thresholds[nodes])
        return self.values[nodes - len(self.values)]


def _grow_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    slope: np.ndarray,
    curvature: np.ndarray,
    depth: int,
) -> _Tree:
    """The tree of one Newton step, level by level from histograms. `bins` has one row per feature."""
    n_features, n_rows = bins.shape
    features = np.zeros(1 << depth, np.int64)
    thresholds = np.zeros(1 << depth, np.float32)
    cells = np.arange(n_features)[:, None] * _N_BINS + bins
    weights = [np.tile(values, n_features) for values in (slope, curvature)]
    nodes = np.zeros(n_rows, np.int64)
    for width in (1 << level for level in range(depth)):
        places = (cells + nodes * n_features * _N_BINS).ravel()
        pull, mass = (
            np.bincount(places, values, width * n_features * _N_BINS)
            .reshape(width, n_features, _N_BINS)
            .cumsum(axis=2)
            for values in weights
        )
        gain = pull**2 / (mass + _L2_REGULARIZATION) + (
            pull[..., -1:] - pull
        ) ** 2 / (mass[..., -1:] - mass + _L2_REGULARIZATION)
        feature, cut = np.divmod(gain.reshape(width, -1).argmax(axis=1), _N_BINS)
        features[width : 2 * width], thresholds[width : 2 * width] = (
            feature,
            edges[feature, cut],
        )
        nodes = 2 * nodes + (bins[feature[nodes], np.arange(n_rows)] > cut[nodes])
    pull, mass = (
        np.bincount(nodes, values, 1 << depth) for values in (slope, curvature)
    )
    return _Tree(features, thresholds, -pull / (mass + _L2_REGULARIZATION))


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[_Tree, ...]
    learning_rate: float

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 6,
        learning_rate: float = 0.3,
        rows_per_tree: int = 8000,
        seed: int = 0,
    ) -> BoostedTrees:
        """Minimise the logistic loss. Each tree draws its rows in proportion to their error, and reweights them."""
        columns = np.ascontiguousarray(rows.T)
        edges = np.quantile(
            columns, np.arange(_N_BINS) / (_N_BINS - 1), axis=1, method="lower"
        ).T
        edges[:, -1] = np.inf
        bins = np.array(
            [np.searchsorted(own, column) for own, column in zip(edges, columns)],
            np.uint8,
        )
        random = np.random.default_rng(seed)
        log_odds = np.zeros(len(labels))
        trees = []
        for _ in range(n_trees):
            belief = 1 / (1 + np.exp(-log_odds))
            slope, curvature = belief - labels, belief * (1 - belief)
            chance = np.minimum(1, rows_per_tree * np.abs(slope) / np.abs(slope).sum())
            drawn = np.flatnonzero(random.random(len(labels)) < chance)
            reweighted = (
                values[drawn] / chance[drawn] for values in (slope, curvature)
            )
            trees.append(_grow_tree(bins[:, drawn], edges, *reweighted, depth))
            log_odds += learning_rate * trees[-1].predict(columns)
        return cls(tuple(trees), learning_rate)

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(rows.T)
        return self.learning_rate * sum(tree.predict(columns) for tree in self.trees)
