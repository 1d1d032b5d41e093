"""Gradient-boosted trees over small whole-number features (Friedman, 2001), scored in SQL."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from basingrid.llm.expressions import literal_array
from basingrid.llm.learning import sigmoid

# Values from this one up are not told apart.
N_BINS = 64

# The threshold of a node that does not split: no value exceeds it.
NO_SPLIT_THRESHOLD = 2**31 - 1


@dataclass(frozen=True)
class BoostedTrees:
    """Full binary trees, one per row. Node n, from 1, sends greater values to 2n + 1, others to 2n.

    The leaves follow the last inner node, and their values add up to the log-odds.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        """The log-odds for each row of a feature matrix."""
        n_trees, n_leaves = self.leaves.shape
        trees = np.arange(n_trees)
        nodes = np.ones((len(x), n_trees), int)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(x, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + (values > self.thresholds[trees, nodes])
        return self.leaves[trees, nodes - n_leaves].sum(axis=1)

    def margin(self, x: Column) -> Column:
        """The log-odds for an array of features. Trees as constants keep the plan small."""
        n_trees, n_leaves = self.leaves.shape
        features, thresholds = (
            literal_array(a.flat, "int") for a in (self.features, self.thresholds)
        )
        leaves = literal_array(self.leaves.flat, "double")

        def add_tree(total: Column, root: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                is_greater = F.get(x, F.get(features, root + node)) > F.get(
                    thresholds, root + node
                )
                return 2 * node + is_greater.cast("int")

            levels = literal_array(range(n_leaves.bit_length() - 1), "int")
            return total + F.get(
                leaves, root + F.aggregate(levels, F.lit(1), descend) - n_leaves
            )

        roots = literal_array(range(0, n_trees * n_leaves, n_leaves), "int")
        return F.aggregate(roots, F.lit(0.0), add_tree)


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    slopes: np.ndarray,
    curvatures: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For every node of a level, the feature and threshold that lower the loss most."""
    n_features = bins.shape[1]
    slots = (
        (nodes[:, None] * n_features + np.arange(n_features)) * N_BINS + bins
    ).ravel()
    slope, curvature = (
        np.bincount(slots, values.repeat(n_features), n_nodes * n_features * N_BINS)
        .reshape(n_nodes, n_features, N_BINS)
        .cumsum(axis=2)
        for values in (slopes, curvatures)
    )
    merits = slope**2 / (curvature + 1)
    merits += (slope[..., -1:] - slope) ** 2 / (curvature[..., -1:] - curvature + 1)
    gains = (merits - merits[..., -1:]).reshape(n_nodes, -1)
    features, thresholds = np.divmod(gains.argmax(axis=1), N_BINS)
    return features, np.where(gains.max(axis=1) > 1e-6, thresholds, NO_SPLIT_THRESHOLD)


def fit_trees(
    x: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 50,
    depth: int = 5,
    rate: float = 0.3,
) -> BoostedTrees:
    """Trees that each take a Newton step on the log-loss that the earlier ones left."""
    shape = n_trees, 2**depth
    model = BoostedTrees(np.zeros(shape, int), np.zeros(shape, int), np.zeros(shape))
    bins = x.clip(0, N_BINS - 1)
    margins = np.zeros(len(x))
    rows = np.arange(len(x))
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        chances = sigmoid(margins)
        slopes, curvatures = chances - labels, chances * (1 - chances)
        nodes = np.ones(len(x), int)
        for first in 2 ** np.arange(depth):
            splits = _find_best_splits(bins, nodes - first, first, slopes, curvatures)
            features[first : 2 * first], thresholds[first : 2 * first] = splits
            nodes = 2 * nodes + (x[rows, features[nodes]] > thresholds[nodes])
        nodes -= len(leaves)
        slope, curvature = (
            np.bincount(nodes, part, len(leaves)) for part in (slopes, curvatures)
        )
        leaves[:] = np.round(-rate * slope / (curvature + 1), 6)
        margins += leaves[nodes]
    return model


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """The scale and shift that turn held-out margins into true log-odds (Platt, 1999)."""
    n_true, n_false = labels.sum(), (~labels).sum()
    targets = np.where(labels, (n_true + 1) / (n_true + 2), 1 / (n_false + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    line = np.zeros(2)
    for _ in range(30):
        chances = sigmoid(x @ line)
        curvature = x.T * (chances * (1 - chances)) @ x + 1e-6 * np.eye(2)
        line -= np.linalg.solve(curvature, x.T @ (chances - targets))
    return float(line[0]), float(line[1])


def find_threshold_for_precision(
    chances: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """The lowest threshold, from a half up, above which the examples have this precision."""
    cuts = np.unique(np.append(chances[chances > 0.5], 0.5))
    return float(
        next(
            c
            for c in cuts
            if labels[chances > c].sum() >= precision * (chances > c).sum()
        )
    )
