"""Small gradient-boosted trees that are fitted on a sample and evaluated as a column expression.

MLlib models score rows. This model scores array elements directly, which avoids exploding each
document into its candidates and shuffling to regroup them.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyglass.llm.expressions import let

_TREES_TYPE = (
    "array<struct<features: array<int>, cuts: array<double>, leaves: array<double>>>"
)
_CUTS_PER_FEATURE = 64
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in level order. Values above node ``n``'s threshold go to ``2n + 2``."""

    features: list[int]
    cuts: list[float]
    leaves: list[float]


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaves sum to log-odds, calibrated by ``slope`` and ``intercept``."""

    trees: tuple[Tree, ...]
    depth: int
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int,
        depth: int,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit the ensemble with Newton boosting on the logistic loss."""
        quantiles = np.quantile(
            samples, np.linspace(0, 1, _CUTS_PER_FEATURE), axis=0, method="lower"
        )
        splits = [
            (index, threshold)
            for index, values in enumerate(quantiles.T)
            for threshold in np.unique(values)
        ]
        split_masks = np.column_stack(
            [samples[:, feature] > threshold for feature, threshold in splits]
        )
        trees, margins = [], np.zeros(len(samples))
        for _ in range(num_trees):
            predicted = _sigmoid(margins)
            derivatives = np.stack([labels - predicted, predicted * (1 - predicted)])
            best_splits, leaf_ids = _grow_tree(split_masks, derivatives, depth)
            gradient, hessian = (
                np.bincount(leaf_ids, derivative, 2**depth)
                for derivative in derivatives
            )
            leaf_values = learning_rate * gradient / (hessian + _L2_REGULARIZATION)
            margins += leaf_values[leaf_ids]
            features, thresholds = zip(*(splits[index] for index in best_splits))
            trees.append(Tree(list(features), list(thresholds), leaf_values.tolist()))
        return cls(tuple(trees), depth)

    def calibrated(self, samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy calibrated with Platt scaling on held-out samples."""
        num_positives = labels.sum()
        smoothed_labels = (num_positives + 1) / (num_positives + 2), 1 / (
            len(labels) - num_positives + 2
        )
        targets = np.where(labels, *smoothed_labels)
        inputs = np.column_stack([self._margins(samples), np.ones(len(samples))])
        weights = np.zeros(2)
        for _ in range(50):
            predicted = _sigmoid(inputs @ weights)
            hessian = inputs.T * (
                predicted * (1 - predicted)
            ) @ inputs + _L2_REGULARIZATION * np.eye(2)
            weights += np.linalg.solve(hessian, inputs.T @ (targets - predicted))
        return replace(self, slope=float(weights[0]), intercept=float(weights[1]))

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        return _sigmoid(self.slope * self._margins(samples) + self.intercept)

    def probability(self, features: Column) -> Column:
        """Predict the probability of label 1 from a Spark array column of features."""
        trees = F.from_json(
            F.lit(json.dumps([asdict(tree) for tree in self.trees])), _TREES_TYPE
        )

        def get_leaf_value(row: Column, tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                above_threshold = F.get(row, F.get(tree["features"], node)) > F.get(
                    tree["cuts"], node
                )
                return 2 * node + 1 + above_threshold.cast("int")

            node = F.aggregate(F.lit(list(range(self.depth))), F.lit(0), descend)
            return F.get(tree["leaves"], node - (2**self.depth - 1))

        def compute_margin(row: Column) -> Column:
            return F.aggregate(
                trees, F.lit(0.0), lambda acc, tree: acc + get_leaf_value(row, tree)
            )

        return 1 / (
            1 + F.exp(-(self.slope * let(features, compute_margin) + self.intercept))
        )

    def _margins(self, samples: np.ndarray) -> np.ndarray:
        margins = np.zeros(len(samples))
        for tree in self.trees:
            node_ids = np.zeros(len(samples), np.int64)
            for _ in range(self.depth):
                values = samples[
                    np.arange(len(samples)), np.take(tree.features, node_ids)
                ]
                node_ids = 2 * node_ids + 1 + (values > np.take(tree.cuts, node_ids))
            margins += np.take(tree.leaves, node_ids - len(tree.cuts))
        return margins


def _grow_tree(
    split_masks: np.ndarray, derivatives: np.ndarray, depth: int
) -> tuple[list[int], np.ndarray]:
    """Grow a tree greedily, returning each node's best split and each sample's leaf index."""
    node_ids = np.zeros(len(split_masks), np.int64)
    best_splits = []
    for node in range(2**depth - 1):
        sample_ids = np.flatnonzero(node_ids == node)
        right = derivatives[:, sample_ids] @ split_masks[sample_ids]
        left = derivatives[:, sample_ids].sum(axis=1, keepdims=True) - right
        gain = sum(
            child[0] ** 2 / (child[1] + _L2_REGULARIZATION) for child in (left, right)
        )
        best_splits.append(int(gain.round(9).argmax()))
        node_ids[sample_ids] = 2 * node + 1 + split_masks[sample_ids, best_splits[-1]]
    return best_splits, node_ids - len(best_splits)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
