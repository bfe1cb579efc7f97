"""Noisy-OR classifier: each active feature independently causes the label with some probability.

Input is a sparse binary matrix in coordinate (COO) format: the parallel arrays ``example_idx`` and
``feature_idx`` have one entry per active feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

# Subtracted from each feature's expected count per iteration to discount chance co-occurrence.
_DISCOUNT = 0.25
_MAX_ITERATIONS = 60
_FOLDS = 8


@dataclass(frozen=True)
class NoisyOr:
    """Per-feature activation probabilities (``chances``) and the leak probability (``background``)."""

    chances: np.ndarray
    background: float

    @classmethod
    def fit(
        cls, example_idx: np.ndarray, feature_idx: np.ndarray, labels: np.ndarray
    ) -> NoisyOr:
        """Fit by expectation-maximization (EM), stopping at the lowest cross-validated squared error.

        Discounting first shrinks features that co-occur with a true cause by chance, but eventually
        also true causes that never occur alone. The best iteration count depends on the data size.
        """
        errors = np.zeros(_MAX_ITERATIONS)
        for fold in range(_FOLDS):
            is_holdout = np.arange(len(labels)) % _FOLDS == fold
            holdout = (
                example_idx[is_holdout[example_idx]],
                feature_idx[is_holdout[example_idx]],
                len(labels),
            )
            for iteration, model in enumerate(
                cls._iterate(example_idx, feature_idx, labels, ~is_holdout)
            ):
                errors[iteration] += (
                    (model.probabilities(*holdout) - labels)[is_holdout] ** 2
                ).sum()
        models = cls._iterate(
            example_idx, feature_idx, labels, np.ones(len(labels), bool)
        )
        return next(islice(models, int(errors.argmin()), None))

    def probabilities(
        self, example_idx: np.ndarray, feature_idx: np.ndarray, num_examples: int
    ) -> np.ndarray:
        """Return the probability of a positive label for each example."""
        no_activation_prob = np.exp(
            np.bincount(example_idx, np.log1p(-self.chances)[feature_idx], num_examples)
        )
        return 1 - (1 - self.background) * no_activation_prob

    @classmethod
    def _iterate(
        cls,
        example_idx: np.ndarray,
        feature_idx: np.ndarray,
        labels: np.ndarray,
        is_train: np.ndarray,
    ) -> Iterator[NoisyOr]:
        """Yield the model at each EM iteration, fitted on the examples selected by ``is_train``.

        The E-step attributes each positive example to its features by their current probabilities.
        The M-step divides each feature's discounted expected count by its support. A feature seen
        in only one positive example gets an expected count of zero.
        """
        support = np.bincount(feature_idx, is_train[example_idx]).clip(min=1)
        is_positive = is_train & labels
        example_idx, feature_idx = (
            example_idx[is_positive[example_idx]],
            feature_idx[is_positive[example_idx]],
        )
        expected_counts = np.bincount(feature_idx, minlength=len(support))
        expected_counts = expected_counts * (expected_counts > 1)
        leak_count = is_positive.sum() / 2
        for _ in range(_MAX_ITERATIONS):
            leak_prob = float((leak_count + 1) / (is_train.sum() + 2))
            yield (
                model := cls(
                    (expected_counts - _DISCOUNT).clip(min=0) / support, leak_prob
                )
            )
            probs = model.probabilities(example_idx, feature_idx, len(labels))
            expected_counts = np.bincount(
                feature_idx,
                model.chances[feature_idx] / probs[example_idx],
                len(support),
            )
            leak_count = (leak_prob / probs[is_positive]).sum()
