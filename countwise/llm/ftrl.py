"""FTRL-proximal logistic regression (McMahan et al., 2013) on one shard of sparse examples."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class SparseExamples(NamedTuple):
    """A sparse example-by-feature matrix in coordinate (COO) format, sorted by example."""

    example: np.ndarray
    feature: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class FtrlLearner:
    """An FTRL-proximal learner and its hyperparameters.

    The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. A weight
    is exactly 0 while the magnitude of its accumulated gradient is at most ``l1``.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.1
    epochs: int = 6

    def fit(
        self, examples: SparseExamples, labels: np.ndarray, n_features: int
    ) -> np.ndarray:
        """Fit on boolean labels and return the feature weights followed by the intercept."""
        row_ends = examples.example.searchsorted(np.arange(1, len(labels)))
        features, values = (
            np.split(column, row_ends) for column in (examples.feature, examples.value)
        )
        l1 = np.append(np.full(n_features, self.l1), 0)
        z, grad_sq_sums = np.zeros((2, n_features + 1))

        def compute_weights(indices: np.ndarray | slice) -> np.ndarray:
            thresholded_z = np.sign(z[indices]) * np.maximum(
                np.abs(z[indices]) - l1[indices], 0
            )
            return -thresholded_z / (
                (self.beta + np.sqrt(grad_sq_sums[indices])) / self.alpha + self.l2
            )

        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(labels)):
                indices, row = np.append(features[i], n_features), np.append(
                    values[i], 1
                )
                weights = compute_weights(indices)
                old_sq_sums = grad_sq_sums[indices]
                gradient = (sigmoid(weights @ row) - labels[i]) * row
                grad_sq_sums[indices] = new_sq_sums = old_sq_sums + gradient**2
                z[indices] += (
                    gradient
                    - (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums))
                    / self.alpha
                    * weights
                )
        return compute_weights(slice(None))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
