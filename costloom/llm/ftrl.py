"""Sparse multinomial logistic regression using FTRL-Proximal (McMahan et al., KDD 2013), with temperature scaling."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Example(NamedTuple):
    """A sparse training example: unique feature indices, their values and a class index."""

    features: np.ndarray
    values: np.ndarray
    label: int


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to log-probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with elastic-net regularization.

    The per-weight learning rate is `alpha / (beta + sqrt(sum of squared gradients))`.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.002
    l2: float = 0.01
    epochs: int = 4

    def fit(
        self, examples: Sequence[Example], n_features: int, n_classes: int
    ) -> np.ndarray:
        """Train and return weights of shape (n_features, n_classes). The L1 penalty leaves most exactly zero."""
        z, grad_sq_sum = np.zeros((2, n_features, n_classes), np.float32)
        for _ in range(self.epochs):
            for indices, values, label in examples:
                old_z = z.take(indices, axis=0)
                old_sq_sum = grad_sq_sum.take(indices, axis=0)
                weights = self._weights(old_z, old_sq_sum)
                error = np.exp(log_softmax(values @ weights))
                error[label] -= 1
                gradient = np.outer(values, error)
                new_sq_sum = old_sq_sum + gradient**2
                z[indices] = (
                    old_z
                    + gradient
                    - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha * weights
                )
                grad_sq_sum[indices] = new_sq_sum
        return self._weights(z, grad_sq_sum)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes cross-entropy on held-out logits, or 1 for empty input.

    Labels are Laplace-smoothed to avoid overconfidence from a small number of correct predictions.
    """
    if not len(labels):
        return 1.0
    n_rows, n_classes = logits.shape
    targets = (np.eye(n_classes)[labels] * n_rows + 1) / (n_rows + n_classes)
    return float(
        min(
            np.geomspace(1 / 16, 16, 161),
            key=lambda t: -(targets * log_softmax(logits / t)).sum(),
        )
    )
