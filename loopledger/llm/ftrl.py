"""FTRL-proximal logistic regression on binary features (McMahan et al., 2013)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Ftrl:
    """FTRL hyperparameters. Per-feature state is the adjusted gradient sum ``z`` and squared gradient sum ``n``.

    Each feature has its own learning rate ``alpha / (beta + sqrt(n))``. Its weight is exactly 0 while ``|z| <= l1``.
    """

    alpha: float = 6.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01
    epochs: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded = np.maximum(np.abs(z) - self.l1, 0)
        return np.copysign(thresholded, -z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def fit(
        self, examples: Sequence[np.ndarray], labels: np.ndarray, n_features: int
    ) -> tuple[np.ndarray, float]:
        """Train online and return the weights and bias. Each example is an array of distinct feature indices."""
        z, n = np.zeros(n_features), np.zeros(n_features)
        bias = math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        bias_n = 0.0
        for _ in range(self.epochs):
            for features, label in zip(examples, labels.tolist()):
                active_z, active_n = z[features], n[features]
                weights = self.weights(active_z, active_n)
                gradient = sigmoid(bias + weights.sum()) - label
                new_n = active_n + gradient**2
                z[features] = (
                    active_z
                    + gradient
                    - weights * (np.sqrt(new_n) - np.sqrt(active_n)) / self.alpha
                )
                n[features] = new_n
                # The bias is not regularized, so its update is a plain AdaGrad step.
                bias_n += gradient**2
                bias -= gradient / (self.beta + math.sqrt(bias_n))
        return self.weights(z, n), float(bias)


def sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)
