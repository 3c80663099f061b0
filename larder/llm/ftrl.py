"""The FTRL-proximal online learner for sparse binary features."""

from __future__ import annotations

import numpy as np


class FtrlProximal:
    """Logistic regression with per-coordinate learning rates and L1 sparsity.

    Each example is the set of features it has. The last coordinate is the bias.
    """

    def __init__(self, size: int, alpha: float = 1.0, beta: float = 1.0, l1: float = 5.0, l2: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.pull = np.zeros(size + 1)
        self.squares = np.zeros(size + 1)

    def weights(self, at: np.ndarray) -> np.ndarray:
        pull = self.pull[at]
        threshold = np.where(at == len(self.pull) - 1, 0.0, self.l1)  # the bias is not shrunk to zero
        rate = (self.beta + np.sqrt(self.squares[at])) / self.alpha + self.l2
        return -np.sign(pull) * np.maximum(np.abs(pull) - threshold, 0) / rate

    def learn(self, features: np.ndarray, label: int) -> None:
        at = np.append(features, len(self.pull) - 1)
        weights = self.weights(at)
        slope = 1 / (1 + np.exp(-np.clip(weights.sum(), -50, 50))) - label
        before = self.squares[at]
        after = before + slope * slope
        self.pull[at] += slope - (np.sqrt(after) - np.sqrt(before)) / self.alpha * weights
        self.squares[at] = after

    def nonzero(self) -> tuple[np.ndarray, np.ndarray]:
        """Coordinates with a weight, the bias as -1, and their weights."""
        every = np.arange(len(self.pull))
        weights = self.weights(every)
        at = np.flatnonzero(weights)
        return np.where(at == len(self.pull) - 1, -1, at), weights[at]
