"""Gradient-boosted trees for binary classification (Friedman, 2001), with score calibration (Platt, 1999).

The trees are stored as plain arrays, so candidates are scored in the task that generated them and no text is shuffled.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

# Feature values must be integers in the range [0, NUM_BINS).
NUM_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order. Rows go right if the split feature (``features``) exceeds ``cuts``."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        X: np.ndarray,
        labels: np.ndarray,
        trees: int = 80,
        depth: int = 5,
        learning_rate: float = 0.3,
        l2_reg: float = 1,
    ) -> Self:
        """Fit each tree as a Newton step on the logistic loss, growing it level by level from gradient histograms."""
        features, cuts = np.zeros((2, trees, 2**depth - 1), np.intp)
        leaves = np.zeros((trees, 2**depth))
        margins = np.zeros(len(X))
        n_features = X.shape[1]
        row_indices = np.arange(len(X))
        feature_bins = X + NUM_BINS * np.arange(n_features)
        for tree in range(trees):
            probabilities = sigmoid(margins)
            grad_hess = labels - probabilities, probabilities * (1 - probabilities)
            bin_weights = [np.repeat(values, n_features) for values in grad_hess]
            node = np.zeros(len(X), np.intp)
            for n_nodes in 2 ** np.arange(depth):
                bins = (feature_bins + node[:, None] * n_features * NUM_BINS).ravel()
                g, h = (
                    np.bincount(bins, values, n_nodes * n_features * NUM_BINS)
                    .reshape(n_nodes, n_features, NUM_BINS)
                    .cumsum(axis=2)
                    for values in bin_weights
                )
                gains = g**2 / (h + l2_reg) + (g[..., -1:] - g) ** 2 / (
                    h[..., -1:] - h + l2_reg
                )
                feature, cut = np.divmod(
                    gains.reshape(n_nodes, -1).argmax(axis=1), NUM_BINS
                )
                (
                    features[tree, n_nodes - 1 : 2 * n_nodes - 1],
                    cuts[tree, n_nodes - 1 : 2 * n_nodes - 1],
                ) = (feature, cut)
                node = 2 * node + (X[row_indices, feature[node]] > cut[node])
            g, h = (np.bincount(node, values, 2**depth) for values in grad_hess)
            leaves[tree] = learning_rate * g / (h + l2_reg)
            margins += leaves[tree, node]
        return cls(features, cuts, leaves)

    def margins(self, X: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of each row."""
        total = np.zeros(len(X))
        row_indices = np.arange(len(X))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(X), np.intp)
            for _ in range(len(cuts).bit_length()):
                node = 2 * node + 1 + (X[row_indices, features[node]] > cuts[node])
            total += leaves[node - len(cuts)]
        return total


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_platt(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling on held-out margins. Return the slope and intercept that map them to calibrated log odds."""
    n_positives = labels.sum()
    targets = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probabilities = sigmoid(design @ coefficients)
        hessian = design.T * (
            probabilities * (1 - probabilities)
        ) @ design + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - probabilities))
    return coefficients


def best_threshold(probabilities: np.ndarray, labels: np.ndarray, beta: float) -> float:
    """Return the threshold that maximises the F-beta score. Ties go to the threshold closest to 0.5."""
    thresholds = np.array(
        sorted(np.arange(1, 100) / 100, key=lambda threshold: abs(threshold - 0.5))
    )
    predictions = probabilities >= thresholds[:, None]
    scores = (predictions & labels).sum(axis=1) / np.maximum(
        beta**2 * labels.sum() + predictions.sum(axis=1), 1
    )
    return float(thresholds[scores.argmax()])
