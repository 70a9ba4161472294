"""Linear discriminant analysis (LDA) for class probabilities, fitted from one scatter matrix and the class means."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from yearfit.operators.blocks import sum_blocks
from yearfit.operators.centroids import cluster_sums
from yearfit.operators.moments import Moments


@dataclass(frozen=True)
class DiscriminantModel:
    """A softmax over one linear score per class. ``weights`` has a row per class and applies to centred features."""

    classes: np.ndarray
    means: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return probabilities with one column per class. Identical rows produce bitwise-identical results."""
        scores = (
            np.einsum("ij,kj->ik", features - self.means, self.weights) + self.offsets
        )
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def fit_discriminant(train: DataFrame, class_col: Column) -> DiscriminantModel | None:
    """Fit LDA on labelled rows in one scan; return None if empty. Per-class task state is no larger than the model's."""

    def summarize(
        classes: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> tuple[Moments, dict]:
        unique_classes, class_indices = np.unique(classes, return_inverse=True)
        sums = np.column_stack(
            cluster_sums(features, class_indices, len(unique_classes))
        )
        return Moments.of(features, labels), dict(zip(unique_classes.tolist(), sums))

    moments, class_sums = sum_blocks(
        train.select(class_col, "features", "label"), summarize
    ) or (None, None)
    if moments is None:
        return None
    classes = sorted(class_sums)
    scales = moments.deviations
    sizes, sums = np.split(
        np.array([class_sums[class_id] for class_id in classes]), [1], axis=1
    )
    centroids = moments.z_scores(sums / sizes)
    priors = sizes.ravel() / moments.n
    within_cov = (
        moments.scatter[:-1, :-1] / moments.n / np.outer(scales, scales)
        - centroids.T * priors @ centroids
    )
    # Regularize by the approximate eigenvalue error of a sample correlation matrix to reduce overconfidence.
    shrinkage = 2 * math.sqrt(moments.width / moments.n)
    weights = np.linalg.solve(
        within_cov + shrinkage * np.eye(moments.width), centroids.T
    ).T
    intercepts = np.log(priors) - (weights * centroids).sum(axis=1) / 2
    return DiscriminantModel(
        np.array(classes), moments.feature_means, weights / scales, intercepts
    )
