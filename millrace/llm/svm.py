"""A linear support vector machine for a bounded set of sparse examples, with outputs calibrated to log-odds."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Feature indices, feature values and label (1 or -1).
Example = tuple[np.ndarray, np.ndarray, int]

_MAX_EPOCHS = 200
_TOLERANCE = 0.05


def fit_svm(
    examples: Sequence[Example], num_features: int, cost: float = 1.0
) -> np.ndarray:
    """Return the weights, with the bias last, that minimise |w|^2 / 2 + `cost` * the sum of squared hinge losses.

    Uses dual coordinate descent (Hsieh et al., 2008). Both classes have equal total weight regardless of size.
    """
    labels = np.array([label for _, _, label in examples])
    ridge = {label: np.mean(labels == label) / cost for label in set(labels.tolist())}
    hessian_diag = [
        float(values @ values) + 1 + ridge[label] for _, values, label in examples
    ]
    weights = np.zeros(num_features + 1)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for index in rng.permutation(len(examples)).tolist():
            features, values, label = examples[index]
            gradient = (
                label * (weights[features] @ values + weights[-1])
                - 1
                + ridge[label] * duals[index]
            )
            if step := max(-gradient / hessian_diag[index], -duals[index]):
                duals[index] += step
                weights[features] += step * label * values
                weights[-1] += step * label
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    return weights


def fit_log_odds(
    examples: Sequence[Example], folds: np.ndarray, num_features: int, cost: float = 1.0
) -> np.ndarray:
    """Fit weights with `fit_svm` and apply Platt scaling, using a scale factor fitted on held-out margins.

    `folds` is a boolean mask that assigns each example to one of two cross-validation folds.
    """
    margins = []
    for train_mask in (folds, ~folds):
        weights = fit_svm(
            [examples[index] for index in np.flatnonzero(train_mask)],
            num_features,
            cost,
        )
        held_out = (examples[index] for index in np.flatnonzero(~train_mask))
        margins += [
            label * (weights[features] @ values + weights[-1])
            for features, values, label in held_out
        ]
    scales = np.geomspace(0.1, 30, 60)
    smoothing = 1 / (len(margins) + 2)
    log_odds = np.outer(scales, margins)
    losses = (1 - smoothing) * np.logaddexp(0, -log_odds) + smoothing * np.logaddexp(
        0, log_odds
    )
    return scales[losses.sum(axis=1).argmin()] * fit_svm(examples, num_features, cost)
