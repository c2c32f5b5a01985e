"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

import numpy as np

_HIDDEN_UNITS = 32
_STEPS, _BATCH_ROWS = 2000, 256
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 1e-3
# Scaling a near-constant feature to unit variance would only amplify its noise.
_MIN_SCALE = 0.15
_CALIBRATE_EVERY = 5
_TEMPERATURES = np.geomspace(0.25, 16, 121)


class Network:
    """A binary classifier trained on construction. Every fifth example is held out to fit the temperature."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        num_features = features.shape[1]
        self._centre = np.zeros(num_features)
        self._scale = np.ones(num_features)
        self.temperature = 1.0
        # Before training, the network predicts the smoothed positive rate for every input.
        self._weights = [
            rng.normal(0, num_features**-0.5, (num_features, _HIDDEN_UNITS)),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(_HIDDEN_UNITS),
            np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]),
        ]
        if len(np.unique(labels)) > 1:
            self._centre = features.mean(axis=0)
            self._scale = features.std(axis=0) + _MIN_SCALE
            is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATE_EVERY == 0
            self._fit(features[~is_holdout], labels[~is_holdout], rng)
            self.temperature = fit_temperature(
                self._forward(features[is_holdout])[-1], labels[is_holdout]
            )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self._forward(features)[-1] / self.temperature)

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self._weights
        inputs = (features - self._centre) / self._scale
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def _fit(
        self, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimise the log loss with Adam, decaying the learning rate linearly to zero."""
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in self._weights] for _ in range(2)
        )
        for step in range(1, _STEPS + 1):
            batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
            inputs, hidden, logits = self._forward(features[batch_indices])
            logit_grads = (_sigmoid(logits) - labels[batch_indices]) / _BATCH_ROWS
            hidden_grads = np.outer(logit_grads, self._weights[2]) * (hidden > 0)
            gradients = [
                inputs.T @ hidden_grads + _WEIGHT_DECAY * self._weights[0],
                hidden_grads.sum(axis=0),
                logit_grads @ hidden + _WEIGHT_DECAY * self._weights[2],
                logit_grads.sum(),
            ]
            step_size = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for weight, gradient, first_moment, second_moment in zip(
                self._weights, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the log loss. A weak prior keeps it near 1 if the data is uninformative."""
    scaled_logits = logits / _TEMPERATURES[:, None]
    losses = (np.logaddexp(0, scaled_logits) - labels * scaled_logits).sum(
        axis=1
    ) + 2 * np.log(_TEMPERATURES) ** 2
    return float(_TEMPERATURES[losses.argmin()])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
