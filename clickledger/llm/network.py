"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_BATCH_SIZE = 128
_STEPS = 4000
_LEARNING_RATE = 5e-3
_WEIGHT_DECAY = 1e-3
_CALIBRATION_FRACTION = 0.2
_TEMPERATURES = np.geomspace(0.1, 10, 201)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one ReLU hidden layer and one output logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each row."""
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated positive-class probability for each row."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 for empty input.

    Platt's label smoothing prevents separable data from driving the temperature to zero.
    """
    if not len(labels):
        return 1.0
    num_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )

    def log_loss(temperature: float) -> float:
        return (
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        ).sum()

    return float(min(_TEMPERATURES, key=log_loss))


def _train(
    features: np.ndarray,
    labels: np.ndarray,
    hidden_units: int,
    rng: np.random.Generator,
) -> Network:
    """Minimise log loss with Adam, decaying the learning rate linearly to zero.

    L1 regularisation on the first layer encourages it to use a few informative features.
    """
    centre = features.mean(axis=0, dtype=float)
    num_features = features.shape[1]
    scale = np.array([column.std(dtype=float) for column in features.T]) + 1e-4
    parameters = [
        rng.normal(0, num_features**-0.5, (num_features, hidden_units)),
        np.zeros(hidden_units),
        rng.normal(0, hidden_units**-0.5, hidden_units),
        np.zeros(1),
    ]
    hidden_weights, hidden_bias, output_weights, output_bias = parameters
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        inputs = (features[batch_indices] - centre) / scale
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        error = (
            _sigmoid(hidden @ output_weights + output_bias) - labels[batch_indices]
        ) / _BATCH_SIZE
        hidden_error = np.outer(error, output_weights) * (hidden > 0)
        gradients = (
            inputs.T @ hidden_error + _WEIGHT_DECAY * np.sign(hidden_weights),
            hidden_error.sum(axis=0),
            hidden.T @ error + _WEIGHT_DECAY * output_weights,
            error.sum(),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return Network(centre, scale, *parameters)


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, seed: int = 0
) -> Network:
    """Train the network and calibrate its temperature on a stratified holdout set.

    If either class is missing, return a constant model that predicts the smoothed positive rate
    (0.5 for empty input).
    """
    num_positive = labels.sum()
    num_features = features.shape[1]
    if num_positive in (0, len(labels)):
        log_odds = np.log([(num_positive + 1) / (len(labels) - num_positive + 1)])
        empty_layer = np.zeros((num_features, 0)), np.zeros(0), np.zeros(0)
        return Network(
            np.zeros(num_features), np.ones(num_features), *empty_layer, log_odds
        )
    rng = np.random.default_rng(seed)
    is_holdout = np.zeros(len(labels), bool)
    for label in (0, 1):
        indices = rng.permutation(np.flatnonzero(labels == label))
        is_holdout[indices[: int(len(indices) * _CALIBRATION_FRACTION)]] = True
    network = _train(features[~is_holdout], labels[~is_holdout], hidden_units, rng)
    temperature = fit_temperature(
        network.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(network, temperature=temperature)
