"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

# Clip features to this many standard deviations so that an outlier cannot dominate.
_FEATURE_LIMIT = 8.0
_TEMPERATURES = np.geomspace(0.25, 16, 241)
# Adam's default decay rates for the first and second moment estimates (beta1, beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. ``calibration_share`` is the fraction held out to fit the temperature."""

    hidden_units: int = 32
    steps: int = 3000
    batch_size: int = 256
    learning_rate: float = 0.01
    weight_decay: float = 0.003
    calibration_share: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class Network:
    """A network with standardized inputs, one ReLU hidden layer and a single output."""

    center: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row of features."""
        return sigmoid(self.logits(features) / self.temperature)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logits."""
        return _forward(self.weights, self.standardized(features))[1]

    def standardized(self, features: np.ndarray) -> np.ndarray:
        """Return clipped z-scores based on the fitted mean and standard deviation."""
        return np.clip(
            (features - self.center) / self.scale, -_FEATURE_LIMIT, _FEATURE_LIMIT
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_network(
    features: np.ndarray, labels: np.ndarray, config: TrainingConfig
) -> Network:
    """Fit and calibrate a network. With no examples, it always predicts 0.5."""
    rng = np.random.default_rng(config.seed)
    n_features = features.shape[1]
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, config.hidden_units))
    weights = [
        hidden_weights,
        np.zeros(config.hidden_units),
        np.zeros(config.hidden_units),
        np.zeros(1),
    ]
    if not len(labels):
        return Network(np.zeros(n_features), np.ones(n_features), weights)
    n_holdout = int(len(labels) * config.calibration_share)
    holdout_idx, train_idx = np.split(rng.permutation(len(labels)), [n_holdout])
    network = Network(
        features.mean(axis=0), np.maximum(features.std(axis=0), 1e-4), weights
    )
    _descend(
        weights,
        network.standardized(features[train_idx]),
        labels[train_idx],
        config,
        rng,
    )
    temperature = fit_temperature(
        network.logits(features[holdout_idx]), labels[holdout_idx]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimizes log loss. Return 1 if there are no examples."""
    if not len(labels):
        return 1.0
    # Label smoothing prevents overconfidence on a small, perfectly classified sample.
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    losses = [
        np.mean(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _forward(
    weights: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _descend(
    weights: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Minimize cross-entropy with Adam, updating ``weights`` in place."""
    hidden_weights, _, output_weights, _ = weights
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        batch_idx = rng.integers(len(labels), size=config.batch_size)
        hidden, logits = _forward(weights, inputs[batch_idx])
        error = (sigmoid(logits) - labels[batch_idx]) / len(batch_idx)
        hidden_error = np.outer(error, output_weights) * (hidden > 0)
        gradients = [
            inputs[batch_idx].T @ hidden_error + config.weight_decay * hidden_weights,
            hidden_error.sum(axis=0),
            hidden.T @ error + config.weight_decay * output_weights,
            error.sum(keepdims=True),
        ]
        step_size = config.learning_rate * (1 - (step - 1) / config.steps)
        step_size *= np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            m += (1 - _MEAN_DECAY) * (gradient - m)
            v += (1 - _SQUARE_DECAY) * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
