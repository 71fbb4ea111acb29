"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

from wakeline.llm.arrays import sigmoid

_STEPS = 3000
_BATCH_ROWS = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-3
_TEMPERATURES = np.geomspace(0.25, 8, 101)


@dataclass(frozen=True)
class MLPClassifier:
    """A multilayer perceptron with standardized inputs, one ReLU hidden layer and a single output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the standardized inputs, hidden activations and uncalibrated logits."""
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return sigmoid(self.layers(features)[2] / self.temperature)


def _train(
    model: MLPClassifier,
    features: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Train the model in place, minimizing cross-entropy with Adam and a learning rate that decays to zero."""
    parameters = [
        model.hidden_weights,
        model.hidden_bias,
        model.output_weights,
        model.output_bias,
    ]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_idx = rng.integers(len(labels), size=_BATCH_ROWS)
        inputs, hidden, logits = model.layers(features[batch_idx])
        logit_grad = (sigmoid(logits) - labels[batch_idx]) / _BATCH_ROWS
        hidden_grad = np.outer(logit_grad, model.output_weights) * (hidden > 0)
        gradients = [
            inputs.T @ hidden_grad + _WEIGHT_DECAY * model.hidden_weights,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad + _WEIGHT_DECAY * model.output_weights,
            logit_grad.sum(keepdims=True),
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, first_moment, second_moment, gradient in zip(
            parameters, first_moments, second_moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, weakly regularized toward 1 in case the data is inconclusive."""
    scaled_logits = logits / _TEMPERATURES[:, None]
    losses = (np.logaddexp(0, scaled_logits) - labels * scaled_logits).sum(
        axis=1
    ) + np.log(_TEMPERATURES) ** 2
    return float(_TEMPERATURES[np.argmin(losses)])


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, seed: int
) -> MLPClassifier:
    """Train on 5/6 of the rows and calibrate the temperature on the rest. With no rows, the model predicts 0.5."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    holdout_idx, train_idx = np.split(rng.permutation(len(labels)), [len(labels) // 6])
    train_features = (
        features[train_idx] if len(train_idx) else np.zeros((1, n_features))
    )
    model = MLPClassifier(
        centre=train_features.mean(axis=0, dtype=np.float64),
        scale=train_features.std(axis=0, dtype=np.float64) + 1e-6,
        hidden_weights=rng.normal(0, n_features**-0.5, (n_features, hidden_units)),
        hidden_bias=np.zeros(hidden_units),
        output_weights=np.zeros(hidden_units),
        output_bias=np.zeros(1),
    )
    if len(train_idx):
        _train(model, train_features, labels[train_idx], rng)
    return replace(
        model,
        temperature=fit_temperature(
            model.layers(features[holdout_idx])[2], labels[holdout_idx]
        ),
    )
