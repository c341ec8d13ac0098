"""A small neural network for regression."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

import numpy as np

from gaugeloom.estimators.base import Estimator, add_intercept

# Adam's decay rates for the first and second moment estimates (Kingma and Ba, 2015).
_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.999


@dataclass
class NeuralNetwork(Estimator):
    """MLP regressor with one ReLU hidden layer, trained with Adam on squared error with an L2 penalty.

    The target is standardised for training, so the same learning rate works for metres and centimetres. Training
    stops early when the loss has not improved by more than `tolerance` for `patience` epochs.
    """

    n_hidden: int = 100
    penalty: float = 1e-4
    max_passes: int = 200
    batch_size: int = 200
    step_size: float = 0.01
    tolerance: float = 2e-3
    patience: int = 5

    def fit(self, x: np.ndarray, y: np.ndarray) -> Self:
        rng = np.random.default_rng(self.seed)
        self.centre, self.mean, self.spread = x.mean(axis=0), y.mean(), y.std()
        inputs = self._inputs(x)
        targets = ((y - self.mean) / (self.spread or 1.0)).astype(np.float32)
        bound = np.sqrt(6 / (x.shape[1] + self.n_hidden))
        self.weights = rng.uniform(
            -bound, bound, (x.shape[1] + 2) * self.n_hidden + 1
        ).astype(np.float32)
        first_moment = np.zeros_like(self.weights)
        second_moment = np.zeros_like(self.weights)
        n_steps, best_loss, best_epoch = 0, np.inf, 0
        for epoch in range(self.max_passes):
            loss = 0.0
            for batch in np.array_split(
                rng.permutation(len(x)), -(-len(x) // self.batch_size)
            ):
                squared_error, gradient = self._gradient(inputs[batch], targets[batch])
                loss += squared_error / len(x)
                n_steps += 1
                first_moment += (1 - _ADAM_BETA1) * (gradient - first_moment)
                second_moment += (1 - _ADAM_BETA2) * (
                    gradient * gradient - second_moment
                )
                learning_rate = (
                    self.step_size
                    * (1 - _ADAM_BETA2**n_steps) ** 0.5
                    / (1 - _ADAM_BETA1**n_steps)
                )
                self.weights -= (
                    learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
                )
            if loss < best_loss - self.tolerance:
                best_loss, best_epoch = loss, epoch
            elif epoch - best_epoch >= self.patience:
                break
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self._forward(self._inputs(x))[1].astype(float) * self.spread + self.mean

    def units(self) -> dict[str, np.ndarray]:
        """Return hidden-unit weights and biases on the original feature and target scales.

        An extra unit with constant activation encodes the output bias and target mean.
        """
        hidden_weights, output_weights, bias = (
            layer.astype(float) for layer in self._layers()
        )
        return {
            "inputs": np.vstack([hidden_weights[:-1].T, np.zeros(len(self.centre))]),
            "bias": np.append(
                hidden_weights[-1] - self.centre @ hidden_weights[:-1], 1
            ),
            "output": np.append(
                output_weights * self.spread, bias * self.spread + self.mean
            ),
        }

    def _inputs(self, x: np.ndarray) -> np.ndarray:
        return add_intercept(x - self.centre).astype(np.float32)

    def _layers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views into the flat weight vector: hidden-layer weights, output weights and output bias."""
        hidden_end = len(self.weights) - self.n_hidden - 1
        return (
            self.weights[:hidden_end].reshape(-1, self.n_hidden),
            self.weights[hidden_end:-1],
            self.weights[-1:],
        )

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, output_weights, bias = self._layers()
        hidden = np.maximum(inputs @ hidden_weights, 0)
        return hidden, hidden @ output_weights + bias

    def _gradient(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        hidden, outputs = self._forward(inputs)
        errors = outputs - targets
        hidden_gradient = (
            (inputs.T * errors) @ (hidden > 0).astype(np.float32) * self._layers()[1]
        )
        gradient = np.concatenate(
            [hidden_gradient.ravel(), errors @ hidden, errors.sum(keepdims=True)]
        )
        return float(errors @ errors), (gradient + self.penalty * self.weights) / len(
            inputs
        )
