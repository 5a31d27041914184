"""A two-layer neural network for binary classification, small enough to fit in memory."""

from dataclasses import dataclass

import numpy as np

from trackcast.llm.labelled import sigmoid

_BATCH_ROWS = 128
_LEARNING_RATE = 0.01

# Group lasso penalty on each input's weights, which shrinks uninformative features towards 0.
_INPUT_PENALTY = 0.002
_OUTPUT_DECAY = 0.001

# Clip standardized inputs so that out-of-distribution text cannot produce extreme outputs.
_INPUT_LIMIT = 6.0


@dataclass(frozen=True)
class Network:
    """An MLP with standardized inputs, one ReLU layer and one output. Biases are stored last."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        n_hidden: int,
        n_steps: int,
        seed: int,
    ) -> "Network":
        """Minimize cross-entropy with Adam. With no training rows, every logit is 0."""
        n_features = inputs.shape[1]
        rng = np.random.default_rng(seed)
        hidden = rng.normal(0, n_features**-0.5, (n_features + 1, n_hidden))
        output = np.zeros(n_hidden + 1)
        if not len(inputs):
            return cls(np.zeros(n_features), np.ones(n_features), hidden, output)

        network = cls(inputs.mean(axis=0), inputs.std(axis=0) + 1e-6, hidden, output)
        standardized = network._standardize(inputs)
        moments = [np.zeros((2, *layer.shape)) for layer in (hidden, output)]
        for step in range(1, n_steps + 1):
            batch_indices = rng.integers(len(inputs), size=_BATCH_ROWS)
            gradients = network._gradients(
                standardized[batch_indices], labels[batch_indices]
            )
            step_size = (
                _LEARNING_RATE
                * (1 - step / n_steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for layer, gradient, (exp_avg, exp_avg_sq) in zip(
                (hidden, output), gradients, moments
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
                layer -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
        return network

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self._forward(self._standardize(inputs))[1]

    def _standardize(self, inputs: np.ndarray) -> np.ndarray:
        scaled = np.clip(
            (inputs - self.centre) / self.scale, -_INPUT_LIMIT, _INPUT_LIMIT
        )
        return np.c_[scaled, np.ones(len(inputs))]

    def _forward(self, standardized: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and logits.

        Uses ``einsum`` rather than BLAS so that a row's rounding does not depend on its batch.
        """
        activations = np.maximum(np.einsum("ri,iu->ru", standardized, self.hidden), 0)
        return (
            activations,
            np.einsum("ru,u->r", activations, self.output[:-1]) + self.output[-1],
        )

    def _gradients(
        self, standardized: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        activations, logits = self._forward(standardized)
        logit_grad = (sigmoid(logits) - labels) / len(labels)
        hidden_grad = np.outer(logit_grad, self.output[:-1]) * (activations > 0)
        penalty_grad = self.hidden / (
            np.linalg.norm(self.hidden, axis=1, keepdims=True) + 1e-8
        )
        return [
            np.einsum("ri,ru->iu", standardized, hidden_grad)
            + _INPUT_PENALTY * penalty_grad,
            np.r_[
                logit_grad @ activations + _OUTPUT_DECAY * self.output[:-1],
                logit_grad.sum(),
            ],
        ]
