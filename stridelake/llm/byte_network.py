"""A small convolutional neural network over byte windows, implemented in NumPy."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Token ID used to pad a window past the end of its text.
PADDING = 256

_BATCH, _LEARNING_RATE = 64, 0.02


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self.parameters, self.steps = parameters, 0
        self.moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for param, gradient, (first_moment, second_moment) in zip(
            self.parameters, gradients, self.moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


@dataclass
class ByteNetwork:
    """A CNN over one-hot bytes with multiple kernel sizes, global max pooling and a softmax output layer.

    Each filter bank has shape (kernel size, 257 tokens, filters). Because the input is one-hot, convolution reduces
    to a sum of table lookups.
    """

    banks: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def trained(
        cls,
        windows: np.ndarray,
        labels: np.ndarray,
        kernel_sizes: Sequence[int],
        num_filters: int,
        num_steps: int,
    ) -> "ByteNetwork":
        """Train a network by minimizing cross-entropy on class-balanced mini-batches. Labels are zero-based."""
        rng = np.random.default_rng(0)
        class_counts = np.bincount(labels)
        banks = [
            rng.normal(0, 0.1, (kernel_size, PADDING + 1, num_filters)).astype(
                np.float32
            )
            for kernel_size in kernel_sizes
        ]
        weights = rng.normal(
            0, 0.1, (len(kernel_sizes) * num_filters, len(class_counts))
        ).astype(np.float32)
        network = cls(banks, weights, np.zeros(len(class_counts), np.float32))
        optimizer = Adam([*banks, weights, network.bias])
        batches = rng.choice(
            len(labels),
            (num_steps, _BATCH),
            p=1 / (class_counts[labels] * len(class_counts)),
        )
        for step, batch in enumerate(batches):
            optimizer.step(
                network.gradients(windows[batch], labels[batch]),
                _LEARNING_RATE * (1 - step / num_steps),
            )
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        tokens = windows.T.astype(np.intp, order="C")
        return self._softmax(
            np.hstack([_convolve(bank, tokens).max(axis=0) for bank in self.banks])
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return mean cross-entropy gradients for the banks, weights and bias. Only max activations contribute."""
        tokens = windows.T.astype(np.intp, order="C")
        feature_maps = [_convolve(bank, tokens) for bank in self.banks]
        pooled = np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
        grad_logits = self._softmax(pooled)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        gradients = []
        for bank, feature_map, grad_pooled in zip(
            self.banks,
            feature_maps,
            np.hsplit(grad_logits @ self.weights.T, len(self.banks)),
        ):
            gradient = np.zeros_like(bank)
            max_positions = feature_map.argmax(axis=0)
            for offset in range(len(bank)):
                input_tokens = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(
                    gradient[offset],
                    (input_tokens, np.arange(bank.shape[2])),
                    grad_pooled,
                )
            gradients.append(gradient)
        return [*gradients, pooled.T @ grad_logits, grad_logits.sum(axis=0)]

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _convolve(bank: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Convolve tokens of shape (positions, windows) into a feature map of shape (positions, windows, filters)."""
    output_length = len(tokens) - len(bank) + 1
    feature_map = bank[0].take(tokens[:output_length], axis=0)
    for offset in range(1, len(bank)):
        feature_map += bank[offset].take(
            tokens[offset : offset + output_length], axis=0
        )
    return feature_map
