"""A small NumPy CNN for classifying byte windows (Kim, 2014; Zhang et al., 2015).

Filters of several widths are convolved over one-hot encoded bytes, followed by ReLU, global max pooling and a
softmax output layer. With one-hot input, a convolution reduces to a sum of embedding lookups.
"""

from dataclasses import dataclass

import numpy as np

WINDOW_BYTES = 96
# Pads a window past the end of its text. This byte never occurs in UTF-8.
PADDING = 0xFF

_FILTER_WIDTHS = np.repeat([2, 3, 4], 16)
_MAX_FILTER_WIDTH = int(_FILTER_WIDTHS.max())
_INFERENCE_BATCH_SIZE = 512
_TRAIN_BATCH_SIZE = 64
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN. `filters[offset, byte]` holds one weight per filter, zero beyond that filter's width."""

    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per byte window."""
        pooled = np.zeros((len(windows), len(_FILTER_WIDTHS)), np.float32)
        for batch_start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            inputs = _pad_and_transpose(windows[batch])
            batch_max = pooled[batch]
            for start in range(WINDOW_BYTES):
                np.maximum(
                    batch_max,
                    self._responses(inputs[start : start + _MAX_FILTER_WIDTH])[0],
                    out=batch_max,
                )
        return self._classify(pooled)

    def _responses(self, inputs: np.ndarray) -> np.ndarray:
        """Return the convolution outputs, with shape (positions, windows, filters)."""
        num_positions = len(inputs) - _MAX_FILTER_WIDTH + 1
        feature_maps = self.filters[0].take(inputs[:num_positions], axis=0)
        for offset in range(1, _MAX_FILTER_WIDTH):
            feature_maps += self.filters[offset].take(
                inputs[offset : offset + num_positions], axis=0
            )
        return feature_maps

    def _classify(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled.astype(np.float64) @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with respect to `filters`, `weights` and `bias`."""
        inputs = _pad_and_transpose(windows)
        rows = np.arange(len(windows))
        feature_maps = self._responses(inputs)
        max_indices = feature_maps.argmax(axis=0)
        pooled = feature_maps.max(axis=0, initial=0)
        grad_logits = self._classify(pooled)
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_max = ((grad_logits @ self.weights.T) * (pooled > 0)).astype(np.float32)
        grad_filters = np.zeros_like(self.filters)
        for offset in range(_MAX_FILTER_WIDTH):
            np.add.at(
                grad_filters[offset],
                (
                    inputs[max_indices + offset, rows[:, None]],
                    np.arange(len(_FILTER_WIDTHS)),
                ),
                grad_max,
            )
        return [
            grad_filters * _filter_width_mask(),
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]


def train_network(
    windows: np.ndarray, labels: np.ndarray, steps: int, seed: int = 0
) -> ByteNetwork:
    """Train the network with Adam and class-balanced sampling. `labels` are zero-based class indices."""
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    parameters = [
        rng.normal(0, 0.1, (_MAX_FILTER_WIDTH, 256, len(_FILTER_WIDTHS))).astype(
            np.float32
        )
        * _filter_width_mask(),
        rng.normal(0, 0.1, (len(_FILTER_WIDTHS), len(class_counts))),
        np.zeros(len(class_counts)),
    ]
    network = ByteNetwork(*parameters)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    batches = rng.choice(
        len(windows),
        (steps, _TRAIN_BATCH_SIZE),
        p=1 / (class_counts[labels] * len(class_counts)),
    )
    for step, batch in enumerate(batches, 1):
        # Randomly truncate some windows so that the network generalizes to short texts.
        padding_mask = np.arange(WINDOW_BYTES) >= rng.integers(
            8, 2 * WINDOW_BYTES, (_TRAIN_BATCH_SIZE, 1)
        )
        gradients = network.gradients(
            np.where(padding_mask, PADDING, windows[batch]), labels[batch]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network


def _filter_width_mask() -> np.ndarray:
    return np.arange(_MAX_FILTER_WIDTH)[:, None, None] < _FILTER_WIDTHS


def _pad_and_transpose(windows: np.ndarray) -> np.ndarray:
    """Transpose to one window per column and pad the end so that a filter can start at any byte."""
    return np.ascontiguousarray(
        np.pad(
            windows.T, [(0, _MAX_FILTER_WIDTH - 1), (0, 0)], constant_values=PADDING
        ),
        np.intp,
    )
