"""A small convolutional classifier for fixed-length byte windows, implemented in NumPy.

Filters of several widths are convolved over one-hot bytes, followed by global max pooling, a ReLU and a softmax layer.
Each filter is stored as ``taps[offset, byte]``, zero-padded beyond its width.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np

WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 4)

# This byte never occurs in UTF-8.
PADDING = 0xFF

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_TRAINING_BATCH_SIZE = 128
_SCORING_BATCH_SIZE = 512
_LEARNING_RATE = 0.03


@dataclass(frozen=True)
class ByteNetwork:
    """Model parameters: convolution ``taps`` and ``biases``, and softmax ``weights`` and ``intercepts``."""

    taps: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ReLU activations and class probabilities for max-pooled filter responses."""
        activations = np.maximum(pooled + self.biases, 0)
        logits = activations @ self.weights + self.intercepts
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return activations, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps windows to class probabilities. Byte-pair tables apply two taps per lookup."""
        first_pair_table, second_pair_table = (
            (self.taps[offset][:, None] + self.taps[offset + 1]).reshape(1 << 16, -1)
            for offset in (0, 2)
        )

        def predict_proba(windows: np.ndarray) -> np.ndarray:
            result = np.empty((len(windows), len(self.intercepts)), np.float32)
            for start in range(0, len(windows), _SCORING_BATCH_SIZE):
                by_position = np.ascontiguousarray(
                    _pad_windows(windows[start : start + _SCORING_BATCH_SIZE]).T,
                    np.intp,
                )
                pairs = by_position[:-1] << 8 | by_position[1:]
                pooled = np.full(
                    (pairs.shape[1], len(self.biases)), -np.inf, np.float32
                )
                for position in range(WINDOW_BYTES):
                    response = first_pair_table.take(pairs[position], axis=0)
                    response += second_pair_table.take(pairs[position + 2], axis=0)
                    np.maximum(pooled, response, out=pooled)
                result[start : start + _SCORING_BATCH_SIZE] = self.classify(pooled)[1]
            return result

        return predict_proba


def split_into_windows(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return one row per window and each text's window count (at least one). Each text's last window is padded."""
    prefixed = [b" " + text for text in texts]
    counts = [-(-len(text) // WINDOW_BYTES) for text in prefixed]
    data = b"".join(
        text.ljust(count * WINDOW_BYTES, bytes([PADDING]))
        for text, count in zip(prefixed, counts)
    )
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW_BYTES), np.array(
        counts, np.int64
    )


def train_network(
    windows: np.ndarray,
    labels: np.ndarray,
    num_classes: int,
    filters_per_width: int,
    num_steps: int,
    seed: int,
) -> ByteNetwork:
    """Minimize cross-entropy loss with Adam on random mini-batches, decaying the learning rate to zero."""
    rng = np.random.default_rng(seed)
    width_mask = np.arange(_MAX_FILTER_WIDTH)[:, None, None] < np.repeat(
        FILTER_WIDTHS, filters_per_width
    )
    num_filters = width_mask.shape[-1]
    network = ByteNetwork(
        taps=(
            rng.normal(0, 0.1, (_MAX_FILTER_WIDTH, 256, num_filters)) * width_mask
        ).astype(np.float32),
        biases=np.zeros(num_filters, np.float32),
        weights=rng.normal(0, 0.1, (num_filters, num_classes)).astype(np.float32),
        intercepts=np.zeros(num_classes, np.float32),
    )
    parameters = list(vars(network).values())
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(len(windows), size=_TRAINING_BATCH_SIZE)
        # Randomly truncate some windows to simulate texts shorter than one window.
        lengths = rng.integers(4, 3 * WINDOW_BYTES, size=(_TRAINING_BATCH_SIZE, 1))
        batch = np.where(
            np.arange(WINDOW_BYTES) < lengths, windows[batch_indices], PADDING
        )
        grads = compute_gradients(network, batch, labels[batch_indices])
        grads[0] *= width_mask
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / num_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, first_moment, second_moment, grad in zip(
            parameters, first_moments, second_moments, grads
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= (
                np.float32(step_size) * first_moment / (np.sqrt(second_moment) + 1e-7)
            )
    return network


def compute_gradients(
    network: ByteNetwork, windows: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the gradient of the mean cross-entropy loss with respect to each of the four parameter arrays."""
    padded = _pad_windows(windows)
    rows = np.arange(len(windows))
    num_filters = len(network.biases)
    responses = sum(
        network.taps[offset].take(padded[:, offset : offset + WINDOW_BYTES], axis=0)
        for offset in range(_MAX_FILTER_WIDTH)
    )
    max_positions = responses.argmax(axis=1)
    activations, grad_logits = network.classify(
        np.take_along_axis(responses, max_positions[:, None], axis=1)[:, 0]
    )
    grad_logits[rows, labels] -= 1
    grad_logits /= len(windows)

    # Max pooling backpropagates a filter's gradient only to the bytes that produced its maximum response.
    grad_pooled = (grad_logits @ network.weights.T) * (activations > 0)
    input_bytes = (
        padded[rows[:, None], max_positions + offset].astype(np.intp)
        for offset in range(_MAX_FILTER_WIDTH)
    )
    flat_indices = (byte * num_filters + np.arange(num_filters) for byte in input_bytes)
    grad_taps = np.array(
        [
            np.bincount(indices.ravel(), grad_pooled.ravel(), 256 * num_filters)
            for indices in flat_indices
        ],
        network.taps.dtype,
    )
    return [
        grad_taps.reshape(network.taps.shape),
        grad_pooled.sum(axis=0),
        activations.T @ grad_logits,
        grad_logits.sum(axis=0),
    ]


def _pad_windows(windows: np.ndarray) -> np.ndarray:
    return np.hstack(
        [
            windows,
            np.full((len(windows), _MAX_FILTER_WIDTH - 1), PADDING, windows.dtype),
        ]
    )
