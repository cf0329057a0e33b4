"""A single-layer CNN classifier for byte windows (based on Kim, 2014), small enough to train in seconds."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Windows are padded with a byte that never occurs in UTF-8.
PAD_BYTE = 0xFF
KERNEL_WIDTHS = (1, 2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8
BATCH_SIZE = 64


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Return the class log-probabilities for each row of logits."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


@dataclass
class ByteNetwork:
    """Byte embeddings, convolution filters of several widths, global max pooling and a softmax output layer.

    All filters are stored in one matrix, with narrower filters zero-padded to the maximum width.
    """

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def _convolved(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte patches, their embeddings and the feature maps, each indexed by position and window."""
        kernel_width = len(self.filters) // self.embedding.shape[1]
        padded = np.pad(
            windows.T, ((0, kernel_width - 1), (0, 0)), constant_values=PAD_BYTE
        )
        patches = sliding_window_view(padded, kernel_width, axis=0)
        embedded = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        shape = (*patches.shape[:2], -1)
        return (
            patches,
            embedded.reshape(shape),
            (embedded @ self.filters).reshape(shape),
        )

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return log-probabilities with one row per window and one column per class."""
        pooled_batches = [
            self._convolved(windows[i : i + 16])[2].max(axis=0)
            for i in range(0, len(windows), 16)
        ]
        return log_softmax(
            np.maximum(np.concatenate(pooled_batches) + self.filter_bias, 0)
            @ self.weights
            + self.bias
        )

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Return the gradient of the mean cross-entropy loss. It flows only through each filter's argmax position."""
        patches, embedded, feature_maps = self._convolved(windows)
        max_indices = feature_maps.argmax(axis=0), np.arange(len(windows))[:, None]
        pooled = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        grad_logits = np.exp(log_softmax(pooled @ self.weights + self.bias))
        grad_logits[np.arange(len(windows)), labels] -= 1
        grad_logits /= len(windows)
        grad_conv = grad_logits @ self.weights.T * (pooled > 0)
        grad_per_byte = (grad_conv[:, :, None] * self.filters.T).reshape(
            -1, self.embedding.shape[1]
        )
        grad_embedding = np.stack(
            [
                np.bincount(patches[max_indices].ravel(), column, 256)
                for column in grad_per_byte.T
            ],
            axis=1,
        )
        grad_filters = np.einsum("wfe,wf->ef", embedded[max_indices], grad_conv)
        return ByteNetwork(
            grad_embedding,
            grad_filters,
            grad_conv.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        )


def train_network(
    windows: np.ndarray, labels: np.ndarray, steps: int, learning_rate: float = 0.02
) -> ByteNetwork:
    """Train with RMSProp, linear learning rate decay and class-balanced sampling. Labels are numbered from 0."""
    rng = np.random.default_rng(0)
    class_counts = np.bincount(labels)
    filter_mask = np.arange(max(KERNEL_WIDTHS)).repeat(EMBEDDING_SIZE)[
        :, None
    ] < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)
    n_filters = filter_mask.shape[1]
    initial_params = [
        rng.normal(0, 0.3, (256, EMBEDDING_SIZE)),
        rng.normal(0, 0.3, filter_mask.shape) * filter_mask,
        np.zeros(n_filters),
        rng.normal(0, 0.1, (n_filters, len(class_counts))),
        np.zeros(len(class_counts)),
    ]
    network = ByteNetwork(*(param.astype(np.float32) for param in initial_params))
    avg_squared_grads = dict.fromkeys(vars(network), 0.0)
    for step, batch in enumerate(
        rng.choice(
            len(windows),
            (steps, BATCH_SIZE),
            p=1 / class_counts[labels] / len(class_counts),
        )
    ):
        grads = network.gradient(windows[batch], labels[batch])
        grads.filters *= filter_mask
        for name, grad in vars(grads).items():
            avg_squared_grads[name] = 0.99 * avg_squared_grads[name] + 0.01 * grad**2
            scale = np.sqrt(avg_squared_grads[name] / (1 - 0.99 ** (step + 1))) + 1e-6
            vars(network)[name] -= learning_rate * (1 - step / steps) * grad / scale
    return network
