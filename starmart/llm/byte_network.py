"""A small byte-level convolutional network with manual backpropagation in NumPy.

Each text is split into overlapping chunks. Convolution, max pooling and a hidden layer produce features
for each chunk, and the mean over all chunks gives one probability per text.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 128
# Chunks overlap by more than the filter width, so every filter window is fully contained in some chunk.
_STRIDE = 112
_FILTER_WIDTH = 4
_NUM_FILTERS = 48
_HIDDEN_SIZE = 24
# Pads texts shorter than one chunk. This byte never occurs in UTF-8.
_PADDING = b"\xff"
_CHUNKS_PER_BATCH = 1024

# Approximate maximum of a chunk's standard normal activations, used to centre the initial pooled outputs.
_TYPICAL_MAX_ACTIVATION = 2.3
_TEXTS_PER_STEP = 48
_CHUNKS_PER_TEXT = 3
_LEARNING_RATE = 0.02
# A lower filter learning rate and noise on the pooled activations prevent overfitting on small training sets.
_FILTER_LR_SCALE = 0.15
_JITTER = 0.7


def chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' overlapping chunks, one per row, and the chunk count of each text (at least one)."""
    padded = [text.ljust(CHUNK_BYTES, _PADDING) for text in texts]
    lengths = np.fromiter(map(len, padded), np.int64)
    counts = -(-(lengths - CHUNK_BYTES) // _STRIDE) + 1
    text_indices = np.repeat(np.arange(len(texts)), counts)
    chunk_indices = np.arange(counts.sum()) - (np.cumsum(counts) - counts)[text_indices]
    starts = (np.cumsum(lengths) - lengths)[text_indices] + np.minimum(
        chunk_indices * _STRIDE, (lengths - CHUNK_BYTES)[text_indices]
    )
    return (
        sliding_window_view(np.frombuffer(b"".join(padded), np.uint8), CHUNK_BYTES)[
            starts
        ],
        counts,
    )


class ByteNetwork(NamedTuple):
    """Network weights. `filters[tap, byte]` is the contribution of a byte at that window position to each filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialise a network that predicts probability 0.5 for every text."""
        filters = rng.normal(
            -_TYPICAL_MAX_ACTIVATION / _FILTER_WIDTH,
            _FILTER_WIDTH**-0.5,
            (_FILTER_WIDTH, 256, _NUM_FILTERS),
        )
        # Give padding a typical maximum activation so that short texts are not mistaken for repetitive ones.
        filters[:, ord(_PADDING)] = 0
        weights = (
            filters,
            rng.normal(0, 0.01, (_NUM_FILTERS, _HIDDEN_SIZE)),
            *np.zeros((2, _HIDDEN_SIZE)),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        chunks, counts = chunk_texts(texts)
        batches = np.split(
            chunks, range(_CHUNKS_PER_BATCH, len(chunks), _CHUNKS_PER_BATCH)
        )
        chunk_logits = np.concatenate(
            [self._features(self._pool(batch)) @ self.output for batch in batches],
            dtype=np.float64,
        )
        return _sigmoid(
            np.add.reduceat(chunk_logits, np.cumsum(counts) - counts) / counts
            + self.output_bias
        )

    def gradients(
        self, chunks: np.ndarray, labels: np.ndarray, jitter: np.ndarray | float = 0
    ) -> "ByteNetwork":
        """Compute the gradients of the mean log loss for a batch of shape (texts, chunks, bytes)."""
        num_texts, chunks_per_text, _ = chunks.shape
        chunks = chunks.reshape(-1, CHUNK_BYTES)
        windows = sliding_window_view(chunks, _FILTER_WIDTH, axis=1)
        activations = sum(
            self.filters[tap].take(windows[..., tap], axis=0)
            for tap in range(_FILTER_WIDTH)
        )
        max_indices = activations.argmax(axis=1)
        pooled = (
            np.take_along_axis(activations, max_indices[:, None], axis=1)[:, 0] + jitter
        )
        features = self._features(pooled)
        text_features = features.reshape(num_texts, chunks_per_text, -1).mean(axis=1)
        grad_logits = (
            _sigmoid(text_features @ self.output + self.output_bias) - labels
        ) / num_texts

        grad_hidden = (
            np.repeat(grad_logits / chunks_per_text, chunks_per_text)[:, None]
            * self.output
            * (1 - features**2)
        )
        grad_pooled = (grad_hidden @ self.hidden.T).ravel()
        max_windows = windows[np.arange(len(chunks))[:, None], max_indices].astype(
            np.int64
        )
        weight_indices = (
            max_windows[..., tap] * _NUM_FILTERS + np.arange(_NUM_FILTERS)
            for tap in range(_FILTER_WIDTH)
        )
        grad_filters = np.stack(
            [
                np.bincount(indices.ravel(), grad_pooled, 256 * _NUM_FILTERS)
                for indices in weight_indices
            ]
        )
        return ByteNetwork(
            grad_filters.reshape(self.filters.shape),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            text_features.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        )

    def _pool(self, chunks: np.ndarray) -> np.ndarray:
        """Return each filter's maximum activation per chunk, iterating by position for cache locality."""
        by_position = np.ascontiguousarray(chunks.T, np.intp)
        pooled = np.full((len(chunks), _NUM_FILTERS), -np.inf, self.filters.dtype)
        for position in range(CHUNK_BYTES - _FILTER_WIDTH + 1):
            activation = self.filters[0].take(by_position[position], axis=0)
            for tap in range(1, _FILTER_WIDTH):
                activation += self.filters[tap].take(
                    by_position[position + tap], axis=0
                )
            np.maximum(pooled, activation, out=pooled)
        return pooled

    def _features(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled.astype(np.float64) @ self.hidden + self.hidden_bias)


def train(
    examples: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train a network on chunked examples using Adam and class-balanced mini-batches."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    if not examples:
        return network
    chunks = np.concatenate(examples)
    counts = np.fromiter(map(len, examples), np.int64)
    offsets = np.cumsum(counts) - counts
    class_indices = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        text_indices = np.concatenate(
            [
                rng.choice(indices, _TEXTS_PER_STEP // len(class_indices))
                for indices in class_indices
            ]
        )
        chunk_indices = offsets[text_indices, None] + rng.integers(
            counts[text_indices, None], size=(len(text_indices), _CHUNKS_PER_TEXT)
        )
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        grads = network.gradients(
            chunks[chunk_indices],
            labels[text_indices],
            rng.normal(0, _JITTER, (chunk_indices.size, _NUM_FILTERS)),
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            weights -= (
                learning_rate
                * direction
                * (_FILTER_LR_SCALE if weights is network.filters else 1)
            )
    return network


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
