"""A small byte-level convolutional text classifier, implemented in NumPy."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from bidwright.llm.arrays import mix64, lengths_to_offsets, concat_ranges
from bidwright.llm.words import text_bytes

EMBEDDING, WIDTH, FILTERS = 8, 4, 24

# Filter positions per chunk. Chunks overlap by WIDTH - 1 bytes, so no window is lost at a boundary.
CHUNK_SIZE = 256

# Filters are too narrow to detect repetitive text, so a byte is flagged as a repeat if the 16-byte sequence
# starting there also starts at most this many bytes earlier.
_REPEAT_LOOKBACK = 32

# Symbols are plain bytes, repeat-flagged bytes and padding. Each mask row selects the embeddings summed for a symbol.
_ECHO, _PADDING = 256, 512
_FEATURE_MASKS = np.block(
    [
        [np.eye(256), np.zeros((256, 1))],
        [np.eye(256), np.ones((256, 1))],
        [np.zeros(257)],
    ]
).astype(bool)

_CHUNKS_PER_BATCH = 16

_BATCH_TEXTS = 16
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.1
_DROPOUT = 0.25


class ByteNetwork(NamedTuple):
    """Byte embeddings, followed by a 1D convolution, global max pooling and a logistic output unit."""

    embedding: np.ndarray
    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text. Null text is treated as empty."""
        chunks, offsets = _chunk_texts(texts)
        chunk_maxima = np.concatenate(
            [activations.max(axis=2).T for activations in self._responses(chunks)]
        )
        pooled = np.maximum(np.maximum.reduceat(chunk_maxima, offsets[:-1]), 0)
        return _sigmoid(
            (pooled.astype(np.float64) * self.weights).sum(axis=1) + self.bias
        )

    def gradient(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        label_noise: float,
        dropout_mask: np.ndarray,
    ) -> "ByteNetwork":
        """Compute the mean loss gradient, applying `dropout_mask` after pooling. Only max-pooled windows contribute."""
        windows = self._peak_windows(texts)
        inputs = self._symbol_vectors()[windows].reshape(len(texts), FILTERS, -1)
        pooled = np.maximum((inputs * self.filters).sum(axis=2), 0) * dropout_mask
        probs = _sigmoid(pooled @ self.weights + self.bias)
        # Assume labels are flipped with probability `label_noise`, which limits the influence of a wrong label.
        noisy_probs = label_noise + (1 - 2 * label_noise) * probs
        grad_logits = (
            (noisy_probs - labels)
            / (noisy_probs * (1 - noisy_probs))
            * (1 - 2 * label_noise)
            * probs
            * (1 - probs)
            / len(texts)
        )
        grad_pooled = (
            grad_logits[:, None] * self.weights * dropout_mask * (pooled > 0)
        )[:, :, None]
        grad_symbols = np.zeros((len(_FEATURE_MASKS), EMBEDDING))
        np.add.at(
            grad_symbols,
            windows,
            (grad_pooled * self.filters).reshape(*windows.shape, -1),
        )
        grad_filters = (grad_pooled * inputs).sum(axis=0)
        return ByteNetwork(
            _FEATURE_MASKS.T @ grad_symbols,
            grad_filters,
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True),
        )

    def _symbol_vectors(self) -> np.ndarray:
        return _FEATURE_MASKS @ self.embedding

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield convolution outputs of shape (filter, chunk, position) for each batch of chunks."""
        vectors = self._symbol_vectors()
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            embedded = vectors.take(chunks[start : start + _CHUNKS_PER_BATCH], axis=0)
            windows = sliding_window_view(
                embedded.reshape(len(embedded), -1), WIDTH * EMBEDDING, axis=1
            )
            inputs = np.ascontiguousarray(windows[:, ::EMBEDDING]).reshape(
                -1, WIDTH * EMBEDDING
            )
            yield (self.filters @ inputs.T).reshape(FILTERS, -1, CHUNK_SIZE)

    def _peak_windows(self, texts: pa.Array) -> np.ndarray:
        """Return the byte window with the highest activation for each text and filter."""
        chunks, offsets = _chunk_texts(texts)
        batch_maxima = [
            (activations.max(axis=2), activations.argmax(axis=2))
            for activations in self._responses(chunks)
        ]
        maxima, positions = (
            np.concatenate(batches, axis=1) for batches in zip(*batch_maxima)
        )
        best_chunks = np.array(
            [
                start + maxima[:, start:end].argmax(axis=1)
                for start, end in zip(offsets, offsets[1:])
            ]
        )
        return sliding_window_view(chunks, WIDTH, axis=1)[
            best_chunks, positions[np.arange(FILTERS), best_chunks]
        ]


def fit_network(
    texts: pa.Array, labels: np.ndarray, steps: int, label_noise: float, seed: int
) -> ByteNetwork:
    """Train with AdamW on random batches of whole texts. If a class is absent, the model predicts the smoothed prior."""
    rng = np.random.default_rng(seed)
    n_positive = labels.sum()
    initial_params = (
        np.vstack(
            [rng.normal(0, 0.3, (_ECHO, EMBEDDING)), rng.normal(0, 1, EMBEDDING)]
        ),
        rng.normal(0, (WIDTH * EMBEDDING) ** -0.5, (FILTERS, WIDTH * EMBEDDING)),
        np.zeros(FILTERS),
        np.log([(n_positive + 0.5) / (len(labels) - n_positive + 0.5)]),
    )
    network = ByteNetwork(*(param.astype(np.float32) for param in initial_params))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1) if 0 < n_positive < len(labels) else ():
        batch = rng.integers(len(labels), size=_BATCH_TEXTS)
        dropout_mask = (rng.random((_BATCH_TEXTS, FILTERS)) >= _DROPOUT) / (
            1 - _DROPOUT
        )
        grads = network.gradient(
            texts.take(batch), labels[batch], label_noise, dropout_mask
        )
        lr = _LEARNING_RATE * (1 - (step - 1) / steps)
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param *= 1 if param is network.bias else 1 - lr * _WEIGHT_DECAY
            param -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
            )
    return network


def _chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into one or more overlapping, padded chunks. Return the chunks and per-text chunk offsets."""
    data, byte_offsets = text_bytes(texts)
    n_chunks = np.maximum(-(-np.diff(byte_offsets) // CHUNK_SIZE), 1)
    starts = lengths_to_offsets(n_chunks + 1)
    padded = np.full(starts[-1] * CHUNK_SIZE, _PADDING, np.int16)
    for start, text in zip(starts * CHUNK_SIZE, np.split(data, byte_offsets[1:-1])):
        padded[start : start + len(text)] = text
    padded[_is_repeat(padded.astype(np.uint8)) & (padded != _PADDING)] += _ECHO
    return sliding_window_view(padded, CHUNK_SIZE + WIDTH - 1)[
        concat_ranges(starts[:-1], n_chunks) * CHUNK_SIZE
    ], lengths_to_offsets(n_chunks)


def _is_repeat(data: np.ndarray) -> np.ndarray:
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(mix64(uint64_windows[:-8]) + uint64_windows[8:]).astype(np.uint32)
    is_repeat = np.zeros(len(data), bool)
    for lag in range(1, _REPEAT_LOOKBACK + 1):
        is_repeat[lag : len(hashes)] |= hashes[lag:] == hashes[:-lag]
    return is_repeat & (data != 0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
