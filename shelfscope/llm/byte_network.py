"""A small byte-level convolutional text classifier implemented in NumPy.

Each text is split into overlapping chunks. Each chunk's bytes are embedded, convolved with learned filters and
max-pooled. The mean and maximum of the pooled activations across all chunks feed a single logistic unit.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfscope.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges

CHUNK_BYTES = 256
OVERLAP_BYTES = 16
STRIDE = CHUNK_BYTES - OVERLAP_BYTES
FILTER_BYTES = 8
EMBEDDING_SIZE = 8
FILTERS = 32
# Pads texts shorter than one chunk. This byte never occurs in UTF-8.
PADDING = 0xFF
CHUNKS_IN_CACHE = 8
TEXTS_PER_STEP = 32
CHUNKS_PER_STEP = 4
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.02


def chunk_texts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping chunks and return the chunks (one per row) and the chunk count per text.

    The last chunk is aligned to the end of its text, so only texts shorter than one chunk are padded.
    """
    lengths = np.diff(offsets)
    counts = np.maximum(1, -((OVERLAP_BYTES - lengths) // STRIDE))
    text_ids = segment_ids(counts)
    starts = np.minimum(
        concat_ranges(0, counts) * STRIDE,
        np.maximum(lengths[text_ids] - CHUNK_BYTES, 0),
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[
        offsets[text_ids] + starts
    ]
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_ids, None]] = PADDING
    return chunks, counts


def _pool_chunks(pooled: np.ndarray, counts: np.ndarray) -> np.ndarray:
    starts = lengths_to_offsets(counts)[:-1]
    means = np.add.reduceat(pooled, starts, dtype=np.float64) / counts[:, None]
    return np.hstack([means, np.maximum.reduceat(pooled, starts)])


class ByteNetwork(NamedTuple):
    """Model weights (about 4,000 parameters). Gradients use the same structure."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, rng: np.random.Generator, log_odds: float = 0.0
    ) -> "ByteNetwork":
        """Initialize random embeddings and filters with zero output weights, so every text gets the same score."""
        fan_in = FILTER_BYTES * EMBEDDING_SIZE
        return cls(
            rng.normal(0, 0.5, (256, EMBEDDING_SIZE)).astype(np.float32),
            rng.normal(0, fan_in**-0.5, (fan_in, FILTERS)).astype(np.float32),
            np.zeros(FILTERS, np.float32),
            np.zeros(2 * FILTERS, np.float32),
            np.full(1, log_odds, np.float32),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output with shape (chunks, positions, filters)."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        inputs = np.ascontiguousarray(windows).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(len(chunks), -1, FILTERS)

    def _probabilities(self, features: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            0.5 * ((features * self.output).sum(axis=1) + self.output_bias)
        )

    def score(self, chunks: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each text, given the output of :func:`chunk_texts`."""
        starts = range(0, len(chunks), CHUNKS_IN_CACHE)
        maxima = np.concatenate(
            [
                self._responses(chunks[i : i + CHUNKS_IN_CACHE]).max(axis=1)
                for i in starts
            ]
        )
        return self._probabilities(
            _pool_chunks(np.maximum(maxima + self.filter_bias, 0), counts)
        )

    def gradients(
        self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "ByteNetwork":
        """Compute gradients of the mean log loss. They flow only through the windows selected by max pooling."""
        responses = self._responses(chunks)
        max_positions = responses.argmax(axis=1)
        pooled = np.maximum(
            np.take_along_axis(responses, max_positions[:, None], axis=1)[:, 0]
            + self.filter_bias,
            0,
        )
        features = _pool_chunks(pooled, counts)
        grad_logits = (self._probabilities(features) - labels) / len(labels)

        text_ids = segment_ids(counts)
        is_max = pooled == features[text_ids, FILTERS:]
        max_share = (
            is_max
            / np.add.reduceat(is_max, lengths_to_offsets(counts)[:-1], dtype=np.int64)[
                text_ids
            ]
        )
        pooled_weights = (
            self.output[:FILTERS] / counts[text_ids, None]
            + self.output[FILTERS:] * max_share
        )
        grad_responses = grad_logits[text_ids, None] * pooled_weights * (pooled > 0)

        windows = chunks[
            np.arange(len(chunks))[:, None, None],
            max_positions[:, :, None] + np.arange(FILTER_BYTES),
        ]
        inputs = self.embedding.take(windows, axis=0).reshape(len(chunks), FILTERS, -1)
        grad_inputs = (grad_responses[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        return ByteNetwork(
            np.stack(
                [np.bincount(windows.ravel(), column, 256) for column in grad_inputs.T],
                axis=1,
            ),
            np.einsum("cf,cfi->if", grad_responses, inputs),
            grad_responses.sum(axis=0),
            grad_logits @ features,
            grad_logits.sum(keepdims=True),
        )


def train(
    examples: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train a network on chunked texts using AdamW with linear learning rate decay.

    Each step samples a mini-batch of texts and a few chunks from each. If either class is missing, training is skipped
    and every text scores the smoothed fraction of positive labels, which is 0.5 when there are no examples.
    """
    rng = np.random.default_rng(seed)
    n_positive = int(labels.sum())
    network = ByteNetwork.untrained(
        rng, np.log((n_positive + 1) / (len(labels) - n_positive + 1))
    )
    if n_positive in (0, len(labels)):
        return network
    chunks = np.concatenate(examples)
    chunk_counts = np.array([len(example) for example in examples])
    offsets = lengths_to_offsets(chunk_counts)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        text_ids = rng.integers(len(labels), size=TEXTS_PER_STEP)
        batch_counts = np.minimum(chunk_counts[text_ids], CHUNKS_PER_STEP)
        chunk_text_ids = np.repeat(text_ids, batch_counts)
        batch = chunks[
            offsets[chunk_text_ids] + rng.integers(chunk_counts[chunk_text_ids])
        ]
        grads = network.gradients(batch, batch_counts, labels[text_ids])
        lr = LEARNING_RATE * (1 - (step - 1) / steps)
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            weights -= lr * (update + WEIGHT_DECAY * weights)
    return network
