"""Forward and backward passes of a small byte-level CNN over full-length texts.

Each text is split into overlapping chunks. Each filter is convolved over a chunk's byte embeddings
and max-pooled, and a dense layer maps the results to the chunk's hidden activations. These are
max- and mean-pooled over all chunks to compute the text's log odds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from outreach.llm.arrays import lengths_to_offsets, unpack_column

# Padding token, following the 256 byte values. Used for texts shorter than one chunk.
_PADDING = 256
_SYMBOLS = _PADDING + 1
# Chunks per convolution batch, chosen so that their windows fit in the CPU cache.
_CONV_BATCH_CHUNKS = 16
_GRADIENT_CHUNKS = 4096


class LayerWeights(NamedTuple):
    """Per-layer views of a flat weight vector."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


@dataclass(frozen=True)
class ByteNetwork:
    """Network architecture. Weights are passed as one flat vector so that they can be averaged."""

    chunk_bytes: int = 256
    overlap: int = 16
    embedding_size: int = 8
    filter_bytes: int = 6
    n_filters: int = 32
    n_traits: int = 24

    def __post_init__(self) -> None:
        if not self.filter_bytes - 1 <= self.overlap < self.chunk_bytes:
            raise ValueError(
                "Chunks must overlap enough for every window to lie in one of them"
            )

    def random_weights(self, rng: np.random.Generator) -> np.ndarray:
        weights = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        net = self.layers(weights)
        fan_ins = 1, net.filters[0].size, self.n_filters, net.output.size
        for layer, fan_in in zip(
            (net.embedding, net.filters, net.dense, net.output), fan_ins
        ):
            layer[:] = rng.normal(0, fan_in**-0.5, layer.shape)
        # Max-pooled activations are always large, so a negative bias offsets their baseline.
        net.filter_bias[:] = -1
        return weights

    def layers(self, weights: np.ndarray) -> LayerWeights:
        shapes = self._shapes()
        parts = np.split(
            weights, lengths_to_offsets(list(map(math.prod, shapes)))[1:-1]
        )
        return LayerWeights(*map(np.reshape, parts, shapes))

    def chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into chunks, returning one token row per chunk and per-text chunk offsets.

        The last chunk is aligned to the end of its text. An empty text yields one chunk of padding.
        """
        data, offsets = unpack_column(texts)
        size = self.chunk_bytes
        stride = self.chunk_bytes - self.overlap
        chunk_counts = 1 + np.maximum(-((size - np.diff(offsets)) // stride), 0)
        chunk_offsets = lengths_to_offsets(chunk_counts)
        text_starts = np.repeat(offsets[:-1], chunk_counts)
        text_ends = np.repeat(offsets[1:], chunk_counts)
        chunk_indices = np.arange(chunk_offsets[-1]) - np.repeat(
            chunk_offsets[:-1], chunk_counts
        )
        starts = np.maximum(
            np.minimum(text_starts + chunk_indices * stride, text_ends - size),
            text_starts,
        )
        tokens = sliding_window_view(np.pad(data, (0, size)), size)[starts].astype(
            np.int16
        )
        tokens[np.arange(size) >= (text_ends - starts)[:, None]] = _PADDING
        return tokens, chunk_offsets

    def log_odds(self, weights: np.ndarray, texts: pa.Array) -> np.ndarray:
        net, (tokens, chunk_offsets) = self.layers(weights), self.chunks(texts)
        conv_max = np.concatenate(
            [batch.max(axis=2) for batch in _convolve(net, tokens)]
        )
        return _forward_head(net, conv_max, chunk_offsets)[-1]

    def gradient(
        self, weights: np.ndarray, texts: pa.Array, labels: np.ndarray
    ) -> np.ndarray:
        """Return the mean log loss gradient. Max pooling backpropagates only through its maxima."""
        net, (tokens, chunk_offsets) = self.layers(weights), self.chunks(texts)
        batch_maxima = [
            (batch.max(axis=2), batch.argmax(axis=2))
            for batch in _convolve(net, tokens)
        ]
        conv_max, conv_argmax = map(np.concatenate, zip(*batch_maxima))
        features, hidden, pooled, log_odds = _forward_head(net, conv_max, chunk_offsets)
        grad_logits = (probability(log_odds) - labels) / len(labels)

        chunk_counts = np.diff(chunk_offsets)
        text_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        is_max = hidden == pooled[0][text_idx]
        tie_counts = np.add.reduceat(is_max, chunk_offsets[:-1], dtype=np.int64)[
            text_idx
        ]
        hidden_weights = (
            net.output[0] * is_max / tie_counts
            + net.output[1] / chunk_counts[text_idx, None]
        )
        grad_hidden = grad_logits[text_idx, None] * hidden_weights * (hidden > 0)
        grad_conv = grad_hidden @ net.dense.T * (features > 0)
        grad_tokens = self._spread_over_symbols(grad_conv, tokens, conv_argmax)
        grads = LayerWeights(
            embedding=np.tensordot(grad_tokens, net.filters, ((0, 1), (0, 1))),
            filters=grad_tokens @ net.embedding,
            filter_bias=grad_conv.sum(axis=0),
            dense=features.T @ grad_hidden,
            dense_bias=grad_hidden.sum(axis=0),
            output=grad_logits @ pooled,
            output_bias=grad_logits.sum(keepdims=True),
        )
        return np.concatenate([grad.ravel() for grad in grads]).astype(weights.dtype)

    def _spread_over_symbols(
        self, grad_conv: np.ndarray, tokens: np.ndarray, conv_argmax: np.ndarray
    ) -> np.ndarray:
        """Scatter-add gradients by filter, position in the window, and token at that position."""
        shape = self.n_filters, self.filter_bytes, _SYMBOLS
        base_indices = _SYMBOLS * np.arange(self.n_filters * self.filter_bytes).reshape(
            shape[:2]
        )
        windows = sliding_window_view(tokens, self.filter_bytes, axis=1)
        totals = np.zeros(math.prod(shape))
        for start in range(0, len(tokens), _GRADIENT_CHUNKS):
            rows = np.arange(start, min(start + _GRADIENT_CHUNKS, len(tokens)))
            flat_indices = base_indices + windows[rows[:, None], conv_argmax[rows]]
            grads = np.repeat(grad_conv[rows], self.filter_bytes)
            totals += np.bincount(flat_indices.ravel(), grads, len(totals))
        return totals.reshape(shape)

    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (_SYMBOLS, self.embedding_size),
            (self.n_filters, self.filter_bytes, self.embedding_size),
            (self.n_filters,),
            (self.n_filters, self.n_traits),
            (self.n_traits,),
            (2, self.n_traits),
            (1,),
        ]


def probability(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _convolve(net: LayerWeights, tokens: np.ndarray) -> Iterator[np.ndarray]:
    """Yield convolution outputs of shape (chunk, filter, position) in small batches of chunks."""
    filters = net.filters.reshape(len(net.filters), -1)
    embedding_size = net.embedding.shape[1]
    for start in range(0, len(tokens), _CONV_BATCH_CHUNKS):
        batch = tokens[start : start + _CONV_BATCH_CHUNKS]
        embedded = net.embedding.take(batch, axis=0).reshape(len(batch), -1)
        windows = sliding_window_view(embedded, filters.shape[1], axis=1)[
            :, ::embedding_size
        ]
        yield filters @ windows.copy().transpose(0, 2, 1)


def _forward_head(
    net: LayerWeights, conv_max: np.ndarray, chunk_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return per-chunk features and hidden activations, and per-text max/mean pools and logits."""
    features = np.maximum(conv_max + net.filter_bias, 0).astype(np.float64)
    hidden = np.maximum(features @ net.dense + net.dense_bias, 0)
    means = (
        np.add.reduceat(hidden, chunk_offsets[:-1]) / np.diff(chunk_offsets)[:, None]
    )
    pooled = np.stack([np.maximum.reduceat(hidden, chunk_offsets[:-1]), means])
    return (
        features,
        hidden,
        pooled,
        np.einsum("ptk,pk->t", pooled, net.output) + net.output_bias,
    )
