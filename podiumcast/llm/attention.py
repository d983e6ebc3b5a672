"""A small causal self-attention language model in NumPy.

Each position attends to itself and earlier positions in its window, with a learned relative position
bias. Its embedding and attention output determine the weights of a mixture of ``components``, each of
which is a distribution over the whole vocabulary. This keeps the probabilities exactly normalised at a
per-token cost that is independent of the vocabulary size.

The attention weights are trained by gradient ascent, and the components by expectation-maximisation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from podiumcast.llm.arrays import lengths_to_offsets, concat_ranges

Weights = dict[str, np.ndarray]

_EXPONENT_LIMIT = 25
_SMOOTHING = 0.002


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions. A window of ``context`` tokens predicts its last ``stride``; the rest overlap the previous one."""

    width: int = 12
    components: int = 16
    context: int = 16
    stride: int = 12

    def __post_init__(self):
        if (
            min(self.width, self.components, self.stride) < 1
            or self.stride > self.context
        ):
            raise ValueError(
                "All sizes must be positive, and the stride at most the context."
            )


@dataclass(frozen=True)
class ContextWindows:
    """Rows of ``context`` + 1 tokens. The last ``stride`` are targets, of which the first ``live`` are not padding."""

    tokens: np.ndarray
    live: np.ndarray
    text_no: np.ndarray

    def batches(
        self, batch_size: int, order: np.ndarray | None = None
    ) -> Iterator["ContextWindows"]:
        for start in range(0, len(self.live), batch_size):
            rows = (
                slice(start, start + batch_size)
                if order is None
                else order[start : start + batch_size]
            )
            yield ContextWindows(self.tokens[rows], self.live[rows], self.text_no[rows])


def init_weights(shape: ModelShape, vocab_size: int, seed: int) -> Weights:
    """Initialise random weights, with one extra token id that marks the start and end of a text."""
    rng = np.random.default_rng(seed)
    weights = {
        "embedding": rng.normal(0, 0.3, (vocab_size + 1, shape.width)),
        "query_key": rng.normal(0, 0.1, (shape.width, shape.width)),
        "distance": np.zeros(shape.context),
        "own_output": rng.normal(0, 0.5, (shape.width, shape.components)),
        "value_output": rng.normal(0, 0.5, (shape.width, shape.components)),
        "bias": np.zeros(shape.components),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def estimate_emissions(counts: np.ndarray) -> np.ndarray:
    """Estimate smoothed emission probabilities, one column per component, from expected token counts."""
    smoothed = counts + _SMOOTHING
    return (smoothed / smoothed.sum(axis=0, dtype=np.float64)).astype(np.float32)


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum over the last axis with a matrix product, which is much faster than ``sum`` for a short axis."""
    width = matrix.shape[-1]
    return (matrix.reshape(-1, width) @ np.ones(width, matrix.dtype)).reshape(
        *matrix.shape[:-1], 1
    )


def _row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", left, right)[..., None]


def _fast_exp(scores: np.ndarray) -> np.ndarray:
    """Approximate ``exp`` of the clipped scores. May overwrite ``scores``.

    In single precision the scaled score is written into the bits of a float (Schraudolph, 1999). This is
    several times faster and accurate to 3% up to a constant factor, which cancels when rows are normalised.
    """
    if scores.max() > _EXPONENT_LIMIT or scores.min() < -_EXPONENT_LIMIT:
        scores.clip(-_EXPONENT_LIMIT, _EXPONENT_LIMIT, out=scores)
    if scores.dtype != np.float32:
        return np.exp(scores)
    scores *= np.float32(2**23 / np.log(2))
    bits = scores.astype(np.int32)
    bits += 127 << 23
    return bits.view(np.float32)


def _scatter_add_rows(indices: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum ``rows`` by index into ``size`` output rows. For even widths, column pairs are packed as complex numbers."""
    totals = np.zeros((size, rows.shape[-1]), rows.dtype)
    packed_dtype = np.result_type(rows, 1j) if rows.shape[-1] % 2 == 0 else rows.dtype
    flat = totals.view(packed_dtype).reshape(-1)
    np.add.at(
        flat,
        np.arange(len(flat)).reshape(size, -1).take(indices, axis=0).ravel(),
        rows.view(packed_dtype).ravel(),
    )
    return totals


def _unique_with_inverse(
    tokens: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique tokens and each input token's index into them."""
    flat = tokens.ravel()
    lookup = np.empty(vocab_size, np.int64)
    lookup[flat] = positions = np.arange(len(flat))
    unique_tokens = np.sort(flat.compress(lookup.take(flat) == positions))
    lookup[unique_tokens] = positions[: len(unique_tokens)]
    return unique_tokens, lookup.take(tokens)


class AttentionModel:
    def __init__(self, shape: ModelShape, weights: Weights, emissions: np.ndarray):
        self.shape = shape
        self.weights = weights
        self.emissions = emissions
        self.boundary = len(emissions) - 1
        distances = np.arange(shape.context - shape.stride, shape.context)[
            :, None
        ] - np.arange(shape.context)
        self._causal_mask = distances >= 0
        self._distances = np.maximum(distances, 0)
        self._live_masks = np.tri(shape.stride + 1, shape.stride, -1, emissions.dtype)

    def windows(self, token_ids: np.ndarray, lengths: np.ndarray) -> ContextWindows:
        """Split texts into overlapping windows that predict each token and end-of-text marker exactly once."""
        context = self.shape.context
        stride = self.shape.stride
        left_padding = context - stride + 1
        window_counts = lengths // stride + 1
        starts = lengths_to_offsets(left_padding + window_counts * stride)
        stream = np.full(starts[-1], self.boundary)
        stream[concat_ranges(starts[:-1] + left_padding, lengths)] = token_ids
        text_indices = np.repeat(np.arange(len(lengths)), window_counts)
        offsets = stride * concat_ranges(0, window_counts)
        tokens = sliding_window_view(stream, context + 1)[
            starts[text_indices] + offsets
        ]
        return ContextWindows(
            tokens,
            np.minimum(lengths[text_indices] + 1 - offsets, stride),
            text_indices,
        )

    def _token_tables(
        self, embedding: np.ndarray, emissions: np.ndarray
    ) -> SimpleNamespace:
        """Precompute position-independent values once per token instead of once per position."""
        queries = embedding @ self.weights["query_key"]
        token_logits = embedding @ self.weights["own_output"]
        token_logits += self.weights["bias"]
        return SimpleNamespace(
            embedding=embedding,
            queries=queries,
            own_logits=token_logits,
            emissions=emissions,
        )

    def _forward(self, windows: np.ndarray, tables: SimpleNamespace) -> SimpleNamespace:
        """Run the causal attention forward pass on one batch. ``windows`` holds row indices into ``tables``."""
        stride = self.shape.stride
        width = self.shape.width
        query_ids = windows[:, -stride - 1 : -1].ravel()
        target_ids = windows[:, -stride:].ravel()
        embedded = tables.embedding.take(windows[:, :-1], axis=0)
        queries = tables.queries.take(query_ids, axis=0).reshape(-1, stride, width)

        attention = _fast_exp(queries @ embedded.mT)
        attention *= (
            np.exp(self.weights["distance"])[self._distances] * self._causal_mask
        )
        attention *= 1 / _row_sums(attention)
        attn_output = (attention @ embedded).reshape(-1, width)

        logits = attn_output @ self.weights["value_output"]
        logits += tables.own_logits.take(query_ids, axis=0)
        mixture = _fast_exp(logits)
        emission_probs = tables.emissions.take(target_ids, axis=0)
        return SimpleNamespace(
            embedded=embedded,
            queries=queries,
            attention=attention,
            gathered=attn_output,
            mixture=mixture,
            emitted=emission_probs,
            mixture_total=_row_sums(mixture),
            joint_total=_row_dot_products(mixture, emission_probs),
        )

    def log_probabilities(
        self, windows: ContextWindows, batch_size: int = 256
    ) -> np.ndarray:
        """Return the natural log probability of each target token, or 0 for padding."""
        tables = self._token_tables(self.weights["embedding"], self.emissions)
        states = (
            self._forward(batch.tokens, tables) for batch in windows.batches(batch_size)
        )
        log_probs = np.concatenate(
            [np.log(state.joint_total / state.mixture_total) for state in states]
        )
        return log_probs.reshape(-1, self.shape.stride) * self._live_masks.take(
            windows.live, axis=0
        )

    def score(
        self, token_ids: np.ndarray, lengths: np.ndarray, batch_size: int
    ) -> np.ndarray:
        """Return the log10 probability of each text, including its end-of-text marker."""
        windows = self.windows(token_ids, lengths)
        window_log_probs = _row_sums(
            self.log_probabilities(windows, batch_size).astype(np.float64)
        )
        return np.bincount(windows.text_no, window_log_probs.ravel()) / np.log(10)

    def gradients(
        self, batch: ContextWindows, expected_counts: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the log-likelihood gradients and the token id of each row of the sparse embedding gradient.

        Also adds each component's responsibility for each target token to ``expected_counts`` in place.
        """
        weights = self.weights
        stride = self.shape.stride
        width = self.shape.width
        tokens, local_ids = _unique_with_inverse(batch.tokens, len(self.emissions))
        embedding = weights["embedding"].take(tokens, axis=0)
        query_ids = local_ids[:, -stride - 1 : -1]
        state = self._forward(
            local_ids,
            self._token_tables(embedding, self.emissions.take(tokens, axis=0)),
        )
        target_mask = self._live_masks.take(batch.live, axis=0).reshape(-1, 1)

        d_logits = state.emitted
        d_logits *= state.mixture
        d_logits *= target_mask / state.joint_total
        expected_counts[tokens] += _scatter_add_rows(
            local_ids[:, -stride:], d_logits, len(tokens)
        )
        state.mixture *= target_mask / state.mixture_total
        d_logits -= state.mixture
        d_token_logits = _scatter_add_rows(query_ids, d_logits, len(tokens))
        d_value_output = state.gathered.T @ d_logits

        d_attn_output = (d_logits @ weights["value_output"].T).reshape(
            -1, stride, width
        )
        d_scores = d_attn_output @ state.embedded.mT
        d_scores -= _row_dot_products(d_scores, state.attention)
        d_scores *= state.attention
        d_position_bias = np.ones(len(d_scores), d_scores.dtype) @ d_scores.reshape(
            len(d_scores), -1
        )
        d_queries = _scatter_add_rows(query_ids, d_scores @ state.embedded, len(tokens))
        d_embedded = d_scores.mT @ state.queries
        d_embedded += state.attention.mT @ d_attn_output

        d_embedding_via_tables = (
            d_queries @ weights["query_key"].T
            + d_token_logits @ weights["own_output"].T
        )
        return {
            "embedding": _scatter_add_rows(local_ids[:, :-1], d_embedded, len(tokens))
            + d_embedding_via_tables,
            "query_key": embedding.T @ d_queries,
            "distance": np.bincount(self._distances.ravel(), d_position_bias),
            "own_output": embedding.T @ d_token_logits,
            "value_output": d_value_output,
            "bias": _row_sums(d_token_logits.T).ravel(),
        }, tokens


class Trainer:
    """Trains a copy of a model's weights with RMSprop and accumulates ``expected_counts`` for its components."""

    def __init__(self, model: AttentionModel, learning_rate: float):
        weights = {name: values.copy() for name, values in model.weights.items()}
        self.model = AttentionModel(model.shape, weights, model.emissions)
        self.rate = learning_rate
        self.expected_counts = np.zeros(model.emissions.shape)
        self._mean_squares = {
            name: np.ones_like(values) for name, values in weights.items()
        }

    def step(self, batch: ContextWindows) -> None:
        gradients, tokens = self.model.gradients(batch, self.expected_counts)
        embedding = self.model.weights["embedding"]
        mean_squares = self._mean_squares["embedding"]
        rows = embedding.take(tokens, axis=0), mean_squares.take(tokens, axis=0)
        self._ascend(*rows, gradients.pop("embedding"))
        embedding[tokens], mean_squares[tokens] = rows
        for name, gradient in gradients.items():
            self._ascend(self.model.weights[name], self._mean_squares[name], gradient)

    def _ascend(
        self, weights: np.ndarray, mean_square: np.ndarray, gradient: np.ndarray
    ) -> None:
        mean_square += 0.05 * (gradient * gradient - mean_square)
        weights += self.rate * gradient / np.sqrt(mean_square + 1e-4)
