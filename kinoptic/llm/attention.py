"""A small causal self-attention model over subword ids, run by each task on its partition of the corpus.

Each text is split into overlapping windows. The leading positions of a window only provide context
and the last ``stride`` are predicted, so every token is predicted exactly once.

The output layer reweights the unigram frequencies: ``P(id) ~ frequency[id] * exp(hidden . output[class[id]])``.
Ids in the same class share an output vector, so the exact softmax normalizer over the vocabulary needs
only one term per class. This makes it cheap enough to train on every token in a corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kinoptic.llm.text import RaggedArray, lengths_to_offsets

_LN_2 = np.float32(np.log(2))
_MAX_SCORE = 40 * _LN_2
_MOMENTUM = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-8


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions. The ``own_embeddings`` most frequent ids each get a dedicated input embedding."""

    width: int = 16
    window: int = 32
    stride: int = 24
    classes: int = 64
    own_embeddings: int = 2048
    batch_windows: int = 128

    def __post_init__(self):
        if not 0 < self.stride <= self.window or self.width % 2:
            raise ValueError(
                "stride must be between 1 and window, and width must be even"
            )


class WindowBatch(NamedTuple):
    """Embedding indices for each window, plus target classes and a non-padding mask for its predicted positions."""

    inputs: np.ndarray
    classes: np.ndarray
    real: np.ndarray


class AttentionModel:
    """One attention layer with learned relative position biases, on top of add-one smoothed ``id_counts``."""

    def __init__(
        self, id_counts: np.ndarray, shape: ModelConfig = ModelConfig(), seed: int = 0
    ):
        self.shape = shape
        frequencies = (id_counts + 1) / (id_counts + 1).sum()
        ids_by_frequency = np.argsort(-frequencies, kind="stable")
        ranks = np.argsort(ids_by_frequency)
        self._log_frequencies = np.log10(frequencies)
        self._class_of = _frequency_classes(
            frequencies[ids_by_frequency], shape.classes
        )[ranks]
        self._priors = np.bincount(self._class_of, frequencies, shape.classes).astype(
            np.float32
        )
        # Embedding row 0 is the padding before the start of a text. Rare ids share their class's row.
        embedding_rows = np.where(
            ranks < shape.own_embeddings, shape.classes + ranks, self._class_of
        )
        self._row_of = 1 + embedding_rows.astype(np.int32)
        self._distances = np.arange(shape.window - shape.stride, shape.window)[
            :, None
        ] - np.arange(shape.window)

        projection_dims = (shape.width, shape.width)
        n_embeddings = 1 + shape.classes + shape.own_embeddings
        self._shapes = [
            (n_embeddings, shape.width),
            projection_dims,
            projection_dims,
            (shape.window,),
            (shape.width, shape.classes),
        ]
        self._borders = lengths_to_offsets(
            [np.prod(dims) for dims in self._shapes]
        ).tolist()
        self.weights = (
            np.random.default_rng(seed)
            .normal(0, 0.2, self._borders[-1])
            .astype(np.float32)
        )
        *_, distance_bias, output = self._tensors(self.weights)
        distance_bias[:], output[:] = -np.log2(1 + np.arange(shape.window)), 0

    def token_scores(self, ids: RaggedArray) -> np.ndarray:
        """Return the log10 probability of each token, conditioned on the preceding tokens in its row."""
        windows = self.windows(ids)
        log_ratios = [np.zeros(0)]
        for batch in self._batches(windows, np.arange(len(windows.inputs))):
            log_ratios.append(self.log_tilts(self.weights, batch)[batch.real.ravel()])
        return self._log_frequencies[ids.values] + np.concatenate(log_ratios) / np.log(
            10
        )

    def descend(
        self, chunks: Iterable[RaggedArray], learning_rate: float, seed: int
    ) -> tuple[np.ndarray, int]:
        """Train for one epoch with Adam and return the updated weights and the token count."""
        # Copying the weights would keep the unpickled dtype object, which makes np.add.at many times slower.
        weights, gradient, first_moment, second_moment = np.zeros(
            (4, len(self.weights)), np.float32
        )
        weights[:], rng = self.weights, np.random.default_rng(seed)
        step = n_tokens = 0
        for ids in chunks:
            n_tokens += len(ids.values)
            windows = self.windows(ids)
            for batch in self._batches(windows, rng.permutation(len(windows.inputs))):
                step += 1
                self.log_tilts(weights, batch, gradient)
                # Moments are stored as decayed sums. Tiny constants keep them from going subnormal for unused rows.
                first_moment *= _MOMENTUM
                first_moment += gradient + 1e-20
                second_moment *= _SQUARE_DECAY
                second_moment += np.square(gradient) + _EPSILON**2
                correction1, correction2 = (
                    (1 - decay**step) / (1 - decay)
                    for decay in (_MOMENTUM, _SQUARE_DECAY)
                )
                weights -= (
                    learning_rate
                    * correction2**0.5
                    / correction1
                    * first_moment
                    / np.sqrt(second_moment)
                )
        return weights, n_tokens

    def windows(self, ids: RaggedArray) -> WindowBatch:
        """Split each row into sliding windows, padding both ends so that no window crosses a row boundary."""
        window = self.shape.window
        stride = self.shape.stride
        left_pad = window - stride + 1
        n_windows = -(-ids.lengths // stride)
        right_pad = n_windows * stride - ids.lengths
        run_lengths = np.column_stack(
            [np.full(len(ids), left_pad), ids.lengths, right_pad]
        ).ravel()
        token_mask = np.append(
            np.repeat(np.tile([False, True, False], len(ids)), run_lengths),
            np.zeros(window, bool),
        )
        inputs, classes = np.zeros((2, len(token_mask)), np.int32)
        inputs[token_mask], classes[token_mask] = (
            self._row_of[ids.values],
            self._class_of[ids.values],
        )
        starts = stride * np.arange(n_windows.sum()) + left_pad * np.repeat(
            np.arange(len(ids)), n_windows
        )
        targets = (
            sliding_window_view(values, stride)[starts + left_pad]
            for values in (classes, token_mask)
        )
        return WindowBatch(sliding_window_view(inputs, window)[starts], *targets)

    def log_tilts(
        self,
        weights: np.ndarray,
        batch: WindowBatch,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log ratio ``ln(P(id) / frequency[id])`` for each predicted position.

        If given, ``gradient`` is overwritten with the gradient of their negated sum over non-padding positions.
        """
        embedding, query_key, value, distance_bias, output = self._tensors(weights)
        width = self.shape.width
        window = self.shape.window
        stride = self.shape.stride

        def repeat_per_token(values: np.ndarray, size: int) -> np.ndarray:
            return values.repeat(size).reshape(-1, stride, size)

        keys = embedding.take(batch.inputs, axis=0)
        residual = np.ascontiguousarray(keys[:, -stride:])
        # Scores are base 2, but NumPy vectorizes exp on more processors than exp2.
        queries = residual @ (_LN_2 * query_key)
        keys_t = np.ascontiguousarray(keys.mT)
        attention = queries @ keys_t
        np.exp(attention.clip(-_MAX_SCORE, _MAX_SCORE, out=attention), out=attention)
        attention *= np.exp2(distance_bias)[self._distances] * (self._distances >= 0)
        inv_attention_sums = repeat_per_token(1 / _row_sums(attention), width)
        context = attention @ keys
        context *= inv_attention_sums
        hidden = context @ value
        np.tanh(np.add(hidden, residual, out=hidden), out=hidden)
        exp_logits = hidden @ (_LN_2 * output)
        np.exp(exp_logits, out=exp_logits)
        normalizers = exp_logits.reshape(-1, self.shape.classes) @ self._priors
        classes = batch.classes.ravel()
        target_indices = np.arange(0, exp_logits.size, self.shape.classes) + classes
        target_exp_logits = exp_logits.take(target_indices)
        log_ratios = np.log(target_exp_logits / normalizers)
        if gradient is None:
            return log_ratios

        d_embedding, d_query_key, d_value, d_distance_bias, d_output = self._tensors(
            gradient
        )
        exp_logits.put(
            target_indices, target_exp_logits - normalizers / self._priors.take(classes)
        )
        scale = repeat_per_token(_LN_2 * batch.real.ravel() / normalizers, width)
        d_residual = exp_logits @ (output * self._priors).T.copy()
        scaled_hidden = hidden * scale
        d_output[:] = _sum_outer_products(scaled_hidden, exp_logits) * self._priors
        scale -= np.multiply(scaled_hidden, hidden, out=scaled_hidden)
        d_residual *= scale
        d_value[:] = _sum_outer_products(context, d_residual)
        d_context = d_residual @ value.T.copy()
        d_context *= inv_attention_sums
        d_scores = d_context @ keys_t
        d_scores -= _row_sums(np.multiply(context, d_context, out=context)).reshape(
            -1, stride, 1
        )
        d_scores *= attention
        d_scores_by_position = np.ones(len(keys), weights.dtype) @ d_scores.reshape(
            len(keys), -1
        )
        d_distance_bias[:] = _LN_2 * np.bincount(
            self._distances.ravel() % window, d_scores_by_position, window
        )
        d_queries = d_scores @ keys
        d_query_key[:] = _LN_2 * _sum_outer_products(residual, d_queries)
        d_residual += d_queries @ (_LN_2 * query_key.T).copy()
        d_keys = attention.mT @ d_context
        d_keys += np.matmul(d_scores.mT, queries, out=keys)
        d_keys[:, -stride:] += d_residual
        _scatter_add_rows(d_embedding, batch.inputs, d_keys)
        return log_ratios

    def _tensors(self, flat_weights: np.ndarray) -> list[np.ndarray]:
        """Split flat weights into views: embedding, query-key product, value, distance bias and output."""
        spans = zip(self._borders, self._borders[1:], self._shapes)
        return [flat_weights[start:end].reshape(dims) for start, end, dims in spans]

    def _batches(
        self, windows: WindowBatch, order: np.ndarray
    ) -> Iterator[WindowBatch]:
        for start in range(0, len(order), self.shape.batch_windows):
            batch_indices = order[start : start + self.shape.batch_windows]
            yield WindowBatch(
                *(values.take(batch_indices, axis=0) for values in windows)
            )


def _row_sums(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1]) @ np.ones(
        values.shape[-1], values.dtype
    )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products over all tokens, in chunks small enough for BLAS to multiply without copying."""
    n_chunks = math.gcd(len(left), 8)
    left, right = (
        values.reshape(n_chunks, -1, values.shape[-1]) for values in (left, right)
    )
    return (left.mT @ right).sum(axis=0)


def _scatter_add_rows(
    out: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Overwrite ``out`` with ``values`` summed by row index. Viewing float pairs as complex halves the scatter."""
    complex_dtype = np.result_type(out, 1j)
    out = out.view(complex_dtype)
    out.fill(0)
    flat_indices = np.arange(out.size).reshape(out.shape).take(row_indices, axis=0)
    np.add.at(out.ravel(), flat_indices.ravel(), values.view(complex_dtype).ravel())


def _frequency_classes(sorted_freqs: np.ndarray, n_classes: int) -> np.ndarray:
    """Bucket descending frequencies into classes, each with at least one id and an equal share of the remaining mass."""
    cumulative = np.append(0, np.cumsum(sorted_freqs))
    classes = np.zeros(len(sorted_freqs), np.int32)
    start = 0
    for class_id in range(1, min(n_classes, len(sorted_freqs))):
        target_mass = (1 - cumulative[start]) / (n_classes - class_id + 1)
        start = min(
            max(
                start + 1,
                np.searchsorted(cumulative, cumulative[start] + target_mass) - 1,
            ),
            len(sorted_freqs) - 1,
        )
        classes[start:] = class_id
    return classes
