"""A small causal self-attention language model in NumPy: forward pass, backpropagation and optimiser.

One masked attention layer predicts the class of the next token, and the token's probability within that class is
estimated from counts (Goodman, 2001). This gives a normalized distribution over the vocabulary for the cost of a
small softmax. The default sizes are small enough to train on every token of a corpus without accelerators.

Each text is split into sliding windows of `context` token ids. A window predicts only its last `stride` tokens, so
every token is scored once and has at least `context - stride` + 1 ids of context.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

from windrun.llm.words import sizes_to_bounds, ragged_range

# Bound the logits for numerical stability. Subtracting each row's maximum instead is several times slower.
_LOGIT_BOUND = 32.0
# Keep batches small enough for their arrays to fit in the CPU cache.
_BATCH_TOKENS = 3072
# Windows per matrix multiplication in the output layer. BLAS is three times faster on matrices this small.
_GROUP_SIZE = 16
# If the output layer learns too slowly, the layers below it saturate and attention stops learning.
_OUTPUT_RATE_FACTOR = 10


class ModelShape(NamedTuple):
    """Model dimensions. The `embedded` most frequent ids get their own embedding; the rest share one per class."""

    context: int = 16
    stride: int = 12
    width: int = 8
    classes: int = 96
    embedded: int = 1024


class Layers(NamedTuple):
    """Per-layer weights or gradients, as views into one flat array."""

    embedding: np.ndarray
    position: np.ndarray
    query: np.ndarray
    value: np.ndarray
    output: np.ndarray


class Windows(NamedTuple):
    """Window i belongs to text `owners[i]`, starts at `padded[starts[i]]` and has `sizes[i]` non-padding targets."""

    padded: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray


class _ForwardPass(NamedTuple):
    """Intermediate results of the forward pass for one batch. `raised` holds the exponentiated class logits."""

    rows: np.ndarray
    inputs: np.ndarray
    keys: np.ndarray
    current: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attended: np.ndarray
    active: np.ndarray
    raised: np.ndarray
    totals: np.ndarray


@dataclass(frozen=True)
class Network:
    """Non-trainable model state: each token id's embedding row, class and within-class log probability.

    The logits adjust the class `priors`, which are estimated from token counts.
    """

    shape: ModelShape
    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    priors: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, shape: ModelShape) -> "Network":
        """Build a network by binning ids into classes by descending frequency. The last id is EOS and left padding."""
        order = np.argsort(-counts, kind="stable")
        ranks = np.argsort(order)
        mass = counts[order] ** 0.75
        bins = ((np.cumsum(mass) - mass) / max(mass.sum(), 1) * shape.classes).astype(
            np.int64
        )
        classes = np.unique(np.minimum(bins, shape.classes - 1), return_inverse=True)[
            1
        ][ranks]
        smoothed = counts + 0.1
        totals = np.bincount(classes, smoothed)
        rows = np.where(ranks < shape.embedded, ranks, shape.embedded + classes)
        priors = (totals / totals.sum()).astype(np.float32)
        return cls(
            shape._replace(classes=len(totals)),
            rows,
            classes,
            np.log(smoothed / totals[classes]),
            priors,
        )

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return random weights with a zeroed output layer, so the untrained model equals the unigram model."""
        weights = np.random.default_rng(seed).normal(
            0, self.shape.width**-0.5, sum(map(math.prod, self._sizes()))
        )
        self.layers(weights).output[:] = 0
        return weights.astype(np.float32)

    def layers(self, weights: np.ndarray) -> Layers:
        """Split a flat weight array into named per-layer views."""
        parts = np.split(
            weights, np.cumsum([math.prod(size) for size in self._sizes()])[:-1]
        )
        return Layers(*map(np.ndarray.reshape, parts, self._sizes()))

    def windows(self, ids: np.ndarray, bounds: np.ndarray) -> Windows:
        """Build sliding windows from the texts' concatenated token ids, appending EOS to each text."""
        context = self.shape.context
        stride = self.shape.stride
        lengths = np.diff(bounds)
        window_counts = lengths // stride + 1
        left_pad = context - stride + 1
        offsets = sizes_to_bounds(left_pad + window_counts * stride)
        padded = np.full(offsets[-1], len(self.rows) - 1, np.int32)
        padded[
            np.arange(len(ids))
            + np.repeat(offsets[:-1] + left_pad - bounds[:-1], lengths)
        ] = ids
        text_indices, window_indices = ragged_range(window_counts)
        sizes = np.minimum(lengths[text_indices] + 1 - window_indices * stride, stride)
        return Windows(
            padded, offsets[text_indices] + window_indices * stride, sizes, text_indices
        )

    def batches(
        self, windows: Windows, order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the window indices, input ids, target ids and non-padding target mask for each batch."""
        context, stride = self.shape[:2]
        if len(order):
            spans = np.lib.stride_tricks.sliding_window_view(
                windows.padded, context + 1
            )
            for indices in np.array_split(
                order, min(len(order), -(-len(order) * stride // _BATCH_TOKENS))
            ):
                starts, sizes = np.zeros(
                    (2, -(-len(indices) // _GROUP_SIZE) * _GROUP_SIZE), np.int64
                )
                starts[: len(indices)], sizes[: len(indices)] = (
                    windows.starts[indices],
                    windows.sizes[indices],
                )
                ids = spans[starts]
                yield indices, ids[:, :-1], ids[:, -stride:], np.arange(stride) < sizes[
                    :, None
                ]

    def log_probabilities(
        self, weights: np.ndarray, ids: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each text, including its EOS token."""
        layers = self.layers(weights)
        windows = self.windows(ids, bounds)
        window_log_probs = np.zeros(len(windows.starts))
        for indices, input_ids, targets, mask in self.batches(
            windows, np.arange(len(window_log_probs))
        ):
            state, (target_indices, priors) = self._forward(
                layers, input_ids
            ), self._target_classes(targets)
            class_log_probs = np.log(
                priors * state.raised.take(target_indices) / state.totals
            )
            token_log_probs = (
                class_log_probs.reshape(mask.shape) + self.log_shares.take(targets)
            ) * mask
            window_log_probs[indices] = token_log_probs[: len(indices)] @ np.ones(
                self.shape.stride
            )
        return np.bincount(windows.owners, window_log_probs, len(bounds) - 1)

    def train(
        self,
        weights: np.ndarray,
        ids: np.ndarray,
        bounds: np.ndarray,
        rate: float,
        seed: int,
        epochs: int = 1,
    ) -> None:
        """Train `weights` in place with Adam on shuffled windows, decaying the learning rate linearly to 10%."""
        windows = self.windows(ids, bounds)
        rng = np.random.default_rng(seed)
        order = np.concatenate(
            [rng.permutation(len(windows.starts)) for _ in range(epochs)]
        )
        gradient, first_moment, second_moment = np.zeros(
            (3, len(weights)), weights.dtype
        )
        layers = self.layers(weights)
        grads = self.layers(gradient)
        n_processed = 0
        learning_rates = np.full_like(weights, rate)
        self.layers(learning_rates).output[:] *= _OUTPUT_RATE_FACTOR
        for step, (indices, input_ids, targets, mask) in enumerate(
            self.batches(windows, order), 1
        ):
            self.differentiate(layers, grads, input_ids, targets, mask)
            # The epsilon terms keep the moments of unused rows from decaying into slow subnormal floats.
            first_moment += 0.1 * (gradient - first_moment + 1e-20)
            second_moment += 0.01 * (gradient * gradient - second_moment + 1e-16)
            step_scale = (
                (1 - 0.9 * n_processed / len(order))
                * math.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            weights -= (
                step_scale * learning_rates * first_moment / np.sqrt(second_moment)
            )
            np.clip(
                layers.output,
                -_LOGIT_BOUND / self.shape.width,
                _LOGIT_BOUND / self.shape.width,
                out=layers.output,
            )
            n_processed += len(indices)

    def differentiate(
        self,
        layers: Layers,
        grads: Layers,
        input_ids: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        """Write the gradient of the mean negative log-likelihood of the non-padding targets into `grads`."""
        state, (target_indices, priors) = self._forward(
            layers, input_ids
        ), self._target_classes(targets)
        # After this update, the logit gradient is `raised` times the class priors and the per-token scales. Those
        # factors are applied to the narrower arrays below instead of to `raised`.
        state.raised.ravel()[target_indices] -= state.totals / priors
        scales = (
            (mask.ravel() / (state.totals * int(mask.sum())))
            .repeat(self.shape.width)
            .reshape(state.active.shape)
        )
        group_grads = (
            self._grouped(state.active * scales).transpose(0, 2, 1) @ state.raised
        )
        grads.output[:] = (self.priors * group_grads.sum(axis=0)).T
        d_hidden = (state.raised @ (self.priors[:, None] * layers.output)).reshape(
            state.active.shape
        )
        d_hidden *= scales * (1 - state.active * state.active)
        grads.value[:] = state.attended.T @ d_hidden
        d_attended = (d_hidden @ layers.value.T.copy()).reshape(state.queries.shape)

        d_scores = d_attended @ state.keys
        d_scores *= state.attention
        d_scores -= state.attention * _row_sums(d_scores)
        d_queries = (d_scores @ state.inputs).reshape(d_hidden.shape)
        grads.query[:] = state.current.T @ d_queries
        d_inputs = state.attention.transpose(0, 2, 1) @ d_attended
        d_inputs += d_scores.transpose(0, 2, 1) @ state.queries
        d_inputs[:, -self.shape.stride :] += (
            d_hidden + d_queries @ layers.query.T.copy()
        ).reshape(d_attended.shape)

        grads.position[:] = d_inputs.sum(axis=0)
        embedding_indices = _flat_indices(*grads.embedding.shape).take(
            state.rows, axis=0
        )
        grads.embedding.ravel()[:] = np.bincount(
            embedding_indices.ravel(), d_inputs.ravel(), grads.embedding.size
        )

    def _forward(self, layers: Layers, input_ids: np.ndarray) -> _ForwardPass:
        """Run the forward pass for one batch.

        With one head, the key projection folds into the query projection, and values can be projected after attention.
        """
        context, stride, width = self.shape[:3]
        rows = self.rows.take(input_ids)
        inputs = layers.embedding.take(rows, axis=0)
        inputs += layers.position
        residual = inputs[:, -stride:].reshape(-1, width)
        queries = (residual @ layers.query).reshape(-1, stride, width)
        # BLAS multiplies such small matrices much faster if they are not transposed views.
        keys = inputs.transpose(0, 2, 1).copy()
        attention = queries @ keys
        np.exp(
            attention.clip(-_LOGIT_BOUND, _LOGIT_BOUND, out=attention), out=attention
        )
        attention *= _causal_mask(stride, context)
        attention /= _row_sums(attention)
        attended = (attention @ inputs).reshape(-1, width)
        hidden = np.tanh(residual + attended @ layers.value)
        logits = self._grouped(hidden) @ layers.output.T.copy()
        # This is the most expensive step. NumPy vectorises `exp` on AVX2 too, but `exp2` only on AVX-512.
        exp_logits = np.exp(logits, out=logits)
        normalizers = exp_logits.reshape(len(hidden), -1) @ self.priors
        return _ForwardPass(
            rows,
            inputs,
            keys,
            residual,
            queries,
            attention,
            attended,
            hidden,
            exp_logits,
            normalizers,
        )

    def _grouped(self, per_token: np.ndarray) -> np.ndarray:
        return per_token.reshape(-1, _GROUP_SIZE * self.shape.stride, self.shape.width)

    def _target_classes(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each target's class in the flattened `raised` array, and that class's prior."""
        classes = self.classes.take(targets).ravel()
        return np.arange(targets.size) * len(self.priors) + classes, self.priors.take(
            classes
        )

    def _sizes(self) -> list[tuple[int, int]]:
        context, _, width, classes, embedded = self.shape
        return [
            (rows, width)
            for rows in (embedded + classes, context, width, width, classes)
        ]


@cache
def _causal_mask(stride: int, context: int) -> np.ndarray:
    """Return a mask that lets each of a window's last `stride` positions attend to itself and earlier positions."""
    return np.tri(stride, context, context - stride, np.float32)


@cache
def _flat_indices(rows: int, columns: int) -> np.ndarray:
    return np.arange(rows * columns).reshape(rows, columns)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Return row sums in the input's shape via matmul and repeat, as NumPy reduces and broadcasts short rows slowly."""
    length = values.shape[-1]
    return (
        (values.reshape(-1, length) @ np.ones(length, values.dtype))
        .repeat(length)
        .reshape(values.shape)
    )
