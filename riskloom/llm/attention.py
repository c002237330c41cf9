"""A small causal self-attention language model in NumPy, run locally by each task on its own texts.

A single attention head with a learned relative position bias combines the embeddings of earlier tokens, and a residual
feed-forward layer maps that context and the current token to a prediction. With one head, the key projection can be
merged into the query projection and the value projection into the feed-forward layer, so neither is stored. The next
token is predicted with a class-based softmax (Goodman, 2001): first its frequency class, then the token within that
class. The cost is roughly the square root of the vocabulary size, and the distribution is still exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskloom.llm.words import concat_aranges, is_run_start, sizes_to_offsets

_BITS_PER_NAT = 1 / math.log(2)
_MAX_BITS = 57
_SCORING_BATCH_WINDOWS = 512
# Block sizes for multi-pass operations, chosen so that the working set stays in the CPU cache.
_CACHE_BLOCK_WINDOWS = 64
_CACHE_BLOCK_WEIGHTS = 2**14
# Above this size BLAS copies the operands first, which for thin matrices takes longer than the multiplication.
_SMALL_MATMUL_THRESHOLD = 10**6


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters. Each window predicts ``stride`` tokens, with ``overlap`` extra tokens of left context."""

    width: int = 12
    inner_width: int = 16
    stride: int = 16
    overlap: int = 8
    classes: int = 20
    batch_windows: int = 256
    learning_rate: float = 0.04
    seed: int = 0


class AttentionModel:
    """Language model over token ids ``0`` to ``len(counts) - 1``. The last id is both the BOS and the EOS token.

    ``counts`` holds the token frequencies in the training data. Unseen tokens share one vocabulary entry and split its
    probability. All weights are stored in the flat ``parameters`` vector, initialised to the unigram model of ``counts``.
    """

    def __init__(
        self, counts: np.ndarray, settings: ModelSettings = ModelSettings()
    ) -> None:
        self.settings = settings
        seen_tokens = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        self.unseen_entry = len(seen_tokens)
        self.unseen_tokens = len(counts) - len(seen_tokens)
        self.entry_of = np.full(len(counts), self.unseen_entry, np.int32)
        self.entry_of[seen_tokens] = np.arange(len(seen_tokens))
        probs = np.append(counts[seen_tokens], [1.0] * (self.unseen_tokens > 0))
        probs /= probs.sum()

        # Binning by equal sums of square-root frequency minimises the expected size of the class to evaluate.
        sqrt_probs = np.sqrt(probs)
        is_class_start = is_run_start(
            (
                settings.classes
                * (np.cumsum(sqrt_probs) - sqrt_probs)
                / sqrt_probs.sum()
            ).astype(int)
        )
        self.class_of = (np.cumsum(is_class_start) - 1).astype(np.int16)
        self.class_bounds = np.append(np.flatnonzero(is_class_start), len(probs))
        class_probs = np.bincount(self.class_of, probs)

        width = settings.width
        inner_width = settings.inner_width
        self.shapes = {
            "embedding": (len(probs), width),
            "query": (width, width),
            "distance": (settings.overlap + settings.stride,),
            "from_token": (width, inner_width),
            "from_context": (width, inner_width),
            "to_state": (inner_width, width),
            "classes": (len(class_probs), width + 1),
            "entries": (len(probs), width + 1),
        }
        cells_per_entry = width if width % 2 else width // 2
        self.embedding_cells = np.arange(len(probs) * cells_per_entry).reshape(
            len(probs), -1
        )
        positions = np.arange(settings.overlap + settings.stride)
        self.distance = positions[settings.overlap :, None] - positions
        self.is_target = np.tri(settings.stride + 1, settings.stride, -1, bool)
        self.parameters = np.zeros(
            sum(map(math.prod, self.shapes.values())), np.float32
        )
        weights = self.named(self.parameters)
        rng = np.random.default_rng(settings.seed)
        for name in ("embedding", "query", "from_token", "from_context", "to_state"):
            weights[name][:] = rng.normal(0, width**-0.5, self.shapes[name])
        weights["distance"][:] = -np.log1p(np.arange(len(weights["distance"])) ** 2)
        weights["classes"][:, -1] = np.log(class_probs)
        weights["entries"][:, -1] = np.log(probs / class_probs[self.class_of])

    def named(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat parameter or gradient vector into views keyed by weight name."""
        chunks = np.split(
            vector, np.cumsum([math.prod(shape) for shape in self.shapes.values()])[:-1]
        )
        return {
            name: chunk.reshape(shape)
            for (name, shape), chunk in zip(self.shapes.items(), chunks)
        }

    def windows(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return overlapping windows of vocabulary entries and the number of targets in each.

        Every token is a target exactly once. Each text is left-padded with EOS tokens, so context never crosses texts.
        """
        stride = self.settings.stride
        pad_len = self.settings.overlap + 1
        lengths = np.diff(offsets)
        counts = -(-lengths // stride)
        padded = np.insert(
            self.entry_of[tokens], np.repeat(offsets[:-1], pad_len), self.entry_of[-1]
        )
        padded = np.append(padded, np.zeros(pad_len + stride, np.int32))
        positions = stride * concat_aranges(counts)
        starts = np.repeat(sizes_to_offsets(lengths + pad_len)[:-1], counts) + positions
        return sliding_window_view(padded, pad_len + stride)[starts], np.minimum(
            np.repeat(lengths, counts) - positions, stride
        )

    def token_scores(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each token given the preceding tokens."""
        windows, target_counts = self.windows(tokens, offsets)
        weights = self.named(self.parameters)
        batch_size = _SCORING_BATCH_WINDOWS
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(windows), batch_size)
        )
        scores = np.concatenate(
            [
                [],
                *(
                    self.evaluate(weights, windows[batch], target_counts[batch])
                    for batch in batches
                ),
            ]
        )
        scores[self.entry_of[tokens] == self.unseen_entry] -= math.log(
            self.unseen_tokens or 1
        )
        return scores

    def evaluate(
        self,
        weights: dict[str, np.ndarray],
        windows: np.ndarray,
        target_counts: np.ndarray,
        gradients: dict[str, np.ndarray] | None = None,
    ) -> np.ndarray:
        """Return the log probabilities of a batch's targets.

        If given, ``gradients`` must be zeroed and is filled with the gradients of the total negative log likelihood.
        """
        width = self.settings.width
        overlap = self.settings.overlap
        stride = self.settings.stride
        distance = self.distance
        causal_mask = distance >= 0
        position_weights = (
            _exp2_inplace(weights["distance"][distance] * _BITS_PER_NAT) * causal_mask
        )
        target_rows = np.flatnonzero(self.is_target.take(target_counts, axis=0))
        entries = windows[:, overlap + 1 :].take(target_rows)
        if gradients is None:
            blocks = (
                windows[start : start + _CACHE_BLOCK_WINDOWS]
                for start in range(0, len(windows), _CACHE_BLOCK_WINDOWS)
            )
            state = np.concatenate(
                [self._attend(weights, position_weights, block)[0] for block in blocks]
            )
            return self._predict(weights, state, target_rows, entries, None)[0]

        state, inputs, keys, query_inputs, attention, scale, context, hidden = (
            self._attend(weights, position_weights, windows)
        )
        scores, d_state = self._predict(weights, state, target_rows, entries, gradients)
        queries = (query_inputs @ weights["query"]).reshape(-1, stride, width)
        transposed = {
            name: weights[name].T.copy()
            for name in ("to_state", "from_context", "from_token", "query")
        }
        gradients["to_state"][:] = hidden.T @ d_state
        d_hidden = d_state @ transposed["to_state"]
        d_hidden *= hidden > 0
        gradients["from_token"][:] = query_inputs.T @ d_hidden
        gradients["from_context"][:] = context.T @ d_hidden
        d_weighted_sum = d_hidden @ transposed["from_context"]
        d_weighted_sum *= scale
        d_logits = d_weighted_sum.reshape(queries.shape) @ keys
        d_logits -= _spread(
            np.einsum("ij,ij->i", d_weighted_sum, context), overlap + stride
        ).reshape(d_logits.shape)
        d_logits *= attention
        gradients["distance"][:] = np.bincount(
            distance[causal_mask], d_logits.sum(axis=0)[causal_mask]
        )
        d_queries = (d_logits @ inputs).reshape(-1, width)
        gradients["query"][:] = query_inputs.T @ d_queries
        d_state += d_hidden @ transposed["from_token"]
        d_state += d_queries @ transposed["query"]
        d_inputs = attention.transpose(0, 2, 1) @ d_weighted_sum.reshape(queries.shape)
        d_inputs += d_logits.transpose(0, 2, 1) @ queries
        d_inputs[:, overlap:] += d_state.reshape(queries.shape)
        cells = self.embedding_cells.take(windows[:, :-1], axis=0)
        # Scatter-add costs the same for any element size, so pack adjacent floats into one complex number.
        cell_dtype = (
            d_inputs.dtype if width % 2 else np.result_type(d_inputs, np.complex64)
        )
        np.add.at(
            gradients["embedding"].reshape(-1).view(cell_dtype),
            cells.ravel(),
            d_inputs.ravel().view(cell_dtype),
        )
        return scores

    def _attend(
        self,
        weights: dict[str, np.ndarray],
        position_weights: np.ndarray,
        windows: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Run the forward pass, returning each target's state and then the activations needed for backpropagation."""
        width = self.settings.width
        overlap = self.settings.overlap
        stride = self.settings.stride
        inputs = weights["embedding"].take(windows[:, :-1], axis=0)
        keys = np.ascontiguousarray(inputs.transpose(0, 2, 1))
        query_inputs = inputs[:, overlap:].reshape(-1, width)
        attention = _exp2_inplace(
            (query_inputs @ (weights["query"] * _BITS_PER_NAT)).reshape(
                -1, stride, width
            )
            @ keys
        )
        attention *= position_weights
        scale = _spread(
            1
            / (
                attention.reshape(len(query_inputs), -1)
                @ np.ones(overlap + stride, attention.dtype)
            ),
            width,
        )
        context = (attention @ inputs).reshape(-1, width)
        context *= scale
        hidden = query_inputs @ weights["from_token"]
        hidden += context @ weights["from_context"]
        hidden_by_window = hidden.reshape(len(windows), -1)
        np.maximum(
            hidden_by_window,
            np.zeros(hidden_by_window.shape[1], hidden.dtype),
            out=hidden_by_window,
        )
        state = hidden @ weights["to_state"]
        state += query_inputs
        return state, inputs, keys, query_inputs, attention, scale, context, hidden

    def _predict(
        self,
        weights: dict[str, np.ndarray],
        state: np.ndarray,
        target_rows: np.ndarray,
        entries: np.ndarray,
        gradients: dict[str, np.ndarray] | None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Score ``entries`` from ``state[target_rows]``. If ``gradients`` is given, also return the state gradient."""
        classes = self.class_of.take(entries)
        order = np.argsort(classes, kind="stable")
        rows = target_rows.take(order)
        entries = entries.take(order)
        classes = classes.take(order)
        features = np.empty((state.shape[1] + 1, len(rows)), state.dtype)
        features[:-1], features[-1] = state.take(rows, axis=0).T, 1
        features_base2 = np.multiply(
            features, _BITS_PER_NAT, out=features if gradients is None else None
        )

        single_group = [(slice(0, len(weights["classes"])), slice(0, len(rows)))]
        class_offsets = np.searchsorted(
            classes, np.arange(len(self.class_bounds), dtype=np.int16)
        )
        class_groups = list(zip(_slices(self.class_bounds), _slices(class_offsets)))
        grads = gradients or {}
        class_scores, d_class = _softmax(
            weights["classes"],
            features,
            features_base2,
            classes,
            single_group,
            grads.get("classes"),
        )
        entry_scores, d_entry = _softmax(
            weights["entries"],
            features,
            features_base2,
            entries,
            class_groups,
            grads.get("entries"),
        )
        scores = np.empty(len(rows), state.dtype)
        scores[order] = class_scores + entry_scores
        if gradients is None:
            return scores, None
        d_rows = np.zeros((len(rows) + 1, state.shape[1]), state.dtype)
        gather_indices = np.full(len(state), len(rows))
        d_class += d_entry
        np.matmul(
            d_class.T,
            np.eye(len(features), state.shape[1], dtype=state.dtype),
            out=d_rows[:-1],
        )
        gather_indices[rows] = np.arange(len(rows))
        return scores, d_rows.take(gather_indices, axis=0)


class Trainer:
    """Trains a private copy of a model's parameters with the Adam optimiser."""

    def __init__(self, model: AttentionModel) -> None:
        # An unpickled array has its own dtype instance, which would make ``np.add.at`` take a much slower path.
        self.model = model
        self.parameters = np.frombuffer(model.parameters.tobytes(), np.float32).copy()
        self.gradient, self.mean, self.square = np.zeros(
            (3, len(self.parameters)), np.float32
        )
        self.steps = self.tokens = 0

    def learn(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        """Train for one epoch on the given texts, visiting their windows in random order."""
        model, settings = self.model, self.model.settings
        windows, target_counts = model.windows(tokens, offsets)
        weights = model.named(self.parameters)
        gradients = model.named(self.gradient)
        order = np.random.default_rng([settings.seed, self.steps]).permutation(
            len(windows)
        )
        for batch in np.array_split(
            order, math.ceil(len(order) / settings.batch_windows)
        ):
            model.evaluate(weights, windows[batch], target_counts[batch], gradients)
            self._step()
        self.tokens += len(tokens)

    def _step(self) -> None:
        """Apply one Adam update and zero the gradient for the next batch."""
        self.steps += 1
        bias_correction = math.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        step_size = (
            self.model.settings.learning_rate
            * bias_correction
            / math.sqrt(1 + self.steps / 30)
        )
        # Using decayed sums instead of averages and reusing the gradient buffer halves the passes over the weights.
        # The small epsilon keeps the sums of inactive weights out of the subnormal range, where arithmetic is slow.
        for start in range(0, len(self.parameters), _CACHE_BLOCK_WEIGHTS):
            block = slice(start, start + _CACHE_BLOCK_WEIGHTS)
            buffer = self.gradient[block]
            mean = self.mean[block]
            square = self.square[block]
            parameters = self.parameters[block]
            buffer += 1e-12
            mean *= 0.9
            mean += buffer
            square *= 0.99
            square += np.square(buffer, out=buffer)
            np.add(np.sqrt(square, out=buffer), 0.1, out=buffer)
            np.divide(mean, buffer, out=buffer)
            buffer *= step_size
            parameters -= buffer
            buffer.fill(0)


def _slices(offsets: np.ndarray) -> list[slice]:
    return list(starmap(slice, pairwise(offsets.tolist())))


def _chunked_matmul(left: np.ndarray, right: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Compute ``left @ right``, in column chunks when ``left`` is small and ``right`` is wide."""
    chunk_size = _SMALL_MATMUL_THRESHOLD // left.size // 1024 * 1024
    if not 0 < chunk_size < right.shape[1]:
        return np.matmul(left, right, out=out)
    for start in range(0, right.shape[1], chunk_size):
        np.matmul(
            left,
            right[:, start : start + chunk_size],
            out=out[:, start : start + chunk_size],
        )
    return out


def _spread(values: np.ndarray, width: int) -> np.ndarray:
    """Repeat each value across a row of ``width`` columns. For short rows, a matmul is faster than broadcasting."""
    padded = np.zeros((len(values), 2), values.dtype)
    padded[:, 0] = values
    return padded @ np.ones((2, width), values.dtype)


def _exceeds_exponent_range(exponents: np.ndarray) -> bool:
    return exponents.max() > _MAX_BITS or exponents.min() < -_MAX_BITS


def _exp2_inplace(exponents: np.ndarray) -> np.ndarray:
    """Compute ``2 ** exponents`` in place, clipping the exponents to a safe range."""
    if _exceeds_exponent_range(exponents):
        exponents.clip(-_MAX_BITS, _MAX_BITS, out=exponents)
    return np.exp2(exponents, out=exponents)


def _softmax(
    weights: np.ndarray,
    features: np.ndarray,
    features_base2: np.ndarray,
    targets: np.ndarray,
    groups: Sequence[tuple[slice, slice]],
    d_weights: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each target's log probability within its group and, if ``d_weights`` is given, the feature gradient.

    The weight gradient is written to ``d_weights``. Each group pairs a slice of weight rows with a slice of feature
    columns, and ``features_base2`` holds the features scaled to give base-2 logits. All logits share one buffer, so
    only the matrix products run per group.
    """
    buffer = np.empty(
        sum(
            (rows.stop - rows.start) * (cols.stop - cols.start) for rows, cols in groups
        ),
        features_base2.dtype,
    )
    target_indices = targets.astype(np.intp)
    blocks = []
    start = 0
    for entries, tokens in groups:
        num_entries = entries.stop - entries.start
        num_tokens = tokens.stop - tokens.start
        block = buffer[start : start + num_entries * num_tokens].reshape(
            num_entries, num_tokens
        )
        indices = target_indices[tokens]
        blocks.append(
            (
                entries,
                tokens,
                _chunked_matmul(weights[entries], features_base2[:, tokens], block),
            )
        )
        indices *= num_tokens
        indices += start - tokens.start - entries.start * num_tokens
        start += num_entries * num_tokens
    if _exceeds_exponent_range(buffer):
        for _, _, block in blocks:
            np.maximum(block - block.max(axis=0), -2 * _MAX_BITS, out=block)
    np.exp2(buffer, out=buffer)

    totals = np.empty(len(targets), buffer.dtype)
    ones = np.ones(len(weights), buffer.dtype)
    for entries, tokens, block in blocks:
        ones[entries].dot(block, totals[tokens])
    target_indices += np.arange(len(targets))
    target_exps = buffer.take(target_indices)
    scale = 1 / totals
    if d_weights is None:
        return np.log(target_exps * scale), None
    buffer[target_indices] = target_exps - totals
    scaled_features = features * scale
    d_features = np.empty_like(features)
    for entries, tokens, block in blocks:
        np.matmul(block, scaled_features[:, tokens].T, out=d_weights[entries])
        _chunked_matmul(weights[entries].T, block, d_features[:, tokens])
    d_features *= scale
    return np.log(target_exps * scale), d_features
