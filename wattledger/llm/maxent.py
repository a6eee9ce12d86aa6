"""Numerical routines for a hashed maximum-entropy model with a class-factored softmax.

An outcome's class is ``outcome // BRANCHING_FACTOR``, its member index is
``outcome % BRANCHING_FACTOR``, and its probability is ``P(class) * P(member | class)``. Additional
softmax levels distinguish the tokens within an outcome. At each level, every context feature hashes
to a row of ``BRANCHING_FACTOR`` weights, which is added to the log prior (Mikolov et al., 2011).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np

from wattledger.llm import arrays

BRANCHING_FACTOR = 32
NUM_OUTCOMES = BRANCHING_FACTOR * BRANCHING_FACTOR
# Token lags for each feature: a bigram, a trigram and two skip bigrams.
FEATURES = ((1,), (1, 2), (2,), (3,))

_BATCH_SIZE = 4096
# Scoring does not update weights, so this batch size only affects performance.
_SCORING_BATCH_SIZE = 16384
# Weights gathered per tile, sized so that they are still in the CPU cache when added.
_TILE_SIZE = 32768
# Nodes with at most this many branches read only this many weights per row.
_NARROW_WIDTH = 8
_PRIOR_VISITS = 4
_UINT16_VISIT_LIMIT = np.iinfo(np.uint16).max - 2 * _BATCH_SIZE
# Multiplying by these is much faster than NumPy's sum and cumsum over short rows.
_SUM_VECTOR = np.ones(BRANCHING_FACTOR, np.float32)
_CUMSUM_MATRIX = np.triu(np.ones((BRANCHING_FACTOR, BRANCHING_FACTOR), np.float32))


def hash_contexts(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each token's preceding context, one row per feature, without crossing text boundaries."""

    def shift(values: np.ndarray, lag: int) -> np.ndarray:
        shifted = np.roll(values, lag)
        pad_positions = offsets[:-1, None] + np.arange(lag)
        shifted[pad_positions[pad_positions < len(values)]] = 0
        return shifted

    nonzero_ids = (token_ids + 1).astype(np.uint64)
    token_hashes = arrays.mix64(nonzero_ids)
    hashes = np.empty((len(FEATURES), len(token_ids)), np.uint32)
    for feature, (first_lag, *other_lags) in enumerate(FEATURES):
        values = shift(token_hashes, first_lag)
        for lag in other_lags:
            values = arrays.mix64(values + shift(nonzero_ids, lag))
        hashes[feature] = values
    return hashes


def aligned(values: np.ndarray) -> np.ndarray:
    """Return a copy aligned so that rows of ``BRANCHING_FACTOR`` values span the fewest cache lines."""
    # An unpickled array has its own dtype instance, which makes add.at twenty times slower.
    buffer = np.empty(values.size + BRANCHING_FACTOR, values.dtype.type)
    offset = -buffer.ctypes.data // buffer.itemsize % BRANCHING_FACTOR
    copy = buffer[offset : offset + values.size].reshape(values.shape)
    copy[:] = values
    return copy


@dataclass(frozen=True)
class SoftmaxLevel:
    """One level of the hierarchical softmax, with up to ``BRANCHING_FACTOR`` branches per node.

    Attributes:
        tokens, nodes, taken: The position, node and target branch of each token at this level.
        names, mass: Each node's unique ID and the prior mass of its branches.
    """

    tokens: np.ndarray
    nodes: np.ndarray
    taken: np.ndarray
    names: np.ndarray
    mass: np.ndarray


class _NodeMetadata:
    """Precomputed node hash keys and log priors, shared by all batches of a softmax level."""

    def __init__(self, level: SoftmaxLevel) -> None:
        keys = arrays.mix64(level.names.astype(np.uint64)) >> np.uint64(32)
        self.keys = keys.astype(np.uint32)
        priors = (level.mass / level.mass.sum(axis=1, keepdims=True)).astype(np.float32)
        self._is_wide = priors[:, _NARROW_WIDTH:].any(axis=1)
        with np.errstate(divide="ignore"):
            log_priors = np.log(priors)
        self._log_priors = log_priors, log_priors[:, :_NARROW_WIDTH].copy()

    def by_width(self, nodes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of the wide, then the narrow ``nodes``, with log priors of that width."""
        is_wide = self._is_wide.take(nodes)
        for mask, log_priors in zip((is_wide, ~is_wide), self._log_priors):
            if len(indices := np.flatnonzero(mask)):
                yield indices, log_priors


class VisitCounts:
    """Per-weight update counts. Most fit in a uint16, so each row occupies one cache line."""

    def __init__(self, size: int) -> None:
        self._short = aligned(np.broadcast_to(np.uint16(_PRIOR_VISITS), size))
        self._beyond = np.zeros(size, np.float32)

    def add(self, weight_indices: np.ndarray) -> np.ndarray:
        """Record up to ``2 * _BATCH_SIZE`` updates and return the new count at each index."""
        np.add.at(self._short, weight_indices, np.uint16(1))
        totals = self._short.take(weight_indices, mode="wrap").astype(np.float32)
        if totals.max(initial=0) > _UINT16_VISIT_LIMIT:
            over_limit = np.flatnonzero(totals > _UINT16_VISIT_LIMIT)
            overflow_indices = weight_indices[over_limit]
            totals[over_limit] += self._beyond[overflow_indices]
            self._short[overflow_indices], self._beyond[overflow_indices] = (
                _UINT16_VISIT_LIMIT,
                totals[over_limit] - _UINT16_VISIT_LIMIT,
            )
        return totals


@dataclass
class MaxEnt:
    """A hashed maximum-entropy model that reduces to ``prior`` when all weights are zero.

    Every feature has the same power-of-two number of rows in ``weights``. Random row access
    dominates the runtime, so ``weights`` should be :func:`aligned`.
    """

    prior: np.ndarray
    weights: np.ndarray

    def __setstate__(self, state: dict[str, np.ndarray]) -> None:
        """Align the weights once, when the model is unpickled on a worker."""
        vars(self).update(state, weights=aligned(state["weights"]))

    @cached_property
    def _visits(self) -> VisitCounts:
        return VisitCounts(self.weights.size)

    @cached_property
    def _logit_rooms(self) -> dict[int, np.ndarray]:
        shapes = [
            (max(_BATCH_SIZE, _SCORING_BATCH_SIZE), width)
            for width in (BRANCHING_FACTOR, _NARROW_WIDTH)
        ]
        return {shape[1]: aligned(np.zeros(shape, np.float32)) for shape in shapes}

    @cached_property
    def _tile_room(self) -> np.ndarray:
        return aligned(np.zeros(_TILE_SIZE, np.float32))

    def log_probabilities(
        self,
        context: np.ndarray,
        outcomes: np.ndarray,
        extra_levels: Iterable[SoftmaxLevel] = (),
    ) -> np.ndarray:
        """Return each token's log probability. Any order works, but grouping by node is fastest."""
        context = np.ascontiguousarray(context.T)
        result = np.zeros(len(outcomes))
        for level in chain(self._choices(outcomes), extra_levels):
            metadata = _NodeMetadata(level)
            for indices, log_priors in metadata.by_width(level.nodes):
                width = log_priors.shape[1]
                for batch in np.split(
                    indices,
                    range(_SCORING_BATCH_SIZE, len(indices), _SCORING_BATCH_SIZE),
                ):
                    positions = level.tokens[batch]
                    nodes = level.nodes[batch]
                    logits = self._prior_logits(log_priors, nodes)
                    for rows in self._rows(
                        context.take(positions, axis=0), metadata.keys.take(nodes)
                    ):
                        self._add_weights(rows, logits)
                    exp_logits = _clipped_exp(logits)
                    target_mass = exp_logits.take(
                        np.arange(0, exp_logits.size, width) + level.taken[batch]
                    )
                    np.add.at(
                        result,
                        positions,
                        np.log(target_mass / (exp_logits @ _SUM_VECTOR[:width])).astype(
                            float
                        ),
                    )
        return result

    def train(
        self,
        context: np.ndarray,
        outcomes: np.ndarray,
        extra_levels: Iterable[SoftmaxLevel] = (),
    ) -> None:
        """Run one epoch of stochastic gradient ascent, in mini-batches strided across the input.

        The gradient is the observed branch minus its expectation. A single softmax sample is an
        unbiased estimate of the expectation, so each token updates only two weights per row.
        """
        rng = np.random.default_rng(int(outcomes.sum()))
        pending_updates = np.empty((len(context), 0), int)
        context = np.ascontiguousarray(context.T)
        for level in chain(self._choices(outcomes), extra_levels):
            metadata, num_batches = _NodeMetadata(level), -(
                -len(level.tokens) // _BATCH_SIZE
            )
            columns = level.tokens, level.nodes, level.taken
            for batch_idx in range(num_batches):
                batch = [column[batch_idx::num_batches].copy() for column in columns]
                pending_updates = self._step(
                    context, metadata, *batch, rng, pending_updates
                )
        for weight_indices in pending_updates:
            self._ascend(weight_indices)

    def _choices(self, outcomes: np.ndarray) -> Iterator[SoftmaxLevel]:
        """Yield the class level of the softmax, then the member level."""
        positions = np.arange(len(outcomes), dtype=np.int32)
        prior_by_class = self.prior.reshape(BRANCHING_FACTOR, BRANCHING_FACTOR)
        classes, members = np.divmod(outcomes.astype(np.uint16), BRANCHING_FACTOR)
        root = np.zeros_like(classes)
        yield SoftmaxLevel(
            positions,
            root,
            classes,
            np.array([BRANCHING_FACTOR]),
            prior_by_class.sum(axis=1)[None],
        )
        yield SoftmaxLevel(
            positions, classes, members, np.arange(BRANCHING_FACTOR), prior_by_class
        )

    def _step(
        self,
        context: np.ndarray,
        metadata: _NodeMetadata,
        positions: np.ndarray,
        nodes: np.ndarray,
        targets: np.ndarray,
        rng: np.random.Generator,
        pending_updates: np.ndarray,
    ) -> np.ndarray:
        """Apply the previous batch's updates and return this batch's weight indices per feature.

        Features share no weights, so each is updated just before it is read, for cache locality.
        """
        group_indices, log_priors = zip(*metadata.by_width(nodes))
        logits = [
            self._prior_logits(log_prior, nodes[indices])
            for indices, log_prior in zip(group_indices, log_priors)
        ]
        order = np.concatenate(group_indices)
        group_slices = (
            slice(len(group_indices[0])),
            slice(len(group_indices[0]), None),
        )
        rows = self._rows(
            context.take(positions[order], axis=0), metadata.keys.take(nodes[order])
        )
        for weight_indices, feature_rows in zip(pending_updates, rows):
            self._ascend(weight_indices)
            for group_slice, group_logits in zip(group_slices, logits):
                self._add_weights(feature_rows[group_slice], group_logits)
        uniform_draws = rng.random(len(targets), np.float32)
        samples = [
            _sample_branches(_clipped_exp(group_logits), uniform_draws[indices])
            for indices, group_logits in zip(group_indices, logits)
        ]
        branches = (
            np.concatenate([targets[order], *samples]).astype(np.uint32).reshape(2, -1)
        )
        return (rows[:, None] * BRANCHING_FACTOR + branches).reshape(len(rows), -1)

    def _prior_logits(self, log_priors: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Gather log priors for ``nodes`` into a buffer valid until the next call of the same width."""
        buffer = self._logit_rooms[log_priors.shape[1]]
        return log_priors.take(nodes, axis=0, out=buffer[: len(nodes)], mode="wrap")

    def _rows(self, context: np.ndarray, node_keys: np.ndarray) -> np.ndarray:
        """Map each token's context hashes to one weight row index per feature."""
        rows_per_feature = len(self.weights) // context.shape[1]
        hashed = context.T.copy()
        hashed ^= node_keys
        hashed *= np.uint32(2654435761)
        hashed >>= 33 - rows_per_feature.bit_length()
        hashed += np.arange(0, len(self.weights), rows_per_feature, np.uint32)[:, None]
        return hashed

    def _add_weights(self, rows: np.ndarray, logits: np.ndarray) -> None:
        """Add the weights at ``rows`` to ``logits`` in place, truncated to the width of ``logits``."""
        width = logits.shape[1]
        segments = self.weights.reshape(-1, width)
        segment_indices = rows * np.int64(BRANCHING_FACTOR // width)
        buffer = self._tile_room.reshape(-1, width)
        for start in range(0, len(rows), len(buffer)):
            tile_indices = segment_indices[start : start + len(buffer)]
            tile_logits = logits[start : start + len(buffer)]
            # Indices are always in bounds; "wrap" avoids the buffer copy of NumPy's default mode.
            tile_logits += segments.take(
                tile_indices, axis=0, out=buffer[: len(tile_indices)], mode="wrap"
            )

    def _ascend(self, weight_indices: np.ndarray) -> None:
        """Increase the target weights (first half of ``weight_indices``) and decrease the sampled ones.

        Each weight's step size decays with its update count, which estimates the curvature.
        """
        weight_indices = weight_indices.astype(int)
        steps = 1 / self._visits.add(weight_indices)
        steps[len(weight_indices) // 2 :] *= -1
        np.add.at(self.weights.reshape(-1), weight_indices, steps)


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits.clip(-40, 40, out=logits), out=logits)


def _sample_branches(exp_logits: np.ndarray, uniform_draws: np.ndarray) -> np.ndarray:
    """Sample one branch per row of ``exp_logits`` by inverse CDF, given uniform draws in [0, 1)."""
    width = exp_logits.shape[1]
    cumulative_mass = exp_logits @ _CUMSUM_MATRIX[:width, :width]
    below_threshold = (
        cumulative_mass < (cumulative_mass[:, -1] * uniform_draws)[:, None]
    )
    return np.bitwise_count(np.packbits(below_threshold).view(f"u{width // 8}"))
