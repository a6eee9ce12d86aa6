"""Vocabulary token IDs and the hierarchical softmax path from each outcome to its tokens.

Each outcome has a contiguous ID range: one ID for unknown tokens, then its known tokens by
descending count. Counts can therefore be run-length encoded. The number of runs grows only with the
square root of the corpus size, and no task needs the vocabulary itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wattledger.llm import arrays
from wattledger.llm.maxent import NUM_OUTCOMES, BRANCHING_FACTOR, SoftmaxLevel


@dataclass(frozen=True)
class Lexicon:
    """Run-length encoded token counts, indexed by token ID.

    Attributes:
        starts, runs: The token ID offsets of the outcomes, and of the runs of equal counts.
        counts: The count shared by the tokens in each run.
        mass_before: The cumulative add-one smoothed count before each offset in ``runs``.
    """

    starts: np.ndarray
    runs: np.ndarray
    counts: np.ndarray
    mass_before: np.ndarray

    @classmethod
    def of(
        cls, outcomes: np.ndarray, counts: np.ndarray, run_lengths: np.ndarray
    ) -> Lexicon:
        """Build a lexicon from the number of distinct tokens per (outcome, count) pair."""
        outcomes = np.append(np.arange(NUM_OUTCOMES), outcomes)
        counts = np.pad(counts, (NUM_OUTCOMES, 0))
        run_lengths = np.pad(run_lengths, (NUM_OUTCOMES, 0), constant_values=1)
        order = np.lexsort((-counts, counts > 0, outcomes))
        counts = counts[order]
        run_lengths = run_lengths[order]
        run_offsets = arrays.lengths_to_offsets(run_lengths)
        cumulative_mass = arrays.lengths_to_offsets(run_lengths * (counts + 1)).astype(
            float
        )
        return cls(
            run_offsets[np.append(counts == 0, True)],
            run_offsets,
            counts,
            cumulative_mass,
        )

    def outcome_mass(self) -> np.ndarray:
        return self._mass_between(self.starts)

    def outcomes_of(self, token_ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, token_ids, "right") - 1

    def counts_of(self, token_ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.runs, token_ids, "right") - 1]

    def choices(
        self, token_ids: np.ndarray, outcomes: np.ndarray
    ) -> Iterator[SoftmaxLevel]:
        """Yield one softmax level per digit needed to encode token ranks within their outcome."""
        unique_ids, inverse = arrays.unique_with_inverse(token_ids)
        id_outcomes = np.empty_like(unique_ids)
        id_outcomes[inverse] = outcomes
        starts = self.starts[id_outcomes]
        ends = self.starts[id_outcomes + 1]
        positions = np.arange(len(token_ids), dtype=np.int32)
        stride = 1
        while (is_active := ends - starts > stride).any():
            if not is_active.all():
                active_indices = np.flatnonzero(is_active[inverse])
                positions = positions[active_indices]
                inverse = (np.cumsum(is_active) - 1)[inverse[active_indices]]
                unique_ids = unique_ids[is_active]
                starts = starts[is_active]
                ends = ends[is_active]
            offset_in_node = (unique_ids - starts) % (stride * BRANCHING_FACTOR)
            is_new_node = np.diff(unique_ids - offset_in_node, prepend=-1) > 0
            node_starts = (unique_ids - offset_in_node)[is_new_node]
            nodes = np.cumsum(is_new_node, dtype=np.int32) - 1
            bounds = np.minimum(
                node_starts[:, None] + stride * np.arange(BRANCHING_FACTOR + 1),
                ends[is_new_node, None],
            )
            node_ids = arrays.mix64(node_starts.astype(np.uint64)) + np.uint64(
                stride * NUM_OUTCOMES
            )
            branches = (offset_in_node // stride).astype(np.uint8)
            yield SoftmaxLevel(
                positions,
                nodes[inverse],
                branches[inverse],
                node_ids,
                self._mass_between(bounds),
            )
            stride *= BRANCHING_FACTOR

    def _mass_between(self, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.interp(bounds, self.runs, self.mass_before))
