"""Exact Jaccard similarity join within a single task, using set relations to skip work (Wang et al., 2017).

Tokens are sorted in one global order, so two similar sets must share a token in their prefixes (prefix filtering).

- Index-level skipping: each token's posting list is split into blocks by set size, each sorted by token position.
  A probe skips blocks that fail the size filter, and exits a block at the first entry that fails the position filter.
- Answer-level skipping: a set that is very similar to an already processed one reuses that set's overlap counts,
  adjusting them for the few differing tokens instead of recomputing them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from natalens.llm.arrays import (
    expand_segments,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)

# A set reuses another's overlap counts if their symmetric difference is at most this fraction of its size.
_DERIVED_DIFFERENCE = 0.25


@dataclass(frozen=True)
class Sets:
    """Token sets in ascending order of ``sizes``.

    Tokens unique to one set sort first in the global order and are omitted, so each set has only ``counts`` entries
    in ``tokens``. This task reports a pair only if the pair's first shared token is ``owned``.
    """

    sizes: np.ndarray
    counts: np.ndarray
    tokens: np.ndarray
    owned: np.ndarray


def min_overlap(
    size: np.ndarray | int, other_size: np.ndarray | int, percent: int
) -> np.ndarray | int:
    """Return the minimum overlap for sets of these sizes to reach a Jaccard similarity of ``percent`` / 100."""
    return -(-percent * (size + other_size) // (100 + percent))


def min_partner_size(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Return the minimum size of a matching set, which is also a lower bound on the overlap with any match."""
    return -(-percent * size // 100)


class SkippingJoin:
    def __init__(self, sets: Sets, percent: int):
        self._sizes, self._percent = sets.sizes, percent
        self._bounds = lengths_to_offsets(sets.counts)
        vocabulary, self._tokens = np.unique(sets.tokens, return_inverse=True)
        self._owned = np.zeros(len(vocabulary), bool)
        self._owned[self._tokens[sets.owned]] = True
        set_indices, token_offsets = expand_segments(sets.counts)
        self._holders = np.zeros((len(vocabulary), len(sets.sizes) // 8 + 1), np.uint8)
        np.bitwise_or.at(
            self._holders,
            (self._tokens, set_indices >> 3),
            (1 << (set_indices & 7)).astype(np.uint8),
        )

        # A set is probed only by sets at least as large, which shortens the prefix that has to be indexed.
        sizes = sets.sizes[set_indices]
        remaining = sets.counts[set_indices] - token_offsets
        indexed = np.flatnonzero(
            sets.owned & (remaining >= min_overlap(sizes, sizes, percent))
        )
        self._stride = int(sets.sizes[-1]) + 1
        block_keys = self._tokens[indexed] * self._stride + sizes[indexed]
        positions = (sizes - remaining)[indexed]
        order = np.lexsort((positions, block_keys))
        self._block_starts, block_lengths = find_runs(block_keys[order])
        self._block_keys = block_keys[order][self._block_starts]
        self._entry_keys = (
            expand_segments(block_lengths)[0] * self._stride + positions[order]
        )
        self._entry_sets = set_indices[indexed][order]

    def links(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set's index with the earlier matching sets that this task is responsible for reporting."""
        processed = np.zeros(len(self._sizes), bool)
        processed[0] = True
        for base_idx in reversed(range(len(processed))):
            if processed[base_idx]:
                continue
            overlaps = np.full(len(processed), -1)
            candidates = self._probe(base_idx)
            overlaps[candidates] = self._held(
                self._tokens_of(base_idx), candidates
            ).sum(axis=0)
            yield base_idx, self._similar(base_idx, candidates, overlaps[candidates])

            difference = (
                self._sizes[base_idx]
                + self._sizes[candidates]
                - 2 * overlaps[candidates]
            )
            is_derivable = difference <= _DERIVED_DIFFERENCE * self._sizes[candidates]
            for set_idx in candidates[is_derivable & ~processed[candidates]]:
                processed[set_idx] = True
                yield set_idx, self._derive(set_idx, base_idx, overlaps)

    def _derive(self, set_idx: int, base_idx: int, overlaps: np.ndarray) -> np.ndarray:
        """Derive a set's matches from the base set's ``overlaps``, filling in missing overlap counts in place."""
        candidates = self._probe(set_idx)
        tokens = self._tokens_of(set_idx)
        base_tokens = self._tokens_of(base_idx)
        uncached = candidates[overlaps[candidates] < 0]
        overlaps[uncached] = self._held(base_tokens, uncached).sum(axis=0)
        added = self._held(
            np.setdiff1d(tokens, base_tokens, assume_unique=True), candidates
        ).sum(axis=0)
        removed = self._held(
            np.setdiff1d(base_tokens, tokens, assume_unique=True), candidates
        ).sum(axis=0)
        return self._similar(
            set_idx, candidates, overlaps[candidates] + added - removed
        )

    def _probe(self, set_idx: int) -> np.ndarray:
        """Return earlier sets that share an owned prefix token with this one and pass the size and position filters."""
        size = int(self._sizes[set_idx])
        tokens = self._tokens_of(set_idx)
        positions = np.flatnonzero(self._owned[self._prefix_of(set_idx)])
        posting_keys = tokens[positions] * self._stride
        first_blocks = self._block_keys.searchsorted(
            posting_keys + min_partner_size(size, self._percent)
        )
        probe_idx, offsets = expand_segments(
            self._block_keys.searchsorted(posting_keys + size, "right") - first_blocks
        )
        blocks = first_blocks[probe_idx] + offsets
        block_sizes = self._block_keys[blocks] % self._stride
        required_overlap = min_overlap(size, block_sizes, self._percent)
        ends = self._entry_keys.searchsorted(
            blocks * self._stride + block_sizes - required_overlap, "right"
        )
        starts = self._block_starts[blocks]
        can_match = len(tokens) - positions[probe_idx] >= required_overlap
        is_candidate = np.zeros(len(self._sizes), bool)
        is_candidate[
            self._entry_sets[concat_ranges(starts, (ends - starts) * can_match)]
        ] = True
        return np.flatnonzero(is_candidate[:set_idx])

    def _similar(
        self, set_idx: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        matches = candidates[
            overlaps
            >= min_overlap(self._sizes[set_idx], self._sizes[candidates], self._percent)
        ]
        prefix = self._prefix_of(set_idx)
        if self._owned[prefix].all():
            return matches
        return matches[self._owned[prefix[self._held(prefix, matches).argmax(axis=0)]]]

    def _held(self, tokens: np.ndarray, set_indices: np.ndarray) -> np.ndarray:
        """Return a boolean membership matrix with one row per token and one column per set."""
        return (
            self._holders[tokens][:, set_indices >> 3]
            & (1 << (set_indices & 7)).astype(np.uint8)
            != 0
        )

    def _tokens_of(self, set_idx: int) -> np.ndarray:
        return self._tokens[self._bounds[set_idx] : self._bounds[set_idx + 1]]

    def _prefix_of(self, set_idx: int) -> np.ndarray:
        tokens = self._tokens_of(set_idx)
        return tokens[
            : max(
                0,
                len(tokens) - min_partner_size(self._sizes[set_idx], self._percent) + 1,
            )
        ]
