"""Byte-pair encoding (BPE) merges using one segment tree per word.

Each leaf stores the rank of the pair starting at its position, with the position packed into the low bits. Each
internal node stores the minimum of its children, so the root identifies the leftmost pair with the lowest rank. A
merge updates three leaves and propagates each update to the root, so a word of n symbols takes O(n log n) steps.
Words of similar length are merged in a vectorized batch, one tree per array row. Batches too small to benefit from
vectorization, as is typical for very long words, are merged one word at a time.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from natalens.llm.arrays import expand_segments, lengths_to_offsets, segment_sums

_REMOVED = -1
_POSITION_BITS = 32
_NO_PAIR = np.iinfo(np.int64).max
_MIN_VECTORIZED_WORDS = 8


@dataclass(frozen=True)
class MergeTable:
    """BPE merge lookup: sorted token id ``pairs``, their ``ranks``, and the merged ids (``products``) by rank."""

    pairs: np.ndarray
    ranks: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int]]) -> Self:
        """Build a table from (left, right, merged) ids in rank order. Duplicate pairs keep their last rank."""
        left, right, merged_ids = np.array(merges, np.int64).reshape(-1, 3).T
        pairs, reversed_idx = np.unique(
            np.append(left << 32 | right, _NO_PAIR)[::-1], return_index=True
        )
        return cls(pairs, len(merges) - reversed_idx, merged_ids)

    def leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        pair_keys = left << 32 | right
        idx = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[idx] == pair_keys,
            self.ranks[idx] << _POSITION_BITS | positions,
            _NO_PAIR,
        )

    def leaf(self, left: int, right: int, position: int) -> int:
        rank = self._rank_of.get(left << 32 | right)
        return _NO_PAIR if rank is None else rank << _POSITION_BITS | position

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.ranks.tolist()))


def merge_words(
    symbols: np.ndarray, lengths: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to concatenated words until none remain. Return the token ids and the new word lengths."""
    merged = symbols.astype(np.int64)
    offsets = lengths_to_offsets(lengths)
    depths = np.frexp(lengths)[1]
    for depth in np.unique(depths[lengths > 1]).tolist():
        word_idx = np.flatnonzero(depths == depth)
        rows, cols = expand_segments(lengths[word_idx])
        flat_idx = offsets[word_idx][rows] + cols
        batch = np.full((len(word_idx), 1 << depth), _REMOVED)
        batch[rows, cols] = merged[flat_idx]
        _merge_rows(batch, depth, table)
        merged[flat_idx] = batch[rows, cols]
    keep_mask = merged != _REMOVED
    return merged[keep_mask], segment_sums(keep_mask.astype(np.int64), lengths)


def _merge_rows(batch: np.ndarray, depth: int, table: MergeTable) -> None:
    """Merge each row in place. Rows are circular linked lists with a sentinel, so their ends need no special case."""
    width = 1 << depth
    symbols = batch.reshape(-1)
    positions = np.arange(batch.size)
    next_pos, prev_pos = (
        np.roll(positions.reshape(batch.shape), shift, axis=1).ravel()
        for shift in (-1, 1)
    )

    trees = np.full((len(batch), 2 * width), _NO_PAIR)
    trees[:, width:] = table.leaves(symbols, symbols[next_pos], positions).reshape(
        batch.shape
    )
    for level in reversed(range(depth)):
        children = trees[:, 2 << level : 4 << level]
        trees[:, 1 << level : 2 << level] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )

    if len(batch) >= _MIN_VECTORIZED_WORDS:
        _merge_vectorized(trees, depth, symbols, next_pos, prev_pos, table)
    else:
        for tree in trees:
            _merge_scalar(*map(memoryview, (tree, symbols, next_pos, prev_pos)), table)


def _merge_vectorized(
    trees: np.ndarray,
    depth: int,
    symbols: np.ndarray,
    next_pos: np.ndarray,
    prev_pos: np.ndarray,
    table: MergeTable,
) -> None:
    """Merge a batch of words, applying one merge per iteration to every word that still has a mergeable pair."""
    width, nodes = 1 << depth, trees.reshape(-1)
    levels = np.arange(depth + 1)[:, None]

    def update_leaves(positions: np.ndarray, leaf_values: np.ndarray | int) -> None:
        path = (positions >> depth << depth + 1) + (
            (positions & width - 1 | width) >> levels
        )
        values = np.empty_like(path)
        values[0], values[1:] = leaf_values, nodes[path[:-1] ^ 1]
        nodes[path] = np.minimum.accumulate(values)

    roots = np.arange(len(trees)) * 2 * width + 1
    while (roots := roots[nodes[roots] != _NO_PAIR]).size:
        rank, left = np.divmod(nodes[roots], 1 << _POSITION_BITS)
        before, right = prev_pos[left], next_pos[left]
        after = next_pos[right]
        merged_id = table.products[rank]
        symbols[left], symbols[right] = merged_id, _REMOVED
        next_pos[left], prev_pos[after] = after, left
        update_leaves(right, _NO_PAIR)
        update_leaves(left, table.leaves(merged_id, symbols[after], left))
        update_leaves(before, table.leaves(symbols[before], merged_id, before))


def _merge_scalar(
    tree: memoryview,
    symbols: memoryview,
    next_pos: memoryview,
    prev_pos: memoryview,
    table: MergeTable,
) -> None:
    """Merge a single word using scalar operations. Tree updates stop early at the first unchanged node."""
    width = len(tree) // 2
    merged_ids = memoryview(table.products)

    def update_leaf(position: int, value: int) -> None:
        node = width + position % width
        while node and tree[node] != value:
            tree[node] = value
            if tree[node ^ 1] < value:
                value = tree[node ^ 1]
            node >>= 1

    while tree[1] != _NO_PAIR:
        rank, left = divmod(tree[1], 1 << _POSITION_BITS)
        before, right = prev_pos[left], next_pos[left]
        after = next_pos[right]
        merged_id = merged_ids[rank]
        symbols[left], symbols[right] = merged_id, _REMOVED
        next_pos[left], prev_pos[after] = after, left
        update_leaf(right, _NO_PAIR)
        update_leaf(before, table.leaf(symbols[before], merged_id, before))
        update_leaf(left, table.leaf(merged_id, symbols[after], left))
