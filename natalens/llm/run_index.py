"""A run-length Burrows-Wheeler transform (BWT) index for computing streaming matching statistics.

Based on Gagie, Navarro and Prezza (2018) and Boucher et al. (2021). The suffix array is sampled at both ends of each
run and then discarded. Queries are scanned right to left. While the BWT symbol equals the next query symbol, the
match is extended by a last-to-first (LF) mapping step. On a mismatch, the search jumps to the previous or next run
of that symbol, choosing the one whose sample has the longer common prefix with the current match.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from natalens.llm.arrays import lengths_to_offsets, find_runs
from natalens.llm.texts import Texts

_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9
_LANE_SYMBOLS = 256


class RunLengthIndex:
    """Run-length BWT index over one or more texts. Matches never cross the boundary between indexed texts."""

    def __init__(self, texts: Texts):
        self._text = np.append(
            np.insert(_bytes_to_symbols(texts.data), texts.bounds[1:], _SEPARATOR),
            np.uint16(_END),
        )
        suffixes = suffix_array(self._text)
        bwt = self._text[suffixes - 1]
        starts, lengths = find_runs(bwt)
        self._heads = bwt[starts]
        self._start_bits = np.zeros(len(bwt) // 64 + 1, np.uint64)
        np.add.at(
            self._start_bits, starts >> 6, np.uint64(1) << (starts & 63).view(np.uint64)
        )
        self._runs_before = lengths_to_offsets(np.bitwise_count(self._start_bits))

        # From here on, runs are sorted by symbol, matching their order in the first column of the BWT matrix.
        by_symbol = np.argsort(self._heads, kind="stable")
        starts = starts[by_symbol]
        lengths = lengths[by_symbol]
        self._run_keys = (
            self._heads[by_symbol].astype(np.int64) * len(self._text) + starts
        )
        self._first_samples = suffixes[starts]
        self._last_samples = suffixes[starts + lengths - 1]
        self._targets = lengths_to_offsets(lengths)
        self._shifts = np.empty_like(starts)
        self._shifts[by_symbol] = self._targets[:-1] - starts

    @property
    def run_count(self) -> int:
        return len(self._heads)

    def matching_statistics(self, query: np.ndarray, max_length: int) -> np.ndarray:
        """Return the length of the longest match starting at each query byte, capped at ``max_length``.

        The query is split into overlapping lanes that advance in lockstep, so each step is vectorized.
        """
        n_lanes = len(query) // _LANE_SYMBOLS + 1
        padded = np.full(
            n_lanes * _LANE_SYMBOLS + max_length, _FIRST_BYTE + 256, np.uint16
        )
        padded[: len(query)] = _bytes_to_symbols(query)
        lanes = sliding_window_view(padded, _LANE_SYMBOLS + max_length - 1)[
            ::_LANE_SYMBOLS
        ].T.copy()
        contexts = sliding_window_view(np.pad(self._text, (0, max_length)), max_length)

        lengths = np.empty(lanes.shape, np.int32)
        row, length = np.zeros((2, n_lanes), np.int64)
        position = np.full(n_lanes, len(self._text) - 1)
        for step in reversed(range(len(lanes))):
            run = self._run_of(row)
            misses = np.flatnonzero(self._heads[run] != lanes[step])
            jump_state = self._jump(
                lanes[step, misses],
                row[misses],
                position[misses],
                length[misses],
                contexts,
            )
            row += self._shifts[run]
            row[misses], position[misses], length[misses] = jump_state
            position -= 1
            lengths[step] = length = np.minimum(length + 1, max_length)
        return lengths[:_LANE_SYMBOLS].T.ravel()[: len(query)]

    def _run_of(self, row: np.ndarray) -> np.ndarray:
        """Return the run index of each BWT row, using a rank query on the bit vector of run starts."""
        word = row >> 6
        return (
            self._runs_before[word]
            + np.bitwise_count(self._start_bits[word] << (~row & 63).view(np.uint64))
            - 1
        )

    def _jump(
        self,
        symbol: np.ndarray,
        row: np.ndarray,
        position: np.ndarray,
        length: np.ndarray,
        contexts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the LF-mapped row, the selected sample and the remaining match length (-1 if the symbol is absent)."""
        size = len(self._text)
        next_run = self._run_keys.searchsorted(symbol.astype(np.int64) * size + row)
        match_context = contexts[position]

        def evaluate_run(
            run: np.ndarray, samples: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            sample = samples.take(run, mode="wrap")
            is_mismatch = contexts[sample] != match_context
            is_mismatch[:, -1] = True
            has_symbol = self._run_keys.take(run, mode="wrap") // size == symbol
            return sample, np.where(
                has_symbol, np.minimum(is_mismatch.argmax(axis=1), length), -1
            )

        prev_sample, prev_length = evaluate_run(next_run - 1, self._last_samples)
        next_sample, next_length = evaluate_run(next_run, self._first_samples)
        use_prev = prev_length >= next_length
        sample = np.where(use_prev, prev_sample, next_sample)
        return (
            self._targets[next_run] - use_prev,
            sample,
            np.maximum(prev_length, next_length),
        )


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes. ``text`` must end in a unique smallest symbol."""
    depth = 63 // _SYMBOL_BITS
    padded = np.pad(text, (0, depth))
    keys = np.zeros(len(text), np.int64)
    for offset in range(depth):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + len(text)]

    suffixes = np.arange(len(text))
    ranks = np.empty(len(text), np.int64)
    tied = np.arange(len(text))
    while tied.size:
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied][order]
        starts, lengths = find_runs(keys[order])
        ranks[suffixes[tied]] = np.repeat(tied[starts], lengths)
        tied = tied[np.repeat(lengths > 1, lengths)]
        keys = ranks[suffixes[tied]] * len(text) + ranks[suffixes[tied] + depth]
        depth *= 2
    return suffixes


def _bytes_to_symbols(data: np.ndarray) -> np.ndarray:
    return data.astype(np.uint16) + _FIRST_BYTE
