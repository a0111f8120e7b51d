"""Vectorized constant-time range minimum queries using a sparse table (Bender and Farach-Colton, 2000)."""

import numpy as np


class SparseTable:
    """Sparse table whose level ``k`` stores the minimum of the ``2**k`` values starting at each position."""

    def __init__(self, values: np.ndarray):
        self._levels = np.tile(values, (max(1, len(values).bit_length()), 1))
        for power, (prev_level, level) in enumerate(
            zip(self._levels, self._levels[1:])
        ):
            level[: -(2**power)] = np.minimum(
                prev_level[: -(2**power)], prev_level[2**power :]
            )

    def minimum(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each range, inclusive of both ends."""
        powers = np.frexp(ends - starts + 1)[1] - 1
        return np.minimum(
            self._levels[powers, starts], self._levels[powers, ends + 1 - (1 << powers)]
        )

    def reach(
        self, starts: np.ndarray, thresholds: np.ndarray, direction: int
    ) -> np.ndarray:
        """Count consecutive values at or above the threshold, going right (1) or left (-1) from each start.

        Each query is a separate binary search over range minima. A start just out of bounds returns 0.
        """
        size = self._levels.shape[1]
        low = np.zeros_like(starts)
        high = size - starts if direction > 0 else starts + 1
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active] + 1) // 2
            first = starts[active]
            last = starts[active] + direction * (mid - 1)
            meets_threshold = (
                self.minimum(np.minimum(first, last), np.maximum(first, last))
                >= thresholds[active]
            )
            low[active[meets_threshold]], high[active[~meets_threshold]] = (
                mid[meets_threshold],
                mid[~meets_threshold] - 1,
            )
        return low
