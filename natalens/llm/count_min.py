"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) for widths that exceed a single machine.

A sketch is an effective filter only if it has more counters than the corpus has keys, so it grows with the corpus and
cannot be collected or broadcast. Its counters are partitioned into stripes instead. Each block of documents builds a
sparse sketch of its own keys and sends the non-zero counters to their stripes. Each stripe sums them and replies to
each block with a bitmap, one bit per counter sent, marking the sums of two or more. A key is a candidate duplicate if
its bit is set in every row of the sketch. Sums never underestimate, so there are no false negatives.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from natalens.llm.arrays import expand_segments, lengths_to_offsets, find_runs, mix64
from natalens.llm.texts import Texts

PAYLOAD_SCHEMA = "stripe int, block int, counters binary"
REPLY_SCHEMA = "block int, stripe int, n_counters long, bits binary"

# A counter is serialized in 32 bits: its delta-encoded offset, plus a flag for a count of one or saturated at two.
_COUNTER = np.dtype("<u4")
_MAX_STRIPE_WIDTH = 2**31


@dataclass(frozen=True)
class CountMinSketch:
    """``depth`` rows of ``width`` counters, flattened and partitioned into about ``least_stripes`` stripes or more."""

    depth: int
    width: int
    least_stripes: int

    @property
    def stripe_width(self) -> int:
        return min(_MAX_STRIPE_WIDTH, -(-self.depth * self.width // self.least_stripes))

    @property
    def n_stripes(self) -> int:
        return -(-self.depth * self.width // self.stripe_width)

    def of_block(self, block: int, keys: np.ndarray) -> pa.Table:
        """Build the sketch of one block's 64-bit keys, as one payload of non-zero counters per stripe."""
        addresses = np.sort(self._addresses(keys), axis=None)
        run_starts, counts = find_runs(addresses)
        stripes, offsets = np.divmod(addresses[run_starts], self.stripe_width)
        stripe_starts, sizes = find_runs(stripes)
        deltas = np.diff(offsets, prepend=0)
        deltas[stripe_starts] = offsets[stripe_starts]
        counters = _pack_counters((2 * deltas + (counts > 1)).astype(_COUNTER), sizes)
        block_ids = np.full(len(stripe_starts), block, np.int32)
        return pa.table(
            {
                "stripe": stripes[stripe_starts].astype(np.int32),
                "block": block_ids,
                "counters": counters,
            }
        )

    def estimated_repeats(self, keys: np.ndarray, replies: pa.Table) -> np.ndarray:
        """Return a mask over a block's sketched keys, true where the minimum merged counter is at least two."""
        replies = replies.sort_by("stripe")
        bitmaps = Texts.of(replies["bits"])
        reply_ids, positions = expand_segments(replies["n_counters"].to_numpy())
        saturated = np.unpackbits(bitmaps.data).view(bool)[
            8 * bitmaps.bounds[reply_ids] + positions
        ]
        is_duplicate = np.ones(len(keys), bool)
        for addresses in self._addresses(keys):
            order = np.argsort(addresses)
            _, counts = find_runs(addresses[order])
            is_duplicate[order[np.repeat(~saturated[: len(counts)], counts)]] = False
            saturated = saturated[len(counts) :]
        return is_duplicate

    def _addresses(self, keys: np.ndarray) -> np.ndarray:
        """Return the flat index of each key's counter in each row of the sketch."""
        seeds = mix64(np.arange(self.depth, dtype=np.uint64))
        columns = [(mix64(keys ^ seed) % self.width).view(np.int64) for seed in seeds]
        return np.stack(
            [row * self.width + column for row, column in enumerate(columns)]
        )


def merge_stripe(parcels: pa.Table) -> pa.Table:
    """Sum one stripe's counters across blocks, and return a bitmap per block marking its counters that reached two."""
    counters, sizes = _unpack_counters(parcels["counters"])
    payload_ids, positions = expand_segments(sizes)
    cumulative_deltas = lengths_to_offsets(counters >> 1)
    addresses = (
        cumulative_deltas[1:]
        - cumulative_deltas[lengths_to_offsets(sizes)[:-1]][payload_ids]
    )
    order = np.argsort(addresses)
    run_starts, run_lengths = find_runs(addresses[order])
    sums = np.add.reduceat(1 + (counters[order] & 1), run_starts)

    byte_offsets = lengths_to_offsets((sizes + 7) // 8)
    saturated = np.zeros(8 * byte_offsets[-1], bool)
    saturated[
        (8 * byte_offsets[payload_ids] + positions)[
            order[np.repeat(sums > 1, run_lengths)]
        ]
    ] = True
    bitmaps = (
        Texts(np.packbits(saturated).tobytes(), byte_offsets)
        .to_arrow()
        .cast(pa.binary())
    )
    return pa.table(
        {
            "block": parcels["block"],
            "stripe": parcels["stripe"],
            "n_counters": sizes,
            "bits": bitmaps,
        }
    )


def _pack_counters(counters: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Pack each payload as its counters' low 16 bits, then their high 16 bits (mostly zero, so they compress well)."""
    halves = np.empty(2 * len(counters), "<u2")
    low, high = _low_high_indices(sizes)
    halves[low], halves[high] = counters & 0xFFFF, counters >> 16
    return (
        Texts(halves.tobytes(), _COUNTER.itemsize * lengths_to_offsets(sizes))
        .to_arrow()
        .cast(pa.binary())
    )


def _unpack_counters(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    payloads = Texts.of(column)
    sizes = payloads.lengths // _COUNTER.itemsize
    halves = payloads.data.view("<u2")
    low, high = _low_high_indices(sizes)
    return halves[high].astype(_COUNTER) << 16 | halves[low], sizes


def _low_high_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = np.arange(sizes.sum()) + np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    return low, low + np.repeat(sizes, sizes)
