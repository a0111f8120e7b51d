"""Vectorized tokenization and hashing of texts stored in one byte buffer, avoiding per-word Python overhead."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from natalens.llm.arrays import (
    expand_segments,
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
    find_runs,
    mix64,
)

# Lookup tables of word bytes: either everything except ASCII whitespace, or letters, digits and all non-ASCII bytes.
# ALPHANUMERIC is meant for the output of ``Texts.plain``, which replaces non-ASCII non-word characters with spaces.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_SPAN_BATCH_SIZE = 2**14


class Words(NamedTuple):
    """The start and end byte offsets of each word in a batch, and the word count of each text."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts. Text ``i`` is ``raw[bounds[i]:bounds[i + 1]]``."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build from a string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, values = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(values[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.raw)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> "Texts":
        return Texts.of(pc.utf8_lower(self.to_arrow().view(pa.large_string())))

    def plain(self) -> "Texts":
        """Lowercase the texts and replace runs of non-ASCII non-word characters, such as curly quotes, with a space.

        Letters, combining marks and digits count as word characters.
        """
        lowered = pc.utf8_lower(self.to_arrow().view(pa.large_string()))
        return Texts.of(
            pc.replace_substring_regex(lowered, r"[^\x00-\x7f\pL\pM\pN]+", " ")
        )

    def lower_ascii(self) -> "Texts":
        return Texts(self.raw.lower(), self.bounds)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        return Texts(
            self.data[concat_ranges(starts, ends - starts)].tobytes(),
            lengths_to_offsets(ends - starts),
        )

    def words(self, word_bytes: bytes) -> Words:
        """Tokenize into maximal runs of the bytes flagged in ``word_bytes``. Words never cross text boundaries."""
        is_word_byte = np.frombuffer(self.raw.translate(word_bytes), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return Words(starts, ends, np.diff(np.searchsorted(starts, self.bounds)))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each byte span."""
        limbs = sliding_uint64(self.raw)
        hashes = np.empty(len(starts), np.uint64)
        for offset in range(0, len(starts), _SPAN_BATCH_SIZE):
            chunk = slice(offset, offset + _SPAN_BATCH_SIZE)
            hashes[chunk] = _span_hashes(limbs, starts[chunk], ends[chunk])
        return hashes


def sliding_uint64(raw: bytes) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, zero-padding past the end of the buffer."""
    return np.ndarray(len(raw), "<u8", raw + bytes(8), strides=(1,))


def iter_chunks(
    column: pa.Array | pa.ChunkedArray, chunk_bytes: int
) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` bytes to bound memory use. Individual texts are never split."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy() + 1
    for start, count in zip(
        *find_runs(lengths_to_offsets(lengths)[:-1] // chunk_bytes)
    ):
        yield slice(start, start + count)


def _span_hashes(limbs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span by summing the hashes of its 8-byte limbs, each mixed with its index in the span."""
    lengths = ends - starts
    limb_counts = (lengths + 7) // 8
    span_indices, limb_indices = expand_segments(limb_counts)
    byte_offsets = starts[span_indices] + 8 * limb_indices
    excess_bits = 8 * np.maximum(byte_offsets + 8 - ends[span_indices], 0)
    limb_hashes = mix64(
        mix64(limbs[byte_offsets] << excess_bits.view(np.uint64))
        + limb_indices.view(np.uint64)
    )
    return mix64(segment_sums(limb_hashes, limb_counts) + lengths.view(np.uint64))
