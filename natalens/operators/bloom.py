"""A DataFrame-backed Bloom filter that prefilters the large side of a join before the shuffle.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007) with eight words per block. Each key hashes to one
block and sets one bit in each of its words. Building the filter therefore takes one aggregation and probing it one
broadcast hash join, both in generated code. Spark's own runtime filters need a selective predicate on the small side,
which a plain set of keys lacks.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the bit array at 32 MB.
MAX_BLOCKS = 2**19

_WORDS_PER_BLOCK = 8
# Keys per block that give false positive rates of about 0.1% and 50%, respectively.
_USUAL_LOAD, _FULL_LOAD = 32, 160


def possible_matches(
    rows: DataFrame,
    sought: DataFrame,
    keys: Sequence[str],
    most_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return the rows whose key is in ``sought`` (null-safe), plus some false positives, without shuffling ``rows``.

    ``sought`` is scanned twice. At most ``most_blocks`` rows are broadcast. ``rows`` is returned unfiltered if the keys
    would saturate the filter, or if the key types differ between the sides, since equal keys could hash differently.
    """
    if rows.select(*keys).dtypes != sought.select(*keys).dtypes:
        return rows
    n_keys = sought.select(F.approx_count_distinct(F.xxhash64(*keys))).first()[0]
    if n_keys > most_blocks * _FULL_LOAD:
        return rows
    n_blocks = min(most_blocks, math.ceil((n_keys + 1) / _USUAL_LOAD))

    block_index, masks = _block_and_bits(keys, n_blocks)
    word_columns = [f"_bloom_word_{i}" for i in range(_WORDS_PER_BLOCK)]
    blocks = (
        sought.groupBy(block_index)
        .agg(*map(F.bit_or, masks))
        .toDF("_bloom_block", *word_columns)
    )
    bit_checks = (
        blocks[word].bitwiseAND(mask) != 0
        for word, mask in zip(word_columns, masks, strict=True)
    )
    return rows.join(
        F.broadcast(blocks),
        reduce(and_, bit_checks, blocks["_bloom_block"] == block_index),
        "left_semi",
    )


def _block_and_bits(keys: Sequence[str], n_blocks: int) -> tuple[Column, list[Column]]:
    """Return a key's block index and a single-bit mask per word, each derived from six bits of a second hash."""
    key_hash = F.xxhash64(*keys)
    shifts = (
        F.shiftright(F.xxhash64(key_hash), 6 * i).bitwiseAND(63).cast("int")
        for i in range(_WORDS_PER_BLOCK)
    )
    return F.pmod(key_hash, F.lit(n_blocks)), [
        F.call_function("shiftleft", F.expr("1L"), shift) for shift in shifts
    ]
