"""Distributed document frequency counts for the keys (shingles, anchors) of each document.

A corpus has hundreds of keys per document and most occur once, so one Spark row per key would be many times larger
than the text. Instead, documents are hash-partitioned into blocks of a few megabytes and keys into the same number of
buckets. Each block pre-aggregates its keys and sends each bucket one binary payload (the ``parcel`` column), in which
even a hot key is a single entry. Buckets return totals only for keys shared across blocks, and a second pass merges
those totals back into each block.

Buckets identify keys by 32 bits, so hash collisions occasionally merge two keys. This can overestimate a key's
frequency but never underestimate it, and all documents containing a key get the same result. Callers use the counts
to select candidates and then compare the actual content.
"""

import math
from collections.abc import Callable
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from natalens.llm.arrays import expand_segments, lengths_to_offsets, find_runs
from natalens.llm.texts import Texts
from natalens.sources.scratch import materialize

BLOCK_BYTES = 4 * 2**20

# ``key`` holds the key's low 32 bits when sent to a bucket, and its index within the block when returned.
_ENTRY = np.dtype(
    [("key", "<u4"), ("holders", "<u4"), ("first", "<i8"), ("part", "<u2")]
)


class Occurrences(Protocol):
    """Uniformly distributed 64-bit ``keys`` and the indices of the ``rows`` they occur in, ordered by row."""

    keys: np.ndarray
    rows: np.ndarray


class KeyCounts(NamedTuple):
    """Key statistics, with one array element per occurrence.

    ``holders`` is the number of rows containing the key, ``first`` is their minimum ``doc_id``, and ``repeated`` is
    true if the key occurred earlier in the same row. When rows are numbered document chunks, ``part`` is the lowest
    chunk number containing the key in document ``first``.
    """

    holders: np.ndarray
    first: np.ndarray
    part: np.ndarray
    repeated: np.ndarray


class Blocks(NamedTuple):
    """``rows`` with a ``block`` id in ``[0, count)``, and their total size ``n_bytes``."""

    rows: DataFrame
    count: int
    n_bytes: int

    def grouped(self) -> GroupedData:
        return group_round_robin(self.rows, "block", self.count)


def assign_blocks(docs: DataFrame, block_bytes: int) -> Blocks:
    """Assign rows to blocks of about ``block_bytes`` of ``text`` by hashing their other columns.

    If duplicates of one row would exceed the block size, rows are hashed by position instead. That assignment is
    materialized so it stays stable across passes and task retries.
    """
    key_cols = [name for name in docs.columns if name != "text"]
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 64
    group_sizes = docs.groupBy(key_cols).agg(
        F.sum(size).alias("total"), F.max(size).alias("single")
    )
    n_bytes, max_duplicate_bytes = group_sizes.selectExpr(
        "nvl(sum(total), 0)", "nvl(max(total - single), 0)"
    ).first()
    n_blocks = choose_group_count(docs, n_bytes, block_bytes)
    if max_duplicate_bytes > block_bytes:
        assigned = materialize(
            docs.withColumn(
                "block",
                F.pmod(F.hash(F.monotonically_increasing_id()), F.lit(n_blocks)),
            )
        )
        return Blocks(assigned, n_blocks, n_bytes)
    return Blocks(
        docs.withColumn("block", F.pmod(F.hash(*key_cols), F.lit(n_blocks))),
        n_blocks,
        n_bytes,
    )


def map_with_key_counts[Found: Occurrences](
    docs: DataFrame,
    extract_keys: Callable[[Texts], Found],
    process_block: Callable[[pa.Table, Texts, Found, KeyCounts], pa.Table],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Count the keys in ``text`` across all rows, apply ``process_block`` to each block and materialize the result.

    Both passes are in one query plan, so they reuse the same shuffle of the texts.
    """
    blocks = assign_blocks(docs, block_bytes)
    n_blocks = blocks.count

    def emit_partial_counts(block: pa.Table) -> pa.Table:
        keys, entries, _, _ = _count_local_keys(
            block, extract_keys(Texts.of(block["text"]))
        )
        buckets = ((keys >> 32) * n_blocks >> 32).astype(np.int32)
        starts, lengths = find_runs(buckets)
        block_ids = pa.repeat(block["block"][0], len(starts))
        payloads = _pack_entries(entries, lengths)
        return pa.table(
            {
                "bucket": buckets[starts],
                "block": block_ids,
                "start": starts,
                "parcel": payloads,
            }
        )

    def apply_totals(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        texts = Texts.of(block["text"])
        occurrences = extract_keys(texts)
        _, entries, key_indices, is_repeat = _count_local_keys(block, occurrences)
        shared_entries, _ = _unpack_entries(block_totals["parcel"])
        entries[shared_entries["key"]] = shared_entries
        key_stats = (
            entries[field][key_indices] for field in ("holders", "first", "part")
        )
        return process_block(
            block, texts, occurrences, KeyCounts(*key_stats, is_repeat)
        )

    partials = blocks.grouped().applyInArrow(
        emit_partial_counts, "bucket int, block int, start long, parcel binary"
    )
    totals = group_round_robin(partials, "bucket", n_blocks).applyInArrow(
        _aggregate_bucket, "block int, parcel binary"
    )
    return materialize(
        blocks.grouped()
        .cogroup(group_round_robin(totals, "block", n_blocks))
        .applyInArrow(apply_totals, schema)
    )


def choose_group_count(rows: DataFrame, total_bytes: int, group_bytes: int) -> int:
    """Choose the number of hash groups so that each fits in memory and every core gets at least one."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / group_bytes),
    )


def group_round_robin(rows: DataFrame, column: str, n_groups: int) -> GroupedData:
    """Partition equal-sized groups round-robin by id; hash partitioning would give some tasks 3x the average load."""
    n_partitions = min(
        n_groups, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return rows.repartitionById(n_partitions, column).groupBy(column)


def _count_local_keys(
    block: pa.Table, occurrences: Occurrences
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted distinct keys, their entries, and each occurrence's key index and repeat flag."""
    order = np.argsort(occurrences.keys, kind="stable")
    keys = occurrences.keys[order]
    rows = occurrences.rows[order]
    starts, lengths = find_runs(keys)
    is_first_in_row = np.zeros(len(keys), bool)
    is_first_in_row[find_runs(keys, rows)[0]] = True

    entries = np.empty(len(starts), _ENTRY)
    entries["key"] = keys[starts]
    entries["holders"] = np.add.reduceat(is_first_in_row, starts, dtype=np.uint32)
    parts = (
        block["part"].to_numpy().astype(np.uint16)[rows]
        if "part" in block.column_names
        else np.uint16(0)
    )
    entries["first"], entries["part"] = _min_id_and_part(
        block["doc_id"].fill_null(0).to_numpy()[rows], parts, starts, lengths
    )
    key_indices = np.empty_like(order)
    is_repeat = np.empty_like(is_first_in_row)
    key_indices[order], is_repeat[order] = (
        np.repeat(np.arange(len(starts)), lengths),
        ~is_first_in_row,
    )
    return keys[starts], entries, key_indices, is_repeat


def _min_id_and_part(
    ids: np.ndarray, parts: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the minimum id in each run and the minimum part number for that id."""
    min_ids = np.minimum.reduceat(ids, starts)
    if not parts.any():
        return min_ids, np.zeros(len(min_ids), parts.dtype)
    return min_ids, np.minimum.reduceat(
        np.where(ids == np.repeat(min_ids, lengths), parts, parts.max()), starts
    )


def _aggregate_bucket(parcels: pa.Table) -> pa.Table:
    """Merge a bucket's partial counts and return, per source block, the totals for keys shared with other blocks."""
    entries, sizes = _unpack_entries(parcels["parcel"])
    order = np.argsort(entries["key"])
    starts, lengths = find_runs(entries["key"][order])
    doc_freqs = np.add.reduceat(entries["holders"][order], starts, dtype=np.int64)
    entries["holders"][order] = np.repeat(
        np.minimum(doc_freqs, np.iinfo(np.uint32).max), lengths
    )
    min_ids, min_parts = _min_id_and_part(
        entries["first"][order], entries["part"][order], starts, lengths
    )
    entries["first"][order], entries["part"][order] = np.repeat(
        min_ids, lengths
    ), np.repeat(min_parts, lengths)
    is_shared = np.empty(len(entries), bool)
    is_shared[order] = np.repeat(lengths > 1, lengths)

    payload_indices, positions = expand_segments(sizes)
    entries["key"] = parcels["start"].to_numpy()[payload_indices] + positions
    n_shared = np.bincount(payload_indices[is_shared], minlength=len(sizes))
    return pa.table(
        {
            "block": parcels["block"],
            "parcel": _pack_entries(entries[is_shared], n_shared),
        }
    ).filter(n_shared > 0)


def _pack_entries(entries: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Serialize entries into byte-transposed payloads (byte 0 of every entry, then byte 1, ...) to aid compression."""
    packed = np.empty(entries.nbytes, np.uint8)
    offsets, strides = _byte_offsets_and_strides(sizes)
    for byte_plane in entries.view(np.uint8).reshape(-1, _ENTRY.itemsize).T:
        packed[offsets] = byte_plane
        offsets += strides
    return (
        Texts(packed.tobytes(), _ENTRY.itemsize * lengths_to_offsets(sizes))
        .to_arrow()
        .cast(pa.binary())
    )


def _unpack_entries(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize payloads, returning all entries and the entry count per payload."""
    payloads = Texts.of(column)
    sizes = payloads.lengths // _ENTRY.itemsize
    entries = np.empty(sizes.sum(), _ENTRY)
    offsets, strides = _byte_offsets_and_strides(sizes)
    for byte_plane in entries.view(np.uint8).reshape(-1, _ENTRY.itemsize).T:
        byte_plane[:] = payloads.data[offsets]
        offsets += strides
    return entries, sizes


def _byte_offsets_and_strides(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's first-byte offset in the concatenated payloads and the stride between its bytes."""
    payload_indices, positions = expand_segments(sizes)
    return (
        _ENTRY.itemsize * lengths_to_offsets(sizes)[payload_indices] + positions,
        sizes[payload_indices],
    )
