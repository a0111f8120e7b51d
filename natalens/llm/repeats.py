"""Exact substring deduplication: remove passages that occur in an earlier document, using run-length indexes.

A window is a substring of the minimum duplicate length. Instead of indexing the whole corpus, each window is
routed to the only index that could contain its first occurrence:

1. A window's anchor (minimizer) is the minimum hash of its shorter substrings, so equal windows have equal anchors
   and adjacent windows usually share one. A global key count finds each anchor's owner, the smallest ``doc_id``
   containing it. Windows whose anchor is unique to one document need no further processing.
2. Adjacent windows with the same owner are merged into a passage. Each shard indexes its owners' passages and
   queries the index with passages from other documents (see ``run_index``). Full-window matches are duplicates.
3. A window that matches its owner's anchor but not its text may still duplicate a third document. These few
   windows are reprocessed with the whole window as the anchor until all are resolved.

Hashes are used only for routing. Every removal is based on an exact byte match.
"""

from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from natalens.llm.arrays import (
    GOLDEN_GAMMA,
    expand_segments,
    list_array,
    lengths_to_offsets,
    find_runs,
    mix64,
)
from natalens.llm.census import (
    BLOCK_BYTES,
    KeyCounts,
    group_round_robin,
    choose_group_count,
    map_with_key_counts,
)
from natalens.llm.rows import content_hash
from natalens.llm.run_index import RunLengthIndex
from natalens.llm.texts import Texts, sliding_uint64, iter_chunks
from natalens.operators.joins import lookup_join
from natalens.sources.registry import union_by_name
from natalens.sources.scratch import materialize

_PIECE_SCHEMA = "doc_id long, content_hash long, start long, text binary"
_HASH_BATCH_SIZE = 2**15


class Anchors(NamedTuple):
    """Runs of ``counts`` consecutive windows that share an anchor; ``starts`` are byte offsets into the batch."""

    keys: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def remove_repeats(
    docs: DataFrame, window: int = 50, shard_bytes: int = 2 * 2**20
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``spans`` (``start`` and exclusive ``end`` of each
    maximal removed range, in UTF-8 bytes) and ``kept`` (the remaining bytes, which may begin or end mid-character).
    Substrings are matched against the original input, and duplicates within a single document are retained. Each
    task processes about ``shard_bytes`` of passages at a time; longer documents are split into overlapping pieces.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other. Rows with a null
    id have no ordering, so their text is unchanged. Other columns are ignored, and empty input gives empty output.
    """
    if window < 8:
        raise ValueError("a window has at least 8 bytes")
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    texts = docs.select(F.col("doc_id").cast("long"), content_hash(), text)
    piece_bytes = max(window, shard_bytes // 2)
    starts = F.expr(
        f"explode(sequence(0L, greatest(octet_length(text) - {window}L, 0L), {piece_bytes}L))"
    )
    piece = F.expr(f"substr(text, int(start) + 1, {piece_bytes + window - 1})")
    pieces = (
        texts.filter(F.col("doc_id").isNotNull())
        .withColumn("start", starts)
        .withColumn("text", piece)
    )

    results = []
    for iteration in count():
        anchor, block_bytes = (
            (window, BLOCK_BYTES // 2)
            if iteration
            else (max(8, window * 3 // 5), BLOCK_BYTES)
        )
        find_anchors = partial(
            _find_anchors, window=window, anchor=anchor, seed=iteration
        )
        build_passages = partial(_build_passages, window=window)
        numbered = pieces.withColumn("part", F.expr(f"start div {piece_bytes}"))
        passages = map_with_key_counts(
            numbered,
            find_anchors,
            build_passages,
            f"{_PIECE_SCHEMA}, owner long, part int",
            block_bytes,
        )
        shards = _in_shards(passages, shard_bytes)
        results.append(
            materialize(
                shards.applyInArrow(
                    lambda shard: _match_passages(shard, window),
                    f"{_PIECE_SCHEMA}, end long",
                )
            )
        )
        pieces = results[-1].filter("text IS NOT NULL").drop("end")
        if pieces.isEmpty():
            break

    matches = (
        union_by_name(results).filter("text IS NULL").groupBy("doc_id", "content_hash")
    )
    with_spans = texts.join(
        matches.agg(F.collect_list(F.struct("start", "end")).alias("spans")),
        texts.columns[:2],
        "left",
    )
    return with_spans.mapInArrow(
        lambda batches: (
            _remove_spans(batch[chunk])
            for batch in batches
            for chunk in iter_chunks(batch["text"], shard_bytes)
        ),
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def _find_anchors(texts: Texts, window: int, anchor: int, seed: int) -> Anchors:
    """Compute each window's anchor, the minimum hash of its ``anchor``-byte substrings."""
    run_starts = [np.empty(0, np.int64)]
    keys = [np.empty(0, np.uint64)]
    for start in range(0, len(texts.raw) - window + 1, _HASH_BATCH_SIZE):
        min_hashes = _window_min_hashes(
            texts.raw[start : start + _HASH_BATCH_SIZE + window - 1],
            window,
            anchor,
            seed,
        )
        local_starts, _ = find_runs(min_hashes)
        run_starts.append(start + local_starts)
        keys.append(min_hashes[local_starts])
    run_idx, rows, starts, counts = _clip_to_texts(
        np.concatenate(run_starts), texts, window
    )
    return Anchors(mix64(np.concatenate(keys)[run_idx]), rows, starts, counts)


def _window_min_hashes(raw: bytes, window: int, anchor: int, seed: int) -> np.ndarray:
    word_hashes = mix64(sliding_uint64(raw) ^ mix64(np.array([seed], np.uint64)))
    hashes = np.zeros(len(raw) - anchor + 1, np.uint64)
    for offset in (*range(0, anchor - 8, 8), anchor - 8):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + len(hashes)]
    width, target_width = 1, window - anchor + 1
    while step := min(width, target_width - width):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return hashes


def _clip_to_texts(
    run_starts: np.ndarray, texts: Texts, window: int
) -> tuple[np.ndarray, ...]:
    """Clip the consecutive runs beginning at ``run_starts`` to windows that do not cross a text boundary.

    Returns the run index, row index, start offset and window count of each resulting segment.
    """
    rows = np.flatnonzero(texts.lengths >= window)
    lower_bounds = texts.bounds[rows]
    upper_bounds = texts.bounds[rows + 1] - window + 1
    first_runs = run_starts.searchsorted(lower_bounds, "right") - 1
    text_idx, run_offsets = expand_segments(
        run_starts.searchsorted(upper_bounds) - first_runs
    )
    run_idx = first_runs[text_idx] + run_offsets
    starts = np.maximum(run_starts[run_idx], lower_bounds[text_idx])
    ends = np.minimum(
        np.append(run_starts, len(texts.raw))[run_idx + 1], upper_bounds[text_idx]
    )
    return run_idx, rows[text_idx], starts, ends - starts


def _extract_pieces(
    table: pa.Table,
    texts: Texts,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Table:
    """Extract byte ranges from a table's texts, each with its document key and start offset in that document."""
    doc_offsets = table["start"].to_numpy()[rows] + starts - texts.bounds[rows]
    pieces = (
        table.select(["doc_id", "content_hash"])
        .take(rows)
        .append_column("start", [doc_offsets])
    )
    return pieces.append_column(
        "text", texts.excerpts(starts, ends).to_arrow().cast(pa.binary())
    )


def _build_passages(
    block: pa.Table, texts: Texts, anchors: Anchors, tally: KeyCounts, window: int
) -> pa.Table:
    """Merge adjacent windows whose anchors are shared across documents and have the same ``owner`` and ``part``."""
    is_shared = tally.holders > 1
    first_idx, lengths = find_runs(anchors.rows, is_shared, tally.first, tally.part)
    first_idx, last_idx = (
        first_idx[is_shared[first_idx]],
        (first_idx + lengths - 1)[is_shared[first_idx]],
    )
    ends = anchors.starts[last_idx] + anchors.counts[last_idx] + window - 1
    passages = _extract_pieces(
        block, texts, anchors.rows[first_idx], anchors.starts[first_idx], ends
    )
    with_owner = passages.append_column("owner", [tally.first[first_idx]])
    return with_owner.append_column("part", [tally.part[first_idx].astype(np.int32)])


def _in_shards(passages: DataFrame, shard_bytes: int) -> GroupedData:
    """Shard passages by owner and part. Skewed keys are salted, replicating the owner's passages to each split."""
    size = F.octet_length("text")
    is_owner = F.col("doc_id") == F.col("owner")
    n_shards = choose_group_count(
        passages, passages.agg(F.sum(size)).first()[0] or 0, shard_bytes
    )
    split_bytes = F.greatest(F.sum(F.when(is_owner, size)), F.lit(shard_bytes // 4))
    split_counts = passages.groupBy("owner", "part").agg(
        F.ceil(F.sum(F.when(~is_owner, size)) / split_bytes).alias("splits")
    )
    with_splits = lookup_join(
        passages, materialize(split_counts.filter("splits > 1")), ["owner", "part"]
    ).fillna({"splits": 1})
    all_salts = F.sequence(F.lit(0), F.col("splits") - 1)
    row_salt = F.array(F.pmod(F.xxhash64("doc_id", "start"), F.col("splits")))
    salted = with_splits.withColumn(
        "split", F.explode(F.when(is_owner, all_salts).otherwise(row_salt))
    )
    shard = F.pmod(F.hash("owner", "part") + F.col("split"), F.lit(n_shards)).cast(
        "int"
    )
    return group_round_robin(
        salted.withColumn("shard", shard).drop("splits", "split"), "shard", n_shards
    )


def _match_passages(shard: pa.Table, window: int) -> pa.Table:
    """Split non-owner passages into confirmed duplicates (returned with null text) and unresolved pieces.

    Only windows from their anchor's owner are indexed, so any full-window match is a match with the window's owner.
    """
    is_owner = pc.equal(shard["doc_id"], shard["owner"])
    candidates = shard.filter(pc.invert(is_owner))
    queries = Texts.of(candidates["text"])
    index = RunLengthIndex(Texts.of(shard["text"].filter(is_owner).unique()))
    is_match = index.matching_statistics(queries.data, window) == window
    _, rows, starts, counts = _clip_to_texts(find_runs(is_match)[0], queries, window)
    lengths = counts + window - 1
    pieces = _extract_pieces(
        candidates,
        queries,
        rows,
        starts,
        np.where(is_match[starts], starts, starts + lengths),
    )
    unresolved_text = pc.if_else(is_match[starts], None, pieces["text"])
    return (
        pieces.drop("text")
        .append_column("text", unresolved_text)
        .append_column("end", pc.add(pieces["start"], lengths))
    )


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each document's overlapping or adjacent spans and remove them from its text."""
    texts = Texts.of(batch["text"])
    spans = batch["spans"].flatten()
    rows, _ = expand_segments(
        pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
    )
    starts, ends = (
        np.sort(texts.bounds[rows] + spans.field(name).to_numpy())
        for name in ("start", "end")
    )
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    rows, starts, ends = (
        rows[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
    )

    counts = np.bincount(rows, minlength=len(texts))
    removed_before = lengths_to_offsets(ends - starts)[lengths_to_offsets(counts)]
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.raw)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    deduplicated = Texts(texts.data[keep_mask].tobytes(), texts.bounds - removed_before)
    merged = pa.StructArray.from_arrays(
        [starts - texts.bounds[rows], ends - texts.bounds[rows]], ["start", "end"]
    )
    columns = [
        batch["doc_id"],
        pa.array(texts.lengths),
        list_array(merged, counts),
        deduplicated.to_arrow().cast(pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "spans", "kept"])
