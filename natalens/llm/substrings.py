"""Exact word-level substring deduplication with a count-min sketch prefilter.

A window is a sequence of consecutive words of the minimum length that counts as a duplicate.

1. Build a sketch of the windows in each block of documents and merge the sketches (see ``count_min``). Most windows
   have a count of one in some counter, so they are known to be unique without being shuffled.
2. Scan the blocks again to select candidates: windows the sketch estimates to be duplicates. A window's anchor is
   the minimum hash of its short n-grams, so identical windows have the same anchor and adjacent windows usually do.
   Adjacent candidates with the same anchor are merged into one passage for the shuffle.
3. Aggregate identical passages map-side, which reduces even the most frequent to one row. Then partition by anchor,
   group the windows by their actual words, and discard those that occur only once as false positives.
4. Remove the words covered by the remaining candidates.

Hashes are used only for filtering and partitioning. Every removal is verified by an exact word comparison.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalens.llm import count_min
from natalens.llm.arrays import (
    GOLDEN_GAMMA,
    expand_segments,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    mix64,
)
from natalens.llm.census import (
    BLOCK_BYTES,
    group_round_robin,
    choose_group_count,
    assign_blocks,
)
from natalens.llm.rows import content_hash, row_join_condition
from natalens.llm.texts import Texts, iter_chunks
from natalens.operators.joins import lookup_join
from natalens.sources.scratch import materialize, temporary_table

_POSITION_SCHEMA = "doc_id long, content_hash long, start long"
_ANCHOR_WORDS = 4
_TYPICAL_WORD_BYTES = 6


class Words(NamedTuple):
    """The flattened words of a batch of texts. Text ``i`` consists of ``words[bounds[i]:bounds[i + 1]]``."""

    words: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        trimmed = pc.ascii_trim_whitespace(
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        tokens = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls(
            tokens.flatten(),
            lengths_to_offsets(pc.list_value_length(tokens).fill_null(0).to_numpy()),
        )

    def windows(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first-word index of every window."""
        rows, offsets = expand_segments(
            np.maximum(np.diff(self.bounds) - window + 1, 0)
        )
        return rows, self.bounds[rows] + offsets

    def hashes(self) -> np.ndarray:
        encoded = self.words.dictionary_encode()
        vocab = Texts.of(encoded.dictionary)
        return vocab.hashes(vocab.bounds[:-1], vocab.bounds[1:])[
            encoded.indices.to_numpy()
        ]


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 35,
    sketch_depth: int = 2,
    counters_per_window: float = 24,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, including
    the first, and duplicates are detected on the original input. Returns one row per input row with ``doc_id``,
    ``n_words``, ``spans`` (``start`` and exclusive ``end`` word offsets of each maximal removed span) and ``kept``
    (the remaining words joined by single spaces).

    The sketch has ``sketch_depth`` rows, each with about ``counters_per_window`` counters per window in the corpus.
    A task processes about ``block_bytes`` of text at a time. These three settings affect only performance.

    Null text is treated as empty, and texts shorter than a window keep all their words. Rows with null or duplicate
    IDs are treated as separate documents, so all windows of a duplicate row count as duplicates. Other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    if min(window, sketch_depth) < 1:
        raise ValueError(
            "a window needs at least one word, and a sketch at least one row"
        )
    texts = docs.select(F.col("doc_id").cast("long"), content_hash(), "text")
    pieces = _split_into_pieces(texts, window, block_bytes // 4)
    with temporary_table(
        find_candidate_passages(
            pieces, window, sketch_depth, counters_per_window, block_bytes
        )
    ) as candidates:
        window_runs = materialize(
            _collect_window_runs(
                candidates, _find_false_positives(candidates, window, block_bytes)
            )
        )
    joined = texts.join(
        window_runs, row_join_condition(texts, window_runs), "left"
    ).select(texts["doc_id"], "text", "marks")
    return joined.mapInArrow(
        lambda batches: (
            _remove_spans(b[chunk], window)
            for b in batches
            for chunk in iter_chunks(b["text"], block_bytes)
        ),
        "doc_id long, n_words long, spans array<struct<start: long, end: long>>, kept string",
    )


def find_candidate_passages(
    pieces: DataFrame,
    window: int,
    sketch_depth: int,
    counters_per_window: float,
    block_bytes: int,
) -> DataFrame:
    """Return runs of windows flagged as duplicates by the merged sketch, with ``n_windows``, ``anchor`` and ``text``.

    Both passes are in the same query plan, so they reuse one shuffle of the texts.
    """
    blocks = assign_blocks(pieces, block_bytes)
    width = max(
        1, math.ceil(counters_per_window * blocks.n_bytes / _TYPICAL_WORD_BYTES)
    )
    sketch = count_min.CountMinSketch(sketch_depth, width, blocks.count)

    def sketch_block(block: pa.Table) -> pa.Table:
        words = Words.of(block["text"])
        return sketch.of_block(
            block["block"][0].as_py(),
            _ngram_hashes(words.hashes(), window)[words.windows(window)[1]],
        )

    def select_candidates(block: pa.Table, replies: pa.Table) -> pa.Table:
        words = Words.of(block["text"])
        hashes, (rows, window_starts) = words.hashes(), words.windows(window)
        is_candidate = sketch.estimated_repeats(
            _ngram_hashes(hashes, window)[window_starts], replies
        )
        rows = rows[is_candidate]
        window_starts = window_starts[is_candidate]
        anchors = _anchor_hashes(hashes, window)[window_starts]
        run_starts, counts = find_runs(
            rows, anchors, window_starts - np.arange(len(window_starts))
        )
        lengths = counts + window - 1
        positions = _word_positions(
            block, words, rows[run_starts], window_starts[run_starts]
        )
        text = _join_words(
            words.words.take(concat_ranges(window_starts[run_starts], lengths)), lengths
        )
        return pa.table(
            positions
            | {
                "n_windows": counts,
                "anchor": anchors[run_starts].view(np.int64),
                "text": text,
            }
        )

    payloads = blocks.grouped().applyInArrow(sketch_block, count_min.PAYLOAD_SCHEMA)
    merged = group_round_robin(payloads, "stripe", sketch.n_stripes).applyInArrow(
        count_min.merge_stripe, count_min.REPLY_SCHEMA
    )
    cogrouped = blocks.grouped().cogroup(
        group_round_robin(merged, "block", blocks.count)
    )
    return cogrouped.applyInArrow(
        select_candidates,
        f"{_POSITION_SCHEMA}, n_windows long, anchor long, text string",
    )


def _split_into_pieces(texts: DataFrame, window: int, piece_bytes: int) -> DataFrame:
    """Split long texts into overlapping pieces, with each window in exactly one. ``start`` is the word offset."""
    step = max(window, piece_bytes // _TYPICAL_WORD_BYTES)

    def add_overlap(chunks: Column) -> Column:
        def next_chunk_prefix(index: Column) -> Column:
            return F.regexp_extract(
                F.get(chunks, index + 1), rf"(?:\S++\s*+){{0,{window - 1}}}+", 0
            )

        return F.transform(
            chunks,
            lambda chunk, index: F.concat_ws("", chunk, next_chunk_prefix(index)),
        )

    split_text = F.transform(
        F.array(F.regexp_extract_all("text", F.lit(rf"(?:\S++\s*+){{1,{step}}}+"), 0)),
        add_overlap,
    )[0]
    pieces = F.posexplode_outer(
        F.when(F.octet_length("text") > piece_bytes, split_text).otherwise(
            F.array("text")
        )
    )
    exploded = texts.select("doc_id", "content_hash", pieces.alias("piece", "text"))
    return exploded.selectExpr(
        "doc_id", "content_hash", f"coalesce(piece, 0) * {step}L AS start", "text"
    )


def _find_false_positives(
    candidates: DataFrame, window: int, group_bytes: int
) -> DataFrame:
    """Return the positions of candidate windows that actually occur only once.

    To handle skew, an anchor with too many distinct passages for one task has them exploded into individual windows,
    which are shuffled independently.
    """
    with temporary_table(
        _count_passages(candidates.withColumn("copies", F.lit(1)))
    ) as passages:
        anchor_sizes = materialize(
            passages.groupBy("anchor").agg(F.sum(F.octet_length("text")).alias("load"))
        )
        total_bytes, max_anchor_bytes = (
            anchor_sizes.agg(F.sum("load"), F.max("load")).fillna(0).first()
        )
        if max_anchor_bytes > group_bytes:
            hot_anchors = materialize(
                anchor_sizes.filter(F.col("load") > group_bytes).select("anchor")
            )
            exploded = materialize(
                _count_passages(
                    _explode_windows(
                        lookup_join(passages, hot_anchors, ["anchor"], "inner"), window
                    )
                )
            )
            total_bytes += exploded.agg(F.sum(F.octet_length("text"))).first()[0]
            passages = lookup_join(
                passages, hot_anchors, ["anchor"], "left_anti"
            ).unionByName(exploded)
        n_groups = choose_group_count(passages, total_bytes, group_bytes)
        groups = group_round_robin(
            passages.withColumn("group", F.pmod(F.hash("anchor"), F.lit(n_groups))),
            "group",
            n_groups,
        )
        return materialize(
            groups.applyInArrow(
                lambda group: _find_unique_windows(group, window), _POSITION_SCHEMA
            )
        )


def _count_passages(passages: DataFrame) -> DataFrame:
    """Sum ``copies`` per distinct passage. The position columns are meaningful only when there is one copy."""
    position_aggs = (
        F.min(name).alias(name) for name in ("doc_id", "content_hash", "start")
    )
    return passages.groupBy("anchor", "text").agg(
        F.sum("copies").alias("copies"), *position_aggs
    )


def _explode_windows(passages: DataFrame, window: int) -> DataFrame:
    words = F.split("text", " ")
    exploded = passages.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.size(words) - window))
    )
    text = F.concat_ws(" ", F.slice(words, F.col("shift") + 1, window))
    windows = exploded.withColumns(
        {"text": text, "start": F.col("start") + F.col("shift")}
    )
    return windows.withColumn("anchor", F.xxhash64("text"))


def _find_unique_windows(passages: pa.Table, window: int) -> pa.Table:
    """Group windows by their dictionary-encoded words and return the positions of those that occur once."""
    words = Words.of(passages["text"])
    rows, window_starts = words.windows(window)
    word_ids = sliding_window_view(
        words.words.dictionary_encode().indices.to_numpy(), window
    )[window_starts]
    window_keys = pa.Array.from_buffers(
        pa.binary(window * word_ids.itemsize),
        len(word_ids),
        [None, pa.py_buffer(word_ids)],
    )
    group_ids = window_keys.dictionary_encode().indices.to_numpy()
    is_unique = (
        np.bincount(group_ids, passages["copies"].to_numpy()[rows])[group_ids] == 1
    )
    return pa.table(
        _word_positions(passages, words, rows[is_unique], window_starts[is_unique])
    )


def _collect_window_runs(
    candidates: DataFrame, false_positives: DataFrame
) -> DataFrame:
    """Collect each document's candidate window runs, with false positives encoded as zero-length runs."""
    runs = candidates.select(*false_positives.columns, "n_windows").union(
        false_positives.withColumn("n_windows", F.lit(0))
    )
    runs_by_doc = runs.distinct().groupBy("doc_id", "content_hash")
    return runs_by_doc.agg(
        F.collect_list(F.struct("start", "n_windows")).alias("marks")
    )


def _remove_spans(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    runs = batch["marks"].flatten()
    rows, _ = expand_segments(
        pc.list_value_length(batch["marks"]).fill_null(0).to_numpy()
    )
    run_starts = words.bounds[rows] + runs.field("start").to_numpy()
    counts = runs.field("n_windows").to_numpy()
    is_duplicate_start = np.zeros(len(words.words), bool)
    is_duplicate_start[concat_ranges(run_starts, counts)] = True
    is_duplicate_start[run_starts[counts == 0]] = False
    is_removed = _reduce_windows(
        np.pad(is_duplicate_start, (window - 1, 0)), window, np.logical_or
    )

    edges = np.union1d(find_runs(is_removed)[0], words.bounds)
    starts = edges[:-1][is_removed[edges[:-1]]]
    ends = edges[1:][is_removed[edges[:-1]]]
    span_rows = words.bounds.searchsorted(starts, "right") - 1
    bincount_by_text = partial(np.bincount, span_rows, minlength=len(batch))
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[span_rows], ends - words.bounds[span_rows]],
        ["start", "end"],
    )
    n_words = np.diff(words.bounds)
    deduped_text = _join_words(
        words.words.filter(~is_removed),
        n_words - bincount_by_text(ends - starts).astype(np.int64),
    )
    columns = [
        batch["doc_id"],
        n_words,
        list_array(spans, bincount_by_text()),
        deduped_text,
    ]
    return pa.record_batch(columns, ["doc_id", "n_words", "spans", "kept"])


def _word_positions(
    table: pa.Table, words: Words, rows: np.ndarray, word_indices: np.ndarray
) -> dict:
    """Map flattened word indices to their document keys and word offsets within the document."""
    starts = table["start"].to_numpy()[rows] + word_indices - words.bounds[rows]
    return {
        "doc_id": table["doc_id"].take(rows),
        "content_hash": table["content_hash"].take(rows),
        "start": starts,
    }


def _join_words(words: pa.Array, lengths: np.ndarray) -> pa.Array:
    return pc.binary_join(list_array(words, lengths), pa.scalar(" ", words.type))


def _ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    return _reduce_windows(
        hashes, length, lambda left, right: mix64(left * GOLDEN_GAMMA + right)
    )


def _anchor_hashes(hashes: np.ndarray, window: int) -> np.ndarray:
    ngram_size = min(window, _ANCHOR_WORDS)
    return _reduce_windows(
        _ngram_hashes(hashes, ngram_size), window - ngram_size + 1, np.minimum
    )


def _reduce_windows(
    values: np.ndarray, length: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by repeated doubling. The final two halves may overlap."""
    covered = 1
    while step := min(covered, length - covered):
        values = combine(values[:-step], values[step:])
        covered += step
    return values
