"""Build a prefix trie over conversation turns to measure the savings from prefix caching or packing.

Turns are hashed map-side, and each conversation becomes a path of turn digests. Paths are deduplicated, counted and
sorted. The paths sharing a prefix then form a contiguous interval, which ends where the longest common prefix (LCP)
of two adjacent paths drops below the prefix's depth. Both bounds are found by binary search in a sparse table of the
LCPs, independently for each prefix and without a stack. Node statistics come from range minimum queries and
differences of prefix sums.

The sorted paths are split into segments of bounded size, each with its own sparse table, so even a prefix shared by a
third of all conversations causes no task skew. The few prefixes that reach a segment boundary are merged from partial
aggregates.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalens.llm.arrays import expand_segments, lengths_to_offsets
from natalens.llm.sparse_table import SparseTable
from natalens.llm.texts import Texts
from natalens.operators.joins import lookup_join
from natalens.sources.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_DIGEST_BYTES = 16
_PART_SCHEMA = """node_id binary, parent_id binary, depth long, tokens long, tokens_before long, conv_id long,
    parent_conv_id long, first_path long, last_path long, n_convs long, n_children long, n_leaves long,
    shared_tokens long, is_whole boolean, has_whole_parent boolean"""


@dataclass(frozen=True)
class PrefixTrie:
    """A trie of conversation prefixes. ``nodes`` has one row per distinct prefix, including the root at ``depth`` 0:

    - ``node_id``, a digest of the prefix's turns, and ``parent_id``, which is null for the root;
    - ``tokens``, the token count of its last turn;
    - ``n_convs``, the number of conversations with this prefix, ``conv_id``, their minimum id, and ``parent_conv_id``;
    - ``first_path`` and ``last_path``, their index range among the sorted distinct conversations;
    - ``n_children``, the number of direct children;
    - ``n_leaves`` and ``saved_tokens``, the leaf count and the tokens saved by processing every node only once, both
      over the subtree including the node itself.

    ``ends`` maps each ``conv_id`` to the ``node_id`` of its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    segment_turns: int = 2**16,
) -> PrefixTrie:
    """Build a trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``, matching turns on role and text.

    ``conversations`` supplies additional ``conv_id`` values; those without turns end at the root. ``tokens`` computes
    a turn's token count from its role and text, and defaults to counting words separated by ASCII whitespace. Each
    task processes about ``segment_turns`` turns at a time, which does not affect the result. Turns are compared by
    SHA-256 truncated to 128 bits, and each conversation is stored as a single value of 24 bytes per turn.

    Null roles and texts are treated as empty. Null turn numbers sort first, ties are broken by role and text, and
    duplicate rows count as separate turns. Rows with a null ``conv_id`` form one conversation, and a node's ``conv_id``
    is null only if that is its only conversation. Other columns are ignored. Without conversations, the trie is empty.
    """
    tokens = F.regexp_count("text", F.lit(_WORD)) if tokens is None else tokens
    paths = materialize(_paths(turns, conversations, tokens))
    distinct_paths = paths.groupBy("path", "tokens").agg(
        F.count("*").alias("copies"), F.min("conv_id").alias("conv_id")
    )
    segments = _in_segments(distinct_paths, segment_turns).groupBy("segment")
    nodes = _merge_partial_nodes(
        materialize(segments.applyInArrow(_build_partial_nodes, _PART_SCHEMA))
    )
    return PrefixTrie(
        nodes, paths.select("conv_id", _digest(F.col("path")).alias("node_id"))
    )


def _digest(value: Column) -> Column:
    return F.unhex(F.substring(F.sha2(value, 256), 1, 2 * _DIGEST_BYTES))


def _paths(
    turns: DataFrame, conversations: DataFrame | None, tokens: Column
) -> DataFrame:
    """Return each conversation's digest ``path`` and per-turn ``tokens``. Texts are shuffled only to break ties."""
    content_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    ]
    filled = turns.select(F.col("conv_id").cast("long"), "turn", *content_cols)
    ties = materialize(
        filled.groupBy("conv_id", "turn")
        .agg(F.expr("count(*) > 1 AS is_tied"))
        .filter("is_tied")
    )
    step = F.struct(
        "turn",
        F.when(F.col("is_tied"), F.struct("role", "text")).alias("content"),
        _digest(F.concat_ws(":", F.octet_length("role"), "role", "text")).alias(
            "digest"
        ),
        F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"),
    )
    steps = lookup_join(filled, ties, ["conv_id", "turn"], nulls_match=True).select(
        "conv_id", step.alias("step")
    )
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(F.col("conv_id").cast("long")),
            allowMissingColumns=True,
        )
    ordered = steps.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("step")).alias("steps")
    )
    path = F.unhex(
        F.concat_ws("", F.transform("steps.digest", lambda digest: F.hex(digest)))
    )
    return ordered.select(
        "conv_id", path.alias("path"), F.col("steps.tokens").alias("tokens")
    )


def _in_segments(paths: DataFrame, segment_turns: int) -> DataFrame:
    """Assign each path a global ``rank`` and a ``segment``.

    The last path of each segment is copied into the next one as an overlap row, flagged by ``guest``.
    """
    sized = paths.withColumn("load", F.size("tokens") + 1)
    partitioned = materialize(
        sized.repartitionByRange("path").withColumn("range", F.spark_partition_id())
    )

    # The totals have one row per shuffle partition, so the unpartitioned window and the broadcast stay small.
    totals = partitioned.groupBy("range").agg(
        F.count("*").alias("paths"), F.sum("load").alias("load")
    )
    prefix_sums = [
        (F.sum(name).over(Window.orderBy("range")) - F.col(name))
        for name in ("paths", "load")
    ]
    partition_offsets = totals.select("range", *prefix_sums).toDF(
        "range", "paths_before", "load_before"
    )

    window = (
        Window.partitionBy("range")
        .orderBy("path")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = partitioned.join(F.broadcast(partition_offsets), "range").withColumns(
        {
            "rank": F.col("paths_before") + F.count("*").over(window) - 1,
            "end": F.col("load_before") + F.sum("load").over(window),
        }
    )
    segment_ids = F.expr(
        f"array_distinct(array((end - load) div {segment_turns}, end div {segment_turns}))"
    )
    return ranked.select(
        *paths.columns, "rank", F.posexplode(segment_ids).alias("guest", "segment")
    )


def _build_partial_nodes(segment: pa.Table) -> pa.Table:
    """Compute partial node aggregates for every prefix of the paths in one segment.

    An overlap row (``guest``) only supplies the LCP with the next path; it is counted in its original segment.
    """
    segment = segment.sort_by("rank").combine_chunks()
    paths = Texts.of(segment["path"])
    is_local = segment["guest"].to_numpy() == 0
    lengths = paths.lengths // _DIGEST_BYTES
    lcp = _common_prefix_lengths(paths)

    # Enumerate every prefix of every path, then deduplicate by keeping each prefix's first occurrence as its node.
    offsets, (rows, depths) = lengths_to_offsets(lengths + 1), expand_segments(
        lengths + 1
    )
    lcp_table = SparseTable(lcp)
    first_rows = rows - lcp_table.reach(rows - 1, depths, -1)
    last_rows = rows + lcp_table.reach(rows, depths, 1)
    nodes = np.flatnonzero((first_rows == rows) & is_local[last_rows])
    is_complete = is_local[first_rows] & (last_rows < len(paths) - 1)
    first = first_rows[nodes]
    last = last_rows[nodes]
    depth = depths[nodes]
    starts_in_segment = is_local[first_rows[nodes]]
    parents = nodes - (depth > 0)

    id_order = pc.sort_indices(segment["conv_id"]).to_numpy()
    id_rank_table = SparseTable(np.argsort(id_order))
    sorted_ids = segment["conv_id"].take(id_order)
    tokens = np.zeros(len(rows), np.int64)
    tokens[depths > 0] = pc.list_flatten(segment["tokens"])
    prefix_tokens = tokens.cumsum()
    prefix_tokens -= prefix_tokens[offsets[rows]]

    def sum_over_paths(values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values * is_local)
        return prefix_sums[last + 1] - prefix_sums[first]

    def sum_over_adjacent_pairs(values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[last] - prefix_sums[first]

    copies = segment["copies"].to_numpy()
    ranks = segment["rank"].to_numpy()
    duplicate_tokens = (copies - 1) * prefix_tokens[offsets[1:] - 1]
    lcp_tokens = prefix_tokens[offsets[:-2] + lcp]
    edge_parents = parents[starts_in_segment & (depth > 0)]
    node_ids = _prefix_ids(paths)
    return pa.table(
        {
            "node_id": node_ids.take(nodes),
            "parent_id": node_ids.take(pa.array(parents, mask=depth == 0)),
            "depth": depth,
            "tokens": tokens[nodes],
            "tokens_before": prefix_tokens[parents],
            "conv_id": sorted_ids.take(id_rank_table.minimum(first, last)),
            "parent_conv_id": sorted_ids.take(
                pa.array(
                    id_rank_table.minimum(first_rows[parents], last_rows[parents]),
                    mask=depth == 0,
                )
            ),
            "first_path": ranks[first],
            "last_path": ranks[last],
            "n_convs": sum_over_paths(copies),
            "n_children": np.bincount(
                offsets[first_rows[edge_parents]] + depths[edge_parents],
                minlength=len(rows),
            )[nodes],
            "n_leaves": starts_in_segment + sum_over_adjacent_pairs(lcp < lengths[:-1]),
            "shared_tokens": sum_over_paths(duplicate_tokens)
            + sum_over_adjacent_pairs(lcp_tokens),
            "is_whole": is_complete[nodes],
            "has_whole_parent": is_complete[parents],
        }
    )


def _common_prefix_lengths(paths: Texts) -> np.ndarray:
    """Return the LCP length, in turns, of each pair of adjacent paths."""
    digests = paths.data.view(f"V{_DIGEST_BYTES}")
    bounds = paths.bounds // _DIGEST_BYTES
    lcp = np.minimum(np.diff(bounds)[:-1], np.diff(bounds)[1:])
    pairs, positions = expand_segments(lcp)
    is_mismatch = (
        digests[bounds[pairs] + positions] != digests[bounds[pairs + 1] + positions]
    )
    np.minimum.at(lcp, pairs[is_mismatch], positions[is_mismatch])
    return lcp


def _prefix_ids(paths: Texts) -> pa.BinaryArray:
    """Return the digest of every prefix of every path, including the empty prefix."""
    ids = []
    for start, end in zip(paths.bounds.tolist(), paths.bounds[1:].tolist()):
        hasher = hashlib.sha256()
        for offset in range(start, end + 1, _DIGEST_BYTES):
            ids.append(hasher.digest()[:_DIGEST_BYTES])
            hasher.update(paths.raw[offset : offset + _DIGEST_BYTES])
    return pa.array(ids, pa.binary())


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge the partial aggregates of nodes that span segments, and propagate their minimum id to their children.

    ``shared_tokens`` counts the tokens each conversation shares with the previous one starting from the root, so the
    tokens of the node's ancestors are subtracted to get ``saved_tokens``.
    """
    node_cols = ["node_id", "parent_id", "depth", "tokens"]
    spanning = materialize(
        partial_nodes.filter("NOT is_whole")
        .groupBy(*node_cols, "tokens_before")
        .agg(
            *(F.min(name).alias(name) for name in ("conv_id", "first_path")),
            F.max("last_path").alias("last_path"),
            *(
                F.sum(name).alias(name)
                for name in ("n_convs", "n_children", "n_leaves", "shared_tokens")
            ),
        )
    )
    children = (
        partial_nodes.filter("is_whole AND NOT has_whole_parent")
        .select(spanning.columns)
        .union(spanning)
    )
    parents = spanning.selectExpr("node_id AS parent_id", "conv_id AS parent_conv_id")
    with_parents = lookup_join(children, parents, ["parent_id"])
    nodes = (
        partial_nodes.filter("has_whole_parent")
        .select(with_parents.columns)
        .union(with_parents)
    )
    conversation_cols = [
        "n_convs",
        "conv_id",
        "parent_conv_id",
        "first_path",
        "last_path",
    ]
    saved_tokens_expr = "shared_tokens - (n_convs - 1) * tokens_before AS saved_tokens"
    return nodes.selectExpr(
        *node_cols, *conversation_cols, "n_children", "n_leaves", saved_tokens_expr
    )
