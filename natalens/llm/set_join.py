"""Exact Jaccard self-join of document token sets, returning clusters and link counts rather than pairs.

1. Order tokens by ascending document frequency. Prune sets with too many unique tokens to match any other set.
2. Collapse sets that are equivalent in every comparison, such as exact duplicates, into one weighted set.
3. Assign each token to the group of the first document containing it (its owner), and replicate each set to the
   groups of its prefix tokens. Near-duplicates share a few owners, so a set is shuffled a few times, not per token.
4. Join each group in one task with ``skipping``; ``crowds`` splits large groups into tiles of bounded size. Each
   task returns one row per set with its link count and the smallest node connected to it.
5. Merge the per-task results with connected components.
"""

import hashlib
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalens.llm import crowds
from natalens.llm.arrays import (
    list_array,
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
)
from natalens.llm.census import KeyCounts, map_with_key_counts
from natalens.llm.rows import content_hash
from natalens.llm.skipping import Sets, SkippingJoin, min_overlap, min_partner_size
from natalens.llm.texts import Texts
from natalens.operators.graphs import connected_components
from natalens.operators.joins import lookup_join
from natalens.sources.scratch import materialize

SLICE_TOKENS = 2**18


class Tokens(NamedTuple):
    """The 64-bit token ``keys`` of a batch of texts and their row indices (``rows``), sorted by row."""

    keys: np.ndarray
    rows: np.ndarray


def similarity_classes(
    docs: DataFrame,
    tokenize: Callable[[Texts], Tokens],
    percent: int,
    count_links: bool = True,
    slice_tokens: int = SLICE_TOKENS,
) -> DataFrame:
    """Cluster rows by linking those whose token sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per input row with ``doc_id``, ``set_size``, ``component_id`` (the smallest id in its connected
    component), ``n_links`` (the number of other rows linked to it), ``kept`` (whether it is the first row of its
    component) and ``content_hash``. Empty sets have no links. Each row is a separate document: ids are only labels,
    and null ids sort last. ``slice_tokens`` is half the task size and does not affect the result.

    If ``count_links`` is false, ``n_links`` is omitted. The clusters are the same, but comparisons are skipped
    between members of a large near-duplicate family that are already known to be connected.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    profiles = map_with_key_counts(
        docs.select(F.col("doc_id").cast("long"), content_hash(), "text"),
        tokenize,
        partial(_build_set_profiles, percent=percent),
        """doc_id long, content_hash long, set_size long, digest binary, family long, tokens array<long>,
        owners array<long>""",
    ).withColumn(
        "row", F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "content_hash")
    )
    candidates = profiles.filter("digest IS NOT NULL")
    sets = materialize(
        candidates.groupBy("digest").agg(
            F.min("row").alias("node"),
            F.count("*").alias("copies"),
            *(
                F.first(name).alias(name)
                for name in ("set_size", "family", "tokens", "owners")
            ),
        )
    )

    sets = crowds.with_bundles(sets, percent, slice_tokens, all_linked=count_links)
    groups = crowds.assign_candidate_groups(sets, percent, slice_tokens)
    slices_per_subgroup = 1
    while not count_links and groups.most_loose_slices > 2 * slices_per_subgroup:
        partial_links = _find_links(
            sets, crowds.in_tiles(groups, slices_per_subgroup), percent
        )
        sets = crowds.bundle_by_component(
            sets, connected_components(partial_links.select("node", "root"))
        )
        groups = crowds.assign_candidate_groups(sets, percent, slice_tokens)
        slices_per_subgroup = 2 * slices_per_subgroup
    links = _find_links(sets, crowds.in_tiles(groups), percent)
    clusters = materialize(
        sets.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(links.select("node", "root")), "node", "left")
        .selectExpr(
            "digest",
            "coalesce(component, node) AS first",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )

    def select_output(df: DataFrame, root: Column, n_links: Column) -> DataFrame:
        labels = (
            root["doc_id"].alias("component_id"),
            n_links.alias("n_links"),
            (root == F.col("row")).alias("kept"),
        )
        return df.select("doc_id", "set_size", *labels, "content_hash")

    clustered = select_output(
        lookup_join(candidates, clusters, ["digest"]), F.col("first"), F.col("n_links")
    )
    result = clustered.union(
        select_output(profiles.filter("digest IS NULL"), F.col("row"), F.lit(0))
    )
    return result if count_links else result.drop("n_links")


def _find_links(
    sets: DataFrame, tile_assignments: DataFrame, percent: int
) -> DataFrame:
    """Return each ``node`` with its ``root`` and ``links`` count, once per tile or bundle in which it has links."""
    tile_keys = ["owner", "club", "low", "high"]
    bundle_links = crowds.bundle_links(sets)
    tiles = tile_assignments.select(*tile_keys, "slice", *sets.columns).groupBy(
        tile_keys
    )
    return materialize(
        tiles.applyInArrow(
            lambda tile: _join_tile(tile, percent), bundle_links.schema
        ).union(bundle_links)
    )


def _build_set_profiles(
    block: pa.Table, texts: Texts, found: Tokens, tally: KeyCounts, percent: int
) -> pa.Table:
    """Compute each row's set size and, for match candidates, its sorted shared tokens and prefix token owners.

    Rows share a ``digest`` if they have the same size and shared tokens, and those tokens alone meet the threshold.
    ``family`` is the median token owner: for a near-duplicate, the first document containing most of its text.
    """
    is_shared = ~tally.repeated & (tally.holders > 1)
    sizes = np.bincount(found.rows[~tally.repeated], minlength=len(texts))
    counts = np.bincount(found.rows[is_shared], minlength=len(texts))
    counts[counts < min_partner_size(sizes, percent)] = 0
    token_idx = np.flatnonzero(is_shared & (counts > 0)[found.rows])
    token_idx = token_idx[
        np.lexsort(
            [
                key[token_idx]
                for key in (found.keys, tally.first, tally.holders, found.rows)
            ]
        )
    ]
    tokens = found.keys[token_idx].view(np.int64)
    offsets = lengths_to_offsets(counts)
    prefix_lengths = np.where(
        counts > 0, counts - min_partner_size(sizes, percent) + 1, 0
    )

    set_hashes = segment_sums(found.keys[~tally.repeated], sizes).view(np.int64)
    headers = np.stack(
        [sizes, np.where(counts < min_overlap(sizes, sizes, percent), set_hashes, 0)],
        axis=1,
    )
    owners = tally.first[token_idx]
    digests = [None] * len(texts)
    families = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(counts):
        row_slice = slice(offsets[row], offsets[row + 1])
        digests[row] = hashlib.blake2b(
            headers[row].tobytes() + tokens[row_slice].tobytes(), digest_size=16
        ).digest()
        families[row] = np.sort(owners[row_slice])[counts[row] // 2]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "content_hash": block["content_hash"],
            "set_size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "family": families,
            "tokens": list_array(tokens, counts),
            "owners": list_array(
                owners[concat_ranges(offsets[:-1], prefix_lengths)], prefix_lengths
            ),
        }
    )


def _join_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Self-join a tile, returning each linked set's smallest connected node and number of linked documents.

    Links within a bundle, or within one slice of a two-slice tile, are excluded because they are counted elsewhere.
    """
    tile = tile.sort_by("set_size")
    counts, prefix_lengths = (
        pc.list_value_length(tile[name]).to_numpy() for name in ("tokens", "owners")
    )
    tokens, owners = (
        pc.list_flatten(tile[name]).to_numpy() for name in ("tokens", "owners")
    )
    is_owned = np.zeros(len(tokens), bool)
    is_owned[concat_ranges(lengths_to_offsets(counts)[:-1], prefix_lengths)] = (
        owners == tile["owner"][0].as_py()
    )
    sets = Sets(tile["set_size"].to_numpy(), counts, tokens, is_owned)
    weights = tile["copies"].to_numpy()
    slices = tile["slice"].to_numpy()
    bundles = (
        tile["bundle"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    has_two_slices = tile["low"][0] != tile["high"][0]

    link_counts = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    for set_idx, matches in (
        SkippingJoin(sets, percent).links() if len(tile) > 1 else ()
    ):
        if has_two_slices:
            matches = matches[slices[matches] != slices[set_idx]]
        if bundles[set_idx] >= 0:
            matches = matches[bundles[matches] != bundles[set_idx]]
        link_counts[set_idx] += weights[matches].sum()
        link_counts[matches] += weights[set_idx]
        merge_mask = np.zeros(len(tile), bool)
        merge_mask[labels[matches]] = True
        labels[merge_mask[labels]] = labels[set_idx]

    nodes = tile["node"].combine_chunks()
    node_order = pc.sort_indices(
        nodes, [(field.name, "ascending") for field in nodes.type]
    ).to_numpy()
    unique_labels, first_idx = np.unique(labels[node_order], return_index=True)
    roots = node_order[first_idx][unique_labels.searchsorted(labels)]
    return pa.table(
        {"node": nodes, "root": nodes.take(roots), "links": link_counts}
    ).filter(link_counts > 0)
