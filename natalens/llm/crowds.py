"""Skew handling for similarity joins in which thousands of sets are similar to each other.

Each large family of near duplicates gets a pivot. Members close enough to it form a bundle, whose links are inferred
from the pivot without pairwise comparison. Large candidate groups are split into slices of bounded size, and each
pair of slices forms a tile, the work of one task. Tiles that lie within a bundle are skipped.

A loosely similar family, such as templated documents, has no useful pivot. When only connected components are needed,
a linear-cost trial pass first splits its groups into subgroups (``club``) of a few slices. Sets connected by a pass are
bundled, and passes repeat with larger subgroups until few unbundled sets remain. Those are compared with all others.

Each set has ``tokens``, ``set_size``, the group keys of its prefix (``owners``), a ``family`` label that near
duplicates tend to share, a ``node`` id and its number of ``copies``.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalens.operators.joins import lookup_join
from natalens.sources.scratch import materialize

# Minimum load per set, in tokens. This also bounds the number of sets in a tile.
_MIN_LOAD = 512


class CandidateGroups(NamedTuple):
    """Set-to-group assignments (``visits``) with per-group slice counts, and the maximum ``loose_slices``."""

    visits: DataFrame
    most_loose_slices: int


def with_bundles(
    sets: DataFrame, percent: int, slice_tokens: int, all_linked: bool
) -> DataFrame:
    """Add ``bundle``, null for most sets. Sets in a bundle are connected, or pairwise linked if ``all_linked``.

    The pivot holds the tokens found in a majority of the family. Two sets share at least the pivot tokens that both
    contain, so they are linked if both have non-negative ``slack``. Connectivity only needs a link to the best member.
    """
    families = sets.groupBy("family").agg(
        F.count("*").alias("members"), _load(slice_tokens).alias("load")
    )
    large_families = materialize(
        families.filter(F.col("load") > 2 * slice_tokens).drop("load")
    )
    if large_families.isEmpty():
        return sets.withColumn("bundle", F.lit(None).cast("long"))

    members = lookup_join(sets, large_families, ["family"], "inner")
    member_tokens = members.select(
        "family", "members", F.explode("tokens").alias("token")
    )
    majority_tokens = (
        member_tokens.groupBy(member_tokens.columns)
        .count()
        .filter("2 * count > members")
    )
    pivots = materialize(
        majority_tokens.groupBy("family").agg(F.collect_list("token").alias("pivot"))
    )
    overlap = F.size(F.array_intersect("tokens", "pivot")).cast("long")
    slack = (100 + percent) * (2 * overlap - F.size("pivot")) - 2 * percent * F.col(
        "set_size"
    )
    is_close = slack >= 0
    if not all_linked:
        member = F.struct(
            F.col("tokens").alias("pivot"), F.col("set_size").alias("pivot_size")
        )
        best_member = F.max_by(member, F.struct(slack, "node")).alias("best")
        representatives = (
            lookup_join(sets, pivots, ["family"], "inner")
            .groupBy("family")
            .agg(best_member)
        )
        pivots = materialize(representatives.select("family", "best.*"))
        is_close = _meets_overlap_threshold(overlap, F.col("pivot_size"), percent)
    bundle = F.when(F.isnotnull("pivot") & is_close, F.col("family")).alias("bundle")
    return materialize(
        lookup_join(sets, pivots, ["family"]).select(*sets.columns, bundle)
    )


def bundle_links(sets: DataFrame) -> DataFrame:
    """Return each bundled ``node`` with its bundle's minimum node (``root``) and other-document count (``links``)."""
    bundled = sets.filter("bundle IS NOT NULL").select("bundle", "node", "copies")
    totals = materialize(
        bundled.groupBy("bundle").agg(
            F.min("node").alias("root"), F.sum("copies").alias("total")
        )
    )
    return lookup_join(bundled, totals, ["bundle"], "inner").selectExpr(
        "node", "root", "total - copies AS links"
    )


def bundle_by_component(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Reassign ``bundle`` so that each connected ``component`` forms one bundle."""
    bundles = components.select("node", F.xxhash64("component").alias("bundle"))
    return materialize(
        sets.drop("bundle").join(bundles, "node", "left").select(sets.columns)
    )


def assign_candidate_groups(
    sets: DataFrame, percent: int, slice_tokens: int
) -> CandidateGroups:
    """Assign each set to one group per ``owner`` in its prefix, and plan the slices of the large groups.

    A positional filter drops a set from a large group if its remaining tokens, counted from the group's first token,
    are too few to match even the group's smallest set.
    """
    one_slice = {"loose_slices": 1, "bundled_slices": 0}
    assigned = sets.withColumn("owner", F.explode(F.array_distinct("owners")))
    groups = assigned.groupBy("owner").agg(
        _load(slice_tokens).alias("load"), F.min("set_size").alias("smallest")
    )
    large_groups = materialize(
        groups.filter(F.col("load") > 2 * slice_tokens).drop("load")
    )
    if large_groups.isEmpty():
        plan = {
            name: F.lit(value).cast("long")
            for name, value in (one_slice | {"main_bundle": None}).items()
        }
        return CandidateGroups(assigned.withColumns(plan), 1)

    remaining_tokens = F.size("tokens") - F.array_position("owners", F.col("owner")) + 1
    can_link = F.isnull("smallest") | _meets_overlap_threshold(
        remaining_tokens, F.col("smallest"), percent
    )
    assigned = lookup_join(assigned, large_groups, ["owner"]).filter(can_link)
    plans = materialize(
        _plan_group_slices(assigned.filter("smallest IS NOT NULL"), slice_tokens)
    )
    max_loose = plans.agg(F.max("loose_slices")).first()[0] or 1
    return CandidateGroups(
        lookup_join(assigned, plans, ["owner"])
        .fillna(one_slice)
        .filter("loose_slices > 0"),
        max_loose,
    )


def in_tiles(groups: CandidateGroups, club_slices: int | None = None) -> DataFrame:
    """Replicate each set to the tiles of its ``slice``, keyed by ``owner``, ``club`` and slices ``low`` and ``high``.

    By default, all pairs in a group are compared unless bundled together. A trial pass keeps only groups with over
    twice ``club_slices`` loose slices, salted into subgroups of that many loose and at most that many bundled slices.
    """
    loose = F.col("loose_slices")
    bundled = F.col("bundled_slices")
    is_bundled = F.col("bundle") == F.col("main_bundle")
    assigned = groups.visits.withColumn("club", F.lit(0))
    if club_slices:
        n_salts = F.ceil(loose / club_slices)
        n_buckets = F.when(
            is_bundled, F.greatest(n_salts, F.ceil(bundled / club_slices))
        ).otherwise(n_salts)
        salt = F.pmod(F.xxhash64("node", "owner", F.lit(club_slices)), n_buckets)
        plan = {
            "loose_slices": F.lit(club_slices),
            "bundled_slices": F.least(bundled, F.lit(club_slices)),
        }
        assigned = assigned.filter(
            (loose > 2 * club_slices) & (salt < n_salts)
        ).withColumns({"club": salt, **plan})

    hashed = F.xxhash64("node")
    n_tiles = F.when(is_bundled, loose).otherwise(loose + bundled)
    return (
        assigned.withColumn(
            "slice",
            F.when(is_bundled, loose + F.pmod(hashed, bundled)).otherwise(
                F.pmod(hashed, loose)
            ),
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumns(
            {"low": F.least("slice", "partner"), "high": F.greatest("slice", "partner")}
        )
    )


def _plan_group_slices(assigned: DataFrame, slice_tokens: int) -> DataFrame:
    """Return each group's largest bundle, with the slice counts for that bundle and for the remaining sets."""
    bundle_loads = assigned.groupBy("owner", "bundle").agg(
        _load(slice_tokens).alias("load")
    )
    largest_bundle = F.max(F.when(F.isnotnull("bundle"), F.struct("load", "bundle")))
    bundled_load = F.coalesce(largest_bundle["load"], F.lit(0))
    return bundle_loads.groupBy("owner").agg(
        largest_bundle["bundle"].alias("main_bundle"),
        F.ceil(bundled_load / slice_tokens).alias("bundled_slices"),
        F.ceil((F.sum("load") - bundled_load) / slice_tokens).alias("loose_slices"),
    )


def _meets_overlap_threshold(
    overlap: Column, other_size: Column, percent: int
) -> Column:
    return (100 + percent) * overlap >= percent * (F.col("set_size") + other_size)


def _load(slice_tokens: int) -> Column:
    """Sum the load of the sets, in tokens. Sets are never split, so each one's load is capped at one slice."""
    return F.sum(F.least(F.greatest("set_size", F.lit(_MIN_LOAD)), F.lit(slice_tokens)))
