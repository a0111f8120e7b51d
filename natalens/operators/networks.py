"""Network analysis of causes and places: cause co-occurrence, the ICD group hierarchy and referral catchments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalens.operators.dimensions import join_first_matching_range
from natalens.operators.graphs import find_terminal_cycles
from natalens.operators.joins import (
    explode_ranges_by_initial,
    materialize_if_large,
    lookup_join,
    range_join,
)
from natalens.operators.quality import count_certificates_by_category
from natalens.sources.registry import union_by_name
from natalens.sources.scratch import materialize

_CATEGORY_PATTERN = "([^/*]{1,3})[^/*]*"
_PAIR_KEYS = ("category_a", "category_b")


def compute_cooccurrences(
    certificates: DataFrame, min_together: int, prune_threshold: int = 16
) -> DataFrame:
    """Return pairs of cause categories that co-occur on at least ``min_together`` certificates, with their lift.

    Certificates are grouped by category set. Sets of up to ``prune_threshold`` categories are expanded into pairs.
    Larger sets are pruned before expansion (see ``_select_pruned_members``) and probed for the pruned categories
    afterwards, so a few very long certificates have linear rather than quadratic cost. Counts are exact.
    """
    categories = F.sort_array(
        F.array_distinct(F.regexp_extract_all("atestado", F.lit(_CATEGORY_PATTERN), 1))
    )
    sets = certificates.filter(F.rlike("atestado", F.lit(_CATEGORY_PATTERN))).groupBy(
        categories.alias("categories")
    )
    sets = materialize(
        sets.agg(F.count("*").alias("n")).withColumn(
            "set_no", F.monotonically_increasing_id()
        )
    )
    members = sets.select(
        "set_no",
        "n",
        F.size("categories").alias("size"),
        F.explode("categories").alias("category"),
    )

    large_set_members = materialize(members.filter(F.col("size") > prune_threshold))
    pruned = materialize(_select_pruned_members(large_set_members, min_together))
    remaining = lookup_join(
        large_set_members, pruned, ["set_no", "category"], "left_anti"
    ).groupBy("set_no", "n")
    trimmed = remaining.agg(
        F.sort_array(F.collect_list("category")).alias("categories")
    )
    expanded = materialize(
        _count_pairs(
            union_by_name(
                [sets.filter(F.size("categories") <= prune_threshold), trimmed]
            )
        )
    )
    counts = union_by_name(
        [expanded, _recover_pruned_pairs(expanded, pruned, large_set_members)]
    ).groupBy(*_PAIR_KEYS)
    pairs = counts.agg(F.sum("n").alias("together")).filter(
        F.col("together") >= min_together
    )

    mentions = materialize(
        members.groupBy("category").agg(F.sum("n").alias("mentions"))
    )
    for side in "ab":
        side_mentions = mentions.toDF(f"category_{side}", f"mentions_{side}")
        pairs = lookup_join(pairs, side_mentions, [f"category_{side}"], "inner")
    lift = sets.agg(F.sum("n")).scalar() * F.expr("together / mentions_a / mentions_b")
    return pairs.select(
        *_PAIR_KEYS, "together", "mentions_a", "mentions_b", lift.alias("lift")
    )


def build_group_tree(groups: DataFrame, certificates: DataFrame) -> DataFrame:
    """Return each ICD group's parent, root and depth, with its in-range and first-match certificate counts."""
    parents = materialize_if_large(_find_parent_groups(groups))
    ancestry = find_terminal_cycles(
        parents.selectExpr("ord AS node", "coalesce(parent_ord, ord) AS next")
    )

    codes = join_first_matching_range(
        count_certificates_by_category(certificates),
        "causabas",
        first_ord=groups.withColumn("value", F.col("ord")),
    )
    counts = (
        range_join(codes, groups, "causabas")
        .groupBy("ord")
        .agg(
            F.sum("certificates").alias("held"),
            F.expr("sum(if(ord = first_ord, certificates, 0)) AS assigned"),
        )
    )
    tree = parents.join(ancestry.toDF("ord", "root_ord", "depth"), "ord")
    return tree.join(counts, "ord", "left").fillna(0, ["held", "assigned"])


def find_catchments(certificates: DataFrame) -> DataFrame:
    """Return each municipality's most frequent place of death, and the hub reached by following those links."""
    complete = certificates.dropna(subset=["codmunres", "codmunocor"])
    flows = complete.groupBy("codmunres", "codmunocor").agg(F.count("*").alias("n"))
    # Add a zero-count self-loop for every destination; it is selected only if none of its residents died.
    candidates = flows.selectExpr(
        "stack(2, codmunres, codmunocor, n, codmunocor, codmunocor, 0L) AS (codigo, to, n)"
    )
    places = materialize(
        candidates.groupBy("codigo").agg(
            F.sum("n").alias("obitos"),
            F.expr("min_by(to, struct(-n, to)) AS next_codigo"),
        )
    )
    paths = find_terminal_cycles(
        places.selectExpr("codigo AS node", "next_codigo AS next")
    )
    members = materialize(
        places.join(paths.withColumnRenamed("node", "codigo"), "codigo")
    )
    totals = members.groupBy("hub").agg(F.sum("obitos").alias("catchment_obitos"))
    return lookup_join(members, totals, ["hub"], "inner").select(
        *members.columns, "catchment_obitos"
    )


def _select_pruned_members(members: DataFrame, min_together: int) -> DataFrame:
    """Select each category's largest sets while their cumulative certificate count stays below ``min_together``.

    Any pair that meets the threshold therefore survives pruning in the smallest of its sets, and is generated there.
    """
    size_window = Window.partitionBy("category").orderBy(F.desc("size"), "set_no")
    largest = members.withColumn("place", F.row_number().over(size_window)).filter(
        F.col("place") < min_together
    )
    running_totals = largest.withColumn("so_far", F.sum("n").over(size_window))
    return running_totals.filter(F.col("so_far") < min_together).select(
        "set_no", "category"
    )


def _count_pairs(sets: DataFrame) -> DataFrame:
    """Count category pairs. As in FP-growth, identical suffixes of the sorted sets are merged before expansion."""
    exploded = sets.select(
        "*", F.posexplode("categories").alias("position", "category_a")
    )
    suffixes = exploded.groupBy(
        "category_a",
        F.expr("slice(categories, position + 2, size(categories)) AS tail"),
    )
    pairs = suffixes.agg(F.sum("n").alias("n")).withColumn(
        "category_b", F.explode("tail")
    )
    return pairs.groupBy(*_PAIR_KEYS).agg(F.sum("n").alias("n"))


def _recover_pruned_pairs(
    pairs: DataFrame, pruned: DataFrame, large_set_members: DataFrame
) -> DataFrame:
    """Return one row per pair and set where the set contains the pair but had one of its categories pruned."""
    sets_by_category = materialize(
        pruned.groupBy("category").agg(F.collect_list("set_no").alias("sets"))
    )
    probes = pairs.select(*_PAIR_KEYS)
    for side in "ab":
        probes = lookup_join(
            probes,
            sets_by_category.toDF(f"category_{side}", f"sets_{side}"),
            [f"category_{side}"],
        )
    probes = probes.selectExpr(
        "*",
        "explode(array_union(nvl(sets_a, array()), nvl(sets_b, array()))) AS set_no",
    )
    probe_expr = (
        "if(array_contains(sets_a, set_no), category_b, category_a) AS category"
    )
    matched = lookup_join(
        probes.selectExpr(*_PAIR_KEYS, "set_no", probe_expr),
        large_set_members,
        ["set_no", "category"],
        "inner",
    )
    return matched.select(*_PAIR_KEYS, "n")


def _find_parent_groups(groups: DataFrame) -> DataFrame:
    """Find each group's ``parent_ord``: the nearest preceding group whose range contains its own."""
    inner = explode_ranges_by_initial(groups.select("ord", "catinic", "catfim"))
    outer = inner.toDF("outer_ord", "outer_first", "outer_last", "outer_initial")
    contains = F.expr(
        "initial = outer_initial AND outer_ord < ord AND outer_first <= catinic AND catfim <= outer_last"
    )
    return (
        inner.join(outer, contains, "left")
        .groupBy("ord")
        .agg(F.max("outer_ord").alias("parent_ord"))
    )
