"""Graph algorithms on DataFrames. The number of iterations is logarithmic in the length of the longest path.

Each iteration is materialized, so query plans stay short and losing an executor recomputes at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalens.operators.joins import materialize_if_large, lookup_join
from natalens.sources.registry import union_by_name
from natalens.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each ``node`` that has a neighbour to the minimum node of its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). A component leaves the working set once
    it converges to a star, so a few long chains do not force all other edges to be reprocessed in every iteration.
    """
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    current = materialize(
        non_loop_edges.selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        ).distinct()
    )
    converged = []
    while not (
        unconverged_centres := materialize(_find_unconverged_centres(current))
    ).isEmpty():
        converged.append(
            lookup_join(current, unconverged_centres, ["low"], "left_anti")
        )
        remaining = materialize_if_large(
            lookup_join(current, unconverged_centres, ["low"], "left_semi")
        )
        current = materialize(_small_star(materialize_if_large(_large_star(remaining))))
    stars = materialize(union_by_name([*converged, current])) if converged else current
    centres = stars.selectExpr("low AS node", "low AS component").distinct()
    return centres.union(stars.select("high", "low"))


def find_terminal_cycles(edges: DataFrame) -> DataFrame:
    """Find the cycle each ``node`` leads to. Every node must have exactly one ``next``, which must also be a node.

    Returns ``node``, ``hub`` (the minimum node of that cycle) and ``hops`` (the distance to the cycle).
    A forest whose roots point to themselves is a special case, with the root as hub and the depth as hops.
    """
    jump_tables = _build_jump_tables(edges)
    last_table = jump_tables[-1]
    cycle_nodes = last_table.selectExpr("target AS at").distinct()
    hubs = lookup_join(
        last_table.selectExpr("node AS at", "least_seen AS hub"),
        cycle_nodes,
        ["at"],
        "left_semi",
    )

    # Binary lifting: from longest to shortest, take each jump that stays outside the cycle; one more step enters it.
    positions = last_table.selectExpr("node", "node AS at", "0 AS hops")
    cycle_targets = cycle_nodes.withColumnRenamed("at", "target")
    for power in reversed(range(len(jump_tables) - 2)):
        jumps = jump_tables[power].selectExpr("node AS at", "target")
        off_cycle_jumps = lookup_join(jumps, cycle_targets, ["target"], "left_anti")
        positions = lookup_join(positions, off_cycle_jumps, ["at"]).selectExpr(
            "node",
            "coalesce(target, at) AS at",
            f"hops + if(target IS NULL, 0, {2**power}) AS hops",
        )
        positions = materialize_if_large(positions)
    last_steps = lookup_join(
        jump_tables[0].selectExpr("node AS at", "target"),
        cycle_nodes,
        ["at"],
        "left_anti",
    )
    cycle_entries = lookup_join(positions, last_steps, ["at"]).selectExpr(
        "node", "coalesce(target, at) AS at", "hops + if(target IS NULL, 0, 1) AS hops"
    )
    return lookup_join(cycle_entries, hubs, ["at"], "inner").select(
        "node", "hub", "hops"
    )


def _build_jump_tables(edges: DataFrame) -> list[DataFrame]:
    """Build pointer-doubling tables: each node's ``target`` after 1, 2, 4, ... steps and the minimum node visited.

    Doubling stops once it neither shrinks the set of targets nor finds a smaller node: the targets of the last
    two tables are then exactly the nodes on cycles, and every cycle has been fully traversed.
    """
    jump_tables = [
        materialize(
            edges.selectExpr(
                "node", "next AS target", "least(node, next) AS least_seen"
            )
        )
    ]
    previous_target_count = jump_tables[0].agg(F.count_distinct("target")).first()[0]
    while True:
        next_jumps = jump_tables[-1].selectExpr(
            "node AS target", "target AS beyond", "least_seen AS least_beyond"
        )
        doubled = lookup_join(
            jump_tables[-1], next_jumps, ["target"], "inner"
        ).selectExpr(
            "node",
            "beyond AS target",
            "least(least_seen, least_beyond) AS least_seen",
            "least_beyond < least_seen AS improved",
        )
        jump_tables.append(materialize(doubled))
        target_count, improved = (
            jump_tables[-1]
            .agg(F.count_distinct("target"), F.bool_or("improved"))
            .first()
        )
        if target_count == previous_target_count and not improved:
            return jump_tables
        previous_target_count = target_count


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = lookup_join(edges, min_neighbours, ["high"], "inner")
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _find_unconverged_centres(edges: DataFrame) -> DataFrame:
    """Return the ``low`` nodes whose edges do not yet form an isolated star.

    In a star, a node with a smaller neighbour has no other neighbour.
    """
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS is_inner")
    )
    inner_nodes = materialize_if_large(node_flags.filter("is_inner").select("node"))
    smaller_neighbours = lookup_join(
        edges, inner_nodes.toDF("high"), ["high"], "left_semi"
    ).select("low")
    return smaller_neighbours.union(inner_nodes).distinct()
