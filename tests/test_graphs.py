import random
from itertools import pairwise

import pytest

from natalens.operators.graphs import connected_components, find_terminal_cycles
from tests.support import make_df, sort_rows, collect_sorted_rows


def find_components_by_flood_fill(
    edges: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    labels = {node: node for edge in edges if edge[0] != edge[1] for node in edge}
    while mismatched_edges := [
        (a, b) for a, b in edges if a != b and labels[a] != labels[b]
    ]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return sort_rows(labels.items())


def walk_to_cycle(links: dict[int, int], start: int) -> tuple[int, int, int]:
    path, node = [], start
    while node not in path:
        path.append(node)
        node = links[node]
    hops = path.index(node)
    return start, min(path[hops:]), hops


def test_connected_components_handles_chains_hubs_and_self_loops(spark):
    rng = random.Random(1)
    edges = [*pairwise(range(150)), *pairwise(rng.sample(range(1000, 1150), 150))]
    edges += [(2500, leaf) for leaf in range(2000, 3000)]
    edges += [
        (rng.randrange(4000, 4400), rng.randrange(4000, 4400)) for _ in range(250)
    ]
    edges += [(5000, 5000), (-1, -2), (-2, -1), (-1, -2)]
    assert collect_sorted_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    ) == find_components_by_flood_fill(edges)


def make_cycle_with_tail(tail_length: int, cycle_length: int) -> dict[int, int]:
    return {node: node + 1 for node in range(tail_length + cycle_length - 1)} | {
        tail_length + cycle_length - 1: tail_length
    }


@pytest.mark.parametrize(
    "links",
    [
        pytest.param({1: 1, 2: 2}, id="only roots"),
        pytest.param(make_cycle_with_tail(1, 2), id="one step from a pair"),
        pytest.param(make_cycle_with_tail(16, 1), id="tail of a power of two"),
        pytest.param(make_cycle_with_tail(17, 3), id="tail just longer"),
        pytest.param(make_cycle_with_tail(2, 70), id="long cycle"),
        pytest.param(
            dict(enumerate(random.Random(2).choices(range(500), k=500))), id="random"
        ),
    ],
)
def test_terminal_cycles_match_sequential_traversal(spark, links):
    cycles_df = find_terminal_cycles(
        make_df(spark, "node bigint, next bigint", links.items())
    )
    assert collect_sorted_rows(cycles_df) == sort_rows(
        walk_to_cycle(links, node) for node in links
    )
