"""All conversations in these tests are synthetic."""

import hashlib
import random
from collections import defaultdict
from itertools import takewhile

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from natalens.llm import prefix_trie, queries
from natalens.llm.sparse_table import SparseTable
from tests.llm.corpora import with_clashing_columns
from tests.support import make_df, sort_rows, collect_sorted_rows

STATS_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
]


def turns(spark, rows):
    df = with_clashing_columns(
        make_df(
            spark, "conv_id bigint, turn int, role string, text string", rows
        ).coalesce(2)
    )
    return df.selectExpr("*", "1 AS path", "2 AS step", "3 AS is_tied", "4 AS depth")


def brute_force_reference(rows: list[tuple], empty_conv_ids: tuple = ()) -> list[tuple]:
    paths = dict.fromkeys(empty_conv_ids, ())
    ids_by_prefix = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is not None, r[1], r[2] or "", r[3] or "")
    ):
        paths[conv_id] = (*paths.get(conv_id, ()), (role or "", text or ""))
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)

    def get_non_null_ids(node: tuple) -> list[int]:
        return sorted(conv_id for conv_id in ids_by_prefix[node] if conv_id is not None)

    def compute_node_stats(node: tuple) -> tuple:
        subtree = [prefix for prefix in ids_by_prefix if prefix[: len(node)] == node]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in get_non_null_ids(node) if paths[conv_id] == node
        )
        return (
            min(get_non_null_ids(node), default=None),
            len(node),
            min(get_non_null_ids(node[:-1]), default=None) if node else None,
            len(ids_by_prefix[node]),
            sum(len(prefix) == len(node) + 1 for prefix in subtree),
            len(set(subtree) - {prefix[:-1] for prefix in subtree if prefix}),
            sum(
                (len(ids_by_prefix[prefix]) - 1) * len(prefix[-1][1].encode().split())
                for prefix in subtree
                if prefix
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return sort_rows(map(compute_node_stats, ids_by_prefix))


def random_rows(n_convs: int) -> list[tuple]:
    rng = random.Random(n_convs)
    return [
        (
            conv_id,
            3 * turn,
            rng.choice(["user", "user", "assistant"]),
            rng.choice(["hi", "hi", "how are you", ""]),
        )
        for conv_id in rng.sample(range(-9_000, 90_000), n_convs)
        for turn in range(rng.randint(1, 6))
    ]


@given(st.lists(st.integers(0, 4), max_size=40), st.integers(0, 5))
def test_sparse_table_matches_linear_scan(values, threshold):
    def get_run_length(sequence: list[int]) -> int:
        return len(list(takewhile(lambda value: value >= threshold, sequence)))

    table = SparseTable(np.array(values, int))
    starts = np.arange(len(values) + 1)
    range_starts, range_ends = np.triu_indices(len(values))
    thresholds = np.full(len(starts), threshold)
    assert table.minimum(range_starts, range_ends).tolist() == [
        min(values[a : b + 1]) for a, b in zip(range_starts, range_ends)
    ]
    assert table.reach(starts, thresholds, 1).tolist() == [
        get_run_length(values[i:]) for i in starts
    ]
    assert table.reach(starts - 1, thresholds, -1).tolist() == [
        get_run_length(values[:i][::-1]) for i in starts
    ]


@pytest.mark.parametrize("segment_turns", [2**16, 40, 1])
def test_nodes_match_brute_force_for_any_segment_size(spark, segment_turns):
    rows = random_rows(200)
    nodes_df = prefix_trie.build_trie(
        turns(spark, rows), segment_turns=segment_turns
    ).nodes
    assert collect_sorted_rows(nodes_df.select(STATS_COLUMNS)) == [
        row[:-1] for row in brute_force_reference(rows)
    ]


def test_node_interval_covers_exactly_its_conversations(spark):
    trie = prefix_trie.build_trie(
        turns(spark, random_rows(150)), tokens=F.length("text"), segment_turns=30
    )
    nodes_by_id = {bytes(node.node_id): node for node in trie.nodes.collect()}
    terminal_nodes = [nodes_by_id[bytes(end.node_id)] for end in trie.ends.collect()]
    for node in nodes_by_id.values():
        assert (
            sum(
                node.first_path <= end.first_path <= node.last_path
                for end in terminal_nodes
            )
            == node.n_convs
        )
        assert node.depth == (
            nodes_by_id[bytes(node.parent_id)].depth + 1 if node.parent_id else 0
        )
    assert {node.tokens for node in nodes_by_id.values()} == {0, 2, 11}


def test_common_prefix_is_partitioned_into_bounded_segments(spark, monkeypatch):
    rows = [(n, 0, "system", "be kind") for n in range(9_000)]
    rows += [(n, 1, "user", f"question{n}" if n % 3 else "hello") for n in range(9_000)]
    original_in_segments = prefix_trie._in_segments
    captured = []
    monkeypatch.setattr(
        prefix_trie,
        "_in_segments",
        lambda paths, _: captured.append(original_in_segments(paths, 300))
        or captured[0],
    )

    shared_nodes = collect_sorted_rows(
        queries.trie_digests(turns(spark, rows)).filter("n_convs > 1")
    )

    empty_digest, duplicates_digest = (
        hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        for ids in ([], range(0, 9_000, 3))
    )
    assert shared_nodes == [
        (0, 0, None, 9_000, 1, 6_001, 2 * 8_999 + 2_999, empty_digest),
        (0, 1, 0, 9_000, 6_001, 6_001, 2 * 8_999 + 2_999, empty_digest),
        (0, 2, 0, 3_000, 0, 1, 2_999, duplicates_digest),
    ]
    assert captured[0].groupBy("segment").count().agg(F.max("count")).first()[0] == 101


def test_handles_edge_case_rows(spark, nothing_is_small):
    long_text = "word " * 300_000
    rows = [
        (1, 0, "user", None),
        (2, 0, "user", ""),
        (3, 0, None, "user"),
        (4, 0, "use", "r"),
        (4, None, "z", "first"),
    ]
    rows += [
        (5, 1, "user", "b"),
        (5, 1, "user", "a"),
        (5, 1, "user", "a"),
        (6, 1, "user", "a"),
        (6, 2, "user", "a"),
    ]
    rows += [
        (None, 0, "user", "a"),
        (None, 1, "user", "alone"),
        (7, 0, "user", long_text),
        (10, 0, "user", long_text),
    ]
    rows += [
        (conv_id, turn, "user", "again")
        for conv_id in (8, 9)
        for turn in range(300 + conv_id)
    ]
    conversations_df = make_df(spark, "conv_id bigint", [(1,), (-4,), (11,), (11,)])
    assert collect_sorted_rows(
        queries.trie_digests(turns(spark, rows), conversations_df)
    ) == brute_force_reference(rows, (-4, 11))


@pytest.mark.parametrize("turnless", [(), (3, 20)])
def test_input_without_turns_returns_at_most_a_root_node(spark, turnless):
    conversations_df = make_df(spark, "conv_id bigint", zip(turnless))
    assert collect_sorted_rows(
        queries.trie_digests(turns(spark, []), conversations_df)
    ) == brute_force_reference([], turnless)
