import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from natalens.llm import mixing, queries
from tests.llm.corpora import documents
from tests.support import make_df, collect_sorted_rows


def make_documents_with_source(spark, rows):
    return documents(spark, rows, ", source string")


def test_split_quotas_is_exact_and_balanced_with_random_shuffle_variance():
    quotas = np.array([60_000, 30_000, 7, 0, 10_000])
    leaves = list(
        mixing.split_quotas(0, 1_000, np.zeros_like(quotas), quotas, seed=0, levels=10)
    )
    offsets, counts = (np.array([leaf[field] for leaf in leaves]) for field in (2, 3))

    assert [leaf[:2] for leaf in leaves] == [
        (shard, shard + 1) for shard in range(1_000)
    ]
    assert (counts.sum(axis=0) == quotas).all()
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert set(counts.sum(axis=1)) == {100, 101}
    assert counts[:, 0].var() == pytest.approx(100 * 0.6 * 0.4, rel=0.2)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Sources sort by code point: B, a, é, then null. Source B exceeds its cap immediately,
    # and source a exceeds its cap after the first redistribution.
    sizes = {"B": 10, "a": 60, "é": 630, None: 300}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    docs = make_documents_with_source(
        spark, [(n, "word", source) for n, source in enumerate(sources)]
    )

    totals_df = (
        mixing.plan_mix(docs, (5, 2, 1))
        .documents.groupBy("source", "source_size", "target")
        .sum("taken")
    )

    assert collect_sorted_rows(totals_df) == [
        ("B", 10, 30, 30),
        ("a", 60, 180, 180),
        ("é", 630, pytest.approx(790 / 6), 132),
        (None, 300, pytest.approx(790 * 5 / 6), 658),
    ]


def test_shards_are_balanced_mixed_and_independent_of_partitioning(spark):
    docs = make_documents_with_source(
        spark, [(n, "two words", "hot" if n % 3 else f"s{n % 2}") for n in range(9_000)]
    )
    options = {
        "weights": {"hot": 1, "s0": 2},
        "share": 0.5,
        "block_words": 2,
        "shard_blocks": 15,
    }

    placements = collect_sorted_rows(mixing.plan_mix(docs, **options).placements)

    assert placements == collect_sorted_rows(
        mixing.plan_mix(docs.repartition(5), **options).placements
    )
    assert Counter(row[2] for row in placements) == {"hot": 1_500, "s0": 3_000}
    assert len({(row[0], row[3]) for row in placements}) == 4_500
    assert Counter(row[4] for row in placements) == dict.fromkeys(range(300), 15)
    assert len({row[4] for row in placements if row[2] == "hot"}) > 290


def test_handles_edge_case_rows_and_preserves_columns(spark, nothing_is_small):
    rows = [
        (1, None, "a"),
        (2, " \t", "a"),
        (None, "x y", "a"),
        (3, "x\vy", "a"),
        (3, "x\vy", "a"),
        (3, "z", "a"),
    ]
    docs = make_documents_with_source(
        spark, [*rows, (4, "", "wordless"), (5, "long " * 200_000, "b")]
    )

    mix = mixing.plan_mix(docs, [1])
    mixed_df = mixing.apply_mix(docs, mix)

    assert collect_sorted_rows(mix.documents.select("doc_id", "taken")) == [
        *[(1, 0), (2, 0), (3, 3), (3, 6), (3, 6)],
        *[(4, 0), (5, 200_000), (None, 6)],
    ]
    assert mixed_df.columns == docs.columns
    assert Counter(
        (row.doc_id, row.text[:3], row["size"]) for row in mixed_df.collect()
    ) == {
        (None, "x y", "extra"): 3,
        (3, "x\vy", "extra"): 6,
        (3, "z", "extra"): 3,
        (5, "lon", "extra"): 1,
    }


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_words_returns_empty_mix(spark, rows):
    mix = mixing.plan_mix(make_documents_with_source(spark, rows), [1])
    assert collect_sorted_rows(mix.documents) == [(1, 0, 0, 0.0, 0, None, [])] * len(
        rows
    )
    assert mix.placements.isEmpty()


def test_sample_source_totals_are_within_half_a_document_of_target(spark, data_dir):
    mix = queries.source_mix(spark, data_dir).toArrow().to_pandas()
    source_stats = mix.groupby("source").agg(
        target=("target", "first"), taken=("taken", "sum"), longest=("size", "max")
    )
    assert source_stats.target.sum() == pytest.approx(mix["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats.longest / 2
    ).all()
    assert (mix.taken <= 3 * mix["size"]).all()
    assert (mix.taken == mix.shards.str.count("[0-9]+") * mix["size"]).all()


def test_draws_follow_hypergeometric_distribution():
    rng, counts = np.random.default_rng(0), [3, 2, 4]
    observed = Counter(
        tuple(mixing.draw_hypergeometric(rng, np.array(counts), 4).tolist())
        for _ in range(10_000)
    )
    for outcome in (
        outcome for outcome in product(range(5), repeat=3) if sum(outcome) == 4
    ):
        probability = math.prod(map(math.comb, counts, outcome)) / math.comb(9, 4)
        assert observed[outcome] / 10_000 == pytest.approx(
            probability, abs=4 * math.sqrt(probability / 10_000)
        )


def test_split_quotas_handles_trillion_scale_quotas():
    quotas = np.array([6 * 10**12, 4 * 10**12, 3])
    counts = np.array(
        [
            leaf[3]
            for leaf in mixing.split_quotas(
                0, 1_000, 0 * quotas, quotas, seed=0, levels=10
            )
        ]
    )
    assert (counts.sum(axis=0) == quotas).all()
    assert set(counts.sum(axis=1)) == {10**10, 10**10 + 1}
    assert counts[:, 0].var() == pytest.approx(10**10 * 0.6 * 0.4, rel=0.2)


def test_leaf_draws_from_permuted_blocks_determine_sampled_documents(
    spark, monkeypatch
):
    docs = make_documents_with_source(
        spark, [(n, "two words", "a") for n in range(1_000)]
    )
    captured = {}
    for step in ("_in_blocks", "_decks"):
        monkeypatch.setattr(
            mixing,
            step,
            lambda *args, func=getattr(mixing, step): captured.setdefault(
                func, func(*args)
            ),
        )
    # Stub the quota tree with two leaves: one draws 20 blocks from the first epoch, the other 10 from the second.
    leaf_draws = [(0, draw, 4) for draw in range(30, 50)] + [
        (0, draw, 9) for draw in range(100, 110)
    ]
    monkeypatch.setattr(
        mixing,
        "_deal_draws",
        lambda *_: make_df(spark, "source_no int, draw bigint, shard int", leaf_draws),
    )

    mix = mixing.plan_mix(docs, [1], share=1.5, block_words=20)

    blocks_df, permutations_df = captured.values()
    block_order = [
        block
        for _, block in collect_sorted_rows(permutations_df.select("draw", "block"))
    ]
    assert sorted(block_order[:100]) == sorted(block_order[100:]) == list(range(100))
    assert (
        np.abs(
            np.corrcoef([range(100), block_order[:100], block_order[100:]]) - np.eye(3)
        ).max()
        < 0.35
    )
    shards_by_block = [
        [shard for _, draw, shard in leaf_draws if block_order[draw] == block]
        for block in range(100)
    ]
    doc_blocks = collect_sorted_rows(blocks_df.select("doc_id", "block"))
    expected = [
        (doc_id, 2 * len(shards_by_block[block]), shards_by_block[block])
        for doc_id, block in doc_blocks
    ]
    assert (
        collect_sorted_rows(mix.documents.select("doc_id", "taken", "shards"))
        == expected
    )


@pytest.mark.parametrize("share", [1.0, 2.6])
def test_targets_match_iterative_redistribution_reference(spark, share):
    sizes = (2 ** np.random.default_rng(1).uniform(0, 11, 40)).astype(int)
    weights = np.resize([5, 2, 1], 40)
    is_capped = np.zeros(40, bool)
    while True:
        remaining_budget = share * sizes.sum() - 3 * sizes[is_capped].sum()
        targets = np.where(
            is_capped, 3 * sizes, remaining_budget * weights / weights[~is_capped].sum()
        )
        if (targets <= 3 * sizes).all():
            break
        is_capped |= targets > 3 * sizes

    docs = make_documents_with_source(
        spark, [(n, "w " * size, f"s{n:02d}") for n, size in enumerate(sizes.tolist())]
    )
    planned_df = mixing.plan_mix(docs, (5, 2, 1), share).documents
    assert [
        target
        for _, target in collect_sorted_rows(planned_df.select("doc_id", "target"))
    ] == pytest.approx(targets)
