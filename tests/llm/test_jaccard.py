import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from natalens.llm import crowds, jaccard
from natalens.llm.skipping import Sets, SkippingJoin
from tests.llm.corpora import documents, edited, generate_words
from tests.support import sort_rows, collect_sorted_rows


def are_similar(left: set, right: set, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_reference(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width, 0) + 1)
            if words
        }
        for words in tokenized
    ]
    components = [{row} for row in range(len(rows))]
    link_counts = Counter()
    for left, right in combinations(range(len(rows)), 2):
        if are_similar(shingles[left], shingles[right], percent):
            link_counts.update([left, right])
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    return sort_rows(
        (
            rows[n][0],
            len(shingles[n]),
            min(rows[m][0] for m in components[n]),
            link_counts[n],
        )
        for n in range(len(rows))
    )


@pytest.mark.parametrize("percent", [30, 50, 80, 100])
def test_token_partitioned_join_emits_each_similar_pair_once(percent):
    rng = random.Random(percent)
    base_sets = [set(rng.sample(range(60), rng.randint(1, 40))) for _ in range(8)]
    variants = [
        base ^ set(rng.sample(range(200), rng.randrange(5)))
        for base in base_sets
        for _ in range(15)
    ]
    sets = sorted(filter(None, variants), key=len)
    doc_freq = Counter(token for members in sets for token in members)
    shared_tokens = [
        sorted((t for t in members if doc_freq[t] > 1), key=lambda t: (doc_freq[t], t))
        for members in sets
    ]
    sizes = np.array([*map(len, sets)])
    counts = np.array([*map(len, shared_tokens)])
    tokens = np.array(sum(shared_tokens, []))

    actual = [
        (neighbor, set_index)
        for task in range(3)
        for set_index, neighbors in SkippingJoin(
            Sets(sizes, counts, tokens, tokens % 3 == task), percent
        ).links()
        for neighbor in neighbors
    ]

    pairs = combinations(range(len(sets)), 2)
    assert sorted(actual) == [
        (a, b) for a, b in pairs if are_similar(sets[a], sets[b], percent)
    ]


@pytest.mark.parametrize(
    ("width", "percent", "count_links", "slice_tokens"),
    [
        (5, 80, True, 2**18),
        (5, 80, True, 5_000),
        (5, 80, False, 5_000),
        (2, 55, True, 20_000),
    ],
)
def test_components_and_link_counts_match_brute_force(
    spark, width, percent, count_links, slice_tokens
):
    texts = [edited(generate_words(0, 100), seed, seed % 7) for seed in range(120)]
    texts += [
        edited(generate_words(1 + seed % 20, 10 + 9 * (seed % 20)), seed, seed % 3)
        for seed in range(100)
    ]
    texts += [
        generate_words(50, 40) + generate_words(seed, seed % 12)
        for seed in range(100, 160)
    ]
    texts += [generate_words(99, 400)[start : start + 80] for start in range(0, 320, 8)]
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in zip(random.Random(0).sample(range(-500, 500), 320), texts)
    ]

    components_df = jaccard.near_duplicate_classes(
        documents(spark, rows), width, percent, count_links, slice_tokens
    )

    expected = [
        row if count_links else row[:-1]
        for row in brute_force_reference(rows, width, percent)
    ]
    assert collect_sorted_rows(components_df.drop("kept", "content_hash")) == expected


def test_counts_links_in_large_cluster_without_pairwise_comparison(spark, monkeypatch):
    base_words = generate_words(0, 200)
    original_in_tiles = crowds.in_tiles
    tile_dfs = []
    texts = [
        [f"first{n % 71}", *base_words[:100], f"middle{n % 73}", *base_words[100:]]
        for n in range(5_000)
    ]
    monkeypatch.setattr(
        crowds,
        "in_tiles",
        lambda *args: tile_dfs.append(original_in_tiles(*args)) or tile_dfs[0],
    )

    components_df = jaccard.near_duplicate_classes(
        documents(spark, enumerate(map(" ".join, texts)))
    )

    assert collect_sorted_rows(
        components_df.groupBy("component_id", "n_links").count()
    ) == [(0, 4_999, 5_000)]
    assert tile_dfs[0].count() <= 2 * 5_000


def test_handles_edge_case_rows(spark, nothing_is_small):
    long_text = " ".join(generate_words(0, 200_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two  WORDS"),
        (4, "Two  WORDS"),
        (None, "two\twords"),
        (None, "alone"),
    ]
    rows += [(5, "É"), (6, "é"), (8, long_text), (7, f"{long_text} more")]
    rows += [(9, "a b c d e f g h i"), (10, "a b c d e f g h"), (11, "a b c d e f g")]

    components_df = jaccard.near_duplicate_classes(documents(spark, rows))

    assert collect_sorted_rows(
        components_df.selectExpr(
            "doc_id", "least(n_shingles, 99)", "component_id", "n_links", "kept"
        )
    ) == [
        *[
            (1, 0, 1, 0, True),
            (2, 0, 2, 0, True),
            (3, 0, 3, 0, True),
            (4, 1, 4, 2, True),
            (4, 1, 4, 2, True),
        ],
        *[
            (5, 1, 5, 0, True),
            (6, 1, 6, 0, True),
            (7, 99, 7, 1, True),
            (8, 99, 7, 1, False),
        ],
        *[(9, 5, 9, 1, True), (10, 4, 9, 1, False), (11, 3, 11, 0, True)],
        *[(None, 1, 4, 2, False), (None, 1, None, 0, True)],
    ]


def test_templated_documents_scale_linearly_and_match_brute_force(spark, monkeypatch):
    original_in_tiles, tile_dfs = crowds.in_tiles, []
    monkeypatch.setattr(
        crowds,
        "in_tiles",
        lambda *args: tile_dfs.append(original_in_tiles(*args)) or tile_dfs[-1],
    )

    def verify_and_count_tile_rows(n_docs: int) -> int:
        # Each of the 20 template slots holds one of two words and affects 5 of the 196 shingles.
        # Two documents are linked if they differ in at most 4 slots.
        slot_masks = np.random.default_rng(n_docs).integers(2**20, size=n_docs)
        words = [
            [f"w{i}_{mask >> i // 10 & (i % 10 == 5)}" for i in range(200)]
            for mask in slot_masks.tolist()
        ]
        tile_dfs.clear()
        components_df = jaccard.near_duplicate_classes(
            documents(spark, enumerate(map(" ".join, words))), count_links=False
        )

        labels, prev_labels = np.arange(n_docs), None
        while not np.array_equal(labels, prev_labels):
            prev_labels, labels = labels, np.array(
                [
                    labels[np.bitwise_count(slot_masks ^ x) <= 4].min()
                    for x in slot_masks
                ]
            )
        assert collect_sorted_rows(
            components_df.select("doc_id", "component_id")
        ) == list(enumerate(labels.tolist()))
        return sum(df.count() for df in tile_dfs)

    assert verify_and_count_tile_rows(12_000) <= 6 * verify_and_count_tile_rows(3_000)


def test_empty_input_returns_no_components(spark):
    assert jaccard.near_duplicate_classes(documents(spark, [])).collect() == []
