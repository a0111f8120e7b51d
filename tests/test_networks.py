import random
from collections import Counter
from itertools import combinations

import pytest

from natalens.operators import networks
from tests.support import make_df, collect_sorted_rows


def certificates(spark, code_sets):
    return make_df(
        spark, "atestado string", [("/".join(codes),) for codes in code_sets]
    )


@pytest.mark.parametrize(("min_together", "short_set"), [(5, 4), (3, 0), (1, 4)])
def test_cooccurrences_match_brute_force(spark, min_together, short_set):
    rng = random.Random(min_together)
    codes = [f"C{n:02d}" for n in range(60)]
    code_sets = [
        rng.sample(codes, rng.choice([1, 2, 3, 4, 4, 4, 9, 30])) for _ in range(70)
    ]
    code_sets += code_sets[:15] * 2
    pair_counts = Counter(
        pair for code_set in code_sets for pair in combinations(sorted(code_set), 2)
    )

    cooccurrences_df = networks.compute_cooccurrences(
        certificates(spark, code_sets), min_together, short_set
    )

    expected = sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= min_together
    )
    assert (
        collect_sorted_rows(
            cooccurrences_df.select("category_a", "category_b", "together")
        )
        == expected
    )


def test_large_code_set_is_counted_without_pairwise_expansion(spark, monkeypatch):
    codes = [f"{n:03x}" for n in range(2_000)]
    code_sets = [
        codes,
        *[codes[offset : offset + 2] for offset in range(0, 2_000, 2)] * 4,
    ]
    original_count_pairs = networks._count_pairs
    max_set_sizes = []

    def count_pairs_spy(code_sets_df):
        max_set_sizes.append(
            code_sets_df.selectExpr("max(size(categories))").first()[0]
        )
        return original_count_pairs(code_sets_df)

    monkeypatch.setattr(networks, "_count_pairs", count_pairs_spy)
    cooccurrences_df = networks.compute_cooccurrences(
        certificates(spark, code_sets), min_together=5
    )

    assert collect_sorted_rows(cooccurrences_df.groupBy("together").count()) == [
        (5, 1_000)
    ]
    assert max_set_sizes == [2]
