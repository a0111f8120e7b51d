import hashlib
from collections import defaultdict

import pytest

from natalens.llm import exact_dedup
from tests.llm.corpora import documents, edited, generate_words
from tests.support import plan_of, collect_sorted_rows


@pytest.mark.parametrize(("chunk_sentences", "id_bits"), [(8, 64), (1, 64), (8, 1)])
def test_groups_are_exact_despite_chunk_id_collisions(spark, chunk_sentences, id_bits):
    texts = [
        ". ".join(edited(generate_words(seed % 9, 20), seed % 31, seed % 2))
        for seed in range(300)
    ]
    texts = [text.upper() if n % 5 == 0 else text for n, text in enumerate(texts)]
    texts += [
        "a b",
        "b a",
        "a  b",
        "a b ",
        " a b",
        "a\nb",
        "ab",
        "Éa",
        "éa",
        "ÉA",
        "K",
        "k",
        " ",
        "",
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[text.encode().lower()].append(doc_id)

    groups_df = exact_dedup.duplicate_groups(
        documents(spark, enumerate(texts)), chunk_sentences, id_bits
    )

    assert "Python" not in plan_of(groups_df)
    assert collect_sorted_rows(groups_df.drop("content_hash")) == sorted(
        (
            doc_id,
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            hashlib.sha256(normalized_text).hexdigest(),
        )
        for normalized_text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_handles_edge_case_rows_and_skewed_group(spark, nothing_is_small):
    long_text = " ".join(generate_words(0, 200_000))
    rows = [(1, None), (2, ""), (None, ""), (3, "twice"), (3, "twice"), (None, "alone")]
    rows += [
        (4, long_text),
        (5, long_text.upper()),
        (6, f"{long_text}."),
        *((n, "hot") for n in range(100, 3_100)),
    ]

    groups_df = exact_dedup.duplicate_groups(documents(spark, rows)).select(
        "doc_id", "keep_id", "group_size", "kept"
    )

    assert collect_sorted_rows(groups_df) == [
        *[(1, 2, 3, False), (2, 2, 3, True), (3, 3, 2, True), (3, 3, 2, True)],
        *[(4, 5, 2, False), (5, 5, 2, True), (6, 6, 1, True)],
        *((n, 3_099, 3_000, n == 3_099) for n in range(100, 3_100)),
        *[(None, 2, 3, False), (None, None, 1, True)],
    ]


def test_empty_input_returns_no_groups(spark):
    assert exact_dedup.duplicate_groups(documents(spark, [])).collect() == []
