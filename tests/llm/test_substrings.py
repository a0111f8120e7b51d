import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from natalens.llm import count_min, substrings
from natalens.llm.census import assign_blocks
from tests.llm.corpora import documents, edited, generate_words
from tests.support import make_df, sort_rows, plan_of


def brute_force_reference(rows: list[tuple], window: int) -> list[tuple]:
    tokenized = [(text or "").encode().split() for _, text in rows]
    windows = [
        [b" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in windows for ngram in ngrams)
    result = []
    for (doc_id, _), words, ngrams in zip(rows, tokenized, windows):
        repeat_mask = bytearray(len(words))
        for i, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                repeat_mask[i : i + window] = b"x" * window
        deduped_text = b" ".join(
            word for word, is_repeated in zip(words, repeat_mask) if not is_repeated
        ).decode()
        result.append(
            (
                doc_id,
                len(words),
                [match.span() for match in re.finditer(b"x+", repeat_mask)],
                deduped_text,
            )
        )
    return sort_rows(result)


def run_substring_removal(spark, rows: list[tuple], **options) -> list[tuple]:
    results = substrings.remove_repeated_windows(
        documents(spark, rows), **options
    ).collect()
    return sort_rows(
        (row.doc_id, row.n_words, [tuple(span) for span in row.spans], row.kept)
        for row in results
    )


def make_chunks(spark, rows: list[tuple]):
    return make_df(spark, "doc_id bigint, text string", rows).selectExpr(
        "*", "0L AS content_hash", "0L AS start"
    )


@pytest.mark.parametrize(
    ("depth", "width", "most_false"), [(1, 1, 1.0), (3, 20_000, 0.02), (2, 2**40, 0.0)]
)
def test_merged_sketches_have_no_false_negatives_and_bounded_false_positives(
    depth, width, most_false
):
    blocks = [
        np.random.default_rng(seed).integers(20_000, size=1_000).astype(np.uint64)
        for seed in range(5)
    ]
    sketch = count_min.CountMinSketch(depth, width, least_stripes=7)

    partials = pa.concat_tables(
        sketch.of_block(block_id, keys) for block_id, keys in enumerate(blocks)
    )
    stripes = (
        partials.filter(pc.field("stripe") == stripe)
        for stripe in partials["stripe"].unique()
    )
    merged = pa.concat_tables(map(count_min.merge_stripe, stripes))
    masks = [
        sketch.estimated_repeats(keys, merged.filter(pc.field("block") == n))
        for n, keys in enumerate(blocks)
    ]

    keys = np.concatenate(blocks).astype(int)
    estimated = np.concatenate(masks)
    repeated = np.bincount(keys)[keys] > 1
    assert estimated[repeated].all()
    assert estimated[~repeated].mean() <= most_false


@pytest.mark.parametrize(
    ("window", "options"),
    [
        (35, {}),
        (35, {"counters_per_window": 0.01, "block_bytes": 3_000}),
        (6, {"counters_per_window": 2, "sketch_depth": 1, "block_bytes": 2_000}),
        (1, {"counters_per_window": 1}),
    ],
)
def test_removal_matches_brute_force_regardless_of_sketch_accuracy(
    spark, window, options
):
    rng = random.Random(0)
    texts = [edited(generate_words(0, 150), seed, seed % 9) for seed in range(60)]
    texts += [
        generate_words(seed, seed % 50)
        + generate_words(1, 30 + seed % 9)
        + generate_words(500 + seed, 20)
        for seed in range(2, 100)
    ]
    texts += [
        generate_words(seed, 40) + ["between"] + generate_words(seed, 33 + seed % 5)
        for seed in range(200, 210)
    ]
    texts += [
        rng.choices(["a", "A", "é 😀"], [30, 1, 1], k=rng.randrange(90))
        for _ in range(40)
    ]
    texts += [generate_words(300, 900), generate_words(300, 900)[100:600]]
    rows = [
        (n - 50, "".join(word + rng.choice([" ", " ", "\r\n", "\v"]) for word in t))
        for n, t in enumerate(texts)
    ]
    assert run_substring_removal(
        spark, rows, window=window, **options
    ) == brute_force_reference(rows, window)


def test_only_candidates_reach_exact_pass_and_texts_are_shuffled_once(spark):
    rows = [(n, " ".join(generate_words(n, 300))) for n in range(100)] + [
        (100, " ".join(generate_words(0, 134)))
    ]
    total_df = substrings.find_candidate_passages(
        make_chunks(spark, rows), 35, 2, 24, 2**14
    ).agg(F.sum("n_windows"))
    assert 200 <= total_df.collect()[0][0] < 200 + 100 * 266 / 200
    assert "ReusedExchange" in plan_of(total_df)


def test_duplicate_rows_do_not_skew_blocks(spark):
    blocks = assign_blocks(
        make_chunks(spark, [(7, "the same row " * 10)] * 2_000), block_bytes=20_000
    )
    assert (
        blocks.rows.groupBy("block").count().agg(F.max("count")).first()[0]
        < 2 * 2_000 / blocks.count
    )


def test_handles_edge_case_rows(spark, nothing_is_small):
    passage, other, long_text = (
        " ".join(generate_words(seed, length))
        for seed, length in enumerate([35, 40, 400_000])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, passage),
        (4, passage),
        (None, other),
        (None, f"x {other} y"),
    ]
    rows += [
        (5, passage.upper()),
        (6, "short text"),
        (7, "short text"),
        (8, "a " * 35),
        (9, "b " * 36),
    ]
    rows += [
        (10, f"\n{long_text}"),
        (11, long_text[800_000:1_100_000]),
        (12, " " * 2**21),
        (13, "z" * 2**21),
    ]
    assert run_substring_removal(spark, rows) == brute_force_reference(rows, 35)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "too short")]])
def test_removes_nothing_when_input_has_no_full_window(spark, rows):
    assert run_substring_removal(spark, rows) == brute_force_reference(rows, 35)
