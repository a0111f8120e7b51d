import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from natalens.llm import repeats
from natalens.llm.repeats import remove_repeats
from natalens.llm.run_index import RunLengthIndex, suffix_array
from natalens.llm.texts import Texts
from tests.llm.corpora import documents, edited, generate_words
from tests.support import sort_rows

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abab" * 20]), max_size=20
).map(b"".join)


def brute_force_reference(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window, result = {}, []
    for doc_id, raw in sort_rows(texts):
        removal_mask = bytearray(len(raw))
        for i in range(len(raw) - window + 1 if doc_id is not None else 0):
            if first_doc_by_window.setdefault(raw[i : i + window], doc_id) < doc_id:
                removal_mask[i : i + window] = b"x" * window
        retained_bytes = bytes(
            byte for byte, is_removed in zip(raw, removal_mask) if not is_removed
        )
        result.append(
            (
                doc_id,
                len(raw),
                [run.span() for run in re.finditer(b"x+", removal_mask)],
                retained_bytes,
            )
        )
    return sort_rows(result)


def run_repeat_removal(spark, rows: list[tuple], **options) -> list[tuple]:
    result = remove_repeats(documents(spark, rows), **options).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in result
    )


@given(REPETITIVE_BYTES)
def test_suffixes_are_sorted(raw):
    text = [*(byte + 1 for byte in raw), 0]
    assert suffix_array(np.array(text, np.uint16)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@settings(deadline=None, max_examples=60)
@given(
    texts=st.lists(REPETITIVE_BYTES, max_size=4),
    query=REPETITIVE_BYTES,
    longest=st.integers(1, 60),
)
def test_matching_statistics_match_brute_force(texts, query, longest):
    def get_match_length(pattern: bytes) -> int:
        return max(
            n
            for n in range(len(pattern) + 1)
            if n == 0 or any(pattern[:n] in text for text in texts)
        )

    index = RunLengthIndex(Texts.of(pa.array(texts, pa.binary())))
    lengths = index.matching_statistics(np.frombuffer(query, np.uint8), longest)
    assert lengths.tolist() == [
        get_match_length(query[i : i + longest]) for i in range(len(query))
    ]


def test_duplicates_add_few_runs_to_index():
    single_index, duplicated_index = (
        RunLengthIndex(Texts.of(pa.array([" ".join(generate_words(0, 200))] * copies)))
        for copies in (1, 50)
    )
    assert duplicated_index.run_count <= single_index.run_count + 4


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(50, 2**21), (50, 4_000), (9, 20_000)]
)
def test_removals_match_brute_force(spark, window, shard_bytes):
    rng = random.Random(0)
    texts = [
        " ".join(edited(generate_words(0, 80), seed, seed % 9)) for seed in range(100)
    ]
    texts += [
        " é ".join(
            generate_words(seed, seed % 7)
            + generate_words(1, 12)
            + generate_words(-seed, 5)
        )
        for seed in range(2, 100)
    ]
    texts += [
        "".join(rng.choices(["ab" * 16, "b", "😀"], k=rng.randrange(12)))
        for _ in range(100)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert run_repeat_removal(
        spark, rows, window=window, shard_bytes=shard_bytes
    ) == brute_force_reference(rows, window)


def test_handles_edge_case_rows(spark, nothing_is_small):
    passage, other_passage, long_text = (
        " ".join(generate_words(seed, length))
        for seed, length in enumerate([30, 30, 60_000])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, passage * 2),
        (3, passage * 2),
        (3, passage),
        (None, passage),
        (None, other_passage),
    ]
    rows += [
        (4, passage[:49]),
        (5, passage[:50]),
        (5, f"x{passage}y"),
        (6, other_passage[:30]),
        (7, other_passage[30:60]),
        (8, other_passage),
    ]
    rows += [
        (9, long_text),
        (10, long_text.replace("w77 ", "")),
        (11, "a" * 40_000),
        (12, "a" * 50_000),
    ]
    assert run_repeat_removal(spark, rows) == brute_force_reference(rows, 50)


def test_empty_input_returns_no_rows(spark):
    assert run_repeat_removal(spark, []) == []


def test_long_duplicate_texts_are_matched_in_bounded_shards(spark, monkeypatch):
    words = generate_words(0, 60_000)
    original_in_shards = repeats._in_shards
    shard_sizes = []
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words)),
        (0, " ".join(edited(words, 1, 50)[20_000:40_000])),
    ]

    def record_shard_sizes(*args):
        shards = original_in_shards(*args)
        shard_sizes.extend(
            size for _, size in shards.agg(F.sum(F.octet_length("text"))).collect()
        )
        return shards

    monkeypatch.setattr(repeats, "_in_shards", record_shard_sizes)
    assert run_repeat_removal(spark, rows, shard_bytes=10_000) == brute_force_reference(
        rows, 50
    )
    assert max(shard_sizes) < 8 * 10_000 < len(rows[0][1]) / 3
