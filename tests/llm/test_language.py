import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from natalens.llm import language, queries
from natalens.llm.arrays import mix64
from tests.llm.corpora import documents
from tests.support import collect_sorted_rows

# Synthetic test sentences.
SENTENCES = [
    (1, "the weather is nice and the children are playing with their friends", "en"),
    (2, "das Wetter ist schön und die Kinder spielen mit ihren Freunden", "de"),
    (3, "погода хорошая и дети играют со своими друзьями", "ru"),
]


def make_labelled_documents(spark, rows):
    return documents(spark, rows, ", lang string")


def test_trigrams_are_counted_per_text():
    texts = ["Été, ÉTÉ!", None, "12 ?", "a", " 中文 x1y "]
    normalized = [
        re.sub(r"[\W\d]+", " ", f" {(text or '').lower()} ") for text in texts
    ]
    expected = Counter(
        (row, text[i : i + 3])
        for row, text in enumerate(normalized)
        for i in range(len(text) - 2)
    )

    trigram_counts = zip(
        *language.count_trigrams(pa.array(texts), np.arange(len(texts)))
    )

    decoded = {
        (row, "".join(chr(trigram >> shift & 2**21 - 1) for shift in (42, 21, 0))): n
        for trigram, row, n in trigram_counts
    }
    assert decoded == expected


def test_permuted_trigrams_have_nearly_orthogonal_vectors():
    trigrams = np.array(
        [a << 42 | b << 21 | c for a in b"abc" for b in b"abc" for c in b"abc"]
    )
    vectors = language.encode_trigrams(trigrams, 2048)
    assert np.abs(vectors @ vectors.T / 2048 - np.eye(27)).max() < 0.1


def test_handles_edge_case_rows(spark):
    profiles = language.fit_profiles(
        make_labelled_documents(
            spark, [*SENTENCES, (4, None, "xx"), (5, "42", "yy"), (6, "bla", None)]
        )
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (4, "DIE Kinder"),
        (4, "DIE Kinder"),
        (None, "хорошие дети"),
    ]
    rows.append((5, "7 " * 600_000 + "the children"))

    predictions = collect_sorted_rows(profiles.identify(documents(spark, rows)))

    assert profiles.languages == ["de", "en", "ru"]
    assert predictions[:3] == [(1, "und", 0), (2, "und", 0), (3, "und", 0)]
    assert [row[:2] for row in predictions[3:]] == [
        (4, "de"),
        (4, "de"),
        (5, "en"),
        (None, "ru"),
    ]
    assert all(0 < score < 1 for _, _, score in predictions[3:])
    assert profiles.identify(documents(spark, [])).isEmpty()


def test_ties_resolve_to_first_language_alphabetically(spark):
    docs = make_labelled_documents(
        spark, [(1, "same text", "b"), (2, "same text", "a")]
    )
    assert collect_sorted_rows(language.fit_profiles(docs).identify(docs)) == [
        (n, "a", pytest.approx(1)) for n in (1, 2)
    ]


def test_empty_training_set_predicts_undetermined(spark):
    profiles = language.fit_profiles(make_labelled_documents(spark, []))
    assert collect_sorted_rows(
        profiles.identify(make_labelled_documents(spark, SENTENCES[:1]))
    ) == [(1, "und", 0)]


def test_accuracy_on_held_out_sample_documents(spark, data_dir):
    predictions_df = queries.language_predictions(spark, data_dir).join(
        queries.read_table(spark, data_dir), "doc_id"
    )
    rows = predictions_df.select("doc_id", "held_out", "lang_pred", "lang").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_predictions_match_numpy_hypervector_reference(spark):
    def encode_letter(letter: str) -> np.ndarray:
        bits = mix64(
            np.array([ord(letter) << 32 | lane for lane in range(32)], np.uint64)
        )
        return np.where(np.unpackbits(bits.view(np.uint8)), -1, 1)

    def build_profile(*texts: str) -> np.ndarray:
        normalized = [re.sub(r"[\W\d]+", " ", f" {text.lower()} ") for text in texts]
        total = sum(
            round(4 * count**0.5)
            * np.roll(encode_letter(a), 128)
            * np.roll(encode_letter(b), 64)
            * encode_letter(c)
            for (a, b, c), count in Counter(
                text[i : i + 3] for text in normalized for i in range(len(text) - 2)
            ).items()
        )
        return total / np.linalg.norm(total)

    train_rows = [*SENTENCES, (4, "the other children, the other weather", "en")]
    prototypes = {
        lang: build_profile(*(row[1] for row in train_rows if row[2] == lang))
        for _, _, lang in train_rows
    }
    texts = [
        "Their weather is nicer.",
        "Die Freunde spielen schön!",
        "дети 123 играют",
        "the Kinder",
    ]

    predictions_df = language.fit_profiles(
        make_labelled_documents(spark, train_rows)
    ).identify(documents(spark, enumerate(texts)))

    nearest = [
        max((build_profile(text) @ vector, lang) for lang, vector in prototypes.items())
        for text in texts
    ]
    assert collect_sorted_rows(predictions_df) == [
        (n, lang, pytest.approx(cosine)) for n, (cosine, lang) in enumerate(nearest)
    ]
