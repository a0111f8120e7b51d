import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from natalens.llm import bpe, queries
from natalens.llm.merge_tree import MergeTable, merge_words
from tests.llm.corpora import documents, generate_words
from tests.support import plan_of, collect_sorted_rows

TRICKY_PARTS = [
    *" \n\t.,'asÉéΣİ1²中😀",
    "  ",
    "ll",
    "the",
    "́",
    "\xa0",
    "\x1c",
    "\x85",
    "\0",
    "</w>",
    "aaaaaaa",
]
SPECIAL_PARTS = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codecs(request):
    vocabulary = bpe.Vocabulary.load(request.param)
    return (
        bpe.Encoder(vocabulary),
        bpe.Decoder(vocabulary),
        load_reference_tokenizer(request.param),
    )


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("copies", [1, 10], ids=["alone", "side by side"])
@settings(deadline=None)
@given(
    pairs=st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 5)), unique=True, max_size=12
    ),
    words=st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=8),
)
def test_merges_leftmost_lowest_rank_pair_first(copies, pairs, words):
    def merge_naively(word: list[int]) -> list[int]:
        while candidates := [
            (pairs.index(pair), pos)
            for pos, pair in enumerate(zip(word, word[1:]))
            if pair in pairs
        ]:
            rank, pos = min(candidates)
            word = [*word[:pos], 3 + rank, *word[pos + 2 :]]
        return word

    words = words * copies
    table = MergeTable.of([(*pair, 3 + rank) for rank, pair in enumerate(pairs)])
    tokens, lengths = merge_words(
        np.array(sum(words, []), int),
        np.array([len(word) for word in words], int),
        table,
    )

    expected = [merge_naively(word) for word in words]
    assert tokens.tolist() == sum(expected, [])
    assert lengths.tolist() == [len(word) for word in expected]


def test_encode_matches_reference_for_very_long_words(codecs):
    encoder, _, reference = codecs
    words = ["a" * 100_000, "".join(random.Random(0).choices("etaoinshré", k=100_000))]
    expected = [reference.encode(word, add_special_tokens=False).ids for word in words]
    assert encoder.encode(pa.array(words)).to_pylist() == expected


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(TRICKY_PARTS + SPECIAL_PARTS)).map("".join),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_for_arbitrary_text(codecs, texts):
    encoder, decoder, reference = codecs
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert decoder.decode(ids).to_pylist() == [
        reference.decode(seq, skip_special_tokens=False) for seq in expected
    ]


def test_byte_vocabulary_round_trips_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "ab" * 3_000),
    ]
    rows.append((5, " ".join(generate_words(0, 500_000, vocabulary=50))))
    vocabulary = bpe.Vocabulary.load("byte_bpe_50k.json")

    decoded = bpe.decode(bpe.encode(documents(spark, rows), vocabulary), vocabulary)

    assert decoded.select("doc_id", "decoded").collect() == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert bpe.encode(documents(spark, []), vocabulary).isEmpty()


def test_null_ids_decode_to_null(codecs):
    assert codecs[1].decode(pa.array([None, []], pa.list_(pa.int32()))).to_pylist() == [
        None,
        "",
    ]


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    spec = json.loads(load_reference_tokenizer("byte_bpe_50k.json").to_str()) | {
        "pre_tokenizer": {"type": "Whitespace"}
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="supported"):
        bpe.Vocabulary.load("other.json", str(tmp_path))


def test_sample_document_digests_match_reference(spark, data_dir):
    reference = load_reference_tokenizer(queries.VOCABULARY_FILE)
    expected = []
    for doc_id, text in collect_sorted_rows(
        queries.read_table(spark, data_dir).select("doc_id", "text")
    ):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )

    result = queries.token_round_trip(spark, data_dir)

    assert collect_sorted_rows(result) == expected
    assert "Exchange" not in plan_of(result)
