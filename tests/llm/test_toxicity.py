import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from natalens.llm import queries, toxicity
from natalens.llm.arrays import mix64
from tests.llm.corpora import documents, generate_words
from tests.support import make_arrow_table, make_df, collect_sorted_rows

# Synthetic test data: every fifth document contains invented insults.
TEXTS = [
    (n, " ".join(generate_words(n, 60) + ["blorgwit", "Snarfhead"] * (n % 5 == 0)))
    for n in range(400)
]
LABELS = [(n, int(n % 5 == 0)) for n in range(400)]


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    edge_case_texts = [(None, "no id"), (900, None), TEXTS[0]]
    edge_case_labels = [(None, 1), (1, None), (900, 0), (0, 0), (999, 1)]
    return toxicity.fit(
        documents(spark, TEXTS + edge_case_texts),
        labels(spark, LABELS + edge_case_labels),
    )


def test_flags_unseen_misspellings_but_not_unseen_clean_words(spark, model):
    endings = ["blorgwitt snarfheads", "BLORGWITS xsnarfhead", "lovely weather"]
    docs = documents(
        spark,
        [
            (n, " ".join([*generate_words(1_000, 30), ending]))
            for n, ending in enumerate(endings)
        ],
    )
    assert collect_sorted_rows(toxicity.classify(docs, model).drop("score")) == [
        (0, 1),
        (1, 1),
        (2, 0),
    ]


def reference_ngrams(text: str) -> tuple[list[int], int]:
    """Return the embedding table index of each n-gram in the text, and the word count."""
    words = [f"<{word}>".encode() for word in re.findall(r"[^\W_]+", text.lower())]
    ngrams = [
        word[i : i + n]
        for word in words
        for n in range(3, 9)
        for i in range(len(word) - n + 1)
    ]
    packed = np.array(
        [int.from_bytes(ngram.rjust(8, b"\0"), "little") for ngram in ngrams], np.uint64
    )
    return (mix64(packed) >> 42).tolist(), len(words)


def reference_forward_pass(
    text: str, vectors: dict, weights: np.ndarray, biases: np.ndarray
) -> np.ndarray:
    ngrams, n_words = reference_ngrams(text)
    embedding_sum = sum(
        (vectors[ngram] for ngram in ngrams if ngram in vectors), np.zeros(len(weights))
    )
    exp_logits = np.exp(embedding_sum * 50 / (n_words + 20) @ weights + biases)
    return exp_logits / exp_logits.sum()


def test_scores_match_reference_forward_pass(spark, model):
    texts = [
        TEXTS[0][1],
        TEXTS[1][1],
        "“Blorgwit”—w17, été…",
        "snarfh3ad " + " ".join(generate_words(7, 90)),
        "",
    ]
    vectors = dict(collect_sorted_rows(model.table))
    scores = [
        score
        for _, score, _ in collect_sorted_rows(
            toxicity.classify(documents(spark, enumerate(texts)), model)
        )
    ]
    expected = [
        reference_forward_pass(text, vectors, model.weights, model.biases)[1]
        for text in texts
    ]
    assert scores == pytest.approx(expected, rel=1e-4)


def test_gradients_match_finite_differences():
    texts = ["you blorg blorg", "a blob", "", "you"]
    targets = np.array([1, 0, 0, 1])
    rng = np.random.default_rng(0)
    subwords = toxicity.extract_subwords(pa.array(texts))
    ngrams, indices = np.unique(subwords.grams, return_inverse=True)
    parameters = [
        rng.normal(0, 0.1, shape) for shape in [(len(ngrams), 3), (3, 2), (1, 2)]
    ]

    def compute_loss(param: np.ndarray, index: tuple, delta: float) -> float:
        param[index] += delta
        vectors = dict(zip(ngrams.tolist(), parameters[0]))
        probabilities = [
            reference_forward_pass(text, vectors, parameters[1], parameters[2][0])
            for text in texts
        ]
        param[index] -= delta
        return -sum(
            np.log(class_probs[label])
            for class_probs, label in zip(probabilities, targets)
        )

    for param, gradient in zip(
        parameters,
        toxicity.compute_gradients(
            subwords._replace(grams=indices), targets, *parameters
        ),
    ):
        numerical_gradient = [
            (compute_loss(param, index, 1e-6) - compute_loss(param, index, -1e-6))
            / 2e-6
            for index in np.ndindex(param.shape)
        ]
        assert gradient.ravel() == pytest.approx(numerical_gradient, abs=1e-6)


def test_learns_embedding_for_every_sampled_ngram(spark):
    texts = [(n, f"{text} rare{n**3}word") for n, text in TEXTS]
    model = toxicity.fit(documents(spark, texts), labels(spark, LABELS))
    training_ngrams = {
        ngram for _, text in texts for ngram in reference_ngrams(text)[0]
    }
    assert len(training_ngrams) > 2**15
    assert {
        ngram for ngram, vector in collect_sorted_rows(model.table) if any(vector)
    } == training_ngrams


@pytest.mark.parametrize("bound", [{"sample_rows": 3}, {"sample_bytes": 25}])
def test_sample_respects_row_and_byte_limits(spark, bound):
    docs = documents(spark, enumerate(letter * 10 for letter in "abcdefgh"))
    model = toxicity.fit(docs, labels(spark, LABELS[:8]), **bound)
    assert model.table.count() == 3 * len(set(reference_ngrams("a" * 10)[0]))


def test_model_averaged_across_shards_separates_classes(spark):
    docs = documents(spark, TEXTS)
    model = toxicity.fit(docs, labels(spark, LABELS), sample_bytes=100_000)
    assert collect_sorted_rows(toxicity.classify(docs, model).drop("score")) == LABELS


def test_drops_all_documents_when_trained_only_on_toxic_examples(spark):
    docs = documents(spark, TEXTS[:10])
    assert toxicity.drop_toxic(
        docs, toxicity.fit(docs, labels(spark, [(0, 1), (5, 1)]))
    ).isEmpty()


def test_handles_edge_case_rows(spark, model):
    text_with_toxic_suffix = " ".join(
        generate_words(1, 300_000) + ["blorgwit snarfhead"] * 10_000
    )
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "😀"),
            (3, "😀"),
            (None, "blorgwit"),
            (4, text_with_toxic_suffix),
        ],
    )

    scored = collect_sorted_rows(toxicity.classify(docs, model))
    non_toxic_df = toxicity.drop_toxic(docs, model)

    assert [predicted for _, _, predicted in scored] == [0, 0, 0, 0, 1, 1]
    assert 0 < scored[0][1] == scored[1][1] < 0.3
    assert non_toxic_df.columns == docs.columns
    assert collect_sorted_rows(non_toxic_df.select("doc_id", "score")) == [
        (1, "extra"),
        (2, "extra"),
        (3, "extra"),
        (3, "extra"),
    ]
    assert toxicity.classify(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize("known", [[], [(1, 0), (2, 0)]])
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, known):
    docs = documents(spark, TEXTS[:10])
    assert (
        toxicity.drop_toxic(docs, toxicity.fit(docs, labels(spark, known))).count()
        == 10
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def fit_embeddings(label_rows: list[tuple]) -> list:
        pq.write_table(
            make_arrow_table("doc_id bigint, toxic int", label_rows),
            tmp_path / "labels.parquet",
        )
        return collect_sorted_rows(
            queries.fit_toxicity_model(spark, str(tmp_path)).table
        )

    pq.write_table(
        make_arrow_table("doc_id bigint, text string", TEXTS),
        tmp_path / "documents.parquet",
    )
    flipped_labels = [
        (n, 1 - label if zlib.crc32(str(n).encode()) % 4 == 2 else label)
        for n, label in LABELS
    ]
    assert fit_embeddings(LABELS) == fit_embeddings(flipped_labels[::-1])


def test_accuracy_on_held_out_sample_documents(spark, larger_data_dir):
    scores_df = queries.toxicity_scores(spark, larger_data_dir).where("held_out")
    labeled_scores = (
        scores_df.join(queries.read_table(spark, larger_data_dir, "labels"), "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert labeled_scores.predicted[labeled_scores.toxic == 1].mean() >= 0.9
    assert labeled_scores.predicted[labeled_scores.toxic == 0].mean() <= 0.01
