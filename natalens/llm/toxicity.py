"""Toxicity scoring with a bag-of-subwords classifier (Joulin et al., 2017; Bojanowski et al., 2017).

A word embedding is the sum of its character n-gram embeddings, and a text embedding is the mean over its words. A
linear softmax layer, trained jointly with the embeddings, maps this to a probability. An unseen misspelling shares
most of its n-grams with the word it obfuscates, so it gets a similar embedding.

N-grams are hashed into a fixed-size embedding table, so there is no vocabulary to truncate. A toxic text differs from
a clean one in only a few words out of hundreds, so a uniform learning rate would overfit to the other words. Spark
therefore first computes the class counts of each table row, which determine its learning rate. A few tasks then each
train on one shard of the sample from the same initialization, and Spark averages their parameters.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalens.llm.arrays import (
    expand_segments,
    list_array,
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
    mix64,
)
from natalens.llm.census import group_round_robin
from natalens.llm.texts import ALPHANUMERIC, Texts, sliding_uint64, iter_chunks
from natalens.sources.scratch import materialize, temporary_table

THRESHOLD = 0.3

_GRAM_BYTES = np.arange(3, 9)
_HASH_BITS = 22
_SCORED_BYTES = 2 * 2**20
_COUNTED_BYTES = 2**19
_MINIBATCH_BYTES = 2**19
_STEPS_PER_VISIT = 4
_FULL_SAMPLE_SHARDS = 8
# Means are scaled to 50 words and smoothed with 20 padding words, so one word cannot dominate a very short text.
_PER_WORDS, _BLANK_WORDS = 50, 20
# G statistic at which a row's learning rate is halved. Rows with chance-level class counts are barely updated.
_DOUBTFUL_EVIDENCE = 12.0
_LEAST_RATE = 4e-8
_TABLE_RATE = 0.4
_SOFTMAX_RATE = 0.5
# Pseudocount used to initialize the bias of a class with no examples.
_UNSEEN_EXAMPLES = 0.01
_SIGNS = np.array([-1, 1], np.float32)


class Subwords(NamedTuple):
    """Subword features for a batch of texts.

    ``words`` holds word IDs, segmented into texts by ``text_lengths``. ``grams`` holds n-gram IDs, segmented into
    distinct words by ``word_lengths``.
    """

    words: np.ndarray
    text_lengths: np.ndarray
    grams: np.ndarray
    word_lengths: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """An embedding ``vector`` for each hashed ``gram`` seen in training, plus the clean/toxic softmax parameters."""

    table: DataFrame
    weights: np.ndarray
    biases: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null and wordless texts score as the zero vector."""
        # Mean pooling and the output projection are both linear, so tasks need only one scalar per embedding row.
        gram_logit = sum(
            F.col("vector")[axis] * weight
            for axis, weight in enumerate((self.weights @ _SIGNS).tolist())
        )
        gram_logits = _broadcast_gram_values(self.table, gram_logit)
        bias = float(self.biases @ _SIGNS)

        @F.arrow_udf("double")
        def score_toxicity(texts: pa.Array) -> pa.Array:
            margins = [
                _mean_pool(extract_subwords(texts[chunk]), gram_logits.value)
                for chunk in iter_chunks(texts, _SCORED_BYTES)
            ]
            return pa.array(_toxic_probability(np.concatenate(margins) + bias))

        return score_toxicity(text)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 16_000,
    sample_bytes: int = 64 * 2**20,
    embedding_dim: int = 4,
    min_steps: int = 100,
) -> ToxicityModel:
    """Train on the full texts of a deterministic pseudo-random sample of the labelled documents.

    Sampling stops at ``sample_rows`` documents, or after the document that crosses ``sample_bytes``. Together with
    the fixed-size embedding table, this bounds training memory. ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null
    labels and IDs are ignored, conflicting labels resolve to toxic, and duplicate texts count once. Unless both classes
    are present, every text gets the same score: near 1 if all examples were toxic, otherwise near 0.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        sample_rows
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
        .distinct()
    )
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    with temporary_table(
        examples.withColumns({"key": F.xxhash64("text", "toxic"), "size": text_bytes})
    ) as keyed:
        preceding_bytes = F.sum("size").over(Window.orderBy("key")) - F.col("size")
        within_budget = keyed.select(
            "key", "size", preceding_bytes.alias("earlier")
        ).filter(F.col("earlier") < sample_bytes)
        max_key, n_examples, total_bytes = within_budget.agg(
            F.max("key"), F.count("*"), F.sum("size")
        ).first()
        sample = keyed.filter(F.col("key") <= max_key)
        learning_rates = _learning_rates(sample)
        n_shards = math.ceil(
            _FULL_SAMPLE_SHARDS * min(1, (total_bytes or 1) / sample_bytes)
        )
        shards = group_round_robin(
            sample.withColumn("shard", F.expr(f"int(pmod(key, {n_shards}))")),
            "shard",
            n_shards,
        )

        def train_shard(shard: pa.Table) -> pa.Table:
            grams, vectors = _train(
                shard, learning_rates.value, embedding_dim, min_steps
            )
            weighted_params = vectors.ravel() * (len(shard) / n_examples)
            return pa.table(
                {
                    "gram": grams,
                    "vector": list_array(
                        weighted_params, np.full(len(grams), embedding_dim)
                    ),
                }
            )

        params_by_gram = shards.applyInArrow(
            train_shard, "gram long, vector array<float>"
        ).groupBy("gram")
        sums = (
            F.sum(F.col("vector")[axis]).cast("float") for axis in range(embedding_dim)
        )
        avg_params = materialize(params_by_gram.agg(F.array(*sums).alias("vector")))
    if not n_examples:
        return ToxicityModel(
            avg_params, np.zeros((embedding_dim, 2)), np.log([1, _UNSEEN_EXAMPLES])
        )
    softmax_params = np.array(
        [vector for _, vector in sorted(avg_params.filter("gram < 0").collect())]
    )
    return ToxicityModel(
        avg_params.filter("gram >= 0"), softmax_params[:2].T, softmax_params[2:, 0]
    )


def classify(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each row's text and return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``).

    Null and duplicate IDs pass through. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``classify`` predicts as clean, preserving all columns."""
    return docs.filter(model.score("text") < threshold)


def extract_subwords(column: pa.Array) -> Subwords:
    """Tokenize into lowercase words, add < and > boundary markers, and hash each word's 3- to 8-byte n-grams."""
    texts = Texts.of(column).plain()
    words = texts.words(ALPHANUMERIC)
    encoded = texts.excerpts(words.starts, words.ends).to_arrow().dictionary_encode()
    vocab = Texts.of(
        pc.binary_join_element_wise(
            b"<", encoded.dictionary.cast(pa.binary()), b">", b""
        )
    )
    word_ids, offsets = expand_segments(vocab.lengths)
    in_bounds = (vocab.lengths[word_ids] - offsets)[:, None] >= _GRAM_BYTES
    grams = (
        sliding_uint64(vocab.raw)[:, None] << (64 - 8 * _GRAM_BYTES).astype(np.uint64)
    )[in_bounds]
    gram_ids = (mix64(grams) >> 64 - _HASH_BITS).view(np.int64)
    return Subwords(
        encoded.indices.to_numpy(),
        words.counts,
        gram_ids,
        segment_sums(in_bounds.sum(axis=1), vocab.lengths),
    )


def _gram_counts(subwords: Subwords) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, n-gram ID and count of each distinct (text, n-gram) pair."""
    rows, _ = expand_segments(subwords.text_lengths)
    lengths = subwords.word_lengths[subwords.words]
    grams = subwords.grams[
        concat_ranges(
            lengths_to_offsets(subwords.word_lengths)[subwords.words], lengths
        )
    ]
    pair_keys, counts = np.unique(
        np.repeat(rows, lengths) << _HASH_BITS | grams, return_counts=True
    )
    return *np.divmod(pair_keys, 2**_HASH_BITS), counts


def _learning_rates(sample: DataFrame) -> Broadcast:
    """Broadcast a learning rate per embedding row: higher for more predictive rows, and zero only for unseen ones."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros((2, 2**_HASH_BITS), np.int32)
        for chunk in _split_batches(batches):
            rows, grams, _ = _gram_counts(extract_subwords(chunk["text"]))
            np.add.at(
                doc_freqs.reshape(-1),
                chunk["toxic"].to_numpy()[rows] << _HASH_BITS | grams,
                np.int32(1),
            )
        seen_grams = np.flatnonzero(doc_freqs.any(axis=0)).astype(np.int32)
        yield pa.record_batch(
            {
                "gram": seen_grams,
                "clean": doc_freqs[0, seen_grams],
                "toxic": doc_freqs[1, seen_grams],
            }
        )

    counts = (
        sample.select("text", "toxic")
        .mapInArrow(count_doc_frequencies, "gram int, clean int, toxic int")
        .groupBy("gram")
    )
    with temporary_table(
        counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ) as totals:
        clean, toxic = F.col("clean"), F.col("toxic")
        toxic_prior = (
            totals.agg(F.try_divide(F.sum(toxic), F.sum(clean + toxic))).first()[0]
            or 0.0
        )

        def g_test_term(observed: Column, prior: float) -> Column:
            return F.when(
                observed > 0, 2 * observed * F.log(observed / (clean + toxic) / prior)
            ).otherwise(0.0)

        odds = (
            (g_test_term(toxic, toxic_prior) + g_test_term(clean, 1 - toxic_prior))
            / _DOUBTFUL_EVIDENCE
        ) ** 6
        effect_size = (toxic + 2 * toxic_prior) / (clean + toxic + 2) - toxic_prior
        return _broadcast_gram_values(
            totals, _LEAST_RATE + _TABLE_RATE * effect_size**2 * odds / (1 + odds)
        )


def _broadcast_gram_values(df: DataFrame, value: Column) -> Broadcast:
    """Broadcast ``value`` as a fixed-size (16 MB) dense array indexed by ``gram``, with zeros for missing n-grams."""
    values = np.zeros(2**_HASH_BITS, np.float32)
    for batch in (
        df.select(F.col("gram").cast("int"), value.cast("float").alias("number"))
        .toArrow()
        .to_batches()
    ):
        values[batch["gram"].to_numpy()] = batch["number"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(values)


def _train(
    shard: pa.Table, learning_rates: np.ndarray, embedding_dim: int, min_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross-entropy jointly over embeddings, weights and biases, running full epochs on one shard.

    Returns row indices and their vectors. Rows -4 to -1 hold the per-class weights and then the per-class biases,
    followed by the updated embedding rows. Each minibatch updates only the rows it uses.
    """
    texts = shard["text"].combine_chunks()
    labels = shard["toxic"].to_numpy()
    order = np.argsort(shard["key"].to_numpy())
    minibatches = np.array_split(
        order, min(len(order), pc.sum(shard["size"]).as_py() // _MINIBATCH_BYTES + 1)
    )
    n_epochs = math.ceil(min_steps / _STEPS_PER_VISIT / len(minibatches))

    embeddings = _AdaGrad.of(
        np.zeros((len(learning_rates), embedding_dim), np.float32), learning_rates
    )
    weights = _AdaGrad.of(
        np.random.default_rng(0).normal(0, embedding_dim**-0.5, (embedding_dim, 2)),
        _SOFTMAX_RATE,
    )
    biases = _AdaGrad.of(
        np.log([np.bincount(labels, minlength=2) + _UNSEEN_EXAMPLES]), _SOFTMAX_RATE
    )
    for batch_indices in minibatches * n_epochs:
        subwords = extract_subwords(texts.take(batch_indices))
        encoded = pa.array(subwords.grams).dictionary_encode()
        rows, subwords = encoded.dictionary.to_numpy(), subwords._replace(
            grams=encoded.indices.to_numpy()
        )
        batch_embeddings = _AdaGrad(*(state[rows] for state in embeddings))
        for _ in range(_STEPS_PER_VISIT):
            gradients = compute_gradients(
                subwords,
                labels[batch_indices],
                batch_embeddings.values,
                weights.values,
                biases.values,
            )
            for params, gradient in zip((batch_embeddings, weights, biases), gradients):
                params.step(gradient)
        embeddings.values[rows], embeddings.squares[rows] = (
            batch_embeddings.values,
            batch_embeddings.squares,
        )
    grams = np.flatnonzero(embeddings.values.any(axis=1))
    vectors = np.vstack(
        [
            weights.values.T,
            biases.values.T.repeat(embedding_dim, axis=1),
            embeddings.values[grams],
        ]
    )
    return np.append(np.arange(-4, 0), grams), vectors


def compute_gradients(
    subwords: Subwords,
    labels: np.ndarray,
    embeddings: np.ndarray,
    weights: np.ndarray,
    biases: np.ndarray,
) -> list[np.ndarray]:
    """Return the gradients of the summed cross-entropy with respect to the embeddings, weights and bias row."""
    weight_diff = weights @ _SIGNS
    errors = (
        _toxic_probability(
            _mean_pool(subwords, embeddings @ weight_diff) + biases @ _SIGNS
        )
        - labels
    )
    token_grads = np.repeat(
        errors * _word_weight(subwords.text_lengths), subwords.text_lengths
    )
    word_grads = np.bincount(subwords.words, token_grads, len(subwords.word_lengths))
    gram_grads = np.bincount(
        subwords.grams, np.repeat(word_grads, subwords.word_lengths), len(embeddings)
    ).astype(embeddings.dtype)
    return [
        np.outer(gram_grads, weight_diff),
        np.outer(gram_grads @ embeddings, _SIGNS),
        np.outer(errors.sum(), _SIGNS),
    ]


class _AdaGrad(NamedTuple):
    """Row-wise AdaGrad (Duchi et al., 2011) that updates the ``values`` matrix in place.

    Each row has its own sum of squared gradients and learning rate.
    """

    values: np.ndarray
    squares: np.ndarray
    rates: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, learning_rates: np.ndarray | float) -> Self:
        return cls(
            np.asarray(values, np.float32),
            np.zeros(len(values), np.float32),
            np.asarray(learning_rates),
        )

    def step(self, gradient: np.ndarray) -> None:
        self.squares[:] += np.einsum("ij,ij->i", gradient, gradient)
        self.values[:] -= (
            gradient * (self.rates / (np.sqrt(self.squares) + 1e-9))[:, None]
        )


def _mean_pool(subwords: Subwords, gram_values: np.ndarray) -> np.ndarray:
    """Sum the n-gram values of each word, then take the smoothed, scaled mean over each text's words."""
    word_values = segment_sums(
        gram_values[subwords.grams], subwords.word_lengths
    ).astype(float)
    return segment_sums(
        word_values[subwords.words], subwords.text_lengths
    ) * _word_weight(subwords.text_lengths)


def _toxic_probability(margins: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax as the sigmoid of the logit difference."""
    return np.exp(-np.logaddexp(0, -margins))


def _word_weight(text_lengths: np.ndarray) -> np.ndarray:
    return _PER_WORDS / (text_lengths + _BLANK_WORDS)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunks(batch["text"], _COUNTED_BYTES)
    )
