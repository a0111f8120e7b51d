"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram vector is the element-wise product (binding) of its
letter vectors, each rotated by its position. A text vector is the sum (bundling) of its trigram vectors, and a
language prototype is the same sum over all its training texts. The prediction is the prototype with the highest
cosine similarity. Letter vectors are derived from a hash, so no lookup table is stored or broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalens.llm.arrays import expand_segments, find_runs, mix64
from natalens.llm.texts import iter_chunks

UNDETERMINED = "und"

_GRAM_LETTERS, _LETTER_BITS = 3, 21
_CHUNK_BYTES = 2**20
_CHUNK_ROWS = 512
_TRIGRAM_BATCH_SIZE = 2048
_MAX_LANGUAGES = 10_000


@dataclass(frozen=True)
class LanguageProfiles:
    """One unit-length prototype vector per language."""

    languages: list[str]
    prototypes: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score``, the full text's cosine similarity to the nearest prototype.

        A text that is null or has no letters gets 'und' with score 0, as does every text if no language was fitted.
        Ties go to the first language by name. Each row is scored on its text alone, and empty input returns no rows.
        """

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._nearest(texts[chunk]) for chunk in _iter_bounded_chunks(texts)]
            )

        return docs.select("doc_id", predict_language("text").alias("nearest")).select(
            "doc_id", "nearest.*"
        )

    def _nearest(self, texts: pa.Array) -> pa.StructArray:
        vectors = bundle(
            *count_trigrams(texts, np.arange(len(texts))),
            len(texts),
            self.prototypes.shape[1],
        )
        norms = np.linalg.norm(vectors, axis=1)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            is_nonzero = norms > 0
            similarities = (
                vectors[is_nonzero] @ self.prototypes.T / norms[is_nonzero, None]
            )
            labels[is_nonzero] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[is_nonzero] = similarities.max(axis=1).clip(0, 1).round(9)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def fit_profiles(labelled: DataFrame, dimensions: int = 2048) -> LanguageProfiles:
    """Fit one prototype per ``lang`` from the full ``text`` of its rows, ignoring rows that are missing either.

    Trigram counts and partial vectors are aggregated in Spark; only the prototypes are collected to the driver.
    """
    if dimensions % 64 or dimensions < 64 * _GRAM_LETTERS:
        raise ValueError(
            f"dimensions must be a multiple of 64, from {64 * _GRAM_LETTERS}"
        )

    def count_batch_trigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            for chunk in iter_chunks(batch["text"], 2 * _CHUNK_BYTES):
                grams, groups, counts = count_trigrams(
                    batch["text"][chunk], languages.indices[chunk].to_numpy()
                )
                yield pa.record_batch(
                    {
                        "lang": languages.dictionary.take(groups),
                        "gram": grams,
                        "count": counts,
                    }
                )

    def sum_bucket_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = batch["gram"].to_numpy()
            counts = batch["count"].to_numpy()
            lang = batch["lang"][0]
            (vector,) = bundle(grams, np.zeros_like(grams), counts, 1, dimensions)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, dimensions),
                    "axis": np.arange(dimensions),
                    "sum": vector,
                }
            )

    texts = labelled.select("lang", "text").filter("lang IS NOT NULL")
    counts = texts.mapInArrow(
        count_batch_trigrams, "lang string, gram long, count long"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    buckets = totals.withColumn("part", F.pmod(F.hash("gram"), F.lit(16))).groupBy(
        "lang", "part"
    )
    by_axis = buckets.applyInArrow(
        sum_bucket_vectors, "lang string, axis long, sum double"
    ).groupBy("lang", "axis")
    ordered_sums = F.sort_array(F.collect_list(F.struct("axis", "sum")))["sum"]
    rows = sorted(
        by_axis.agg(F.sum("sum").alias("sum"))
        .groupBy("lang")
        .agg(ordered_sums)
        .take(_MAX_LANGUAGES + 1)
    )
    if len(rows) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {_MAX_LANGUAGES} values, so it does not name languages"
        )
    prototypes = np.array([vector for _, vector in rows]).reshape(-1, dimensions)
    return LanguageProfiles(
        [lang for lang, _ in rows],
        prototypes / np.linalg.norm(prototypes, axis=1, keepdims=True),
    )


def count_trigrams(
    texts: pa.Array, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the trigrams in each group of texts. Returns trigrams, groups and counts, with equal trigrams adjacent.

    Each text is lower-cased and padded with spaces, and each run of non-letters is collapsed to a single space.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts.fill_null("")).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    rows = np.repeat(
        np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
    )
    is_letter = np.strings.isalpha(code_points.view("U1"))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[find_runs(rows)[0]] = True
    letters = np.where(is_letter, code_points, ord(" "))[keep_mask].astype(np.int64)
    rows = rows[keep_mask]

    same_row = rows[:-2] == rows[2:]
    grams = (
        letters[:-2] << 2 * _LETTER_BITS | letters[1:-1] << _LETTER_BITS | letters[2:]
    )[same_row]
    encoded = pa.array(grams).dictionary_encode()
    stride = int(groups.max()) + 1
    pair_counts = pc.value_counts(
        encoded.indices.to_numpy().astype(np.int64) * stride
        + groups[rows[:-2][same_row]]
    )
    order = np.argsort(pair_counts.field("values").to_numpy())
    gram_ids, group_ids = np.divmod(
        pair_counts.field("values").to_numpy()[order], stride
    )
    return (
        encoded.dictionary.to_numpy()[gram_ids],
        group_ids,
        pair_counts.field("counts").to_numpy()[order],
    )


def encode_trigrams(grams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each trigram as a vector of +1 and -1. A set bit represents -1, so multiplication becomes XOR."""
    lanes = np.arange(dimensions // 64)
    bits = np.zeros((len(grams), len(lanes)), np.uint64)
    for position in range(_GRAM_LETTERS):
        letters = grams >> position * _LETTER_BITS & (1 << _LETTER_BITS) - 1
        bits ^= np.roll(
            mix64((letters[:, None] << 32 | lanes).view(np.uint64)), position, axis=1
        )
    return (1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8)).astype(
        np.float32
    )


def bundle(
    grams: np.ndarray,
    groups: np.ndarray,
    counts: np.ndarray,
    n_groups: int,
    dimensions: int,
) -> np.ndarray:
    """Sum each group's trigram vectors, weighted by the square root of their counts so frequent ones do not dominate.

    Weights are rounded to integers, which keeps a text's sums exact and therefore independent of row batching.
    """
    vectors = np.zeros((n_groups, dimensions))
    starts, lengths = find_runs(grams)
    for batch_start in range(0, len(starts), _TRIGRAM_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _TRIGRAM_BATCH_SIZE)
        columns, _ = expand_segments(lengths[batch])
        entries = slice(starts[batch_start], starts[batch_start] + len(columns))
        weights = np.zeros((n_groups, columns[-1] + 1), np.float32)
        weights[groups[entries], columns] = np.rint(4 * np.sqrt(counts[entries]))
        vectors += weights @ encode_trigrams(grams[starts[batch]], dimensions)
    return vectors


def _iter_bounded_chunks(texts: pa.Array) -> Iterator[slice]:
    for chunk in iter_chunks(texts, _CHUNK_BYTES):
        for start in range(chunk.start, chunk.stop, _CHUNK_ROWS):
            yield slice(start, min(start + _CHUNK_ROWS, chunk.stop))
