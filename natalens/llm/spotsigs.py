"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, 2008).

Articles and auxiliary verbs serve as anchors because they are common in prose and rare in menus and ads. A signature
is an anchor plus the chain of content words that follows it, and a document's fingerprint is its set of signatures.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalens.llm.arrays import (
    GOLDEN_GAMMA,
    chain_hashes,
    expand_segments,
    lengths_to_offsets,
    find_runs,
    mix64,
)
from natalens.llm.set_join import Tokens, similarity_classes
from natalens.llm.texts import ALPHANUMERIC, Texts, iter_chunks

# Articles, forms of "to be" and "to have", and the most common prepositions in English, French, German and Spanish.
ANCHORS = tuple("""a an the is are was were be been has have had of
    le la les un une des du est sont de
    der die das den dem ein eine ist sind war von
    el los las una es son del""".split())
# Other function words in these languages, which are skipped when building a chain.
STOP_WORDS = tuple("""and or to in on at by for from with as that this it not
    et ou en au aux dans pour sur avec que qui
    und oder zu mit auf für als nicht sich
    y o con por para su se""".split())

_CHUNK_BYTES = 2 * 2**20
_SIGNATURE = np.dtype(">u8")


@dataclass(frozen=True)
class SpotSigs:
    """Extracts signatures: an anchor plus the next ``chain_length`` content words (fewer at the end of a text).

    Case and punctuation are ignored in all scripts, as are anchors with no following content word. Words more than
    ``anchor_reach`` words from every anchor act as fallback anchors, so lists and other languages also get
    signatures and an edit affects only nearby signatures. A text without words is hashed as a single signature;
    only null and empty texts have an empty fingerprint.
    """

    anchors: tuple[str, ...] = ANCHORS
    stop_words: tuple[str, ...] = STOP_WORDS
    chain_length: int = 2
    anchor_reach: int = 8

    def fingerprint(self, text: Column | str) -> Column:
        """Return a text's distinct signatures, concatenated in ascending order as 16 hex digits each."""

        @F.arrow_udf("string")
        def fingerprint(texts: pa.Array) -> pa.Array:
            return self._fingerprints(texts)

        return fingerprint(text)

    def compare(
        self, df: DataFrame, other_cols: Sequence[str], floor: float = 0.0
    ) -> DataFrame:
        """Compare each row's ``text`` with the texts in ``other_cols``, all in the same Python worker.

        Drops the text columns and adds ``fingerprint`` and, for each of ``other_cols``, ``<name>_fingerprint`` and
        ``near_<name>`` (its ``jaccard_similarity``). Existing columns with these names are replaced; all others pass
        through. Null text is treated as empty, rows are processed independently, and empty input gives empty output.
        """
        text_cols = ["text", *other_cols]
        new_cols = dict.fromkeys(
            ["fingerprint", *(f"{name}_fingerprint" for name in other_cols)],
            F.lit(None).cast("string"),
        )
        new_cols |= dict.fromkeys(
            (f"near_{name}" for name in other_cols), F.lit(None).cast("double")
        )
        schema = df.drop(*text_cols, *new_cols).withColumns(new_cols).schema

        def compare_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[part]
                for batch in batches
                for part in iter_chunks(batch["text"], _CHUNK_BYTES)
            ):
                text_fp, *other_fps = (
                    self._fingerprints(chunk[name]) for name in text_cols
                )
                scores = (
                    _pruned_jaccard(text_fp, other_fp, floor) for other_fp in other_fps
                )
                yield pa.record_batch(
                    [
                        *chunk.drop_columns(text_cols).columns,
                        text_fp,
                        *other_fps,
                        *scores,
                    ],
                    schema.names,
                )

        return df.drop(*new_cols).mapInArrow(compare_batches, schema)

    def signatures(self, texts: Texts) -> Tokens:
        normalized = texts.plain()
        words = normalized.words(ALPHANUMERIC)
        hashes = normalized.hashes(words.starts, words.ends)
        rows, _ = expand_segments(words.counts)
        is_anchor = _is_in_word_list(hashes, self.anchors)
        content_idx = np.flatnonzero(
            ~is_anchor & ~_is_in_word_list(hashes, self.stop_words)
        )
        text_ends = content_idx.searchsorted(lengths_to_offsets(words.counts)[1:])
        anchors = np.flatnonzero(is_anchor)
        anchors = anchors[content_idx.searchsorted(anchors) < text_ends[rows[anchors]]]
        is_signature_start = _far_from_anchors(
            anchors, rows, words.counts, self.anchor_reach
        )
        is_signature_start[anchors] = True
        signature_starts = np.flatnonzero(is_signature_start)

        chain_starts = content_idx.searchsorted(signature_starts, "right")
        remaining = text_ends[rows[signature_starts]] - chain_starts
        chains = chain_hashes(
            hashes[content_idx], chain_starts, np.minimum(remaining, self.chain_length)
        )
        keys = mix64(hashes[signature_starts] * GOLDEN_GAMMA + chains)
        rows = rows[signature_starts]

        wordless = np.flatnonzero((words.counts == 0) & (texts.lengths > 0))
        text_hashes = texts.hashes(texts.bounds[wordless], texts.bounds[wordless + 1])
        insert_idx = rows.searchsorted(wordless)
        return Tokens(
            np.insert(keys, insert_idx, text_hashes),
            np.insert(rows, insert_idx, wordless),
        )

    def _fingerprints(self, column: pa.Array) -> pa.StringArray:
        return pa.concat_arrays(
            [
                self._in_digits(column[part])
                for part in iter_chunks(column, _CHUNK_BYTES)
            ]
        )

    def _in_digits(self, column: pa.Array) -> pa.StringArray:
        keys, rows = self.signatures(Texts.of(column))
        order = np.lexsort((keys, rows))
        unique_idx = order[find_runs(rows[order], keys[order])[0]]
        hex_digits = keys[unique_idx].astype(_SIGNATURE).tobytes().hex().encode()
        offsets = (
            2
            * _SIGNATURE.itemsize
            * lengths_to_offsets(np.bincount(rows[unique_idx], minlength=len(column)))
        )
        return Texts(hex_digits, offsets).to_arrow().cast(pa.string())


def jaccard_similarity(
    left: Column | str, right: Column | str, floor: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if below ``floor``. Two empty fingerprints score 1.

    The intersection is skipped when the set sizes differ too much to reach ``floor``. Null is treated as empty.
    """

    @F.arrow_udf("double")
    def pruned_jaccard(left_fps: pa.Array, right_fps: pa.Array) -> pa.Array:
        return _pruned_jaccard(left_fps, right_fps, floor)

    return pruned_jaccard(left, right)


def matching_classes(
    docs: DataFrame, extractor: SpotSigs = SpotSigs(), percent: int = 80
) -> DataFrame:
    """Cluster documents by signature similarity; see ``similarity_classes`` for output columns and edge cases.

    The index partitions sets by size and compares only pairs that pass the size and position filters.
    """
    return similarity_classes(docs, extractor.signatures, percent)


def _far_from_anchors(
    anchors: np.ndarray, rows: np.ndarray, word_counts: np.ndarray, radius: int
) -> np.ndarray:
    """Return a mask of the words in a batch that are more than ``radius`` words from every anchor in their text."""
    offsets = lengths_to_offsets(word_counts)
    size = len(rows) + 1
    starts = np.maximum(anchors - radius, offsets[rows[anchors]])
    ends = np.minimum(anchors + radius + 1, offsets[rows[anchors] + 1])
    return (
        np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
    ).cumsum()[:-1] == 0


def _pruned_jaccard(left_fps: pa.Array, right_fps: pa.Array, floor: float) -> pa.Array:
    def jaccard(shorter: str, longer: str) -> float:
        if shorter == longer:
            return 1.0
        if not shorter or len(shorter) < floor * len(longer):
            return 0.0
        small_set, large_set = (
            np.frombuffer(bytes.fromhex(digits), _SIGNATURE)
            for digits in (shorter, longer)
        )
        overlap = np.count_nonzero(
            large_set.take(large_set.searchsorted(small_set), mode="clip") == small_set
        )
        similarity = overlap / (len(small_set) + len(large_set) - overlap)
        return similarity if similarity >= floor else 0.0

    pairs = (
        sorted((a.as_py() or "", b.as_py() or ""), key=len)
        for a, b in zip(left_fps, right_fps)
    )
    return pa.array([jaccard(*pair) for pair in pairs], pa.float64())


def _is_in_word_list(hashes: np.ndarray, words: tuple[str, ...]) -> np.ndarray:
    vocabulary = Texts.of(pa.array(words, pa.string())).lower()
    vocabulary_hashes = pa.array(
        vocabulary.hashes(vocabulary.bounds[:-1], vocabulary.bounds[1:])
    )
    return pc.is_in(hashes, vocabulary_hashes).to_numpy(zero_copy_only=False)
