"""Near-duplicate detection by Jaccard similarity of word shingles. See ``set_join`` for the join algorithm."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from natalens.llm.arrays import chain_hashes, expand_segments, lengths_to_offsets
from natalens.llm.rows import select_kept_documents
from natalens.llm.set_join import SLICE_TOKENS, Tokens, similarity_classes
from natalens.llm.texts import NOT_SPACE, Texts


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    count_links: bool = True,
    slice_tokens: int = SLICE_TOKENS,
) -> DataFrame:
    """Link documents whose shingle sets have at least ``percent`` Jaccard similarity, and find connected components.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than ``shingle_words`` forms a single
    shingle. Shingles are compared by 64-bit hash, with no sampling or estimation of pairs. Returns for every row
    ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` (with ``count_links``), ``kept`` and ``content_hash``.

    A text that is null or has no words has no links. Duplicate rows are linked to each other, and ``component_id`` is
    null only if every id in the component is null. Other columns are ignored, and empty input returns no rows.
    """
    classes = similarity_classes(
        docs, partial(shingles, width=shingle_words), percent, count_links, slice_tokens
    )
    return classes.withColumnRenamed("set_size", "n_shingles")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each component from ``near_duplicate_classes``, preserving all columns."""
    return select_kept_documents(
        docs, near_duplicate_classes(docs, shingle_words, percent, count_links=False)
    )


def shingles(texts: Texts, width: int) -> Tokens:
    lowered = texts.lower_ascii()
    words = lowered.words(NOT_SPACE)
    widths = np.minimum(words.counts, width)
    rows, positions = expand_segments(
        np.where(widths > 0, words.counts - widths + 1, 0)
    )
    shingle_starts = lengths_to_offsets(words.counts)[rows] + positions
    return Tokens(
        chain_hashes(
            lowered.hashes(words.starts, words.ends), shingle_starts, widths[rows]
        ),
        rows,
    )
