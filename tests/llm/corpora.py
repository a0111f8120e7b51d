"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# The operators' intermediate and output column names, used to test for name collisions.
CLASHING_COLUMNS = """block body chunks content_hash count digest document end fingerprint identity kept n_tokens offset
    others owner part place rank recipe row score shard size spans start target token_ids tokens words""".split()


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text``, any extra columns and ``CLASHING_COLUMNS``, in two partitions."""
    return with_clashing_columns(
        make_df(spark, f"doc_id bigint, text string{extra_ddl}", rows).coalesce(2)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def generate_words(seed: int, length: int, vocabulary: int = 5_000) -> list[str]:
    """Generate random words, including some English articles."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["the", "a"])
            if rng.random() < 0.15
            else f"w{rng.randrange(vocabulary)}"
        )
        for _ in range(length)
    ]


def edited(words: Sequence[str], seed: int, n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions, using a small new vocabulary."""
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [
            f"new{rng.randrange(3)}"
        ] * rng.randrange(2)
    return words
