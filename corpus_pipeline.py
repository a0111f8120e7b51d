"""Training corpus pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage consumes the previous stage's output, and all but the last return the ``documents`` schema. Labels are read
from the table directory and the vocabulary from ``$TOKENIZER_DIR``. In every stage, null text is treated as empty,
rows with null or duplicate ids are distinguished by content, and empty input produces empty output. Extra columns
pass through all stages but the last, which keeps only ``doc_id`` and the token columns.
"""

from pyspark.sql import DataFrame, SparkSession

from natalens.llm.exact_dedup import drop_exact_duplicates
from natalens.llm.jaccard import drop_near_duplicates
from natalens.llm.mixing import apply_mix, plan_mix
from natalens.llm.queries import (
    SOURCE_WEIGHTS,
    read_table,
    tokens_with_digests,
    fit_toxicity_model,
)
from natalens.llm.toxicity import drop_toxic
from natalens.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop documents that score 0.3 or higher."""
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per connected component of near-duplicates (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 5, 2 and 1 into shuffled shards. Each document appears 0 to 3 times."""
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count, and digests of the ids and the decoded text."""
    return tokens_with_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
