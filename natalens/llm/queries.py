"""Audit jobs that each run one operator on a full table and summarize its texts, ids and spans as counts and digests.

``data_dir`` contains ``documents.parquet`` and, for jobs that need them, ``labels.parquet`` or ``embeddings.parquet``.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalens.llm import (
    bpe,
    chat,
    credentials,
    exact_dedup,
    jaccard,
    language,
    mixing,
    prefix_trie,
    repeats,
    spotsigs,
    substrings,
    toxicity,
    whitening,
)
from natalens.sources.scratch import temporary_table

VOCABULARY_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)

_TOXICITY_TEST_FOLD = (2, 4)
_LANGUAGE_TEST_FOLD = (1, 3)
_IDS_PER_RUN = 4096


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return tokens_with_digests(read_table(spark, data_dir)).drop("token_ids")


def tokens_with_digests(docs: DataFrame) -> DataFrame:
    vocabulary = bpe.Vocabulary.load(VOCABULARY_FILE)
    return bpe.encode(docs, vocabulary, round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the output back, and hash the parsed turns and the text under the loss mask."""
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return chat.parse_conversations(chat.format_conversations(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's standalone secrets, plus all spans including linked weak matches.

    A standalone secret is reported as its full match, so an assignment spans from its name to the end of its value.
    """
    kinds = F.lit([rule.kind for rule in credentials.RULES])

    def expand_span(span: Column) -> Column:
        return F.struct(
            F.when(span["weak"], span["start"])
            .otherwise(span["match_start"])
            .alias("start"),
            F.array_position(kinds, span["kind"]).alias("rule"),
            *(span[name].alias(name) for name in ("end", "kind", "weak")),
        )

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    findings = credentials.find_secrets(read_table(spark, data_dir))
    return findings.withColumn(
        "spans", F.sort_array(F.transform("spans", expand_span))
    ).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in credentials.RULES if not rule.weak),
        F.sha2(format_spans(F.filter("spans", lambda span: ~span["weak"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shards for a mix with source weights cycling through 5, 2, 1."""
    planned_docs = mixing.plan_mix(
        read_table(spark, data_dir), SOURCE_WEIGHTS
    ).documents
    return planned_docs.withColumn(
        "shards", F.concat_ws(",", F.col("shards").cast("array<string>"))
    )


def edit_similarity(versions: DataFrame) -> DataFrame:
    """Fingerprint each ``text`` and compute its similarity to the ``edited`` version and an unrelated ``next_text``."""
    prepared = versions.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
        "text",
        "edited",
        F.col("next_text").alias("next"),
    )
    return (
        spotsigs.SpotSigs()
        .compare(prepared, ["edited", "next"])
        .drop("next_fingerprint")
    )


def fingerprint_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count, using SpotSigs with a similarity threshold of 0.8."""
    clusters = spotsigs.matching_classes(read_table(spark, data_dir))
    return clusters.select(
        "doc_id", F.col("set_size").alias("n_signatures"), "component_id", "n_links"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (5-word shingles, Jaccard threshold of 0.8)."""
    return jaccard.near_duplicate_classes(read_table(spark, data_dir)).drop(
        "kept", "content_hash"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity after training on three quarters of them; the rest are marked ``held_out``."""
    scored = toxicity.classify(
        read_table(spark, data_dir), fit_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _in_fold(*_TOXICITY_TEST_FOLD).alias("held_out"), "score", "predicted"
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    labels = read_table(spark, data_dir, "labels").filter(
        ~_in_fold(*_TOXICITY_TEST_FOLD)
    )
    return toxicity.fit(read_table(spark, data_dir), labels)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language after training on two thirds of them; the rest are marked ``held_out``."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(*_LANGUAGE_TEST_FOLD)
    profiles = language.fit_profiles(docs.filter(~held_out))
    return profiles.identify(docs).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's passages of 50 or more bytes duplicated from an earlier one, and hash the rest."""
    return repeats.remove_repeats(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return exact_dedup.duplicate_groups(read_table(spark, data_dir)).drop(
        "content_hash"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first four whitened coordinates of each valid embedding, with validation metrics."""
    return whitening_audit(read_table(spark, data_dir, "embeddings"))


def whitening_audit(
    embeddings: DataFrame, scale: int = 256, n_components: int = 4
) -> DataFrame:
    """Quantize vectors down to multiples of ``1 / scale``, fit on the distinct vectors, and whiten all of them.

    Returns one row per valid vector and ``component`` (one-based), with the ``whitened`` coordinate and the component's
    ``explained`` variance ratio. ``n`` is the number of fitted vectors, and ``identity_error`` is how far their
    whitened covariance is from the identity matrix. ``deviation`` is the vector's squared distance from the mean, in
    quantization steps, times ``n`` squared. It is an exact integer, or null on 64-bit overflow.
    """
    quantized = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * scale)
    )
    vectors = whitening.filter_valid_vectors(embeddings).select(
        "vec_id", quantized.alias("embedding")
    )
    with temporary_table(vectors.select("embedding").distinct()) as distinct_vectors:
        model = whitening.fit(distinct_vectors, n_components=n_components)
        error = whitening.identity_error(distinct_vectors, model)
        by_dimension = distinct_vectors.select(
            F.posexplode("embedding").alias("place", "entry")
        ).groupBy("place")
        dimension_sums = by_dimension.agg(
            F.sum(F.col("entry").cast("decimal(28)")).try_cast("long")
        ).collect()

    def squared_deviation(value: Column, total: Column) -> Column:
        diff = F.try_subtract(F.try_multiply(value, F.lit(model.n)), total)
        return F.try_multiply(diff, diff)

    totals = F.lit([total for _, total in sorted(dimension_sums)]).cast("array<long>")
    deviation = F.aggregate(
        F.zip_with("embedding", totals, squared_deviation),
        F.lit(0).cast("long"),
        F.try_add,
    )
    whitened = vectors.select(
        "vec_id",
        deviation.alias("deviation"),
        model.whiten("embedding").alias("coordinates"),
    )
    return whitened.select(
        "*", F.posexplode("coordinates").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(error).alias("identity_error"),
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 35-word windows duplicated anywhere in the corpus, and hash the rest."""
    return substrings.remove_repeated_windows(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _total_span_length("spans").alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return statistics for each prefix trie node and a digest of the ids of the conversations ending there."""
    trie = prefix_trie.build_trie(turns, conversations)
    stat_cols = [
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    ]
    digest = F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return trie.nodes.join(_id_digests(trie.ends), "node_id", "left").select(
        *stat_cols, digest
    )


def _id_digests(terminal_nodes: DataFrame) -> DataFrame:
    """Compute the SHA-256 of each node's sorted ids. Chunks are serialized in parallel and hashed incrementally."""

    def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for node_id, chunks in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("node_id"),
        ):
            hasher = hashlib.sha256(next(chunks)["ids"].encode())
            for chunk in chunks:
                hasher.update(f",{chunk['ids']}".encode())
            yield {"node_id": node_id, "digest": hasher.hexdigest()}

    ids = F.concat_ws(
        ",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")
    ).alias("ids")
    id_chunks = (
        terminal_nodes.dropna()
        .groupBy("node_id", F.expr(f"conv_id div {_IDS_PER_RUN} AS run"))
        .agg(ids)
    )
    return (
        id_chunks.repartition("node_id")
        .sortWithinPartitions("node_id", "run")
        .mapInArrow(
            lambda batches: (
                pa.RecordBatch.from_pylist(list(rows))
                for rows in batched(hash_ids(batches), 10_000)
            ),
            "node_id binary, digest string",
        )
    )


def _total_span_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
