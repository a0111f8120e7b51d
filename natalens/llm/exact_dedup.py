"""Exact deduplication with content-defined chunking, using only built-in Spark functions.

Sentence hashes determine the chunk boundaries, so an edit only moves adjacent boundaries. Each distinct chunk is
shuffled once to check its id for hash collisions. Each text is then represented by its recipe, the ordered list of
its chunk ids, at about 1% of its size. Equality never depends on a hash alone.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalens.llm.rows import content_hash, select_kept_documents
from natalens.operators.joins import lookup_join
from natalens.sources.scratch import materialize

# A sentence ends at the next period or newline, or after 256 characters.
_SENTENCE = r"(?s)[^.\n]{0,255}+.?"


def duplicate_groups(
    docs: DataFrame, chunk_sentences: int = 8, id_bits: int = 64
) -> DataFrame:
    """Group texts that are identical after lower-casing A-Z, marking the row with the largest ``doc_id`` as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the lower-cased text) and
    ``content_hash`` for every row. Chunks average ``chunk_sentences`` sentences and have ids of ``id_bits`` bits;
    neither setting affects the result.

    Null text is treated as empty, and null ids sort first. Duplicate rows are each counted and get the same
    result. Other columns are ignored, and empty input returns no rows.
    """
    recipes = _encode_chunk_recipes(_split_into_chunks(docs, chunk_sentences), id_bits)
    row_key = F.struct("doc_id", "content_hash")
    groups = recipes.groupBy("recipe").agg(
        F.max(row_key).alias("keeper"), F.count("*").alias("group_size")
    )
    canonical_key = F.coalesce("keeper", row_key)
    return lookup_join(
        recipes, materialize(groups.filter("group_size > 1")), ["recipe"]
    ).select(
        "doc_id",
        canonical_key["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        canonical_key.eqNullSafe(row_key).alias("kept"),
        "text_sha256",
        "content_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per group from ``duplicate_groups``, preserving all columns."""
    return select_kept_documents(docs, duplicate_groups(docs))


def _lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` is much faster than ``translate``, but is only safe for pure ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def _split_into_chunks(docs: DataFrame, chunk_sentences: int) -> DataFrame:
    """Split each row's lower-cased text into content-defined ``chunks``."""
    sentences = F.col("sentences")
    ends = F.col("ends")

    def is_chunk_boundary(position: Column) -> Column:
        return (position == F.size(sentences)) | (
            F.hash(sentences[position - 1]) % chunk_sentences == 0
        )

    def build_chunk(end: Column, index: Column) -> Column:
        start = F.coalesce(F.get(ends, index - 1), F.lit(0))
        return F.concat_ws("", F.slice(sentences, start + 1, end - start))

    return (
        docs.select(
            "doc_id",
            content_hash(),
            _lower_ascii(F.coalesce("text", F.lit(""))).alias("text"),
        )
        .withColumn("text_sha256", F.sha2("text", 256))
        .withColumn("sentences", F.regexp_extract_all("text", F.lit(_SENTENCE), 0))
        .withColumn(
            "ends", F.filter(F.sequence(F.lit(1), F.size(sentences)), is_chunk_boundary)
        )
        .select(
            "doc_id",
            "content_hash",
            "text_sha256",
            F.transform(ends, build_chunk).alias("chunks"),
        )
    )


def _encode_chunk_recipes(chunked: DataFrame, id_bits: int) -> DataFrame:
    """Replace ``chunks`` with a ``recipe``: the chunk hashes, plus variant numbers to resolve any hash collisions."""

    def hash_chunk(chunk: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - id_bits)

    occurrences = chunked.select(
        "doc_id", "text_sha256", F.posexplode_outer("chunks").alias("place", "chunk")
    )
    distinct_chunks = occurrences.select("chunk").distinct()
    chunks_per_id = distinct_chunks.groupBy(
        hash_chunk(F.col("chunk")).alias("chunk_id")
    ).count()
    colliding_ids = materialize(chunks_per_id.filter("count > 1").select("chunk_id"))

    encoded = chunked.withColumn("ids", F.transform("chunks", hash_chunk)).drop(
        "chunks"
    )
    if colliding_ids.isEmpty():
        return materialize(encoded.withColumnRenamed("ids", "recipe"))

    occurrences = occurrences.withColumn("chunk_id", hash_chunk(F.col("chunk")))
    collisions = materialize(
        lookup_join(occurrences, colliding_ids, ["chunk_id"], "left_semi")
    )
    variant = F.row_number().over(Window.partitionBy("chunk_id").orderBy("chunk"))
    variants = (
        collisions.select("chunk_id", "chunk").distinct().withColumn("variant", variant)
    )
    variants_by_doc = (
        lookup_join(collisions, variants, ["chunk_id", "chunk"])
        .groupBy("doc_id", "text_sha256")
        .agg(
            F.sort_array(F.collect_set(F.struct("place", "variant"))).alias("variants")
        )
    )
    resolved = lookup_join(
        materialize(encoded),
        variants_by_doc,
        ["doc_id", "text_sha256"],
        nulls_match=True,
    )
    return materialize(
        resolved.withColumn("recipe", F.struct("ids", "variants")).drop(
            "ids", "variants"
        )
    )
