"""Join results computed on a narrow projection back to the full document rows.

Rows are keyed by ``doc_id`` and a content hash, so null and duplicate ids are handled correctly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def content_hash(*extra_cols: str) -> Column:
    return F.xxhash64("text", *extra_cols).alias("content_hash")


def row_join_condition(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (
        left["content_hash"] == right["content_hash"]
    )


def with_documents(
    results: DataFrame, docs: DataFrame, *content_cols: str
) -> DataFrame:
    """Join each result to its full source row, added as the ``document`` struct. Texts are shuffled only once.

    Source rows with the same id and content are deduplicated, keeping the first when ordered by their other columns.
    """
    # The join key must have the same type on both sides, including nullability, or a cast adds another shuffle.
    join_key = (
        F.struct("doc_id", "content_hash")
        .cast("struct<doc_id: long, content_hash: long>")
        .alias("identity")
    )
    fields = [docs[f"`{name.replace('`', '``')}`"] for name in docs.columns]
    metadata = F.struct(
        *(field for name, field in zip(docs.columns, fields) if name != "text")
    )
    packed = docs.select(
        "doc_id",
        content_hash(*content_cols),
        F.struct("*").alias("document"),
        metadata.alias("others"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy(F.to_json("others"))
    )
    unique_docs = (
        packed.select(join_key, "document", "others")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    keyed_results = results.select(join_key, "*")
    return (
        unique_docs.select("identity", "document")
        .hint("merge")
        .join(keyed_results, "identity")
        .drop("identity")
    )


def select_kept_documents(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Return the full rows that a deduplication report marks as ``kept``; duplicate rows are returned once."""
    return with_documents(
        report.filter("kept").select("doc_id", "content_hash").distinct(), docs
    ).select("document.*")
