"""Record-level streaming jobs for certificate ingestion, updates and duplicate detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalens.operators.updates import latest_changes
from natalens.sources import extracts
from natalens.sources.merged_table import MergedTable
from natalens.sources.registry import CONTENT_FIELDS, Registry
from natalens.sources.scratch import resolve_output_folder
from natalens.sources.tables import overwrite_partitions
from natalens.streaming.sinks import (
    FILES_PER_BATCH,
    process_available_batches,
    merge_stream,
)

_FETAL_CONTENT_FIELDS = tuple(field for field in CONTENT_FIELDS if field != "idade")
_LEDGER_COUNT_COLUMNS = ("files", "empty_files", "accepted", "rejected")


def stream_extract_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest newly landed files into ``live_extracts`` and return the ledger per system and year.

    Each batch writes its own partitions in ``accepted`` and ``rejected``, so replays are idempotent.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/live_extracts"
    schema = ", ".join(
        [
            "sistema string",
            "ano int",
            *(f"{name} bigint" for name in _LEDGER_COUNT_COLUMNS),
        ]
    )
    ledger = MergedTable(spark, f"{folder}/ledger", schema, _sum_ledger)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        lines = extracts.parse_lines(batch).persist()
        try:
            accepted = extracts.accepted(lines).withColumn("batch", F.lit(batch_id))
            rejected = extracts.rejected(lines).withColumn("batch", F.lit(batch_id))
            overwrite_partitions(
                accepted, f"{folder}/accepted", ["sistema", "ano", "batch"]
            )
            overwrite_partitions(rejected, f"{folder}/rejected", ["batch"])
            ledger.merge(extracts.ledger(batch, lines), batch_id)
        finally:
            lines.unpersist()

    process_available_batches(
        Registry(spark, data_dir).stream("landed_extracts", files_per_batch),
        folder,
        ingest_batch,
    )
    return ledger.read()


def stream_latest_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each certificate's latest change from the change feed, including deletions, into ``latest_updates``."""
    change_feed = Registry(spark, data_dir).stream("death_updates", files_per_batch)
    folder = f"{resolve_output_folder(spark, output_dir)}/latest_updates"
    return merge_stream(
        change_feed, folder, summarise=latest_changes, combine=latest_changes
    )


def stream_resent_certificates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Return fetal certificate numbers received more than once, with their number of distinct versions.

    The fact table counts every copy. Duplicates can arrive at any time, so ``receipts`` retains every version of
    every certificate number.
    """
    stream = Registry(spark, data_dir).stream("fetal_deaths", files_per_batch)
    receipts = stream.selectExpr(
        "numerodo",
        *_FETAL_CONTENT_FIELDS,
        "1L AS receipts",
        "received_at AS first_received",
        "received_at AS last_received",
    )
    folder = f"{resolve_output_folder(spark, output_dir)}/receipts"
    versions = merge_stream(
        receipts, folder, summarise=_aggregate_by_version, combine=_aggregate_by_version
    )
    total, first, last = _build_receipt_aggregates()
    return (
        versions.groupBy("numerodo")
        .agg(total, F.count("*").alias("versions"), first, last)
        .filter("receipts > 1")
    )


def _aggregate_by_version(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy("numerodo", *_FETAL_CONTENT_FIELDS).agg(
        *_build_receipt_aggregates()
    )


def _build_receipt_aggregates() -> tuple[Column, Column, Column]:
    return (
        F.sum("receipts").alias("receipts"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )


def _sum_ledger(entries: DataFrame) -> DataFrame:
    return entries.groupBy("sistema", "ano").agg(
        *(F.sum(name).alias(name) for name in _LEDGER_COUNT_COLUMNS)
    )
