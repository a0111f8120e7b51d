"""Write all available data from a stream to an idempotent sink, so that batches can be replayed safely."""

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame

from natalens.sources.merged_table import MergedTable
from natalens.sources.settings import session_setting
from natalens.sources.tables import empty_frame

FILES_PER_BATCH = 1_000
STATE_PARTITIONS = 4

Transform = Callable[[DataFrame], DataFrame]


def process_available_batches(
    stream: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Call ``write_batch`` on every available batch not yet committed to the folder's checkpoint, then stop.

    Aggregation state uses ``state_partitions`` state stores, by default one per shuffle partition of the session.
    """
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    # There is no per-query option for the number of state stores; a query reads this setting when it first starts.
    partition_override = session_setting(
        stream.sparkSession, "spark.sql.shuffle.partitions", str(state_partitions)
    )
    with partition_override if state_partitions else nullcontext():
        query = writer.foreachBatch(write_batch).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def merge_stream(
    stream: DataFrame,
    folder: str,
    summarise: Transform,
    combine: Transform,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> DataFrame:
    """Merge each batch's summary, one row per key, into the folder's ``MergedTable`` and return that table."""
    spark = stream.sparkSession
    table = MergedTable(
        spark,
        f"{folder}/table",
        summarise(empty_frame(spark, stream.schema)).schema,
        combine,
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.merge(summarise(batch), batch_id):
            # This replayed batch is already merged, but Spark commits its state store only if the batch is executed.
            batch.write.format("noop").mode("append").save()

    process_available_batches(
        stream, folder, merge_batch, output_mode, state_partitions
    )
    return table.read()
