"""Read and write Parquet tables partitioned by the columns that queries filter on."""

from collections.abc import Container, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from natalens.sources import files

_STALE = "_STALE"
# Readers skip data at page granularity, so sorted tables use pages 1/20 of the default size.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1_000}


def write_table(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    rebalance: bool = True,
    sort_by: Sequence[str] = (),
) -> None:
    """Overwrite the whole table.

    Rebalancing coalesces a small partition into one file while splitting a large one across many tasks.
    The shuffle is not worth it for a table with only a few partitions. With ``sort_by``, every file is sorted so
    that filters on those columns can skip most of its data.
    """
    _write(rows, folder, partition_by, "static", rebalance, sort_by)


def write_records(
    spark: SparkSession, records: Sequence[tuple], schema: str, folder: str
) -> None:
    """Overwrite a table with a few Python records, such as the parameters of a model."""
    write_table(local_frame(spark, records, schema).coalesce(1), folder)


def overwrite_partitions(
    rows: DataFrame, folder: str, partition_by: Sequence[str], rebalance: bool = True
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    _write(rows, folder, partition_by, "dynamic", rebalance)


def replace_years(
    rows: DataFrame,
    folder: str,
    years: Container[int],
    within: Sequence[str] = (),
    rebalance: bool = True,
    sort_by: Sequence[str] = (),
) -> None:
    """Replace all data for ``years`` with ``rows``, in a table partitioned by ``within`` and then ``ano``.

    Dynamic overwrite only replaces partitions that receive rows. The years' existing partitions are therefore
    marked stale first, and any that still have the marker after the write are truncated.
    """
    spark = rows.sparkSession
    partition_glob = "/".join([*(f"{name}=*" for name in within), "ano=[0-9]*"])

    def list_year_partitions(suffix: str = "") -> list[str]:
        partitions = (
            path.removesuffix(suffix)
            for path in files.glob_paths(spark, folder, partition_glob + suffix)
        )
        return [
            partition
            for partition in partitions
            if int(partition.rpartition("=")[2]) in years
        ]

    for partition in list_year_partitions():
        files.touch(spark, f"{partition}/{_STALE}")
    _write(rows, folder, [*within, "ano"], "dynamic", rebalance, sort_by)
    for partition in list_year_partitions(f"/{_STALE}"):
        write_table(rows.drop(*within, "ano").limit(0), partition)


def read_table(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a table with its columns in schema order, or return an empty DataFrame if it does not exist."""
    if not files.exists(spark, folder):
        return empty_frame(spark, schema)
    return (
        spark.read.schema(schema).parquet(folder).select(*_to_struct_type(schema).names)
    )


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return local_frame(spark, [], schema)


def local_frame(
    spark: SparkSession, records: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few Python records, using Arrow so that no Python workers are needed."""
    arrow_schema = to_arrow_schema(_to_struct_type(schema))
    rows = [dict(zip(arrow_schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(pa.Table.from_pylist(rows, arrow_schema))


def store_table(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    rebalance: bool = True,
) -> DataFrame:
    """Write the rows to a table and read it back."""
    write_table(rows, folder, partition_by, rebalance)
    return read_table(rows.sparkSession, folder, rows.schema)


def repartition_for_write(
    aggregates: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Repartition to write one file per partition. Only for aggregates whose size is bounded by the code lists."""
    # File creation dominates the cost of writing many small files, so AQE must not coalesce the partitions.
    return aggregates.repartition(
        int(aggregates.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *partition_by,
    )


def overwrite(
    rows: DataFrame,
    folder: str,
    file_format: str,
    partition_by: Sequence[str],
    mode: str = "static",
    **options,
) -> None:
    """Overwrite a dataset, forcing the partition overwrite mode and success markers regardless of session defaults."""
    files.require_safe_to_overwrite(rows.sparkSession, folder)
    overrides = {
        "partitionOverwriteMode": mode,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    rows.write.save(
        folder, file_format, "overwrite", list(partition_by), **overrides, **options
    )


def _write(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    mode: str,
    rebalance: bool,
    sort_by: Sequence[str] = (),
) -> None:
    rebalanced = (
        rows.hint("rebalance", *partition_by) if partition_by and rebalance else rows
    )
    ordered = (
        rebalanced.sortWithinPartitions(*partition_by, *sort_by)
        if sort_by
        else rebalanced
    )
    overwrite(
        ordered,
        folder,
        "parquet",
        partition_by,
        mode,
        **(_SMALL_PAGE_OPTIONS if sort_by else {}),
    )


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
