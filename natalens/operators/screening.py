"""Validate the headers of incoming files before loading, and track schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalens.operators.joins import lookup_join
from natalens.sources import extracts
from natalens.sources.registry import COMMON_FIELDS, SYSTEM_SPECIFIC_FIELDS
from natalens.sources.scratch import materialize

ADMITTED, REFUSED = "admitted", "refused"


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's header ``names``, ``missing`` required fields, ``status`` and number of ``certificates``."""
    required = F.lit(list(COMMON_FIELDS))
    for system, system_fields in SYSTEM_SPECIFIC_FIELDS.items():
        required = F.when(
            F.col("sistema") == system, F.lit([*COMMON_FIELDS, *system_fields])
        ).otherwise(required)
    profiled = extracts.profile_files(files).withColumn(
        "missing", _format_name_list(F.array_except(required, "names"))
    )
    return profiled.withColumn(
        "status", F.when(F.col("missing") == "", ADMITTED).otherwise(REFUSED)
    )


def with_schema_drift(validated_files: DataFrame) -> DataFrame:
    """List the fields ``added`` and ``dropped`` in each file since the previous admitted file of the same system.

    Files are range-partitioned by arrival order, and each partition is seeded with the latest admitted file from the
    preceding partitions, so no task has to hold all of a system's files.
    """
    arrival_keys = ["landed_at", "file_id"]
    result_columns = ["file_id", "sistema", "ano", "status", "missing", "certificates"]
    partitioned = validated_files.select(
        *result_columns, "landed_at", "names"
    ).repartitionByRange("sistema", *arrival_keys)
    files = materialize(partitioned.withColumn("range", F.spark_partition_id()))
    admitted_file = F.when(
        F.col("status") == ADMITTED, F.struct(*arrival_keys, "names")
    )

    def max_over_preceding(
        value: Column, keys: list[str], order_by: list[str]
    ) -> Column:
        return F.max(value).over(
            Window.partitionBy(keys)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    range_keys = ["sistema", "range"]
    latest = files.groupBy(range_keys).agg(F.max(admitted_file).alias("last"))
    seeds = latest.select(
        *range_keys,
        max_over_preceding(F.col("last"), ["sistema"], ["range"]).alias("handed"),
    )
    previous = F.coalesce(
        max_over_preceding(admitted_file, range_keys, arrival_keys), "handed"
    )
    with_previous = lookup_join(files, seeds, range_keys, nulls_match=True).withColumn(
        "previous", previous
    )
    return with_previous.select(
        *result_columns,
        F.col("previous.file_id").alias("previous_file_id"),
        _format_name_list(F.array_except("names", "previous.names")).alias("added"),
        _format_name_list(F.array_except("previous.names", "names")).alias("dropped"),
    )


def _format_name_list(names: Column) -> Column:
    return F.array_join(F.sort_array(names), ",")
