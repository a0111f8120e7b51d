"""Detect Parquet files with missing columns on the executors, without scanning rows from the other files.

Spark reads a missing column as null, which is indistinguishable from an all-null column, unless the column has a
default value. Each column is therefore given a sentinel default that no record contains, and the table is filtered
on it. Footer statistics prune the files that do have the column, and the remaining candidates are verified against
their own schemas.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_, or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DatetimeType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

# One sentinel per data type, outside the range of any registry field.
_SENTINEL_VALUES = {
    StringType: "\U0010fffd",
    NumericType: "-9",
    DatetimeType: "9999-12-31",
}


def find_missing_columns(
    spark: SparkSession,
    base_path: str,
    paths: Sequence[str],
    schema: StructType,
    aliases: Mapping[str, Sequence[str]],
) -> dict[str, str]:
    """Map each missing column to one non-empty file that has none of its ``aliases``.

    ``paths`` must be at or under ``base_path``, and ``schema`` is the merged schema of their files.
    """

    def read_with_schema(read_schema: StructType) -> DataFrame:
        return (
            spark.read.schema(read_schema).option("basePath", base_path).parquet(*paths)
        )

    missing_from_all = [column for column, names in aliases.items() if not names]
    sample_rows = (
        read_with_schema(schema).select("_metadata.file_path").take(1)
        if missing_from_all
        else []
    )
    return {
        column: unquote(file) for column in missing_from_all for (file,) in sample_rows
    } | _find_partially_missing_columns(read_with_schema, schema, aliases)


def _find_partially_missing_columns(
    read_with_schema: Callable[[StructType], DataFrame],
    schema: StructType,
    aliases: Mapping[str, Sequence[str]],
) -> dict[str, str]:
    """Map each column that is missing from only some files to the first such file, ordered by path."""
    defaults = {
        field.name: default for field in schema if (default := _get_sentinel_sql(field))
    }
    predicates = {
        column: reduce(
            and_, (_quoted_col(name) == F.expr(defaults[name]) for name in names)
        )
        for column, names in aliases.items()
        if names and all(name in defaults for name in names)
    }
    if not predicates:
        return {}
    fields = [
        StructField(name, schema[name].dataType, True, {"EXISTS_DEFAULT": sql})
        for name, sql in defaults.items()
    ]
    matches_df = read_with_schema(StructType(fields)).filter(
        reduce(or_, predicates.values())
    )
    missing = F.array_compact(
        F.array(
            *(F.when(is_missing, column) for column, is_missing in predicates.items())
        )
    )
    candidates_df = matches_df.select(
        F.explode(missing).alias("column"), F.col("_metadata.file_path").alias("file")
    ).distinct()
    file_by_column = {}
    for column, file in candidates_df.orderBy("file", "column").toLocalIterator():
        if column not in file_by_column and _lacks_column(
            candidates_df.sparkSession, unquote(file), aliases[column]
        ):
            file_by_column[column] = unquote(file)
    return file_by_column


def _lacks_column(spark: SparkSession, file: str, aliases: Sequence[str]) -> bool:
    return {alias.lower() for alias in aliases}.isdisjoint(
        map(str.lower, spark.read.parquet(file).columns)
    )


def _get_sentinel_sql(field: StructField) -> str | None:
    sentinels = [
        value
        for dtype, value in _SENTINEL_VALUES.items()
        if isinstance(field.dataType, dtype)
    ]
    return (
        f"CAST('{sentinels[0]}' AS {field.dataType.simpleString()})"
        if sentinels
        else None
    )


def _quoted_col(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")
