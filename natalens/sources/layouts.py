"""Incremental schema discovery for multi-file Parquet tables, reading only the footers of new files.

Files that are checked together form a batch, and the result is cached per batch. Each file is fingerprinted by path,
size and modification time. A batch stays valid while all its files are present and unchanged; files not covered by a
valid batch form the next one. Adding files reads only their footers, while removing a file invalidates its whole batch.

The cache is session-scoped. If ``spark.natalens.headerLedger`` points to a shared folder, it is also persisted there
for later runs. Each batch is written to its own folder, so runs can share a cache without overwriting each other.
"""

import json
import re
import uuid
from collections.abc import Collection, Iterable, Sequence
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from natalens.functions.text import snake_case_name
from natalens.sources import files
from natalens.sources.footers import find_missing_columns
from natalens.sources.tables import read_table, write_records

SCHEMA_CACHE_SETTING = "spark.natalens.headerLedger"

_CACHE_ENTRY_SCHEMA = (
    "columns array<string>, stamps array<bigint>, headers string, gaps string"
)


class SchemaInfo(NamedTuple):
    """The merged schema of a set of files, and for each missing column, one non-empty file that lacks it."""

    headers: StructType
    gaps: dict[str, str]


def get_schema_info(
    spark: SparkSession, name: str, path: str, columns: Sequence[str]
) -> SchemaInfo:
    """Return the schema info for all files under a path, matching ``columns`` by snake_case name."""
    cache = _get_schema_cache(
        spark, name, path, tuple(columns), spark.conf.get(SCHEMA_CACHE_SETTING, None)
    )
    listing = files.get_file_fingerprints(spark, path)
    unchecked, schema_infos = set(listing), []
    for fingerprints in sorted(cache.batches, key=len, reverse=True):
        if fingerprints <= unchecked:
            unchecked -= fingerprints
            schema_infos.append(cache.batches[fingerprints])

    def read_and_cache(batch: Collection[int]) -> SchemaInfo:
        paths = (
            [path]
            if len(batch) == len(listing)
            else sorted(_escape_glob(listing[key]) for key in batch)
        )
        return cache.add(frozenset(batch), _read_footers(spark, path, paths, columns))

    if unchecked:
        schema_infos.append(read_and_cache(unchecked))
    # If types differ between batches, reread all footers so that Spark widens them or reports the conflict.
    return _merge_schemas(schema_infos) or read_and_cache(listing)


class _SchemaCache:
    """Per-batch schema info for a table, keyed by each batch's file fingerprints."""

    def __init__(self, spark: SparkSession, folder: str | None, columns: Sequence[str]):
        self._spark = spark
        self._folder = folder
        self._columns = list(columns)
        entries = (
            read_table(spark, folder, _CACHE_ENTRY_SCHEMA).toLocalIterator()
            if folder
            else ()
        )
        self.batches = {
            frozenset(fingerprints): SchemaInfo(
                StructType.fromJson(json.loads(schema_json)), json.loads(missing_json)
            )
            for checked_cols, fingerprints, schema_json, missing_json in entries
            if checked_cols == self._columns
        }

    def add(self, fingerprints: frozenset[int], schema_info: SchemaInfo) -> SchemaInfo:
        if self._folder:
            entry = (
                self._columns,
                sorted(fingerprints),
                schema_info.headers.json(),
                json.dumps(schema_info.gaps),
            )
            write_records(
                self._spark,
                [entry],
                _CACHE_ENTRY_SCHEMA,
                f"{self._folder}/batch=b{uuid.uuid4().hex}",
            )
        self.batches[fingerprints] = schema_info
        return schema_info


@lru_cache(maxsize=64)
def _get_schema_cache(
    spark: SparkSession,
    name: str,
    _path: str,
    columns: tuple[str, ...],
    folder: str | None,
) -> _SchemaCache:
    return _SchemaCache(spark, folder and f"{folder}/{name}", columns)


def _read_footers(
    spark: SparkSession, base_path: str, paths: Sequence[str], columns: Iterable[str]
) -> SchemaInfo:
    schema = (
        spark.read.option("basePath", base_path)
        .parquet(*paths, mergeSchema=True)
        .schema
    )
    aliases = {
        column: [name for name in schema.names if snake_case_name(name) == column]
        for column in columns
    }
    return SchemaInfo(
        schema, find_missing_columns(spark, base_path, paths, schema, aliases)
    )


def _merge_schemas(schema_infos: Iterable[SchemaInfo]) -> SchemaInfo | None:
    """Merge schemas by case-insensitive column name. Return None if a column has conflicting types."""
    fields, missing = {}, {}
    for schema_info in schema_infos:
        for field in schema_info.headers:
            if fields.setdefault(field.name.lower(), field).dataType != field.dataType:
                return None
        missing |= {
            column: min(file, missing.get(column, file))
            for column, file in schema_info.gaps.items()
        }
    return SchemaInfo(StructType(list(fields.values())), missing)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
