"""Read the registry's raw tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache, reduce

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from natalens.domain import FETAL_SYSTEM, INFANT_SYSTEM, SYSTEMS
from natalens.functions.text import snake_case_name
from natalens.sources import files
from natalens.sources.delimited import read_code_list, read_padded_csv
from natalens.sources.headers import (
    MissingColumnsError,
    normalize_column_names,
    require_columns,
)
from natalens.sources.layouts import get_schema_info

# Fields that determine how a death is counted. `gestacao` is fetal-only and `idade` is infant-only.
COMMON_FIELDS = ("dtobito", "codmunres", "causabas", "peso", "racacor")
SYSTEM_SPECIFIC_FIELDS = {
    FETAL_SYSTEM: ("gestacao", "semagestac"),
    INFANT_SYSTEM: ("idade",),
}
CONTENT_FIELDS = (
    *COMMON_FIELDS,
    *SYSTEM_SPECIFIC_FIELDS[FETAL_SYSTEM],
    *SYSTEM_SPECIFIC_FIELDS[INFANT_SYSTEM],
)
DEATH_TABLES = {FETAL_SYSTEM: "fetal_deaths", INFANT_SYSTEM: "infant_deaths"}

SCHEMAS = {
    "births": """numerodn bigint, res_codigo_adotado string, res_munnome string, res_sigla_uf string,
        res_regiao string, dtnasc string, peso string, racacor string, semagestac string, sexo string,
        idademae string, apgar5 string""",
    "fetal_deaths": """numerodo bigint, dtobito string, codmunres string, causabas string, peso string,
        racacor string, gestacao string, semagestac string, sexo string, idademae string, codmunocor string,
        atestado string, received_at timestamp""",
    "infant_deaths": """numerodo bigint, dtobito string, codmunres string, causabas string, peso string,
        racacor string, idade string, dtnasc string, numerodn bigint, semagestac string, sexo string,
        idademae string, codmunocor string, atestado string, received_at timestamp""",
    "death_updates": """update_id bigint, sistema string, numerodo bigint, acao string, changed_at timestamp,
        released_on date, dtobito string, codmunres string, causabas string, peso string, racacor string,
        gestacao string, semagestac string, idade string""",
    "landed_extracts": "file_id bigint, sistema string, ano int, landed_at timestamp, content string",
    "place_responses": "response_id bigint, fetched_at timestamp, body string",
    "icd_chapters": "ord bigint, catinic string, catfim string, descricao string",
    "icd_groups": "ord bigint, catinic string, catfim string, descricao string",
    "icd_categories": "cat string, descricao string",
    "icd_subcategories": "subcat string, descricao string",
    "state_lookup": "uf string, sigla_uf string",
}

# Required columns for tables where the preparation step needs only a subset of the declared schema.
_REQUIRED_COLUMNS = {
    "births": ("res_codigo_adotado", "res_munnome", "res_sigla_uf", "res_regiao"),
    **{
        table: (*COMMON_FIELDS, *SYSTEM_SPECIFIC_FIELDS[system])
        for system, table in DEATH_TABLES.items()
    },
}

_CSV_READERS = {
    "icd_chapters": read_code_list,
    "icd_groups": read_code_list,
    "icd_categories": read_code_list,
    "icd_subcategories": read_code_list,
    "state_lookup": read_padded_csv,
}


@dataclass(frozen=True)
class Registry:
    """Reader for a folder of raw tables. The ICD lists and the state lookup may also be ``<table>.csv``.

    Batch and streaming reads use the files' own column names, normalized to snake_case. A missing required column
    raises an error naming the file. An optional column missing from any file is dropped, so that jobs cannot mistake
    it for null values. Undeclared columns are dropped unless ``extra_columns`` is set.
    """

    spark: SparkSession
    folder: str
    extra_columns: bool = False
    _tables: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def path(self, name: str) -> str:
        is_csv = name in _CSV_READERS and files.exists(
            self.spark, f"{self.folder}/{name}.csv"
        )
        return f"{self.folder}/{name}.{'csv' if is_csv else 'parquet'}"

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._conformed(self._as_written(name), name)
        return self._tables[name]

    def certificates(self, *systems: str) -> DataFrame:
        """Union the certificates of the given systems (both by default), tagged with ``sistema``.

        An optional column missing from any of the tables is dropped, so that jobs cannot mistake it for null values.
        """
        tables = {system: DEATH_TABLES[system] for system in systems or SYSTEMS}
        missing = {
            column
            for name in tables.values()
            for column in _get_declared_types(name).keys() - self.table(name).columns
        }
        union_df = union_by_name(
            as_certificates(self.table(name), system) for system, name in tables.items()
        )
        return union_df.drop(*missing.difference(CONTENT_FIELDS))

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table as a file stream. The braces make the path a glob, so it can also match a single file."""
        reader = self.spark.readStream.schema(self._as_written(name).schema)
        stream_df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            f"{self.folder}/{{{name}.parquet}}"
        )
        return self._conformed(stream_df, name)

    def _as_written(self, name: str) -> DataFrame:
        path = self.path(name)
        if path.endswith(".csv"):
            return _CSV_READERS[name](self.spark, path)
        return _read_validated(self.spark, name, path)

    def _conformed(self, raw_df: DataFrame, name: str) -> DataFrame:
        """Rename and cast columns to the declared schema, coalescing those that normalize to the same name."""
        declared_types = _get_declared_types(name)
        if raw_df.dtypes == list(declared_types.items()):
            return raw_df
        clean_df = require_columns(
            normalize_column_names(raw_df),
            _REQUIRED_COLUMNS.get(name, declared_types),
            name,
        )
        aliases = {
            column: [] for column in declared_types if column in clean_df.columns
        }
        undeclared_cols = []
        for raw_name, column in zip(raw_df.columns, clean_df.columns, strict=True):
            aliases.get(snake_case_name(raw_name), undeclared_cols).append(column)
        columns = [
            F.coalesce(
                *(
                    F.col(source_col).cast(declared_types[column])
                    for source_col in source_cols
                )
            ).alias(column)
            for column, source_cols in aliases.items()
        ]
        return clean_df.select(
            *columns, *(undeclared_cols if self.extra_columns else ())
        )


def as_certificates(df: DataFrame, system: str) -> DataFrame:
    """Conform one system's rows to the shared schema by adding ``sistema`` and nulls for missing content fields."""
    missing_cols = {
        name: F.expr("CAST(NULL AS string)")
        for name in CONTENT_FIELDS
        if name not in df.columns
    }
    return df.withColumns({"sistema": F.lit(system), **missing_cols})


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _get_declared_types(name: str) -> dict[str, str]:
    return dict(column.split() for column in SCHEMAS[name].split(","))


def _read_validated(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a Parquet table, reusing Spark's file listing to check whether the cached schema is still valid."""
    schema_cache = _get_session_schema_cache(spark, path)
    try:
        df = spark.read.schema(
            next(reversed(schema_cache.values()), SCHEMAS[name])
        ).parquet(path)
    except SparkRuntimeException as error:
        # A new partition value may not match the type of the earlier partitions.
        if error.getCondition() != "INVALID_PARTITION_VALUE":
            raise
        df = spark.read.schema(SCHEMAS[name]).parquet(path)
    stats = files.get_listing_stats(df, path)
    if stats not in schema_cache:
        schema_cache[stats] = _resolve_file_schema(spark, name, path, n_files=stats[0])
    return (
        df
        if df.schema == schema_cache[stats]
        else spark.read.schema(schema_cache[stats]).parquet(path)
    )


@lru_cache(maxsize=64)
def _get_session_schema_cache(
    _spark: SparkSession, _path: str
) -> dict[tuple, StructType | str]:
    """Return this session's validated schemas for a table, keyed by ``files.get_listing_stats``, oldest first."""
    return {}


def _resolve_file_schema(
    spark: SparkSession, name: str, path: str, n_files: int
) -> StructType | str:
    """Return the validated schema of a table's files, or the declared schema if there are no files yet."""
    if n_files <= 1:
        return spark.read.parquet(path).schema if n_files else SCHEMAS[name]
    schema, missing = get_schema_info(
        spark, name, path, list(_get_declared_types(name))
    )
    required_cols = _REQUIRED_COLUMNS.get(name, _get_declared_types(name))
    if violations := [
        f"{column} in {file}"
        for column, file in missing.items()
        if column in required_cols
    ]:
        raise MissingColumnsError(f"{name} lacks the columns {', '.join(violations)}")
    return StructType(
        [
            schema_field
            for schema_field in schema
            if snake_case_name(schema_field.name) not in missing
        ]
    )
