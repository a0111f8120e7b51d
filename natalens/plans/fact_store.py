"""Fact table storage, laid out to minimize the data each report scans.

The table is Parquet, partitioned by year. Within a partition, rows are sorted by state and municipality and written in
small pages, so readers can skip other locations using page statistics. Available years come from the partition names.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from natalens.domain import FETAL_SYSTEM, INFANT_SYSTEM
from natalens.operators.facts import FACT_KEYS, union_facts, build_fact_schema
from natalens.operators.slices import year_bounds
from natalens.sources import files, publications, published_years
from natalens.sources.delimited import read_csv
from natalens.sources.headers import require_columns
from natalens.sources.registry import union_by_name
from natalens.sources.tables import empty_frame, read_table, write_table

FACT_FILE_NAMES = {FETAL_SYSTEM: "fetal_facts", INFANT_SYSTEM: "infant_facts"}
PLACE_SORT_KEYS = ("uf", "municipio", "tipo_do_obito")


def store_facts(facts: DataFrame, folder: str, publish: bool = False) -> DataFrame:
    """Overwrite a fact table, in place or by a pointer swap, and read it back."""
    with publications.overwriting(facts.sparkSession, folder, publish) as table_dir:
        write_table(facts, table_dir, ["ano"], sort_by=PLACE_SORT_KEYS)
    return read_table(facts.sparkSession, table_dir, facts.schema)


@dataclass(frozen=True)
class FactStore:
    """Reads facts from a directory or its current publication, stored as Parquet or as gzipped CSV per system.

    The table may use the two-part ``published_years`` layout. An instance is pinned to the first publication it finds.
    CSV input is either the two datasets this library writes, or ``*.csv.gz`` files with columns in any order.
    Set ``backslash_quotes`` if embedded quotes are escaped as ``\\"``, the default in R's ``write.table``.
    """

    spark: SparkSession
    folder: str
    backslash_quotes: bool = False

    @cached_property
    def all_years(self) -> DataFrame:
        if fact_files := self._fact_files():
            return union_facts(*map(self._read_file, fact_files)).select(
                *FACT_KEYS, "obitos"
            )
        if self._is_in_parts:
            return self.read_folders(self.folders.values())
        return self._read_table(self._root)

    @cached_property
    def folders(self) -> dict[int | None, str]:
        """The current partition path for each year, including the null year; empty if not partitioned by year."""
        if self._is_in_parts:
            partition_paths = published_years.list_year_partitions(
                self.spark, self.folder
            )
        else:
            partition_paths = files.glob_paths(self.spark, self._root, "ano=*")
        return {
            published_years.parse_partition_year(path): path for path in partition_paths
        }

    def read_folders(self, partition_paths: Collection[str]) -> DataFrame:
        """Read the facts from a subset of the partition paths in ``folders``."""
        if not partition_paths:
            return empty_frame(self.spark, build_fact_schema())
        paths_by_base = groupby(
            sorted(partition_paths), lambda path: path.rpartition("/")[0]
        )
        return union_by_name(
            self._read_table(*paths, basePath=base_path)
            for base_path, paths in paths_by_base
        )

    def of_year(self, year: int | None) -> DataFrame:
        """Return one year's facts without listing files in other partitions."""
        if not self._year_folders:
            return self.all_years.filter(F.col("ano") == year)
        if year not in self._year_folders:
            return empty_frame(self.spark, build_fact_schema())
        return self.read_folders([self._year_folders[year]]).filter(
            F.col("ano") == year
        )

    def first_year(self) -> int | None:
        return self._first_with_rows(sorted(self._year_folders), "first_year")

    def last_year(self) -> int | None:
        return self._first_with_rows(
            sorted(self._year_folders, reverse=True), "last_year"
        )

    @cached_property
    def _root(self) -> str:
        return publications.resolve_current_path(self.spark, self.folder)

    @cached_property
    def _is_in_parts(self) -> bool:
        return published_years.is_initialized(self.spark, self.folder)

    @cached_property
    def _year_folders(self) -> dict[int, str]:
        return {year: path for year, path in self.folders.items() if year is not None}

    def _first_with_rows(self, years: Iterable[int], bound_col: str) -> int | None:
        """Return the first non-empty year, checking Parquet footers because a refresh can leave empty partitions."""
        if not self._year_folders:
            return year_bounds(self.all_years).first()[bound_col]
        reader = self.spark.read.schema("obitos bigint")
        return next(
            (
                year
                for year in years
                if not reader.parquet(self._year_folders[year]).isEmpty()
            ),
            None,
        )

    def _fact_files(self) -> list[str]:
        paths = files.glob_paths(
            self.spark, self._root, f"{{*.csv.gz,{','.join(FACT_FILE_NAMES.values())}}}"
        )
        is_one_dataset = any(
            path.rpartition("/")[2].startswith("part-") for path in paths
        )
        return (
            [self._root]
            if is_one_dataset
            else [publications.resolve_current_path(self.spark, path) for path in paths]
        )

    def _read_file(self, path: str) -> DataFrame:
        schema = StructType.fromDDL(build_fact_schema())
        escape = "\\" if self.backslash_quotes else '"'
        df = require_columns(
            read_csv(self.spark, path, escape=escape), schema.names, path
        )
        # Cast through decimal because other tools may write counts in scientific notation, such as 1e+05.
        numeric_cols = {
            name: F.col(name).cast("decimal(20)").cast(schema[name].dataType)
            for name in ("ano", "obitos")
        }
        return df.withColumns(numeric_cols).select(schema.names)

    def _read_table(self, *paths: str, **options: str) -> DataFrame:
        df = (
            self.spark.read.schema(build_fact_schema())
            .options(**options)
            .parquet(*paths)
        )
        if df.inputFiles():
            require_columns(
                self.spark.read.options(**options).parquet(*paths),
                df.columns,
                self.folder,
            )
        return df.select(*FACT_KEYS, "obitos")
