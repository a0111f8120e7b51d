"""Facts pre-aggregated by region, which serve national queries without scanning municipality-level rows.

Facts grow with the number of municipalities; these aggregates are bounded by the code lists. Each year's aggregates
are stored inside that year's partition, under a path that Parquet readers ignore and that includes a fingerprint of
the source files. They are therefore dropped when the partition is replaced and are never read stale. A year without
up-to-date aggregates falls back to its facts.
"""

from collections.abc import Collection
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame

from natalens.operators.facts import FACT_KEYS, build_fact_schema, sum_deaths
from natalens.plans.fact_store import FactStore
from natalens.plans.steps import run_concurrently
from natalens.sources import files
from natalens.sources.tables import write_table

REGION_KEYS = tuple(
    key for key in FACT_KEYS if key not in ("codigo", "municipio", "uf")
)

_YEARS_PER_BATCH = 8


@dataclass(frozen=True)
class RegionSums:
    """Regional aggregates of a fact table.

    Reads return ``REGION_KEYS`` and ``obitos``. Keys can repeat for years without up-to-date aggregates.
    """

    store: FactStore

    def update(self) -> None:
        """Recompute missing or stale aggregates. After a refresh, these are the preliminary years."""
        spark = self.store.spark
        if not self.store.folders and not self.store.all_years.isEmpty():
            raise ValueError(
                f"{self.store.folder} is not in folders by year; load it with mortality_facts first"
            )

        def write_year_aggregates(folder: str) -> None:
            aggregates_df = sum_deaths(self.store.read_folders([folder]), *REGION_KEYS)
            write_table(
                aggregates_df,
                aggregate_paths[folder],
                sort_by=["tipo_do_obito", "regiao"],
            )

        aggregate_paths = self._paths(self.store.folders.values())
        stale_folders = [
            folder
            for folder, path in aggregate_paths.items()
            if not files.is_write_complete(spark, path)
        ]
        for batch in batched(stale_folders, _YEARS_PER_BATCH):
            run_concurrently(spark, write_year_aggregates, batch)

    def all_years(self) -> DataFrame | None:
        """Read all years, or return None if none has up-to-date aggregates, so callers can use the facts directly."""
        return self._read(self.store.folders.values())

    def of_year(self, year: int | None) -> DataFrame | None:
        """Read one year's aggregates, or return None if missing or stale. No other partition's files are listed."""
        return (
            self._read([self.store.folders[year]])
            if year is not None and year in self.store.folders
            else None
        )

    def _read(self, folders: Collection[str]) -> DataFrame | None:
        spark = self.store.spark
        current_paths = {
            folder: path
            for folder, path in self._paths(folders).items()
            if files.is_write_complete(spark, path)
        }
        if not current_paths:
            return None
        aggregates_df = spark.read.schema(build_fact_schema(REGION_KEYS)).parquet(
            *current_paths.values()
        )
        unaggregated_df = self.store.read_folders(
            [folder for folder in folders if folder not in current_paths]
        )
        return aggregates_df.unionByName(unaggregated_df.select(aggregates_df.columns))

    def _paths(self, folders: Collection[str]) -> dict[str, str]:
        return {
            folder: f"{folder}/_by_region/{files.compute_folder_fingerprint(self.store.spark, folder)}"
            for folder in folders
        }
