"""Data mart exposing the raw tables and the dimensions and facts derived from them."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalens.domain import FETAL, FETAL_SYSTEM, NATIONAL
from natalens.functions.fields import parse_year
from natalens.operators import dimensions
from natalens.operators.dimensions import ICD_LABELS, MUNICIPALITY_COLUMNS
from natalens.operators.facts import (
    DEATH_KEYS,
    classify_deaths,
    sum_deaths,
    with_icd_labels,
    with_place,
)
from natalens.operators.joins import materialize_if_large, is_input_broadcastable
from natalens.operators.slices import get_latest_year, year_bounds
from natalens.plans.fact_store import FactStore
from natalens.plans.region_sums import RegionSums
from natalens.selection import Selection
from natalens.sources import files
from natalens.sources.delimited import read_csv
from natalens.sources.headers import require_columns
from natalens.sources.registry import CONTENT_FIELDS, Registry
from natalens.sources.tables import local_frame

_CERTIFICATE_TYPES = {"sistema": "string", "numerodo": "bigint"} | dict.fromkeys(
    CONTENT_FIELDS, "string"
)


@dataclass(frozen=True)
class Mart(Registry):
    """Derives dimensions and facts on demand; dimensions built from large inputs are materialized once and reused.

    ``facts_dir`` points to a ``FactStore`` to use instead of the certificates. ``places_dir`` points to a stored
    municipality dimension to use instead of the births. ``certificates_dir`` points to the original certificates
    partitioned by year, which lets ``certificates_of`` prune partitions.
    """

    facts_dir: str | None = None
    places_dir: str | None = None
    certificates_dir: str | None = None

    @cached_property
    def icd(self) -> DataFrame:
        return self.icd_with(ICD_LABELS)

    @cached_property
    def icd_full(self) -> DataFrame:
        return dimensions.icd_subcategory_dimension(
            self.icd, self.table("icd_subcategories")
        )

    @cached_property
    def municipalities(self) -> DataFrame:
        if self.places_dir:
            return require_columns(
                read_csv(self.spark, self.places_dir),
                MUNICIPALITY_COLUMNS,
                self.places_dir,
            )
        return materialize_if_large(
            dimensions.municipality_dimension(self.table("births"))
        )

    @cached_property
    def states(self) -> DataFrame:
        return materialize_if_large(
            dimensions.state_dimension(self._code_list("state_lookup"))
        )

    def icd_with(self, labels: Collection[str]) -> DataFrame:
        """Build the ICD dimension with the category label, plus the chapter and group labels if in ``labels``."""
        chapters = self.table("icd_chapters") if "capitulo_cid10" in labels else None
        groups = self.table("icd_groups") if "grupo_cid10" in labels else None
        return materialize_if_large(
            dimensions.icd_dimension(
                self._code_list("icd_categories"), chapters, groups
            )
        )

    def certificates_of(self, year_filter: Column) -> DataFrame:
        """Return certificates from both systems whose year of death, added as ``ano``, satisfies ``year_filter``."""
        if not self.certificates_dir:
            return (
                self.certificates()
                .withColumn("ano", parse_year("dtobito"))
                .filter(year_filter)
            )
        if not files.is_write_complete(self.spark, self.certificates_dir):
            raise FileNotFoundError(
                f"{self.certificates_dir} holds no finished table of certificates"
            )
        schema = ", ".join([*map(" ".join, _CERTIFICATE_TYPES.items()), "ano int"])
        return self._stored(self.certificates_dir, schema).filter(year_filter)

    def deaths(self, *systems: str) -> DataFrame:
        """Return one classified row per death for the given systems (both by default)."""
        return classify_deaths(self.certificates(*systems))

    def year_bounds(self) -> DataFrame:
        """Return the first and last year with a death. For stored facts, these come from the partition names."""
        if not self.facts_dir:
            return year_bounds(self.deaths())
        bounds = self._store.first_year(), self._store.last_year()
        return local_frame(self.spark, [bounds], "first_year int, last_year int")

    def placed_deaths(self, system: str | None = None) -> DataFrame:
        """Return the stored facts for one or both systems, or derive equivalent rows without ICD labels.

        If the municipality dimension can be broadcast, deaths are left unaggregated (``obitos`` = 1), so that a job
        only shuffles aggregates at its own coarser grain.
        """
        if self.facts_dir:
            facts = self._store.all_years
            is_fetal = F.col("tipo_do_obito").eqNullSafe(FETAL)
            return (
                facts.filter(is_fetal == (system == FETAL_SYSTEM)) if system else facts
            )
        deaths = (self.deaths(system) if system else self.deaths()).select(
            *DEATH_KEYS, "obitos"
        )
        df = (
            deaths
            if is_input_broadcastable(self.municipalities)
            else sum_deaths(deaths, *DEATH_KEYS)
        )
        return with_place(df, self.municipalities)

    def facts_for(
        self, selection: Selection, hierarchy: Collection[str] = ()
    ) -> DataFrame:
        """Return the stored facts, or else the selected type's ``placed_deaths`` with the hierarchy's ICD labels."""
        if self.facts_dir:
            return self._store.all_years
        deaths = self.placed_deaths(selection.system)
        return (
            with_icd_labels(deaths, self.icd_with(hierarchy)) if hierarchy else deaths
        )

    def year_facts_for(
        self, selection: Selection, hierarchy: Collection[str] = ()
    ) -> DataFrame:
        """Return ``facts_for`` filtered to the selected year. For stored facts, only that partition is read."""
        if self.facts_dir:
            return self._store.of_year(selection.year)
        return self.facts_for(selection, hierarchy).filter(
            F.col("ano") == selection.year
        )

    def report_facts_for(
        self, selection: Selection, hierarchy: Collection[str]
    ) -> DataFrame:
        """Return the year's regional aggregates for a national selection if stored, otherwise ``year_facts_for``."""
        is_national = self.facts_dir and selection.level == NATIONAL
        region_sums = (
            RegionSums(self._store).of_year(selection.year) if is_national else None
        )
        return (
            self.year_facts_for(selection, hierarchy)
            if region_sums is None
            else region_sums
        )

    def country_facts(self) -> DataFrame | None:
        """Return all years' stored facts without municipality and state, or None if no regional aggregates exist."""
        return RegionSums(self._store).all_years() if self.facts_dir else None

    def states_for(self, selection: Selection) -> DataFrame | None:
        return None if selection.level == NATIONAL else self.states

    def with_default_year(self, selection: Selection) -> Selection:
        """Default a missing year to the latest year with a death of any type."""
        if selection.year is not None:
            return selection
        return replace(
            selection,
            year=(
                self._store.last_year()
                if self.facts_dir
                else get_latest_year(self.deaths())
            ),
        )

    @cached_property
    def _store(self) -> FactStore:
        return FactStore(self.spark, self.facts_dir)

    def _code_list(self, name: str) -> DataFrame:
        """Read a lookup table, coalescing small ones to a single partition so that grouping avoids a shuffle."""
        df = self.table(name)
        return df.coalesce(1) if is_input_broadcastable(df) else df

    def _stored(self, folder: str, schema: str) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(folder)
        if df.inputFiles():
            require_columns(self.spark.read.parquet(folder), df.columns, folder)
        return df
