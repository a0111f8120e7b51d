"""Filter and aggregate the fact table according to a user's selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalens import domain
from natalens.operators.facts import sum_deaths
from natalens.selection import Selection

# The two hierarchies used by reports and downloads.
ICD_LEVELS = (
    "capitulo_cid10",
    "grupo_cid10",
    "causabas_categoria",
    "faixa_de_peso",
    "racacor",
)
MAIN_CAUSE_LEVELS = (
    "capitulo_cid10",
    "grupo_principais",
    "causabas_categoria",
    "faixa_de_peso",
    "racacor",
)


class NoRecordsError(LookupError):
    """Raised when a selection matches no deaths."""


def get_hierarchy(by_main_cause: bool) -> tuple[str, ...]:
    return MAIN_CAUSE_LEVELS if by_main_cause else ICD_LEVELS


def in_population(selection: Selection) -> Column:
    """Return a predicate for the selected death types, weight bands and races. Nulls never match."""
    return (
        F.col("tipo_do_obito").isin(*selection.stored_types)
        & _build_level_filter("racacor", selection.races, domain.RACES)
        & _build_level_filter(
            "faixa_de_peso", selection.weight_bands, domain.WEIGHT_BANDS
        )
    )


def in_place(selection: Selection, states: DataFrame | None) -> Column:
    """Return a predicate for the selected place; ``states`` is required below the national level.

    The state's abbreviations (one or a few) are collected first, because Parquet predicate pushdown needs literals.
    """
    if selection.level == domain.NATIONAL:
        return F.col("regiao").isin(*selection.regions)
    if states is None:
        raise ValueError(f"level {selection.level!r} needs the state dimension")
    abbreviations = (
        states.filter(F.col("estado") == selection.state)
        .select("uf")
        .dropna()
        .collect()
    )
    in_state = F.col("uf").isin(sorted(uf for (uf,) in abbreviations))
    if selection.level == domain.STATE:
        return in_state
    return in_state & (F.col("municipio") == selection.municipality)


def year_bounds(facts: DataFrame) -> DataFrame:
    return facts.agg(F.min("ano").alias("first_year"), F.max("ano").alias("last_year"))


def get_latest_year(facts: DataFrame) -> int | None:
    return year_bounds(facts).first()["last_year"]


def get_slice_keys(level: str, hierarchy: Sequence[str]) -> list[str]:
    """Return a slice's keys in output order: place, year, three cause levels, death type, weight band and race."""
    return [
        *domain.PLACE_KEYS[level],
        "ano",
        *hierarchy[:3],
        "tipo_do_obito",
        *hierarchy[3:],
    ]


def get_history_slice(
    facts: DataFrame,
    selection: Selection,
    hierarchy: Sequence[str],
    states: DataFrame | None = None,
) -> DataFrame:
    """Sum the selected deaths for all years, grouped by ``get_slice_keys``."""
    selected = facts.filter(in_population(selection)).filter(
        in_place(selection, states)
    )
    return sum_deaths(selected, *get_slice_keys(selection.level, hierarchy))


def get_year_slice(
    facts: DataFrame,
    selection: Selection,
    hierarchy: Sequence[str],
    states: DataFrame | None = None,
) -> DataFrame:
    """Sum the selected deaths for the selected year, grouped by ``get_slice_keys``, for reports and downloads."""
    year = get_latest_year(facts) if selection.year is None else selection.year
    return get_history_slice(
        facts.filter(F.col("ano") == year), selection, hierarchy, states
    )


def require_rows(df: DataFrame, selection: Selection) -> None:
    """Raise ``NoRecordsError`` with a user-facing message if the DataFrame is empty."""
    if df.isEmpty():
        raise NoRecordsError(domain.NO_RECORDS_MESSAGE % selection.death_type.lower())


def _build_level_filter(
    column: str, selected: Sequence[str], levels: Sequence[str]
) -> Column:
    """Match the selected levels. Facts hold only declared levels or null, so selecting all needs only a null check."""
    return (
        F.isnotnull(column)
        if set(selected) == set(levels)
        else F.col(column).isin(*selected)
    )
