"""Jobs that compute the yearly shares of the main causes. ``share_comparison`` handles any selection.

Given ``facts_dir``, a job reads that stored fact table instead of the certificates and births.
"""

from pyspark.sql import DataFrame, SparkSession

from natalens import domain
from natalens.domain import (
    FETAL,
    FETAL_SYSTEM,
    MUNICIPAL,
    NEONATAL,
    POST_NEONATAL,
    STATE,
    cause_key,
)
from natalens.functions.ratios import percent
from natalens.operators import shares, slices
from natalens.plans.featured import (
    FEATURED_MUNICIPALITY,
    FEATURED_STATE,
    NAMESAKE_STATE,
)
from natalens.plans.mart import Mart
from natalens.selection import Selection


def share_comparison(
    spark: SparkSession,
    data_dir: str,
    selection: Selection,
    facts_dir: str | None = None,
) -> DataFrame:
    """Compare the selected place's cause shares with the national shares for all years.

    Once ``sum_facts_by_region`` has run on ``facts_dir``, only the place's facts and the regional aggregates are read.
    """
    mart = Mart(spark, data_dir, facts_dir=facts_dir)
    national_df = mart.country_facts()
    if national_df is not None and selection.level == domain.NATIONAL:
        return shares.compare_with_country(national_df, selection)
    return shares.compare_with_country(
        mart.facts_for(selection), selection, mart.states_for(selection), national_df
    )


def share_comparison_state(
    spark: SparkSession,
    data_dir: str,
    state: str = FEATURED_STATE,
    facts_dir: str | None = None,
) -> DataFrame:
    """Compare a state's yearly cause shares of fetal deaths with the national shares."""
    return share_comparison(
        spark, data_dir, Selection(FETAL, level=STATE, state=state), facts_dir
    )


def share_comparison_regions(
    spark: SparkSession, data_dir: str, facts_dir: str | None = None
) -> DataFrame:
    """Compare North/Northeast and national shares of infectious, respiratory and congenital post-neonatal deaths."""
    causes = (cause_key("A00", "B99"), cause_key("J00", "J99"), cause_key("Q00", "Q99"))
    selection = Selection(POST_NEONATAL, regions=("Norte", "Nordeste"), causes=causes)
    return share_comparison(spark, data_dir, selection, facts_dir)


def share_comparison_municipal(
    spark: SparkSession,
    data_dir: str,
    state: str = NAMESAKE_STATE,
    municipality: str = FEATURED_MUNICIPALITY,
    facts_dir: str | None = None,
) -> DataFrame:
    """Compare a municipality's yearly cause shares of neonatal deaths under 2000 g with the national shares."""
    selection = Selection(
        NEONATAL,
        None,
        MUNICIPAL,
        state,
        municipality,
        weight_bands=domain.WEIGHT_BANDS[:2],
    )
    return share_comparison(spark, data_dir, selection, facts_dir)


def share_comparison_all_municipalities(
    spark: SparkSession,
    data_dir: str,
    death_type: str = FETAL,
    facts_dir: str | None = None,
) -> DataFrame:
    """Compare every municipality's yearly cause shares with the national shares, so charts need only a lookup."""
    selection = Selection(death_type)
    deaths_df = Mart(spark, data_dir, facts_dir=facts_dir).facts_for(selection)
    return shares.compare_all_places(deaths_df, selection, ["uf", "municipio"])


def share_comparison_all_states(
    spark: SparkSession,
    data_dir: str,
    death_type: str = NEONATAL,
    facts_dir: str | None = None,
) -> DataFrame:
    """Compare every state's yearly cause shares with the national shares."""
    selection = Selection(death_type)
    deaths_df = Mart(spark, data_dir, facts_dir=facts_dir).facts_for(selection)
    return shares.compare_all_places(deaths_df, selection, ["uf"])


def stacked_chart_series(
    spark: SparkSession,
    data_dir: str,
    state: str = FEATURED_STATE,
    facts_dir: str | None = None,
) -> DataFrame:
    """Reshape a state's fetal share comparison into series for a yearly stacked column chart.

    Rounded shares rarely sum to 100, so ``stacked_percent`` rescales them within each year.
    """
    return shares.build_stacked_series(
        share_comparison_state(spark, data_dir, state, facts_dir)
    )


def main_cause_history(
    spark: SparkSession,
    data_dir: str,
    state: str = FEATURED_STATE,
    facts_dir: str | None = None,
) -> DataFrame:
    """Sum a state's early and late neonatal deaths for all years by main cause, category, weight band and race."""
    mart = Mart(spark, data_dir, facts_dir=facts_dir)
    selection = Selection(NEONATAL, level=STATE, state=state)
    deaths_df = mart.facts_for(selection, slices.MAIN_CAUSE_LEVELS)
    return slices.get_history_slice(
        deaths_df, selection, slices.MAIN_CAUSE_LEVELS, mart.states
    )


def yearly_cause_matrix(
    spark: SparkSession, data_dir: str, facts_dir: str | None = None
) -> DataFrame:
    """Pivot national fetal deaths to one row per year, with a column per main cause and a total."""
    return shares.build_cause_matrix(
        _load_reportable_deaths(spark, data_dir, facts_dir, FETAL_SYSTEM), "ano"
    )


def yearly_cause_percentages(
    spark: SparkSession, data_dir: str, facts_dir: str | None = None
) -> DataFrame:
    """Return each main cause's unrounded percentage of national fetal deaths per year, including zeros."""
    counts_df = shares.build_yearly_cells(
        _load_reportable_deaths(spark, data_dir, facts_dir, FETAL_SYSTEM)
    )
    share_col = percent("obitos", "obitos_totais").alias("porc_obitos")
    return counts_df.select("ano", "grupo_principais", "obitos_totais", share_col)


def municipal_cause_divergence(
    spark: SparkSession, data_dir: str, facts_dir: str | None = None
) -> DataFrame:
    """Measure how far each municipality's cause distribution diverges from the national one, to identify outliers.

    Per municipality and death type, ``divergence`` ranges from 0 (identical distribution) to 100. ``excess_cause`` is
    the cause whose share most exceeds the national share, and ``excess_points`` is that gap in percentage points.
    """
    deaths_df = _load_reportable_deaths(spark, data_dir, facts_dir).dropna(
        subset="tipo_do_obito"
    )
    return shares.compute_cause_divergence(deaths_df, ["uf", "municipio"])


def _load_reportable_deaths(
    spark: SparkSession, data_dir: str, facts_dir: str | None, system: str | None = None
) -> DataFrame:
    """Load deaths with a recognized race. No race filter matches other codes, so national figures exclude them too."""
    return (
        Mart(spark, data_dir, facts_dir=facts_dir)
        .placed_deaths(system)
        .dropna(subset="racacor")
    )
