"""Drill-down reports of deaths by cause, weight band and race.

``report`` handles any selection; the jobs after it are predefined reports. Given ``facts_dir``, a job reads that
stored fact table instead of the certificates and births, and so reflects the latest refresh.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalens import domain
from natalens.domain import FETAL, MUNICIPAL, NEONATAL, POST_NEONATAL, STATE
from natalens.functions.classifiers import main_cause, main_cause_label
from natalens.functions.fields import parse_year
from natalens.operators import slices, trees
from natalens.operators.dimensions import ICD_LABELS
from natalens.operators.facts import (
    classify_certificates,
    sum_deaths,
    with_neonatal_rollup,
    with_cause_labels,
    with_icd_labels,
)
from natalens.operators.joins import lookup_join
from natalens.operators.slices import ICD_LEVELS, MAIN_CAUSE_LEVELS
from natalens.plans.featured import FEATURED_MUNICIPALITY, FEATURED_STATE
from natalens.plans.mart import Mart
from natalens.selection import Selection
from natalens.sources.scratch import resolve_output_folder
from natalens.sources.tables import repartition_for_write, store_table


def report(
    spark: SparkSession,
    data_dir: str,
    selection: Selection,
    by_main_cause: bool = False,
    terms: Mapping[str, str] | None = None,
    order: str | None = None,
    require_rows: bool = False,
    facts_dir: str | None = None,
) -> DataFrame:
    """Build a drill-down report for a selection by ICD chapter, group or main cause, category, weight band and race.

    ``terms`` maps column names to search terms. ``order`` numbers the rows by 'label' or 'count', with a leading '-'
    for descending. With ``require_rows``, an empty report raises ``NoRecordsError``. With ``facts_dir``, only the
    selected year's partition is read, and Parquet pages for other states are skipped. A national report reads only
    the year's regional aggregates, if ``sum_facts_by_region`` has written them.
    """
    mart = Mart(spark, data_dir, facts_dir=facts_dir)
    selection = mart.with_default_year(selection)
    hierarchy = slices.get_hierarchy(by_main_cause)
    facts_df = mart.report_facts_for(selection, hierarchy)
    tree_df = trees.drill_down(
        facts_df, selection, hierarchy, mart.states_for(selection), terms
    )
    if require_rows:
        slices.require_rows(tree_df, selection)
    return (
        tree_df
        if order is None
        else trees.with_display_order(tree_df, hierarchy, order)
    )


def icd_report_national(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    facts_dir: str | None = None,
) -> DataFrame:
    """Report national fetal deaths by ICD hierarchy, defaulting to the latest year."""
    return report(spark, data_dir, Selection(FETAL, year), facts_dir=facts_dir)


def icd_report_state(
    spark: SparkSession,
    data_dir: str,
    state: str = FEATURED_STATE,
    year: int = 2023,
    facts_dir: str | None = None,
) -> DataFrame:
    """Report a state's combined early and late neonatal deaths by ICD hierarchy."""
    return report(
        spark, data_dir, Selection(NEONATAL, year, STATE, state), facts_dir=facts_dir
    )


def icd_report_municipal(
    spark: SparkSession,
    data_dir: str,
    state: str = FEATURED_STATE,
    municipality: str = FEATURED_MUNICIPALITY,
    year: int = 2023,
    facts_dir: str | None = None,
) -> DataFrame:
    """Report a municipality's fetal deaths by ICD hierarchy; ``state`` disambiguates same-named municipalities."""
    return report(
        spark,
        data_dir,
        Selection(FETAL, year, MUNICIPAL, state, municipality),
        facts_dir=facts_dir,
    )


def main_cause_report_national(
    spark: SparkSession, data_dir: str, year: int = 2023, facts_dir: str | None = None
) -> DataFrame:
    """Report post-neonatal deaths in the North, Northeast and Southeast by main cause."""
    selection = Selection(POST_NEONATAL, year, regions=("Norte", "Nordeste", "Sudeste"))
    return report(spark, data_dir, selection, by_main_cause=True, facts_dir=facts_dir)


def main_cause_report_state(
    spark: SparkSession,
    data_dir: str,
    state: str = FEATURED_STATE,
    year: int = 2022,
    facts_dir: str | None = None,
) -> DataFrame:
    """Report a state's fetal deaths of low or unknown weight by main cause, excluding the two least frequent races."""
    weight_bands = (*domain.KNOWN_WEIGHT_BANDS[:3], domain.UNKNOWN_WEIGHT_BAND)
    races = ("Branca", "Preta", "Parda", "Ignorado")
    selection = Selection(
        FETAL, year, STATE, state, weight_bands=weight_bands, races=races
    )
    return report(spark, data_dir, selection, by_main_cause=True, facts_dir=facts_dir)


def main_cause_report_municipal(
    spark: SparkSession,
    data_dir: str,
    state: str = FEATURED_STATE,
    municipality: str = FEATURED_MUNICIPALITY,
    year: int = 2022,
    facts_dir: str | None = None,
) -> DataFrame:
    """Report a municipality's combined early and late neonatal deaths by main cause."""
    selection = Selection(NEONATAL, year, MUNICIPAL, state, municipality)
    return report(spark, data_dir, selection, by_main_cause=True, facts_dir=facts_dir)


def icd_report_search(
    spark: SparkSession, data_dir: str, year: int = 2023, facts_dir: str | None = None
) -> DataFrame:
    """Filter the national fetal report to perinatal groups, races containing 'ar' and regional totals starting with 1.

    The filter applies to the regional totals before any subtotal is computed, so subtotals cover only matching rows.
    """
    terms = {"grupo_cid10": "(p", "racacor": "AR", "obitos": "1"}
    return report(
        spark, data_dir, Selection(FETAL, year), terms=terms, facts_dir=facts_dir
    )


def report_order_by_label(
    spark: SparkSession, data_dir: str, facts_dir: str | None = None
) -> DataFrame:
    """Number the rows of the national ICD report in the default display order, with siblings sorted by label."""
    return trees.with_display_order(
        icd_report_national(spark, data_dir, facts_dir=facts_dir), ICD_LEVELS
    )


def report_order_by_count(
    spark: SparkSession, data_dir: str, facts_dir: str | None = None
) -> DataFrame:
    """Number the rows of the national main-cause report, with siblings sorted by descending count at every level."""
    tree_df = main_cause_report_national(spark, data_dir, facts_dir=facts_dir)
    return trees.with_display_order(tree_df, MAIN_CAUSE_LEVELS, "-count")


def icd_reports_all_states(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    facts_dir: str | None = None,
) -> DataFrame:
    """Write the ICD report for every state, year and death type to ``icd_reports``, partitioned by year and type."""
    folder = f"{resolve_output_folder(spark, output_dir)}/icd_reports"
    return _store_state_reports(
        Mart(spark, data_dir, facts_dir=facts_dir), ICD_LEVELS, folder
    )


def main_cause_reports_all_states(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    facts_dir: str | None = None,
) -> DataFrame:
    """Write the main-cause report for every state, year and death type to ``main_cause_reports``."""
    folder = f"{resolve_output_folder(spark, output_dir)}/main_cause_reports"
    return _store_state_reports(
        Mart(spark, data_dir, facts_dir=facts_dir), MAIN_CAUSE_LEVELS, folder
    )


def subcategory_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill each year's infant deaths down to the full ICD code, which the facts truncate to three characters.

    A code missing from the subcategory list is counted under null labels at every level.
    """
    mart = Mart(spark, data_dir)
    grouped_deaths = mart.table("infant_deaths").groupBy(
        parse_year("dtobito").alias("ano"), "causabas"
    )
    labelled_df = lookup_join(
        grouped_deaths.agg(F.count("*").alias("obitos")), mart.icd_full, ["causabas"]
    )
    return trees.compute_subtotals(
        labelled_df, [*ICD_LABELS, "causabas_subcategoria"], within=["ano"]
    )


def main_cause_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all certificates received, including miscarriages, by main cause key and label."""
    totals_df = sum_deaths(
        classify_certificates(Mart(spark, data_dir).certificates()), "grupo_principais"
    )
    return totals_df.select(
        "grupo_principais",
        main_cause_label("grupo_principais").alias("label"),
        "obitos",
    )


def _store_state_reports(
    mart: Mart, hierarchy: Sequence[str], folder: str
) -> DataFrame:
    """Write the state reports, shuffling aggregates by output partition before adding missing labels and subtotals."""
    partition_cols = ["ano", "tipo_do_obito"]
    group_cols = ["uf", *partition_cols]
    deaths_df = mart.placed_deaths().dropna(subset=[*group_cols, "racacor"])
    grain_cols = (
        hierarchy if mart.facts_dir else ["causabas", "faixa_de_peso", "racacor"]
    )
    leaves_df = repartition_for_write(
        with_neonatal_rollup(sum_deaths(deaths_df, *group_cols, *grain_cols)),
        partition_cols,
    )
    if not mart.facts_dir:
        classified_df = leaves_df.withColumn("grupo_principais", main_cause("causabas"))
        leaves_df = with_icd_labels(classified_df, mart.icd_with(hierarchy))
    return store_table(
        trees.compute_subtotals(with_cause_labels(leaves_df), hierarchy, group_cols),
        folder,
        partition_cols,
        rebalance=False,
    )
