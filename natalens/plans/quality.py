"""Data quality jobs for the certificates and the facts derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalens.domain import FINALIZED_YEARS, PRELIMINARY_YEARS
from natalens.operators import delays, quality, repairs
from natalens.plans.mart import Mart
from natalens.sources.scratch import resolve_output_folder, temporary_table
from natalens.sources.tables import store_table, write_table


def validate_certificates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every certificate's fields and return the quarantined certificates with their failed checks.

    All rows and columns are written to ``validated``, partitioned into ``verdict=passed`` and ``verdict=quarantined``.
    """
    mart = Mart(spark, data_dir)
    certificates_df = Mart(spark, data_dir, extra_columns=True).certificates()
    checked_df = quality.with_failed_checks(
        certificates_df, mart.table("births"), mart.table("icd_categories")
    )
    validated_df = checked_df.withColumn(
        "verdict", F.expr("if(failed IS NULL, 'passed', 'quarantined')")
    )
    stored_df = store_table(
        validated_df,
        f"{resolve_output_folder(spark, output_dir)}/validated",
        ["verdict"],
        rebalance=False,
    )
    return stored_df.filter("verdict = 'quarantined'").select(
        "sistema", "numerodo", "failed"
    )


def repair_certificates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair malformed dates and codes, and write one record per certificate number to ``repaired_certificates``.

    Each field takes the latest valid value across the certificate's ``receipts``. Every changed or discarded value
    is logged with its raw text in ``repair_log``. A rerun overwrites both tables.
    """
    mart = Mart(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    lookup_dfs = map(mart.table, ("births", "icd_categories", "icd_subcategories"))
    with temporary_table(
        repairs.with_repairs(mart.certificates(), *lookup_dfs)
    ) as receipts_df:
        write_table(repairs.repair_log(receipts_df), f"{folder}/repair_log")
        return store_table(
            repairs.consolidate_receipts(receipts_df), f"{folder}/repaired_certificates"
        )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of cause, weight, race and gestational age per system, year and state."""
    return quality.completeness(Mart(spark, data_dir).certificates())


def fetal_inclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetal certificates by the inclusion criteria they meet, to show what the definition includes and excludes.

    Counts are per year and state. ``by_band``, ``by_weeks`` and ``by_weight`` are the three criteria, null where the
    input value is missing, and ``kept`` is true if any of them is met.
    """
    return quality.count_inclusion_outcomes(Mart(spark, data_dir).table("fetal_deaths"))


def municipality_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the municipality codes whose deaths are unmatched or duplicated by the dimension join.

    ``matches`` counts the code's rows in the municipality dimension; ``extra_obitos`` is the overcount in the facts.
    """
    mart = Mart(spark, data_dir)
    return quality.find_place_mismatches(mart.deaths(), mart.municipalities)


def unlisted_cause_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cause codes in use that have no labels, with their expected position in the ICD hierarchy."""
    mart = Mart(spark, data_dir)
    lookup_dfs = map(mart.table, ("icd_chapters", "icd_groups", "icd_categories"))
    return quality.find_unlisted_causes(mart.certificates(), *lookup_dfs)


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile certificates received with the deaths available to the national report, per system and year.

    ``kept`` excludes miscarriages, ``in_facts`` adds the join fan-out from places with multiple spellings, and
    ``selectable`` excludes deaths without a type, a recognized race or a region.
    """
    mart = Mart(spark, data_dir)
    return quality.reconcile_counts(mart.certificates(), mart.municipalities)


def resend_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overcount caused by duplicate certificate submissions, per death type and year.

    ``obitos`` includes duplicates, as the facts do; ``distinct_obitos`` counts only the last record received for each
    certificate number.
    """
    return quality.compute_duplicate_overcount(Mart(spark, data_dir).certificates())


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the days from death to receipt per system, year and state, to show when a year's data is reliable."""
    return delays.delay_quantiles(Mart(spark, data_dir).certificates())


def nowcast_preliminary_years(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FINALIZED_YEARS[0],
    last_closed_year: int = FINALIZED_YEARS[-1],
    last_year: int = PRELIMINARY_YEARS[-1],
) -> DataFrame:
    """Estimate the final monthly certificate counts of the preliminary years, allowing for late-arriving records.

    ``completeness`` is the share of closed-year certificates received within the number of months elapsed for the
    given month, and ``expected`` is ``reported`` divided by ``completeness``.
    """
    closed_years = range(first_year, last_closed_year + 1)
    preliminary_years = range(last_closed_year + 1, last_year + 1)
    return delays.nowcast(
        Mart(spark, data_dir).certificates(), closed_years, preliminary_years
    )
