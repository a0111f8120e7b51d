"""Jobs that compute public-health indicators: mortality rates, leading causes and trends.

If ``facts_dir`` is set, a job reads that stored fact table instead of the certificates and births.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from natalens.domain import FINALIZED_YEARS, INFANT_SYSTEM, PRELIMINARY_YEARS
from natalens.operators import alerts, rates, survival, trends
from natalens.plans.mart import Mart


def mortality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fetal, neonatal and infant mortality per thousand births for every municipality code and year.

    The fetal rate is per thousand live births plus fetal deaths, the other two per thousand live births.
    """
    mart = Mart(spark, data_dir)
    return rates.compute_municipal_rates(mart.deaths(), mart.table("births"))


def perinatal_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute perinatal mortality per thousand total births (live and stillborn) by state, year and weight band.

    States differ in whether they record a death just after birth as a stillbirth; combining both makes them comparable.
    """
    mart = Mart(spark, data_dir)
    return rates.compute_perinatal_rates(mart.deaths(), mart.table("births"))


def weight_race_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare neonatal mortality by race within each birth weight band, per state and year.

    ``rate`` is per thousand births, and ``rate_ratio`` is relative to the rate for race 'Branca' in the same band.
    """
    mart = Mart(spark, data_dir)
    return rates.compute_neonatal_rates_by_race(
        mart.deaths(INFANT_SYSTEM), mart.table("births")
    )


def smoothed_municipal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth municipal infant mortality rates so that a few deaths do not make a small municipality an outlier.

    ``smoothed_rate`` is a weighted average of the municipality's ``raw_rate`` (weight ``own_weight``) and the state rate.
    """
    mart = Mart(spark, data_dir)
    return rates.compute_smoothed_infant_rates(
        mart.table("infant_deaths"), mart.table("births")
    )


def birth_cohort_survival(
    spark: SparkSession,
    data_dir: str,
    follow_up_end: date = date(PRELIMINARY_YEARS[-1], 12, 31),
) -> DataFrame:
    """Estimate the survival probability for each day of the first year of life, by birth year and weight band.

    Infants under one year old at ``follow_up_end`` are right-censored: they count as ``at_risk`` only for the days
    observed, so the latest cohort is comparable with earlier ones.
    """
    mart = Mart(spark, data_dir)
    return survival.compute_daily_survival(
        mart.table("births"), mart.table("infant_deaths"), follow_up_end
    )


def excess_mortality_alerts(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FINALIZED_YEARS[0],
    last_closed_year: int = FINALIZED_YEARS[-1],
    last_year: int = PRELIMINARY_YEARS[-1],
    ratio: float = 2.0,
    threshold: float = 5.0,
) -> DataFrame:
    """Detect excess infant mortality by municipality and month, adjusted for birth counts and birth weights.

    ``expected`` applies each weight band's national death rate in the finalized years to the births. ``score`` is a
    CUSUM of the evidence that mortality is ``ratio`` times the expected level, and resets at zero. ``alert_months``
    counts the consecutive months with a score at or above ``threshold``.
    """
    mart = Mart(spark, data_dir)
    years = range(first_year, last_year + 1)
    baseline = range(first_year, last_closed_year + 1)
    return alerts.excess_scores(
        mart.table("births"),
        mart.table("infant_deaths"),
        years,
        baseline,
        ratio,
        threshold,
    )


def leading_causes(
    spark: SparkSession, data_dir: str, top: int = 5, facts_dir: str | None = None
) -> DataFrame:
    """Rank the top cause categories by death count for each state, year and death type.

    Ties are broken by the lowest code. ``porc_obitos`` is the category's percentage of all deaths in its group.
    """
    mart = Mart(spark, data_dir, facts_dir=facts_dir)
    return trends.get_top_categories(
        mart.placed_deaths(), mart.icd_with(["causabas_categoria"]), top
    )


def yearly_change(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FINALIZED_YEARS[0],
    last_closed_year: int = FINALIZED_YEARS[-1],
    last_year: int = PRELIMINARY_YEARS[-1],
    facts_dir: str | None = None,
) -> DataFrame:
    """Compute the year-over-year change in deaths by main cause, state and type, flagging preliminary years."""
    deaths = Mart(spark, data_dir, facts_dir=facts_dir).placed_deaths()
    return trends.compute_year_over_year(
        deaths, first_year, last_closed_year, last_year
    )


def cause_share_trends(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FINALIZED_YEARS[0],
    last_closed_year: int = FINALIZED_YEARS[-1],
    last_year: int = PRELIMINARY_YEARS[-1],
    facts_dir: str | None = None,
) -> DataFrame:
    """Fit each main cause's share over the finalized years per state and type, and project it to the latest year.

    ``slope`` is in percentage points per year, and is null for a state and type with deaths in only one year.
    """
    deaths = (
        Mart(spark, data_dir, facts_dir=facts_dir)
        .placed_deaths()
        .dropna(subset="racacor")
    )
    return trends.fit_share_trends(
        deaths, range(first_year, last_closed_year + 1), last_year
    )
