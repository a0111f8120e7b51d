"""Jobs that populate front-end filter options and report which selections have data.

If ``facts_dir`` is set, a job reads that stored fact table instead of the certificates and births.
"""

from pyspark.sql import DataFrame, SparkSession

from natalens.domain import PRELIMINARY_YEARS
from natalens.operators import choices
from natalens.plans.mart import Mart


def state_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the selectable states in Portuguese alphabetical order."""
    return choices.state_names(Mart(spark, data_dir).states)


def municipality_choices(
    spark: SparkSession, data_dir: str, facts_dir: str | None = None
) -> DataFrame:
    """List each state's municipalities with at least one death of any type or year, in alphabetical order."""
    mart = Mart(spark, data_dir, facts_dir=facts_dir)
    return choices.municipality_names(mart.placed_deaths(), mart.states)


def year_bounds(
    spark: SparkSession, data_dir: str, facts_dir: str | None = None
) -> DataFrame:
    """Return the first and last years with recorded deaths; reports default to the last."""
    return Mart(spark, data_dir, facts_dir=facts_dir).year_bounds()


def selection_availability(
    spark: SparkSession,
    data_dir: str,
    year: int = PRELIMINARY_YEARS[-1],
    facts_dir: str | None = None,
) -> DataFrame:
    """Return the year's report availability per municipality and death type, with a message for those without data."""
    return choices.availability(
        Mart(spark, data_dir, facts_dir=facts_dir).placed_deaths(), year
    )


def selection_totals(
    spark: SparkSession, data_dir: str, facts_dir: str | None = None
) -> DataFrame:
    """Precompute report footer totals for every place, year, death type, weight band and race.

    ``nivel`` is the geographic level. A weight band or race of 'Todas' is the total across that dimension;
    combinations without deaths are omitted.
    """
    return choices.all_totals(
        Mart(spark, data_dir, facts_dir=facts_dir).placed_deaths()
    )
