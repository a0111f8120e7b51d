"""Models that predict infant mortality risk and stillbirth weight from registry fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalens import domain
from natalens.functions.classifiers import main_cause
from natalens.functions.fields import parse_weight, parse_bounded_int
from natalens.models.additive import (
    AdditiveModel,
    Factor,
    binned_factor,
    categorical_factor,
)
from natalens.operators.joins import materialize_if_large, lookup_join

_SEXES = ["1", "2"]
_PREGNANCY_BANDS = ["1", "2", "3", "4", "5", "6"]


def deceased_birth_numbers(infant_deaths: DataFrame) -> DataFrame:
    """Return the distinct birth numbers referenced by infant death certificates."""
    return materialize_if_large(infant_deaths.select("numerodn").dropna().distinct())


def with_outcome(births: DataFrame, deceased: DataFrame) -> DataFrame:
    """Add a ``died`` flag indicating whether the birth appears in the output of ``deceased_birth_numbers``."""
    return lookup_join(
        births, deceased.withColumn("died", F.lit(True)), ["numerodn"]
    ).fillna(False, "died")


def fit_death_risk(births_with_outcome: DataFrame) -> AdditiveModel:
    """Fit a logistic regression of death on weight, gestational age, Apgar score, mother's age, sex and race."""
    return AdditiveModel.fit(
        births_with_outcome, _birth_factors(), F.col("died"), "binomial"
    )


def death_risk(model: AdditiveModel) -> Column:
    """Predict the probability of death within the first year from raw birth record fields."""
    return 1 / (1 + F.exp(-model.linear_score(_birth_factors())))


def fit_fetal_weight(fetal_deaths: DataFrame) -> AdditiveModel:
    """Fit a regression on certificates with a known weight, using log weight because the spread scales with weight."""
    grams = parse_weight("peso")
    return AdditiveModel.fit(
        fetal_deaths.filter(grams.isNotNull()),
        _fetal_factors(),
        F.log(grams),
        "gaussian",
    )


def fetal_weight(model: AdditiveModel) -> Column:
    """Predict the typical weight in grams from raw fetal death certificate fields."""
    return F.exp(model.linear_score(_fetal_factors()))


def _birth_factors() -> dict[str, Factor]:
    return {
        "weight": binned_factor(parse_weight("peso"), 500, 4000, 14),
        "weeks": binned_factor(parse_bounded_int("semagestac", 1, 50), 24, 40, 8),
        "apgar": binned_factor(parse_bounded_int("apgar5", 0, 10), 1, 10, 9),
        "mother_age": binned_factor(parse_bounded_int("idademae", 8, 70), 20, 40, 4),
        "sex": categorical_factor("sexo", _SEXES),
        "race": categorical_factor("racacor", list(domain.RACE_BY_CODE)),
    }


def _fetal_factors() -> dict[str, Factor]:
    weeks = parse_bounded_int("semagestac", 1, 50)
    return {
        "weeks": binned_factor(weeks, 13, 42, 29),
        "band_without_weeks": categorical_factor(
            F.when(weeks.isNull(), F.col("gestacao")), _PREGNANCY_BANDS
        ),
        "sex": categorical_factor("sexo", _SEXES),
        "cause": categorical_factor(
            main_cause("left(causabas, 3)"), list(domain.CAUSE_KEYS)
        ),
    }
