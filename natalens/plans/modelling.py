"""Jobs that fit models on registry data to impute missing values, cluster municipalities or score births for risk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalens.domain import (
    CAUSE_KEYS,
    FINALIZED_YEARS,
    INFANT_SYSTEM,
    PRELIMINARY_YEARS,
)
from natalens.functions.fields import parse_weight, parse_year
from natalens.models import clustering, outcomes, redistribution
from natalens.models.additive import AdditiveModel
from natalens.plans.mart import Mart
from natalens.sources.scratch import materialize, resolve_output_folder
from natalens.sources.tables import write_records


def redistribute_unknown_weight_race(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Estimate yearly deaths by type, weight band and race, redistributing those with unknown weight or race.

    Each such death is allocated across the cells consistent with its known values, in proportion to their counts.
    """
    return redistribution.redistribute_unknown_weight_and_race(
        Mart(spark, data_dir).deaths(), iterations
    )


def reassign_ill_defined_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redistribute each year's infant deaths with ill-defined causes across the main causes.

    ``observed`` counts the deaths certified with the cause; ``reassigned`` is its estimated share of ill-defined deaths.
    """
    return redistribution.reassign_ill_defined(
        Mart(spark, data_dir).deaths(INFANT_SYSTEM)
    )


def municipality_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    min_deaths: int = 20,
) -> DataFrame:
    """Cluster municipalities by cause-of-death distribution and store the centroids as ``cluster_centres``."""
    profiles = materialize(
        clustering.cause_profiles(Mart(spark, data_dir).deaths(), min_deaths)
    )
    assignments, centroids = clustering.cluster_profiles(profiles, k)
    schema = ", ".join(["cluster_no int", *(f"{cause} double" for cause in CAUSE_KEYS)])
    records = [(cluster_no, *centroid) for cluster_no, centroid in enumerate(centroids)]
    write_records(
        spark,
        records,
        schema,
        f"{resolve_output_folder(spark, output_dir)}/cluster_centres",
    )
    return assignments.drop("profile")


def infant_death_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_training_year: int = 2021,
    refit: bool = True,
) -> DataFrame:
    """Train an infant death risk model on earlier births, save it as ``death_risk_model`` and score the other births.

    If ``refit`` is false, the model previously saved in ``output_dir`` is used for scoring.
    """
    mart = Mart(spark, data_dir)
    model_dir = f"{resolve_output_folder(spark, output_dir)}/death_risk_model"
    births = mart.table("births")
    deceased_ids = outcomes.deceased_birth_numbers(mart.table("infant_deaths"))
    is_train = F.coalesce(parse_year("dtnasc") <= last_training_year, F.lit(False))
    if refit:
        outcomes.fit_death_risk(
            outcomes.with_outcome(births.filter(is_train), deceased_ids)
        ).save(spark, model_dir)
    risk = outcomes.death_risk(AdditiveModel.load(spark, model_dir))
    return outcomes.with_outcome(births.filter(~is_train), deceased_ids).select(
        "numerodn", "died", risk.alias("risk")
    )


def impute_birth_weight(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refit: bool = True,
    last_closed_year: int = FINALIZED_YEARS[-1],
    last_year: int = PRELIMINARY_YEARS[-1],
) -> DataFrame:
    """Predict the weight for every fetal certificate, so that deaths with missing weight can be assigned a weight band.

    The preliminary years, after ``last_closed_year`` and up to ``last_year``, are held out of training so that
    their known weights can be used to evaluate the predictions. The model is saved as ``fetal_weight_model``; if
    ``refit`` is false, the model previously saved in ``output_dir`` is used.
    """
    model_dir = f"{resolve_output_folder(spark, output_dir)}/fetal_weight_model"
    is_held_out = F.coalesce(
        parse_year("dtobito").between(last_closed_year + 1, last_year), F.lit(False)
    )
    fetal_deaths = (
        Mart(spark, data_dir).table("fetal_deaths").withColumn("held_out", is_held_out)
    )
    if refit:
        outcomes.fit_fetal_weight(fetal_deaths.filter("NOT held_out")).save(
            spark, model_dir
        )
    predicted_weight = outcomes.fetal_weight(
        AdditiveModel.load(spark, model_dir)
    ).alias("predicted_peso")
    return fetal_deaths.select(
        "numerodo",
        parse_weight("peso").alias("known_peso"),
        "held_out",
        predicted_weight,
    )
