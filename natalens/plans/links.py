"""Record linkage and graph jobs: death-to-birth matching, duplicate detection, and cause and referral networks."""

from pyspark.sql import DataFrame, SparkSession

from natalens.models import matching
from natalens.operators import linkage, networks
from natalens.sources.registry import Registry
from natalens.sources.scratch import materialize, resolve_output_folder
from natalens.sources.tables import write_records


def link_deaths_to_births(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each infant death to its birth record by birth number, falling back to an exact match on attributes.

    The attributes are date of birth, sex, weight, mother's age and municipality. ``link`` is 'number', 'attributes',
    'ambiguous' if several births match, or 'none'.
    """
    registry = Registry(spark, data_dir)
    return linkage.link_to_births(
        registry.table("infant_deaths"), registry.table("births")
    )


def probabilistic_birth_linkage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_probability: float = 0.9,
) -> DataFrame:
    """Link each infant death with no birth number to its most probable birth, tolerating missing values and typos.

    Field match weights are learned from the deaths that have a birth number, and stored as ``match_weights``.
    """
    registry = Registry(spark, data_dir)
    deaths = materialize(matching.standardize_deaths(registry.table("infant_deaths")))
    births = materialize(matching.standardize_births(registry.table("births")))
    model = matching.fit(deaths, births)
    weights = [(field, *model.weights(field)) for field in matching.FIELDS]
    schema = "field string, agreement double, disagreement double"
    write_records(
        spark,
        weights,
        schema,
        f"{resolve_output_folder(spark, output_dir)}/match_weights",
    )
    return matching.link(
        deaths.filter("numerodn IS NULL"), births, model, min_probability
    )


def duplicate_death_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate certificates issued for the same infant death, which the facts count as separate deaths.

    Certificates are linked if they share a birth number or match on both dates, municipality, sex, weight and mother's
    age. Links are transitive. ``cluster_id`` is the lowest certificate number. Unlinked certificates are omitted.
    """
    return linkage.find_duplicate_clusters(
        Registry(spark, data_dir).table("infant_deaths")
    )


def cause_co_mentions(
    spark: SparkSession, data_dir: str, min_together: int = 5
) -> DataFrame:
    """Find causes that co-occur on certificates; the facts retain only the underlying cause.

    ``lift`` is the ratio of two categories' observed co-occurrence to that expected by chance.
    """
    return networks.compute_cooccurrences(
        Registry(spark, data_dir).certificates(), min_together
    )


def icd_group_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the ICD group hierarchy and count certificates in the nested groups that reports omit.

    ``held`` counts all certificates in a group's code range; ``assigned`` counts those that reports attribute to it.
    """
    registry = Registry(spark, data_dir)
    return networks.build_group_tree(
        registry.table("icd_groups"), registry.certificates()
    )


def referral_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group municipalities into catchment areas around referral hubs, inferred from residents' place of death.

    ``next_codigo`` is the most common place of death for a municipality's residents. Following these edges reaches a
    cycle, usually a self-loop, after ``hops`` steps. ``hub`` is the lowest code in that cycle.
    """
    return networks.find_catchments(Registry(spark, data_dir).certificates())
