"""User-facing filter options and the death counts for each option."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalens import domain
from natalens.functions.text import alphabetical_sort_keys
from natalens.operators.facts import sum_deaths, with_neonatal_rollup
from natalens.operators.joins import lookup_join


def state_names(states: DataFrame) -> DataFrame:
    """Return the state names as ``uf``, numbered alphabetically. There are few enough for an unpartitioned window."""
    names = states.select(F.col("estado").alias("uf")).distinct()
    return names.withColumn(
        "sort_no", F.row_number().over(Window.orderBy(*alphabetical_sort_keys("uf")))
    )


def municipality_names(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Return the municipalities with at least one death, numbered alphabetically within their state."""
    places = facts.select("uf", "municipio").dropna().distinct()
    names = (
        lookup_join(places, states, ["uf"], "inner")
        .select("estado", "municipio")
        .distinct()
    )
    state_window = Window.partitionBy("estado").orderBy(
        *alphabetical_sort_keys("municipio")
    )
    return names.withColumn("sort_no", F.row_number().over(state_window))


def availability(facts: DataFrame, year: int) -> DataFrame:
    """Count the year's reportable deaths per municipality and death type option, adding a message if there are none."""
    is_reportable = (F.col("ano") == year) & F.isnotnull("racacor")
    typed = facts.dropna(subset=["uf", "municipio"]).withColumn(
        "type", F.when(is_reportable, F.col("tipo_do_obito"))
    )
    sums = [
        F.sum(
            F.when(F.col("type").isin(*stored_types), F.col("obitos")).otherwise(0)
        ).alias(choice)
        for choice, stored_types in domain.STORED_TYPES_BY_CHOICE.items()
    ]
    totals = typed.groupBy("uf", "municipio").agg(*sums)
    message = F.format_string(domain.NO_RECORDS_MESSAGE, F.lower("tipo_do_obito"))
    choices = totals.unpivot(["uf", "municipio"], None, "tipo_do_obito", "obitos")
    return choices.withColumn("message", F.when(F.col("obitos") == 0, message))


def all_totals(facts: DataFrame) -> DataFrame:
    """Compute report totals per place, year, death type, weight band and race, with rollups over bands and races."""
    keys = [
        "in_region",
        "uf",
        "municipio",
        "ano",
        "tipo_do_obito",
        "faixa_de_peso",
        "racacor",
    ]
    reportable = facts.dropna(
        subset=["ano", "tipo_do_obito", "faixa_de_peso", "racacor"]
    )
    base_totals = sum_deaths(
        reportable.withColumn("in_region", F.col("regiao").isin(*domain.REGIONS)), *keys
    )

    place_keys = [["in_region"], ["uf"], ["uf", "municipio"]]
    detail_keys = [[], ["faixa_de_peso"], ["racacor"], ["faixa_de_peso", "racacor"]]
    grouping_sets = [
        [*place, "ano", "tipo_do_obito", *detail]
        for place, detail in product(place_keys, detail_keys)
    ]
    level = (
        F.when(F.grouping("municipio") == 0, domain.MUNICIPAL)
        .when(F.grouping("uf") == 0, domain.STATE)
        .otherwise(domain.NATIONAL)
    )
    grouped = with_neonatal_rollup(base_totals).groupingSets(grouping_sets, *keys)
    totals = grouped.agg(level.alias("nivel"), F.sum("obitos").alias("obitos"))

    has_place_name = F.isnotnull("uf") & (
        F.isnotnull("municipio") | (F.col("nivel") == domain.STATE)
    )
    valid_totals = totals.filter(F.col("in_region") | has_place_name).fillna(
        "Todas", ["faixa_de_peso", "racacor"]
    )
    return valid_totals.select("nivel", *keys[1:], "obitos")
