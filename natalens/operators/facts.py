"""Build the fact table from death certificates: death counts by place, year, type, cause, weight and race."""

from collections.abc import Sequence
from functools import lru_cache, reduce

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalens import domain
from natalens.functions import classifiers
from natalens.functions.fields import parse_decimal, icd_category, parse_year
from natalens.operators.dimensions import MUNICIPALITY_COLUMNS
from natalens.operators.joins import (
    materialize_if_large,
    lookup_join,
    is_input_broadcastable,
)

# Keys derived from the certificate itself; the remaining fact keys come from the dimension tables.
DEATH_KEYS = (
    "codmunres",
    "ano",
    "tipo_do_obito",
    "causabas",
    "grupo_principais",
    "faixa_de_peso",
    "racacor",
)
# The main cause is determined by the ICD category, so it is not needed as a grouping key.
COUNT_KEYS = tuple(key for key in DEATH_KEYS if key != "grupo_principais")

# Fact table keys. The published files of the two systems differ in the position of the main cause column.
_LEADING_KEYS = (
    "codigo",
    "ano",
    "municipio",
    "uf",
    "regiao",
    "tipo_do_obito",
    "causabas",
)
_TRAILING_KEYS = ("causabas_categoria", "faixa_de_peso", "racacor")
FACT_KEYS = (
    *_LEADING_KEYS,
    "capitulo_cid10",
    "grupo_cid10",
    "grupo_principais",
    *_TRAILING_KEYS,
)
FILE_KEYS = {
    domain.FETAL_SYSTEM: FACT_KEYS,
    domain.INFANT_SYSTEM: (
        *_LEADING_KEYS,
        "grupo_principais",
        "capitulo_cid10",
        "grupo_cid10",
        *_TRAILING_KEYS,
    ),
}


def build_fact_schema(keys: Sequence[str] = FACT_KEYS) -> str:
    return ", ".join(
        [
            *(f"{key} {'int' if key == 'ano' else 'string'}" for key in keys),
            "obitos bigint",
        ]
    )


def classify_certificates(certificates: DataFrame) -> DataFrame:
    """Add the ``DEATH_KEYS`` columns, ``obitos`` = 1, and a ``kept`` flag for certificates that count as deaths."""
    parsed_columns, derived_columns = _build_classification_columns(
        certificates.sparkSession.sparkContext
    )
    return (
        certificates.withColumns(parsed_columns)
        .withColumns(derived_columns)
        .drop("_grams")
    )


def classify_deaths(certificates: DataFrame) -> DataFrame:
    """Return one classified row per death: all infant certificates, plus fetal ones meeting an inclusion criterion."""
    return classify_certificates(certificates).filter("kept").drop("kept")


def sum_deaths(counts: DataFrame, *keys: Column | str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("obitos").alias("obitos"))


def with_place(deaths: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add municipality, state and region. A code with two spellings yields a row for each; unknown codes get nulls."""
    return _join_dimension(
        deaths,
        municipalities.select(*MUNICIPALITY_COLUMNS),
        "codmunres",
        nulls_match=True,
    )


def with_icd_labels(deaths: DataFrame, icd: DataFrame) -> DataFrame:
    return _join_dimension(deaths, icd, "causabas", nulls_match=False)


def label_counts(
    counts: DataFrame, municipalities: DataFrame, icd: DataFrame
) -> DataFrame:
    """Add dimension labels to rows keyed by ``COUNT_KEYS``, returning ``FACT_KEYS`` followed by the other columns."""
    other_columns = [name for name in counts.columns if name not in COUNT_KEYS]
    labelled = with_icd_labels(with_place(counts, municipalities), icd)
    derived_columns = {
        "codigo": F.col("codmunres"),
        "grupo_principais": classifiers.main_cause("causabas"),
    }
    return labelled.withColumns(derived_columns).select(*FACT_KEYS, *other_columns)


def build_facts(
    deaths: DataFrame, municipalities: DataFrame, icd: DataFrame
) -> DataFrame:
    """Aggregate classified deaths into facts. Labels are joined afterwards so that only short codes are shuffled."""
    return label_counts(sum_deaths(deaths, *COUNT_KEYS), municipalities, icd)


def union_facts(*fact_tables: DataFrame) -> DataFrame:
    """Union the systems' fact tables, restrict weight band and race to known levels, and add their display order.

    The systems have disjoint death types, so no re-aggregation is needed.
    """
    band = F.col("faixa_de_peso")
    race = F.col("racacor")
    level_columns = {
        "faixa_de_peso": classifiers.within_levels(band, domain.WEIGHT_BANDS),
        "racacor": classifiers.within_levels(race, domain.RACES),
        "peso_ordem": classifiers.level_rank(band, domain.WEIGHT_BANDS),
        "raca_ordem": classifiers.level_rank(race, domain.RACES),
    }
    combined = reduce(lambda acc, df: acc.unionByName(df), fact_tables)
    return combined.select(*FACT_KEYS, "obitos").withColumns(level_columns)


def with_cause_labels(counts: DataFrame) -> DataFrame:
    """Replace the main cause key with its label, if the column is present."""
    if "grupo_principais" not in counts.columns:
        return counts
    return counts.withColumn(
        "grupo_principais", classifiers.main_cause_label("grupo_principais")
    )


def with_neonatal_rollup(counts: DataFrame) -> DataFrame:
    """Duplicate early and late neonatal rows under 'Neonatais', so that every selectable death type has rows."""
    death_type = F.col("tipo_do_obito")
    is_neonatal = death_type.isin(*domain.STORED_TYPES_BY_CHOICE[domain.NEONATAL])
    rollup_types = F.when(
        is_neonatal, F.array(death_type, F.lit(domain.NEONATAL))
    ).otherwise(F.array(death_type))
    return counts.withColumn("tipo_do_obito", F.explode(rollup_types))


@lru_cache(maxsize=1)
def _build_classification_columns(
    _context: SparkContext,
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Return the parsing and classification expressions. Cached per context, as building them takes many JVM calls."""
    parsed_columns = {
        "causabas": icd_category("causabas"),
        "_grams": parse_decimal("peso"),
    }
    criteria = classifiers.fetal_inclusion_criteria(
        F.col("gestacao"), parse_decimal("semagestac"), F.col("_grams")
    )
    infant_type = classifiers.infant_death_type(parse_decimal("idade"))
    system = F.col("sistema")
    is_fetal = system == domain.FETAL_SYSTEM
    return parsed_columns, {
        "kept": F.when(is_fetal, classifiers.any_true(criteria.values())).otherwise(
            system == domain.INFANT_SYSTEM
        ),
        "ano": parse_year("dtobito"),
        "tipo_do_obito": F.when(is_fetal, domain.FETAL).otherwise(infant_type),
        "grupo_principais": classifiers.main_cause("causabas"),
        "faixa_de_peso": classifiers.weight_band("_grams"),
        "racacor": classifiers.race_label("racacor"),
        "obitos": F.expr("1L"),
    }


def _join_dimension(
    counts: DataFrame, dimension: DataFrame, key: str, nulls_match: bool
) -> DataFrame:
    # A non-broadcast lookup join scans its left side more than once, so materialize it if large.
    rows = counts if is_input_broadcastable(dimension) else materialize_if_large(counts)
    return lookup_join(rows, dimension, [key], nulls_match=nulls_match)
