"""Redistribution of deaths with unknown weight, race or cause across the known classes.

Both models need only counts per combination of classes. After the first aggregation, the data size is bounded by
the cardinality of the categorical columns and the four-digit year, regardless of the number of certificates.
"""

from functools import reduce
from itertools import product
from operator import mul

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalens import domain
from natalens.operators.facts import sum_deaths

_CAUSE_FEATURES = ("tipo_do_obito", "faixa_de_peso", "racacor")

# One expectation maximisation (EM) step. `cells` holds the current estimates and `patterns` the observed counts,
# with null for unknown values. Each pattern's deaths are allocated proportionally across its matching cells.
_CELL_MATCH_SQL = "coalesce(pattern.band = cell.band, true) AND coalesce(pattern.race = cell.race, true)"
_PATTERN_MASS_SQL = (
    f"aggregate(cells, 0D, (mass, cell) -> mass + if({_CELL_MATCH_SQL}, cell.value, 0))"
)
_CELL_ALLOCATION_SQL = (
    f"if({_CELL_MATCH_SQL}, pattern.obitos * cell.value / {_PATTERN_MASS_SQL}, 0)"
)
_EM_STEP_SQL = f"""transform(cells, cell -> named_struct(
    'band', cell.band, 'race', cell.race, 'value', aggregate(patterns, 0D, (value, pattern) -> value + {_CELL_ALLOCATION_SQL})))"""


def redistribute_unknown_weight_and_race(
    deaths: DataFrame, iterations: int = 20
) -> DataFrame:
    """Estimate deaths per type, year, known weight band and known race, assuming values are missing at random."""
    keys = ["tipo_do_obito", "ano"]
    band = F.nullif("faixa_de_peso", F.lit(domain.UNKNOWN_WEIGHT_BAND)).alias("band")
    race = F.nullif("racacor", F.lit(domain.UNKNOWN_RACE)).alias("race")
    observed = sum_deaths(deaths.dropna(subset=keys), *keys, band, race)
    patterns = F.sort_array(F.collect_list(F.struct("band", "race", "obitos"))).alias(
        "patterns"
    )

    initial_sql = ", ".join(
        f"named_struct('band', '{band}', 'race', '{race}', 'value', 1D)"
        for band, race in product(domain.KNOWN_WEIGHT_BANDS, domain.KNOWN_RACES)
    )
    fitted_sql = f"aggregate(array_repeat(0, {iterations}), array({initial_sql}), (cells, step) -> {_EM_STEP_SQL})"
    grouped_patterns = observed.groupBy(*keys).agg(patterns)
    return grouped_patterns.selectExpr(
        *keys, f"inline({fitted_sql}) AS (faixa_de_peso, racacor, obitos)"
    )


def reassign_ill_defined(deaths: DataFrame) -> DataFrame:
    """Return well-defined deaths, and ill-defined deaths reassigned by naive Bayes, per year and main cause.

    A cause is ill-defined if it is missing or in ICD chapter R (symptoms and signs). The classifier is trained
    on all other deaths, using type, weight band and race as features, with add-one smoothing.
    """
    class_label = F.expr(
        "if(causabas != '' AND causabas NOT LIKE 'R%', grupo_principais, 'ill_defined')"
    )
    keys = ["ano", *_CAUSE_FEATURES]
    classes = [*domain.CAUSE_KEYS, "ill_defined"]
    pivoted = (
        deaths.withColumn("class", class_label)
        .groupBy(*keys)
        .pivot("class", classes)
        .sum("obitos")
    )
    counts = pivoted.fillna(0, classes).unpivot(
        [*keys, "ill_defined"], None, "grupo_principais", "observed"
    )

    # Every cause has a row for every observed key combination, so each window partition contains all feature values.
    cause_window = Window.partitionBy("grupo_principais")
    prior = F.sum("observed").over(cause_window)
    likelihoods = [
        (F.sum("observed").over(Window.partitionBy("grupo_principais", feature)) + 1)
        / (prior + F.size(F.collect_set(F.struct(feature)).over(cause_window)))
        for feature in _CAUSE_FEATURES
    ]
    scored = counts.withColumn("score", reduce(mul, likelihoods, prior)).filter(
        "score > 0"
    )
    posterior = F.col("score") / F.sum("score").over(Window.partitionBy(*keys))
    return (
        scored.withColumn("reassigned", F.col("ill_defined") * posterior)
        .groupBy("ano", "grupo_principais")
        .agg(
            F.sum("observed").alias("observed"), F.sum("reassigned").alias("reassigned")
        )
    )
