"""Mortality rates relative to births.

Births and deaths are unioned and counted in one aggregation, which avoids joining the two large tables.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalens import domain
from natalens.functions.classifiers import race_label, weight_band
from natalens.functions.fields import parse_decimal, state_code, parse_year
from natalens.functions.ratios import per_thousand
from natalens.sources.registry import union_by_name

_NEONATAL_TYPES = domain.STORED_TYPES_BY_CHOICE[domain.NEONATAL]


def classify_births(births: DataFrame) -> DataFrame:
    """Return one row per birth, with place, year, weight band and race derived the same way as for deaths."""
    return births.select(
        F.col("res_codigo_adotado").alias("codmunres"),
        parse_year("dtnasc").alias("ano"),
        weight_band(parse_decimal("peso")).alias("faixa_de_peso"),
        race_label("racacor").alias("racacor"),
        F.lit(True).alias("is_birth"),
    )


def compute_municipal_rates(deaths: DataFrame, births: DataFrame) -> DataFrame:
    """Compute fetal deaths per thousand total births, and neonatal and infant deaths per thousand live births."""
    events = union_by_name(
        [
            classify_births(births),
            deaths.select("codmunres", "ano", "sistema", "tipo_do_obito"),
        ]
    )
    grouped = events.dropna(subset=["codmunres", "ano"]).groupBy("codmunres", "ano")
    return grouped.agg(
        F.count("is_birth").alias("nascidos"),
        F.count_if(F.col("sistema") == domain.FETAL_SYSTEM).alias("fetais"),
        F.count_if(F.col("tipo_do_obito").isin(*_NEONATAL_TYPES)).alias("neonatais"),
        F.count_if(F.col("sistema") == domain.INFANT_SYSTEM).alias("infantis"),
    ).withColumns(
        {
            "fetal_rate": per_thousand("fetais", F.expr("nascidos + fetais")),
            "neonatal_rate": per_thousand("neonatais", "nascidos"),
            "infant_rate": per_thousand("infantis", "nascidos"),
        }
    )


def compute_perinatal_rates(deaths: DataFrame, births: DataFrame) -> DataFrame:
    """Compute fetal and early neonatal deaths per thousand total births, by state, year and weight band."""
    keys = ["state_code", "ano", "faixa_de_peso"]
    death_type = F.col("tipo_do_obito")
    perinatal = deaths.filter(death_type.isin(domain.FETAL, domain.EARLY_NEONATAL))
    events = union_by_name([classify_births(births), perinatal]).withColumn(
        "state_code", state_code("codmunres")
    )
    grouped = events.dropna(subset=keys).groupBy(*keys)
    counts = grouped.agg(
        F.count("is_birth").alias("nascidos"),
        F.count_if(death_type == domain.FETAL).alias("fetais"),
        F.count_if(death_type == domain.EARLY_NEONATAL).alias("precoces"),
    )
    return counts.withColumn(
        "rate", per_thousand(F.expr("fetais + precoces"), F.expr("nascidos + fetais"))
    )


def compute_neonatal_rates_by_race(
    deaths: DataFrame, births: DataFrame, baseline_race: str = "Branca"
) -> DataFrame:
    """Compute neonatal mortality by state, year, weight band and race, and the rate ratio to the baseline race."""
    neonatal = deaths.filter(F.col("tipo_do_obito").isin(*_NEONATAL_TYPES))
    events = union_by_name([classify_births(births), neonatal]).withColumn(
        "state_code", state_code("codmunres")
    )
    stratum_keys = ["state_code", "ano", "faixa_de_peso"]
    counts = (
        events.dropna(subset=["state_code", "ano", "racacor"])
        .groupBy(*stratum_keys, "racacor")
        .agg(F.count("is_birth").alias("nascidos"), F.count("obitos").alias("obitos"))
        .withColumn("rate", per_thousand("obitos", "nascidos"))
    )
    baseline = F.max(F.when(F.col("racacor") == baseline_race, F.col("rate"))).over(
        Window.partitionBy(*stratum_keys)
    )
    return counts.withColumn("rate_ratio", F.try_divide("rate", baseline))


def compute_smoothed_infant_rates(infant: DataFrame, births: DataFrame) -> DataFrame:
    """Shrink municipal infant mortality towards the state rate using the empirical Bayes estimator of Marshall (1991).

    ``own_weight`` is the share of a rate's variance due to real differences rather than small-sample noise.
    """
    events = union_by_name(
        [classify_births(births), infant.selectExpr("codmunres", "true AS is_death")]
    )
    counts = (
        events.dropna(subset="codmunres")
        .groupBy("codmunres")
        .agg(F.count("is_birth").alias("nascidos"), F.count("is_death").alias("obitos"))
        .filter("nascidos > 0")
    )
    state_window = Window.partitionBy("state_code")
    rates = counts.withColumns(
        {"state_code": state_code("codmunres"), "rate": F.expr("obitos / nascidos")}
    )
    rates = rates.withColumn(
        "state_rate",
        F.sum("obitos").over(state_window) / F.sum("nascidos").over(state_window),
    )
    excess_variation = F.sum(
        F.expr("nascidos * pow(rate - state_rate, 2) - state_rate")
    ).over(state_window)
    with_variance = rates.withColumn(
        "variance", excess_variation / F.sum("nascidos").over(state_window)
    )
    own_weight = F.expr(
        "if(variance > 0, variance / (variance + state_rate / nascidos), 0)"
    )
    return with_variance.withColumn("own_weight", own_weight).selectExpr(
        "codmunres",
        "nascidos",
        "obitos",
        "1000 * rate AS raw_rate",
        "own_weight",
        "1000 * (state_rate + own_weight * (rate - state_rate)) AS smoothed_rate",
    )
