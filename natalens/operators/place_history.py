"""Municipalities as a slowly changing dimension (SCD Type 2), with effective dates derived from birth records.

Births and deaths are first aggregated to one row per code and day, so the date range bounds every window partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalens.functions.fields import parse_date
from natalens.sources.registry import union_by_name

_VERSION_COLUMNS = {
    "municipio": "res_munnome",
    "uf": "res_sigla_uf",
    "regiao": "res_regiao",
}


def build_place_history(births: DataFrame, certificates: DataFrame) -> DataFrame:
    """Return one row per code and validity period. Deaths before a code's first period count towards that period."""
    dated_deaths = certificates.select(
        "codmunres", parse_date("dtobito").alias("day")
    ).dropna()
    deaths = dated_deaths.groupBy("codmunres", "day").agg(F.count("*").alias("obitos"))

    code_window = Window.partitionBy("codmunres")
    day_window = code_window.orderBy("day", F.isnull("version"))
    prev_version = F.last("version", ignorenulls=True).over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_change = F.isnotnull("version") & ~F.col("version").eqNullSafe(prev_version)
    events = union_by_name([_get_daily_versions(births), deaths]).withColumn(
        "start", F.when(is_change, F.col("day"))
    )
    filled = events.withColumn(
        "valid_from",
        F.coalesce(F.max("start").over(day_window), F.min("start").over(code_window)),
    )
    periods = (
        filled.dropna(subset="valid_from")
        .groupBy("codmunres", "valid_from")
        .agg(
            F.max("version").alias("version"),
            F.coalesce(F.sum("obitos"), F.lit(0)).alias("obitos"),
        )
    )
    valid_to = (
        F.lead("valid_from").over(code_window.orderBy("valid_from")).alias("valid_to")
    )
    return periods.select("codmunres", "valid_from", valid_to, "version.*", "obitos")


def _get_daily_versions(births: DataFrame) -> DataFrame:
    """Return the most frequent ``version`` per code and birth date, breaking ties in ascending order, nulls last."""
    version = F.struct(
        *(F.col(raw).alias(name) for name, raw in _VERSION_COLUMNS.items())
    ).alias("version")
    versions = births.select(
        F.col("res_codigo_adotado").alias("codmunres"),
        parse_date("dtnasc").alias("day"),
        version,
    )
    counts = (
        versions.dropna(subset=["codmunres", "day"])
        .groupBy("codmunres", "day", "version")
        .count()
    )
    tiebreakers = (
        key
        for name in _VERSION_COLUMNS
        for key in (F.isnull(f"version.{name}"), F.col(f"version.{name}"))
    )
    most_frequent = F.min_by("version", F.struct(-F.col("count"), *tiebreakers))
    return counts.groupBy("codmunres", "day").agg(most_frequent.alias("version"))
