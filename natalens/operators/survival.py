"""Estimate survival through the first year of life with the Kaplan-Meier (1958) product-limit estimator."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalens.functions.classifiers import weight_band
from natalens.functions.fields import parse_date, parse_decimal
from natalens.operators.linkage import link_to_births
from natalens.sources.registry import union_by_name

_MAX_AGE_DAYS = 364
_COHORT_KEYS = ("ano", "faixa_de_peso")


def compute_daily_survival(
    births: DataFrame, infant_deaths: DataFrame, follow_up_end: date
) -> DataFrame:
    """Return the number ``at_risk``, the deaths and the cumulative ``survival`` per cohort and age in days."""
    exits = _build_follow_up(births, infant_deaths, follow_up_end).groupBy(
        *_COHORT_KEYS, "last_age"
    )
    histogram = exits.agg(
        F.count("*").alias("leaving"), F.count_if("died").alias("deaths")
    )

    # Each cohort now has at most one row per age. A row also covers the ages since the previous row.
    cohort = Window.partitionBy(*_COHORT_KEYS)
    intervals = histogram.withColumns(
        {
            "at_risk": F.sum("leaving").over(cohort.orderBy(F.desc("last_age"))),
            "first_age": F.lag("last_age", default=-1).over(cohort.orderBy("last_age"))
            + 1,
        }
    )
    daily = intervals.withColumn(
        "age_days", F.explode(F.sequence("first_age", "last_age"))
    )
    life_table = daily.filter(F.col("age_days") <= _MAX_AGE_DAYS).selectExpr(
        *_COHORT_KEYS,
        "age_days",
        "at_risk",
        "if(age_days = last_age, deaths, 0) AS obitos"
    )
    return life_table.withColumn(
        "survival",
        F.product(F.expr("1 - obitos / at_risk")).over(cohort.orderBy("age_days")),
    )


def _build_follow_up(
    births: DataFrame, infant_deaths: DataFrame, end: date
) -> DataFrame:
    """Return one row per birth number with its cohort, ``died`` flag and ``last_age``, capped just past the first year.

    Duplicates resolve to the earliest birth record and the earliest death on or after that birth date.
    """
    valid_births = births.select(
        "numerodn", parse_date("dtnasc").alias("day"), "peso"
    ).filter(F.col("day") <= end)
    valid_deaths = infant_deaths.withColumn("died_on", parse_date("dtobito")).filter(
        F.col("died_on") <= end
    )
    linked = link_to_births(valid_deaths, births, keep=["died_on"]).selectExpr(
        "birth_numerodn AS numerodn", "died_on"
    )
    records = union_by_name(
        [
            valid_births.selectExpr(
                "numerodn", "struct(day, peso IS NULL, peso) AS birth"
            ),
            linked.dropna(),
        ]
    )
    infants = records.groupBy("numerodn").agg(
        F.min("birth").alias("birth"), F.collect_set("died_on").alias("days")
    )
    died_on = F.array_min(
        F.filter("days", lambda death_date: death_date >= F.col("birth.day"))
    )
    return infants.dropna(subset="birth").select(
        F.year("birth.day").alias("ano"),
        weight_band(parse_decimal("birth.peso")).alias("faixa_de_peso"),
        died_on.isNotNull().alias("died"),
        F.least(
            F.datediff(F.coalesce(died_on, F.lit(end)), "birth.day"),
            F.lit(_MAX_AGE_DAYS + 1),
        ).alias("last_age"),
    )
