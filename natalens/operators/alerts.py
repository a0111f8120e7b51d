"""Detection of sustained excess infant mortality per municipality with a risk-adjusted Poisson CUSUM (Page, 1954)."""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalens.domain import WEIGHT_BANDS
from natalens.functions.classifiers import weight_band
from natalens.functions.fields import parse_date, parse_decimal
from natalens.sources.scratch import materialize

# Scores this close to zero are treated as rounding error.
_EPSILON = 1e-9


def excess_scores(
    births: DataFrame,
    deaths: DataFrame,
    years: range,
    baseline: range,
    ratio: float = 2.0,
    threshold: float = 5.0,
) -> DataFrame:
    """Compute a CUSUM score for every month in ``years`` and every municipality with a birth in that period.

    ``expected`` applies each weight band's death rate in the ``baseline`` years, pooled across municipalities, to the
    births. ``score`` is the cumulative log-likelihood ratio for mortality at ``ratio`` times the expected level,
    floored at zero. ``alert_months`` counts the consecutive months, ending with this one, with a score of at least
    ``threshold``. Records without a municipality code or a valid date are dropped; duplicates are counted.
    """
    if ratio <= 1:
        raise ValueError("the ratio to watch for must be above 1")
    birth_events = _extract_events(
        births, "res_codigo_adotado", "dtnasc", years
    ).withColumn("is_birth", F.lit(True))
    death_events = _extract_events(deaths, "codmunres", "dtobito", years).withColumn(
        "is_birth", F.lit(False)
    )
    grouped = birth_events.union(death_events).groupBy("codmunres", "month", "band")
    raw_counts = grouped.agg(
        F.count_if("is_birth").alias("births"),
        F.count_if(~F.col("is_birth")).alias("obitos"),
    )
    # Materialize the counts before filtering, so that predicate pushdown does not parse each date a second time.
    counts = materialize(raw_counts).filter(
        F.isnotnull("codmunres") & _in_year_range(years, years)
    )

    rates = _band_rates(counts.filter(_in_year_range(baseline, years)))
    by_band = (
        F.sum(F.when(F.col("band") == band, F.col("births")).otherwise(0)) * rates[band]
        for band in rates
    )
    monthly = counts.groupBy("codmunres", "month").agg(
        F.sum("births").alias("births"),
        F.sum("obitos").alias("obitos"),
        reduce(add, by_band).alias("expected"),
    )
    # The year range bounds the size of each collected series.
    observed = F.map_from_entries(
        F.collect_list(F.struct("month", F.struct("obitos", "expected")))
    ).alias("observed")
    series = (
        monthly.groupBy("codmunres")
        .agg(observed, F.sum("births").alias("births"))
        .filter("births > 0")
    )
    points = F.posexplode(
        _control_chart(F.col("observed"), 12 * len(years), ratio, threshold)
    ).alias("month", "point")
    return series.select("codmunres", points).selectExpr(
        "codmunres",
        f"int({years.start} + month div 12) AS ano",
        "month % 12 + 1 AS mes",
        "point.*",
    )


def _extract_events(
    records: DataFrame, municipality_column: str, date_column: str, years: range
) -> DataFrame:
    """Return each record's municipality code, weight ``band`` and ``month`` offset from the start of ``years``."""
    parsed = records.select(
        F.col(municipality_column).alias("codmunres"),
        "peso",
        parse_date(date_column).alias("day"),
    )
    month_offset = 12 * (F.year("day") - years.start) + F.month("day") - 1
    return parsed.select(
        "codmunres",
        month_offset.alias("month"),
        weight_band(parse_decimal("peso")).alias("band"),
    )


def _in_year_range(target_years: range, years: range) -> Column:
    return F.col("month").between(
        12 * (target_years.start - years.start),
        12 * (target_years.stop - years.start) - 1,
    )


def _band_rates(counts: DataFrame) -> dict[str, float]:
    rates = dict(
        counts.groupBy("band")
        .agg(F.try_divide(F.sum("obitos"), F.sum("births")))
        .collect()
    )
    return {band: rates.get(band) or 0.0 for band in WEIGHT_BANDS}


def _control_chart(
    observed: Column, n_months: int, ratio: float, threshold: float
) -> Column:
    """Return the CUSUM points of one series in month order, each computed from the previous point."""
    empty_month = F.expr("struct(0L AS obitos, 0D AS expected)")
    initial = F.expr(
        "array(struct(0L AS obitos, 0D AS expected, 0D AS score, 0 AS alert_months))"
    )

    def append_point(points: Column, month: Column) -> Column:
        previous = F.element_at(points, -1)
        deaths = month["obitos"]
        expected = month["expected"]
        raw_score = (
            previous["score"] + deaths * math.log(ratio) - (ratio - 1) * expected
        )
        score = F.when(raw_score > _EPSILON, raw_score).otherwise(0.0)
        streak = F.when(score >= threshold, previous["alert_months"] + 1).otherwise(0)
        point = (
            deaths.alias("obitos"),
            expected.alias("expected"),
            score.alias("score"),
            streak.alias("alert_months"),
        )
        return F.array_append(points, F.struct(*point))

    months = F.transform(
        F.sequence(F.lit(0), F.lit(n_months - 1)),
        lambda i: F.coalesce(observed[i], empty_month),
    )
    points = initial.cast(
        "array<struct<obitos: bigint, expected: double, score: double, alert_months: int>>"
    )
    return F.slice(F.aggregate(months, points, append_point), 2, n_months)
