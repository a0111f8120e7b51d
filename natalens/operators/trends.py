"""Cause rankings and yearly trends per state and death type."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalens.functions.ratios import percent
from natalens.operators.facts import sum_deaths, with_icd_labels
from natalens.operators.shares import build_yearly_cells

_SERIES_KEYS = ("uf", "tipo_do_obito", "grupo_principais")


def get_top_categories(counts: DataFrame, icd: DataFrame, top_n: int) -> DataFrame:
    """Return the top cause categories per state, year and type. Deaths with a null cause count only in the total."""
    keys = ["uf", "ano", "tipo_do_obito"]
    window = Window.partitionBy(*keys)
    rank_window = window.orderBy(F.isnull("causabas"), F.desc("obitos"), "causabas")
    ranked = sum_deaths(counts.dropna(subset=keys), *keys, "causabas").withColumns(
        {
            "rank_no": F.row_number().over(rank_window),
            "porc_obitos": percent("obitos", F.sum("obitos").over(window)),
        }
    )
    top_categories = ranked.filter(
        (F.col("rank_no") <= top_n) & F.isnotnull("causabas")
    )
    labelled = with_icd_labels(top_categories, icd)
    return labelled.select(
        *keys, "rank_no", "causabas", "causabas_categoria", "obitos", "porc_obitos"
    )


def compute_year_over_year(
    counts: DataFrame, first_year: int, last_closed_year: int, last_year: int
) -> DataFrame:
    """Compute each main cause's deaths and year-over-year change across the period, filling missing years with zero."""
    in_period = counts.dropna(subset=list(_SERIES_KEYS)).filter(
        F.col("ano").between(first_year, last_year)
    )
    by_year = F.map_from_entries(F.collect_list(F.struct("ano", "obitos"))).alias(
        "by_year"
    )
    series = (
        sum_deaths(in_period, *_SERIES_KEYS, "ano").groupBy(*_SERIES_KEYS).agg(by_year)
    )
    yearly_counts = series.withColumn(
        "ano", F.explode(F.sequence(F.lit(first_year), F.lit(last_year)))
    ).withColumns(
        {
            "obitos": F.expr("coalesce(by_year[ano], 0)"),
            "before": F.when(
                F.col("ano") > first_year, F.expr("coalesce(by_year[ano - 1], 0)")
            ),
        }
    )
    change = F.expr("obitos - before")
    return yearly_counts.select(
        *_SERIES_KEYS,
        "ano",
        "obitos",
        change.alias("change"),
        percent(change, "before").alias("change_percent"),
        (F.col("ano") > last_closed_year).alias("preliminary"),
    )


def fit_share_trends(counts: DataFrame, years: range, target_year: int) -> DataFrame:
    """Fit a least-squares line to each main cause's yearly share and evaluate it at the target year."""
    in_period = counts.dropna(subset=list(_SERIES_KEYS)).filter(
        F.col("ano").between(years[0], years[-1])
    )
    cells = build_yearly_cells(in_period, "uf", "tipo_do_obito")
    regression_args = percent("obitos", "obitos_totais"), F.col("ano") - target_year
    return cells.groupBy(*_SERIES_KEYS).agg(
        F.count("*").cast("int").alias("n_years"),
        _snap_to_zero(F.regr_slope(*regression_args)).alias("slope"),
        _snap_to_zero(F.regr_intercept(*regression_args)).alias(f"share_{target_year}"),
    )


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) <= 1e-9, 0.0).otherwise(value)
