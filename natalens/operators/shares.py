"""Compute each main cause's yearly share of deaths at the local and national levels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalens.domain import CAUSE_KEYS
from natalens.functions.classifiers import collapse_unselected_cause
from natalens.functions.ratios import percent, rounded_percent
from natalens.operators.facts import sum_deaths, with_cause_labels
from natalens.operators.joins import materialize_if_large
from natalens.operators.slices import in_place, in_population
from natalens.selection import Selection


def build_cause_matrix(counts: DataFrame, *keys: str) -> DataFrame:
    """Pivot counts to one row per key combination, with a column per main cause and their sum, ``obitos_totais``."""
    causes = list(CAUSE_KEYS)
    pivoted = (
        counts.groupBy(*keys)
        .pivot("grupo_principais", causes)
        .sum("obitos")
        .fillna(0, causes)
    )
    return pivoted.withColumn("obitos_totais", F.expr(" + ".join(causes)))


def build_cause_cells(counts: DataFrame, *keys: str) -> DataFrame:
    """Unpivot the result of ``build_cause_matrix`` to fourteen rows per key combination, including zero counts."""
    matrix = build_cause_matrix(counts, *keys)
    return matrix.unpivot(
        [*keys, "obitos_totais"], list(CAUSE_KEYS), "grupo_principais", "obitos"
    )


def build_yearly_cells(counts: DataFrame, *group_keys: str) -> DataFrame:
    """Return zero-filled counts for every combination of the years and causes observed in each group."""
    cause_total = F.sum("obitos").over(
        Window.partitionBy(*group_keys, "grupo_principais")
    )
    cells = build_cause_cells(counts, *group_keys, "ano").withColumn(
        "_in_any_year", cause_total
    )
    return cells.filter("_in_any_year > 0").drop("_in_any_year")


def compare_with_country(
    facts: DataFrame,
    selection: Selection,
    states: DataFrame | None = None,
    national_counts: DataFrame | None = None,
) -> DataFrame:
    """Return yearly cause shares for the selected place (``porc_obitos``) and the country (``br_porc_obitos``).

    National shares include deaths without a place. A local share is 0 if the place has data for the year but the
    cause occurs only in other years, and null if the year or the cause is missing entirely. Both shares come from
    one scan, unless ``national_counts`` supplies the same deaths pre-aggregated to a coarser grain, in which case
    only the place's fact rows are read.
    """
    if national_counts is None:
        flagged = _filter_population(facts, selection).withColumn(
            "in_place", in_place(selection, states)
        )
        combined = flagged.selectExpr(
            "*", "explode(if(in_place, array(true, false), array(false))) AS is_local"
        )
    else:
        local = facts.filter(in_place(selection, states)).selectExpr(
            *national_counts.columns, "true AS is_local"
        )
        combined = _filter_population(
            local.unionByName(national_counts.selectExpr("*", "false AS is_local")),
            selection,
        )
    shares = build_yearly_cells(combined, "is_local").withColumn(
        "share", rounded_percent("obitos", "obitos_totais")
    )
    comparison = shares.groupBy("ano", "grupo_principais").agg(
        F.expr("max(share) FILTER (WHERE is_local) AS porc_obitos"),
        F.expr("max(share) FILTER (WHERE NOT is_local) AS br_porc_obitos"),
    )
    return with_cause_labels(comparison)


def compare_all_places(
    facts: DataFrame, selection: Selection, place_keys: Sequence[str]
) -> DataFrame:
    """Compute the ``compare_with_country`` result for every non-null combination of ``place_keys`` at once."""
    counts = materialize_if_large(
        sum_deaths(
            _filter_population(facts, selection), *place_keys, "ano", "grupo_principais"
        )
    )
    share = rounded_percent("obitos", "obitos_totais")
    year_key = F.coalesce("ano", F.lit(-1))

    # Years have four digits, which bounds the size of both the collected series and the broadcast national table.
    series = F.when(
        F.sum("obitos") > 0,
        F.map_from_entries(F.collect_list(F.struct(year_key, share))),
    )
    local_cells = build_cause_cells(
        counts.dropna(subset=list(place_keys)), *place_keys, "ano"
    )
    local = local_cells.groupBy(*place_keys, "grupo_principais").agg(
        series.alias("series")
    )
    national = build_yearly_cells(counts).select(
        "ano", "grupo_principais", share.alias("br_porc_obitos")
    )

    joined = local.join(F.broadcast(national), "grupo_principais")
    local_share = F.try_element_at("series", year_key).alias("porc_obitos")
    return with_cause_labels(
        joined.select(
            *place_keys, "ano", "grupo_principais", local_share, "br_porc_obitos"
        )
    )


def build_stacked_series(comparison: DataFrame) -> DataFrame:
    """Add stacked chart columns: local shares normalized to 100 per year, and the numbers of causes and years.

    A comparison has a row for every cause in every year, so counting the rows of any one year or cause is enough.
    """
    year_window = Window.partitionBy("ano")
    cause_window = Window.partitionBy("grupo_principais")
    return comparison.withColumns(
        {
            "stacked_percent": percent(
                "porc_obitos", F.sum("porc_obitos").over(year_window)
            ),
            "n_causes": F.count("*").over(year_window).cast("int"),
            "n_years": F.count("ano").over(cause_window).cast("int"),
        }
    )


def compute_cause_divergence(facts: DataFrame, place_keys: Sequence[str]) -> DataFrame:
    """Compute divergence from the national cause distribution and the top excess cause, per place and death type.

    ``divergence`` is the percentage of the place's deaths that would have to change cause to match the country.
    """
    counts = materialize_if_large(
        sum_deaths(facts, *place_keys, "tipo_do_obito", "grupo_principais")
    )
    local = build_cause_cells(
        counts.dropna(subset=list(place_keys)), *place_keys, "tipo_do_obito"
    )
    national = (
        build_cause_cells(counts, "tipo_do_obito")
        .filter("obitos > 0")
        .withColumnsRenamed({"obitos": "br_obitos", "obitos_totais": "br_totais"})
    )
    # Keep share differences as integers over a common denominator so that ties compare exactly.
    gap = F.expr(
        "CAST(obitos AS decimal(18)) * br_totais - CAST(br_obitos AS decimal(18)) * obitos_totais"
    )
    denominator = F.col("obitos_totais").cast("double") * F.col("br_totais")
    # Safe to broadcast: the national table has at most one row per death type and cause.
    gaps = local.join(
        F.broadcast(national), ["tipo_do_obito", "grupo_principais"]
    ).withColumn("gap", gap)
    summary = gaps.groupBy(
        *place_keys, "tipo_do_obito", "obitos_totais", "br_totais"
    ).agg(
        percent(F.sum(F.abs("gap")), 2 * denominator).alias("divergence"),
        F.min_by("grupo_principais", F.struct(-F.col("gap"), "grupo_principais")).alias(
            "excess_cause"
        ),
        percent(F.max("gap"), denominator).alias("excess_points"),
    )
    return summary.withColumnRenamed("obitos_totais", "obitos").drop("br_totais")


def _filter_population(facts: DataFrame, selection: Selection) -> DataFrame:
    collapsed_cause = collapse_unselected_cause(
        F.col("grupo_principais"), selection.causes
    )
    return facts.filter(in_population(selection)).withColumn(
        "grupo_principais", collapsed_cause
    )
