"""Restate aggregated facts with updated municipality names, states and regions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalens.operators.dimensions import MUNICIPALITY_COLUMNS
from natalens.operators.facts import FACT_KEYS, sum_deaths
from natalens.operators.joins import lookup_join
from natalens.sources import result_sets
from natalens.sources.scratch import materialize

_PLACE_COLUMNS = ("municipio", "uf", "regiao")


def get_latest_places(responses: DataFrame) -> DataFrame:
    """Return the latest complete place per municipality code in saved birth counts, by fetch time, response and row."""
    rows = result_sets.as_table(
        result_sets.parse_responses(responses),
        [*MUNICIPALITY_COLUMNS, "births"],
        origin=True,
    )
    latest = F.max(
        F.struct("fetched_at", "response_id", "row_no", *_PLACE_COLUMNS)
    ).alias("last")
    places = (
        rows.dropna(subset=list(MUNICIPALITY_COLUMNS)).groupBy("codmunres").agg(latest)
    )
    return places.select("codmunres", *(f"last.{name}" for name in _PLACE_COLUMNS))


def restate(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Overwrite the facts' place attributes from ``places``, which must have one row per municipality code.

    ``restated`` flags all rows of the codes stored with any other place attributes. Only those rows are shuffled.
    Facts duplicate a count for every place variant of its code, so variants are deduplicated rather than summed.
    """
    current = places.select(
        F.col("codmunres").alias("codigo"), F.struct(*_PLACE_COLUMNS).alias("current")
    )
    stored = facts.select("codigo", *_PLACE_COLUMNS).distinct()
    is_changed = ~F.struct(*_PLACE_COLUMNS).eqNullSafe(F.col("current"))
    changes = materialize(
        stored.join(current, "codigo")
        .filter(is_changed)
        .select("codigo", "current.*")
        .distinct()
    )

    dedup_keys = [key for key in FACT_KEYS if key not in _PLACE_COLUMNS]
    by_variant = sum_deaths(
        lookup_join(facts, changes.select("codigo"), ["codigo"], "left_semi"),
        *FACT_KEYS,
    )
    updated = lookup_join(
        by_variant.groupBy(dedup_keys).agg(F.max("obitos").alias("obitos")),
        changes,
        ["codigo"],
        "inner",
    )
    unchanged = lookup_join(
        facts, changes.select("codigo"), ["codigo"], "left_anti"
    ).select(updated.columns)
    combined = updated.withColumn("restated", F.lit(True)).union(
        unchanged.withColumn("restated", F.lit(False))
    )
    return combined.select(*FACT_KEYS, "obitos", "restated")
