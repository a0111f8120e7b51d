"""Exact record linkage: deaths to births, and certificates to other certificates of the same death.

Records that share a key are aggregated to one row before any join, which avoids many-to-many join explosions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalens.operators.graphs import connected_components
from natalens.operators.joins import (
    materialize_if_large,
    lookup_join,
    prefilter_by_keys,
)
from natalens.sources.registry import union_by_name

_BIRTH_ATTRIBUTES = ("dtnasc", "sexo", "peso", "idademae", "codmunres")
_DUPLICATE_MATCH_KEYS = (("numerodn",), ("dtobito", *_BIRTH_ATTRIBUTES))


def link_to_births(
    infant: DataFrame, births: DataFrame, keep: Sequence[str] = ("numerodo",)
) -> DataFrame:
    """Return each death's ``keep`` columns, birth number and ``link``: 'number', 'attributes', 'ambiguous' or 'none'.

    Births are scanned twice, to match by number and by attributes, and prefiltered so few non-matches are shuffled.
    The first join takes only deaths with a birth number, and the second only deaths that are still unlinked.
    """
    deaths = infant.select(*keep, "numerodn", *_BIRTH_ATTRIBUTES)
    number_candidates = prefilter_by_keys(births, deaths, ["numerodn"])
    birth_numbers = materialize_if_large(
        number_candidates.selectExpr("numerodn", "true AS registered").distinct()
    )
    joined = materialize_if_large(
        lookup_join(deaths.filter("numerodn IS NOT NULL"), birth_numbers, ["numerodn"])
    )
    by_number = joined.filter("registered").selectExpr(
        *keep, "numerodn AS birth_numerodn", "'number' AS link"
    )

    unlinked = union_by_name(
        [deaths.filter("numerodn IS NULL"), joined.filter("registered IS NULL")]
    )
    attribute_candidates = prefilter_by_keys(
        births.withColumnRenamed("res_codigo_adotado", "codmunres"),
        unlinked,
        _BIRTH_ATTRIBUTES,
    )
    number_bounds = materialize_if_large(
        _get_number_bounds(attribute_candidates, _BIRTH_ATTRIBUTES, "numerodn")
    )
    by_attributes = lookup_join(unlinked, number_bounds, _BIRTH_ATTRIBUTES).selectExpr(
        *keep,
        "CASE WHEN first = last THEN first END AS birth_numerodn",
        "CASE WHEN first = last THEN 'attributes' WHEN first < last THEN 'ambiguous' ELSE 'none' END AS link",
    )
    return by_number.unionByName(by_attributes)


def find_duplicate_clusters(infant: DataFrame) -> DataFrame:
    """Cluster certificate numbers that are transitively linked by a shared birth number or identical attributes."""
    edges = union_by_name(
        _build_duplicate_edges(infant, keys) for keys in _DUPLICATE_MATCH_KEYS
    )
    members = connected_components(edges).toDF("numerodo", "cluster_id")
    sizes = members.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return lookup_join(members, sizes, ["cluster_id"], "inner").select(
        "numerodo", "cluster_id", "cluster_size"
    )


def _build_duplicate_edges(infant: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build an edge from each certificate number with a duplicated match key to the minimum number with that key."""
    duplicate_keys = materialize_if_large(
        _get_number_bounds(infant, keys, "numerodo").filter("first < last")
    )
    return lookup_join(
        infant.dropna(subset=list(keys)), duplicate_keys, keys, "inner"
    ).select("numerodo", "first")


def _get_number_bounds(
    records: DataFrame, keys: Sequence[str], number_col: str
) -> DataFrame:
    """Return the min (``first``) and max (``last``) number per non-null key; they differ iff it has several numbers."""
    return (
        records.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.min(number_col).alias("first"), F.max(number_col).alias("last"))
    )
