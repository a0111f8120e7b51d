"""Drill-down reports: hierarchical subtotals, column search and display order."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from natalens import domain
from natalens.functions.classifiers import level_rank
from natalens.functions.text import alphabetical_sort_keys
from natalens.operators.facts import sum_deaths, with_cause_labels
from natalens.operators.slices import get_year_slice
from natalens.selection import Selection
from natalens.sources.scratch import materialize

SORT_ORDERS = ("label", "-label", "count", "-count")

# Labels for rolled-up hierarchy levels: the first, the second, and all deeper levels.
_TOTAL_LABELS = ("Total", "Todos", "Todas")
_DECLARED_LEVELS = {"faixa_de_peso": domain.WEIGHT_BANDS, "racacor": domain.RACES}


def drill_down(
    facts: DataFrame,
    selection: Selection,
    hierarchy: Sequence[str],
    states: DataFrame | None = None,
    terms: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build a selection's drill-down report, first applying any ``terms`` with ``filter_by_search_terms``."""
    rows = with_cause_labels(get_year_slice(facts, selection, hierarchy, states))
    return compute_subtotals(filter_by_search_terms(rows, terms or {}), hierarchy)


def compute_subtotals(
    leaves: DataFrame, hierarchy: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Build a subtotal tree per ``within`` group, with one row per node from the total at ``depth`` 0 to the leaves.

    The depth distinguishes a rolled-up level from a null label. Every input row is replicated once per depth,
    so pass aggregated counts rather than individual deaths. Unlike ``rollup``, this preserves the input's
    partitioning: rows already partitioned by ``within`` are not shuffled again.
    """
    labels = [
        F.expr(
            f"if(depth > {index}, `{level}`, '{_TOTAL_LABELS[min(index, 2)]}') AS `{level}`"
        )
        for index, level in enumerate(hierarchy)
    ]
    exploded = leaves.selectExpr(
        "*", f"explode(sequence(0, {len(hierarchy)})) AS depth"
    )
    return sum_deaths(exploded, *within, "depth", *labels)


def filter_by_search_terms(df: DataFrame, terms: Mapping[str, str]) -> DataFrame:
    """Keep rows that match every column's term: by case-insensitive substring for text, by prefix for numbers."""
    for column, term in terms.items():
        if isinstance(df.schema[column].dataType, NumericType):
            df = df.filter(F.col(column).cast("string").startswith(term))
        else:
            df = df.filter(F.contains(F.lower(column), F.lower(F.lit(term))))
    return df


def with_display_order(
    tree: DataFrame, hierarchy: Sequence[str], order: str = "label"
) -> DataFrame:
    """Add ``row_no`` in depth-first preorder, with the grand total last as a footer.

    Siblings are sorted by ``order``, 'label' or 'count', descending with a leading '-'; count ties ascend by label.
    Each chapter is numbered independently and offset by the sizes of the preceding chapters, so only the few
    chapter-level rows go through a single-partition window.
    """
    if order not in SORT_ORDERS:
        raise ValueError(f"unknown order {order!r}; choose from {list(SORT_ORDERS)}")
    depth = F.col("depth")
    ancestor_counts = {}
    keys_by_level = []
    for level_depth, level in enumerate(hierarchy, start=1):
        sort_keys = _build_label_sort_keys(level, descending=order == "-label")
        if order.endswith("count"):
            subtree_window = Window.partitionBy(
                "_chapter",
                *hierarchy[1:level_depth],
                F.least(depth, F.lit(level_depth)),
            )
            ancestor_counts[f"_count_{level_depth}"] = F.max("obitos").over(
                subtree_window
            )
            sort_keys.insert(
                0, (F.desc if order == "-count" else F.asc)(f"_count_{level_depth}")
            )
        keys_by_level.append(
            [depth == 0 if level_depth == 1 else depth >= level_depth, *sort_keys]
        )

    chapter_window = Window.partitionBy("_chapter")
    position_window = chapter_window.orderBy(*chain.from_iterable(keys_by_level[1:]))
    numbered = (
        materialize(tree)
        .withColumn("_chapter", F.struct(hierarchy[0], (depth == 0).alias("is_total")))
        .withColumns(ancestor_counts)
        .withColumns(
            {
                "_position": F.row_number().over(position_window),
                "_size": F.count("*").over(chapter_window),
            }
        )
    )
    offset_window = Window.orderBy(*keys_by_level[0]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = numbered.filter(depth <= 1).select(
        "_chapter", F.sum("_size").over(offset_window).alias("_offset")
    )
    row_no = F.coalesce("_offset", F.lit(0)) + F.col("_position")
    return numbered.join(offsets, "_chapter").select(
        *tree.columns, row_no.alias("row_no")
    )


def _build_label_sort_keys(level: str, descending: bool) -> list[Column]:
    if level not in _DECLARED_LEVELS:
        return alphabetical_sort_keys(level, descending)
    rank = level_rank(F.col(level), _DECLARED_LEVELS[level])
    return [rank.desc_nulls_last() if descending else rank.asc_nulls_last()]
