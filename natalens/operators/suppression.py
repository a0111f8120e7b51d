"""Suppress small cells in tables of deaths by municipality and cause, so they cannot be derived even by subtraction.

Each sheet is modelled as a bipartite graph: its rows and columns, including totals, are the nodes, and each suppressed
cell is an edge between its row and column. Counts along a cycle can be alternately increased and decreased without
changing any total, so a suppressed count can be derived if and only if its edge lies on no cycle (Gusfield, 1988).

Initially all cells are suppressed, so each lies on a cycle with its totals. Cells that are not small are then published
greedily, most useful first, unless that would leave a small cell on no cycle. Publishing a cell never creates a cycle,
so the final pattern is minimal: no further cell could be published.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalens.operators.facts import sum_deaths
from natalens.sources.tables import repartition_for_write

# Pickle this module by value, so executors need PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHEET_KEYS = ("uf", "ano", "tipo_do_obito")
_ROW, _COLUMN = "municipio", "grupo_principais"

Label = str | None


def build_sheet_cells(facts: DataFrame, threshold: int) -> DataFrame:
    """Sum deaths by sheet, municipality and main cause (null for totals); counts below ``threshold`` are ``small``."""
    counts = sum_deaths(
        facts.dropna(subset=[*SHEET_KEYS, _ROW, _COLUMN]), *SHEET_KEYS, _ROW, _COLUMN
    )
    grouping_sets = [
        [*SHEET_KEYS, *extra_keys]
        for extra_keys in ([_ROW, _COLUMN], [_ROW], [_COLUMN], [])
    ]
    cells = counts.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("obitos").alias("obitos")
    )
    return cells.withColumn("small", F.col("obitos") < threshold)


def suppress_cells(cells: DataFrame) -> DataFrame:
    """Flag small cells and their complementary suppressions as ``hidden``. Totals are suppressed as a last resort.

    Each sheet is one group, bounded by its state's municipalities times the main causes, regardless of death counts.
    """
    prioritized = cells.withColumn(
        "margins", F.isnull(_ROW).cast("int") + F.isnull(_COLUMN).cast("int")
    )
    sheets = repartition_for_write(prioritized, SHEET_KEYS).groupBy(*SHEET_KEYS)
    return sheets.applyInArrow(
        _suppress_sheet, cells.withColumn("hidden", F.lit(None).cast("boolean")).schema
    )


def _suppress_sheet(sheet: pa.Table) -> pa.Table:
    sort_keys = [
        ("margins", "descending"),
        ("obitos", "descending"),
        (_ROW, "ascending"),
        (_COLUMN, "ascending"),
    ]
    sheet = sheet.sort_by(sort_keys).drop("margins")
    cells = list(zip(*(sheet[name].to_pylist() for name in (_ROW, _COLUMN, "small"))))
    pattern = SuppressionPattern(cells)
    hidden = [
        is_small or not pattern.try_to_show(row, column)
        for row, column, is_small in cells
    ]
    return sheet.append_column("hidden", [hidden])


class SuppressionPattern:
    """The suppressed cells of one sheet. All cells start out suppressed.

    A sheet has few columns, so the path search uses only columns as nodes: each row that suppresses two columns
    forms an edge between them.
    """

    def __init__(self, cells: Iterable[tuple[Label, Label, bool]]):
        self._hidden = defaultdict(set)
        self._small = defaultdict(list)
        self._ties = defaultdict(dict)
        for row, column, is_small in cells:
            self._hidden[row].add(column)
            if is_small:
                self._small[row].append(column)
        for row, columns in self._hidden.items():
            for left, right in combinations(columns, 2):
                self._ties[right][left] = self._ties[left].setdefault(right, set())
                self._ties[left][right].add(row)

    def try_to_show(self, row: Label, column: Label) -> bool:
        """Publish a cell unless that would disclose a small count, and return whether it was published."""
        self._hidden[row].remove(column)
        affected_edges = [
            self._ties[column][neighbor] for neighbor in self._hidden[row]
        ]
        for rows in affected_edges:
            rows.remove(row)

        # Two rows linking the same columns form a cycle, so another row is at risk only if it is a pair's sole link.
        rows_at_risk = {row}
        if any(len(rows) < 2 for rows in affected_edges):
            rows_at_risk.update(
                *(
                    rows
                    for edges in self._ties.values()
                    for rows in edges.values()
                    if len(rows) == 1
                )
            )
        if all(
            self._lies_on_cycle(risk_row, col)
            for risk_row in rows_at_risk
            for col in self._small[risk_row]
        ):
            return True

        self._hidden[row].add(column)
        for rows in affected_edges:
            rows.add(row)
        return False

    def _lies_on_cycle(self, row: Label, column: Label) -> bool:
        """Return whether a path through other rows connects ``column`` to another column suppressed in ``row``."""
        visited = [column]
        for current in visited:
            for neighbor, rows in self._ties[current].items():
                if len(rows) > (row in rows) and neighbor not in visited:
                    if neighbor in self._hidden[row]:
                        return True
                    visited.append(neighbor)
        return False
