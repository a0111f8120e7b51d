"""Tests for small-cell suppression, verified with linear algebra. All records are synthetic."""

import csv
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from natalens.operators import suppression
from natalens.plans import editions
from natalens.sources import publications
from tests.support import make_df, collect_sorted_rows, write_registry

SCHEMA = "uf string, ano int, tipo_do_obito string, municipio string, grupo_principais string, obitos bigint"


def find_inferable_cells(suppressed: list[tuple]) -> set[tuple]:
    """Return the suppressed cells whose values are uniquely determined by the row and column sum constraints."""
    margins = {(axis, cell[axis]) for cell in suppressed for axis in (0, 1)}
    constraints = [
        [
            (cell[axis] == label) * (-1 if cell[1 - axis] is None else 1)
            for cell in suppressed
        ]
        for axis, label in margins
    ]
    leverages = (
        (np.linalg.pinv(constraints, rcond=1e-9) @ constraints).diagonal()
        if suppressed
        else []
    )
    return {
        cell for cell, leverage in zip(suppressed, leverages) if leverage > 1 - 1e-9
    }


def assert_protected(rows: list[tuple]) -> int:
    """Assert that no small cell is inferable and all secondary suppressions are necessary; return their count."""
    suppressed_by_sheet = defaultdict(dict)
    for *sheet_key, municipality, cause, _, is_small, is_suppressed in rows:
        assert is_suppressed is not None and is_suppressed >= is_small
        if is_suppressed:
            suppressed_by_sheet[tuple(sheet_key)][municipality, cause] = is_small
    for suppressed in suppressed_by_sheet.values():
        small_cells = {cell for cell in suppressed if suppressed[cell]}
        assert not small_cells & find_inferable_cells(list(suppressed))
        for secondary_cell in suppressed.keys() - small_cells:
            assert small_cells & find_inferable_cells(
                [cell for cell in suppressed if cell != secondary_cell]
            )
    return sum(row[-1] and not row[-2] for row in rows)


def write_test_registry(
    raw_dir: Path, year: int, death_counts: dict[tuple[str, str], int]
) -> str:
    births = [
        {"res_codigo_adotado": name, "res_munnome": name, "res_sigla_uf": "ST"}
        for name in "ABC"
    ]
    certificates = [
        {
            "codmunres": municipality,
            "causabas": cause,
            "dtobito": f"0101{year}",
            "peso": "900",
            "racacor": "unlisted",
        }
        for (municipality, cause), count in death_counts.items()
        for _ in range(count)
    ]
    return write_registry(raw_dir, births=births, fetal_deaths=certificates)


def published(spark, output_dir: Path) -> dict[str, list[list[str]]]:
    root = Path(publications.current(spark, str(output_dir / "protected_counts")))
    return {
        str(file.parent.relative_to(root)): list(
            csv.reader(file.read_text("utf-8").splitlines(), delimiter=";")
        )
        for file in root.rglob("part-*")
    }


def test_suppression_protects_random_sheets_independent_of_row_order_and_partitioning(
    spark,
):
    rng = random.Random(0)
    counts = [
        (
            "ST",
            sheet_id,
            "Fetais",
            f"town {municipality}",
            f"cause {cause}",
            rng.randint(1, 4 + 5 * (sheet_id % 9)),
        )
        for sheet_id in range(300)
        for municipality in range(1 + sheet_id % 11)
        for cause in range(1 + sheet_id % 7)
        if rng.random() < 0.3 + sheet_id % 4 / 5
    ]

    def run_suppression(rows: list[tuple], num_partitions: int) -> list[tuple]:
        return collect_sorted_rows(
            suppression.suppress_cells(
                suppression.build_sheet_cells(
                    make_df(spark, SCHEMA, rows).repartition(num_partitions), 5
                )
            )
        )

    rows = run_suppression(counts, 1)
    assert assert_protected(rows) > 500
    assert rows == run_suppression(counts[::-1], 5)


def test_publication_is_replaced_atomically(spark, tmp_path, monkeypatch):
    death_counts = {
        ("A", "A09"): 2,
        ("A", "Q24"): 6,
        ("B", "A09"): 7,
        ("B", "Q24"): 8,
        ("C", "A09"): 30,
        ("C", "Q24"): 40,
    }
    editions.publish_protected_counts(
        spark,
        write_test_registry(tmp_path / "first", 2020, death_counts),
        str(tmp_path),
    )
    initial_publication = published(spark, tmp_path)
    header, *rows = initial_publication["uf=ST/ano=2020"]
    assert header == [
        "tipo_do_obito",
        "municipio",
        "grupo_principais",
        "obitos",
        "hidden",
    ]
    assert [row[3] for row in rows] == [
        "93",
        "39",
        "54",
        "8",
        "NA",
        "NA",
        "15",
        "NA",
        "NA",
        "70",
        "30",
        "40",
    ]

    updated_raw_dir = write_test_registry(tmp_path / "later", 2021, {("A", "A09"): 9})
    original_write_csv = editions.write_csv
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            editions,
            "write_csv",
            lambda *args, **kwargs: original_write_csv(*args, **kwargs) or 1 / 0,
        )
        editions.publish_protected_counts(spark, updated_raw_dir, str(tmp_path))
    assert published(spark, tmp_path) == initial_publication

    for _ in range(2):
        editions.publish_protected_counts(spark, updated_raw_dir, str(tmp_path))
        assert list(published(spark, tmp_path)) == ["uf=ST/ano=2021"]
    assert not list((tmp_path / "protected_counts").rglob("ano=2020"))


def test_stale_concurrent_publisher_does_not_update_version_pointer(spark, tmp_path):
    assert publications.current(spark, str(tmp_path)) is None
    with pytest.raises(FileExistsError), publications.publishing(spark, str(tmp_path)):
        for _ in range(2):
            with publications.publishing(spark, str(tmp_path)) as latest_version_dir:
                pass
    assert publications.current(spark, str(tmp_path)) == latest_version_dir
