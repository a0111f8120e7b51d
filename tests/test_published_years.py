"""Tests for atomically publishing all year partitions of a refresh. All certificates and updates are synthetic."""

from datetime import date

import pytest

from natalens.plans import choices, releases
from natalens.plans.fact_store import FactStore
from natalens.sources import published_years
from tests.support import add_file, get_file_mtimes, collect_sorted_rows, write_registry
from tests.test_publications import SimulatedFailure, inject_partial_write_failure
from tests.test_releases import APRIL, FEBRUARY, MARCH, update

JANUARY = date(2026, 1, 1)


@pytest.fixture
def raw(tmp_path) -> str:
    """Write a registry whose February update deletes the only 2025 death and whose March update inserts one in 2024."""
    death_dates = {1: "01012023", 2: "01012024", 3: "01012025", 4: None}
    return write_registry(
        tmp_path / "raw",
        infant_deaths=[
            {"numerodo": certificate_id, "dtobito": death_date}
            for certificate_id, death_date in death_dates.items()
        ],
        death_updates=[
            update(10, 3, "E", 20, FEBRUARY),
            update(11, 5, "I", 21, MARCH, dtobito="02022024"),
        ],
    )


def get_published_counts_by_year(spark, output_dir) -> dict[int | None, int]:
    rows = collect_sorted_rows(
        FactStore(spark, str(output_dir / "current_facts")).all_years.select(
            "ano", "obitos"
        )
    )
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def test_previous_release_stays_readable_after_failed_refresh_and_retry(
    spark, raw, tmp_path, monkeypatch
):
    snapshot_df = releases.monthly_refresh(
        spark, raw, str(tmp_path), JANUARY, publish=True
    )
    original_counts = {2023: 1, 2024: 1, 2025: 1, None: 1}
    closed_year_mtimes = get_file_mtimes(tmp_path / "current_facts" / "settled")

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        inject_partial_write_failure(patch, published_years, "write_table")
        releases.monthly_refresh(spark, raw, str(tmp_path))
    assert get_published_counts_by_year(spark, tmp_path) == original_counts

    releases.monthly_refresh(spark, raw, str(tmp_path))
    assert get_published_counts_by_year(spark, tmp_path) == {2023: 1, 2024: 2, None: 1}
    assert (
        dict(collect_sorted_rows(snapshot_df.select("ano", "obitos")))
        == original_counts
    )
    assert collect_sorted_rows(
        choices.year_bounds(spark, raw, str(tmp_path / "current_facts"))
    ) == [(2023, 2024)]
    assert (
        closed_year_mtimes
        and get_file_mtimes(tmp_path / "current_facts" / "settled")
        == closed_year_mtimes
    )


def test_years_leaving_refresh_window_keep_latest_counts(
    spark, raw, tmp_path, monkeypatch
):
    releases.monthly_refresh(spark, raw, str(tmp_path), last_year=2024, publish=True)
    assert get_published_counts_by_year(spark, tmp_path) == {
        2023: 1,
        2024: 2,
        2025: 1,
        None: 1,
    }
    releases.monthly_refresh(spark, raw, str(tmp_path))
    add_file(
        raw,
        "death_updates",
        [
            update(12, 2, "E", 25, APRIL),
            update(13, 6, "I", 25, APRIL, dtobito="01012026"),
        ],
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        inject_partial_write_failure(patch, published_years, "replace_years")
        releases.monthly_refresh(
            spark, raw, str(tmp_path), last_closed_year=2025, last_year=2026
        )
    assert get_published_counts_by_year(spark, tmp_path) == {2023: 1, 2024: 2, None: 1}

    releases.monthly_refresh(
        spark, raw, str(tmp_path), last_closed_year=2025, last_year=2026
    )
    assert get_published_counts_by_year(spark, tmp_path) == {
        2023: 1,
        2024: 2,
        2026: 1,
        None: 1,
    }


def test_closed_years_are_not_readable_until_first_publish_succeeds(
    spark, raw, tmp_path, monkeypatch
):
    def fail_publish(*_):
        raise SimulatedFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(published_years, "publish", fail_publish)
        releases.monthly_refresh(spark, raw, str(tmp_path), publish=True)
    with pytest.raises(FileNotFoundError, match="no finished publication"):
        get_published_counts_by_year(spark, tmp_path)

    releases.close_preliminary_year(spark, raw, str(tmp_path), 2024, FEBRUARY)
    assert get_published_counts_by_year(spark, tmp_path) == {2023: 1, 2024: 1, None: 1}


def test_publish_rejects_existing_unversioned_table(spark, raw, tmp_path):
    releases.monthly_refresh(spark, raw, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError, match="written in place"):
        releases.monthly_refresh(spark, raw, str(tmp_path), publish=True)
    assert get_file_mtimes(tmp_path) == mtimes_before
