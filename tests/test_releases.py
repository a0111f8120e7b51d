import re
from datetime import UTC, date, datetime

import pytest

from natalens.plans import releases
from tests.support import (
    add_file,
    assert_matches_sql,
    get_file_mtimes,
    collect_sorted_rows,
    write_registry,
)

FEBRUARY = date(2026, 2, 27)
MARCH = date(2026, 3, 27)
APRIL = date(2026, 4, 24)


def update(
    update_id: int,
    certificate_number: int,
    action: str,
    day: int,
    released_on: date,
    **fields: str,
) -> dict:
    return {
        "update_id": update_id,
        "sistema": "SIM-DOINF",
        "numerodo": certificate_number,
        "acao": action,
        "changed_at": datetime(2026, 1, day, tzinfo=UTC),
        "released_on": released_on,
        **fields,
    }


@pytest.fixture
def raw(tmp_path) -> str:
    years = {1: 2023, 2: 2023, 3: 2024, 4: 2025}
    return write_registry(
        tmp_path / "raw",
        infant_deaths=[
            {"numerodo": number, "dtobito": f"0101{year}"}
            for number, year in years.items()
        ],
        death_updates=[
            update(10, 4, "E", 20, FEBRUARY),
            update(11, 4, "A", 10, MARCH, dtobito="02022025"),
            update(12, 2, "A", 10, MARCH, dtobito="02022024"),
        ],
    )


def test_late_arriving_older_update_does_not_restore_deleted_certificate(
    spark, raw, tmp_path
):
    def merge(cutoff_date: date) -> list[tuple]:
        merged_df = releases.merge_certificate_updates(
            spark, raw, str(tmp_path), cutoff_date
        )
        return collect_sorted_rows(merged_df.select("numerodo", "update_id"))

    assert merge(FEBRUARY) == [(1, None), (2, None), (3, None)]
    assert (
        merge(MARCH)
        == merge(MARCH)
        == merge(FEBRUARY)
        == [(1, None), (2, 12), (3, None)]
    )


def test_interrupted_incremental_merge_matches_full_merge(spark, odd_dir, tmp_path):
    releases.merge_certificate_updates(spark, odd_dir, str(tmp_path), FEBRUARY)
    original_mtimes = get_file_mtimes(tmp_path / "certificates" / "originals")
    releases.merge_certificate_updates(spark, odd_dir, str(tmp_path), MARCH)
    max((tmp_path / "certificates" / "changes").glob("*/_SUCCESS")).unlink()

    merged_df = releases.merge_certificate_updates(spark, odd_dir, str(tmp_path), APRIL)

    assert_matches_sql(merged_df, "merge_certificate_updates", odd_dir)
    assert get_file_mtimes(tmp_path / "certificates" / "originals") == original_mtimes


def test_refresh_overwrites_preliminary_years_and_ignores_older_releases(
    spark, raw, tmp_path
):
    def refresh(cutoff_date: date) -> list[tuple]:
        return collect_sorted_rows(
            releases.monthly_refresh(spark, raw, str(tmp_path), cutoff_date).select(
                "ano", "obitos"
            )
        )

    assert refresh(date(2026, 1, 1)) == [(2023, 2), (2024, 1), (2025, 1)]
    assert releases.read_last_release_date(spark, str(tmp_path)) is None
    closed_year_mtimes = get_file_mtimes(tmp_path / "current_facts" / "ano=2023")

    assert refresh(date(2026, 3, 1)) == [(2023, 2), (2024, 1)]
    assert releases.read_last_release_date(spark, str(tmp_path)) == FEBRUARY
    assert (
        refresh(MARCH) == refresh(MARCH) == refresh(FEBRUARY) == [(2023, 2), (2024, 2)]
    )
    assert releases.read_last_release_date(spark, str(tmp_path)) == MARCH
    assert (
        closed_year_mtimes
        and get_file_mtimes(tmp_path / "current_facts" / "ano=2023")
        == closed_year_mtimes
    )


def test_merge_includes_certificates_added_since_last_run(spark, raw, tmp_path):
    releases.merge_certificate_updates(spark, raw, str(tmp_path))
    add_file(raw, "infant_deaths", [{"numerodo": 4}, {"numerodo": 5}])
    merged_df = releases.merge_certificate_updates(spark, raw, str(tmp_path))
    assert collect_sorted_rows(merged_df.select("numerodo")) == [(1,), (2,), (3,), (5,)]


def test_preliminary_year_range_is_configurable(spark, raw):
    add_file(raw, "death_updates", [update(13, 9, "I", 25, APRIL, dtobito="01012026")])
    refreshed_df = releases.monthly_refresh(
        spark, raw, last_closed_year=2024, last_year=2026
    )
    assert collect_sorted_rows(refreshed_df.select("ano", "obitos")) == [
        (2023, 2),
        (2024, 1),
        (2026, 1),
    ]


def test_release_comparison_uses_configured_preliminary_years(spark, raw):
    comparison_df = releases.compare_fact_releases(
        spark, raw, last_closed_year=2024, last_year=2026
    )
    assert collect_sorted_rows(
        comparison_df.select("ano", "obitos", "in_old", "in_new")
    ) == [
        (2023, 2, True, True),
        (2024, 1, True, True),
        (2025, 1, True, False),
    ]


def test_refresh_prunes_closed_year_certificate_partitions(spark, raw, tmp_path):
    releases.merge_certificate_updates(spark, raw, str(tmp_path))
    releases.monthly_refresh(spark, raw, str(tmp_path), FEBRUARY)
    originals_dir = tmp_path / "certificates" / "originals"
    # Add a corrupt file so that any scan of this partition fails.
    (originals_dir / "ano=2023" / "part-spoiled.parquet").write_text("not Parquet")

    refreshed_df = releases.monthly_refresh(
        spark, raw, str(tmp_path), certificates_dir=str(originals_dir)
    )

    assert collect_sorted_rows(refreshed_df.select("ano", "obitos")) == [
        (2023, 2),
        (2024, 2),
    ]


def test_refresh_rejects_incomplete_certificates_table(spark, raw, tmp_path):
    (tmp_path / "originals").mkdir()
    with pytest.raises(FileNotFoundError, match="no finished table"):
        releases.monthly_refresh(
            spark, raw, str(tmp_path), certificates_dir=str(tmp_path / "originals")
        )


def test_closed_year_ignores_revisions_while_later_years_apply_them(
    spark, raw, tmp_path, monkeypatch
):
    def close_year(closing_date: date = MARCH) -> list[tuple]:
        report_df = releases.close_preliminary_year(
            spark, raw, str(tmp_path), 2024, closing_date
        )
        return collect_sorted_rows(
            report_df.select("ano", "status", "obitos", "withheld")
        )

    def raise_interrupt(*_):
        raise InterruptedError

    add_file(
        raw,
        "death_updates",
        [
            update(13, 3, "E", 25, APRIL),
            update(14, 8, "I", 25, APRIL, dtobito="01012026"),
        ],
    )
    releases.monthly_refresh(spark, raw, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(releases, "local_frame", raise_interrupt)
        close_year()

    expected = [
        (2023, "closed", 2, -1),
        (2024, "newly closed", 2, -1),
        (2026, "preliminary", 1, 0),
    ]
    assert close_year() == expected
    assert releases.read_last_closing(spark, str(tmp_path)) == (2024, MARCH)
    closed_year_mtimes = get_file_mtimes(tmp_path / "current_facts" / "ano=2024")
    assert close_year() == expected
    with pytest.raises(ValueError, match="already closed"):
        close_year(APRIL)

    add_file(raw, "death_updates", [update(15, 8, "A", 26, APRIL, dtobito="01012027")])
    refreshed_df = releases.monthly_refresh(spark, raw, str(tmp_path))
    assert collect_sorted_rows(refreshed_df.select("ano", "obitos")) == [
        (2023, 2),
        (2024, 2),
        (2027, 1),
    ]
    assert (
        closed_year_mtimes
        and get_file_mtimes(tmp_path / "current_facts" / "ano=2024")
        == closed_year_mtimes
    )
