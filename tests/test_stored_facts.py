"""Tests for jobs that read a stored fact table without the certificate, update or birth source tables."""

import inspect
import shutil
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from natalens import catalog
from natalens.plans import downloads, editions, preparation, releases, reports
from natalens.sources import publications
from natalens.sources.headers import MissingColumnsError
from tests.support import (
    add_file,
    get_file_mtimes,
    plan_of,
    collect_sorted_rows,
    write_registry,
)

STORED_FACT_JOBS = {
    name: job
    for name, job in catalog.discover_jobs().items()
    if {"facts_dir", "selection"} & set(inspect.signature(job).parameters)
    == {"facts_dir"}
}


@pytest.fixture(scope="module")
def facts_dir(spark, odd_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("facts")
    preparation.mortality_facts(spark, odd_dir, str(output_dir))
    return str(output_dir / "mortality_facts")


def copy_tables(source_dir: str, target_dir: Path, *table_names: str) -> str:
    for name in table_names:
        shutil.copytree(f"{source_dir}/{name}.parquet", target_dir / f"{name}.parquet")
    return str(target_dir)


def test_export_reads_only_selected_year_partition(
    spark, facts_dir, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        downloads, "materialize", lambda df: plans.append(plan_of(df)) or df
    )
    downloads.export_municipal_files(
        spark, str(tmp_path), year=2023, facts_dir=facts_dir
    )
    assert (
        "= 2023)]"
        in plans[0].partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )


def test_report_rejects_table_without_fact_columns(spark, odd_dir):
    with pytest.raises(MissingColumnsError):
        reports.icd_report_national(
            spark, odd_dir, facts_dir=f"{odd_dir}/births.parquet"
        )


def test_publish_replaces_edition_atomically(spark, tmp_path, monkeypatch):
    location_fields = {"res_sigla_uf": "ST", "res_regiao": "Sul"}
    deaths = [(1, "A", "01012025"), (2, "B", "01012025"), (3, "B", "01012024")]
    raw_dir = write_registry(
        tmp_path / "raw",
        births=[
            {"res_codigo_adotado": name, "res_munnome": name, **location_fields}
            for name in "AB"
        ],
        fetal_deaths=[
            {"numerodo": n, "codmunres": code, "dtobito": day, "peso": "900"}
            for n, code, day in deaths
        ],
        state_lookup=[{"uf": "São Tervino", "sigla_uf": "ST"}],
    )
    output_dir = str(tmp_path)
    release_date = date(2026, 2, 27)

    def get_current_edition() -> Path:
        return Path(publications.current(spark, f"{output_dir}/edition"))

    def list_partitions(pattern: str) -> list[str]:
        return sorted(
            "/".join(path.parts[-2:]) for path in get_current_edition().glob(pattern)
        )

    editions.publish_refreshed_outputs(spark, raw_dir, output_dir)
    assert list_partitions("icd_reports/*/tipo*") == [
        "ano=2024/tipo_do_obito=Fetais",
        "ano=2025/tipo_do_obito=Fetais",
    ]
    assert len(list_partitions("municipal_extracts/*/file*")) == 2

    first_edition = get_current_edition()
    original_mtimes = get_file_mtimes(get_current_edition())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(editions, "_control_totals", lambda *_: 1 / 0)
        editions.publish_refreshed_outputs(spark, raw_dir, output_dir, refresh=False)
    assert (get_current_edition(), get_file_mtimes(first_edition)) == (
        first_edition,
        original_mtimes,
    )
    assert collect_sorted_rows(spark.read.parquet(str(first_edition / "status"))) == [
        (None, True)
    ]

    deletion_fields = {
        "sistema": "SIM-DOFET",
        "acao": "E",
        "changed_at": datetime(2026, 1, 1, tzinfo=UTC),
    }
    updates = [
        {"update_id": n, "numerodo": n, "released_on": release_date, **deletion_fields}
        for n in (2, 3)
    ]
    add_file(raw_dir, "death_updates", updates)
    releases.monthly_refresh(spark, raw_dir, output_dir)
    lookups_dir = copy_tables(raw_dir, tmp_path / "lookups", "state_lookup")
    totals = collect_sorted_rows(
        editions.publish_refreshed_outputs(
            spark, lookups_dir, output_dir, refresh=False
        )
    )

    assert list_partitions("icd_reports/*/tipo*") == ["ano=2025/tipo_do_obito=Fetais"]
    assert list_partitions("municipal_extracts/*/file*") == [
        "sigla_uf=ST/file_name=obitos_fetais_a2025"
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(get_current_edition() / "status"))
    ) == [(release_date, True)]
    assert ("export_municipal_files", None, 1, 1, 0, release_date) in totals
    assert ("selection_availability", None, 5, 1, 4, release_date) in totals
    assert ("icd_report_national", None, 6, 6, 0, release_date) in totals
