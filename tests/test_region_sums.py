"""Tests for national totals from materialized regional aggregates. All facts and corrupted files are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from natalens import Selection
from natalens.domain import CAUSE_KEYS
from natalens.operators.facts import FACT_KEYS
from natalens.plans import preparation, releases, reports, shares
from natalens.plans.fact_store import store_facts
from natalens.sources.tables import replace_years
from tests.support import (
    configured,
    get_file_mtimes,
    collect_sorted_rows,
    write_registry,
)
from tests.test_fact_store import STATES, corrupt_part_files
from tests.test_releases import FEBRUARY

ROWS_PER_YEAR = 20_000


@pytest.fixture(scope="module")
def lookups(tmp_path_factory) -> str:
    return write_registry(tmp_path_factory.mktemp("lookups"), state_lookup=STATES)


@pytest.fixture(scope="module")
def summed(spark, odd_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("summed")
    preparation.sum_facts_by_region(spark, odd_dir, str(output_dir))
    return str(output_dir / "mortality_facts")


@pytest.fixture
def table(spark, tmp_path) -> Path:
    store_facts(
        make_facts(spark, 2020).union(make_facts(spark, 2021)), str(tmp_path / "facts")
    )
    return tmp_path / "facts"


def make_facts(spark, year: int, deaths: int = 1) -> DataFrame:
    """Build facts for one region of 20 states with 1,000 municipalities each, one of three main causes per row."""
    column_exprs = dict.fromkeys(FACT_KEYS, "'x'") | {
        "ano": year,
        "uf": "'S' || id % 20",
        "municipio": "'Town ' || id div 20",
        "regiao": "'Sul'",
        "tipo_do_obito": "'Fetais'",
        "grupo_principais": f"array{tuple(CAUSE_KEYS)}[int(id % 3)]",
        "obitos": f"{deaths}L",
    }
    return spark.range(ROWS_PER_YEAR).selectExpr(
        *(f"{expr} AS {column}" for column, expr in column_exprs.items())
    )


def count_rows_scanned(df: DataFrame) -> int:
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def get_national_total(spark, lookups_dir: str, facts_dir: Path, year: int) -> int:
    return (
        reports.icd_report_national(spark, lookups_dir, year, str(facts_dir))
        .filter("depth = 0")
        .first()
        .obitos
    )


def test_share_comparison_scans_only_selected_state_and_aggregates(
    spark, lookups, table
):
    def build_comparison() -> DataFrame:
        return shares.share_comparison_state(spark, lookups, "State 7", str(table))

    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        expected = collect_sorted_rows(build_comparison())
        assert count_rows_scanned(build_comparison()) == 2 * ROWS_PER_YEAR
        assert (
            preparation.sum_facts_by_region(
                spark, lookups, facts_dir=str(table)
            ).count()
            == 6
        )
        assert count_rows_scanned(build_comparison()) == 2 * 1_000 + 6
        assert (
            count_rows_scanned(
                shares.share_comparison(spark, lookups, Selection("Fetais"), str(table))
            )
            == 6
        )
    assert expected and collect_sorted_rows(build_comparison()) == expected


def test_national_report_does_not_read_fact_files(spark, lookups, table):
    preparation.sum_facts_by_region(spark, lookups, facts_dir=str(table))
    input_files = reports.icd_report_national(
        spark, lookups, 2021, str(table)
    ).inputFiles()
    assert input_files and all("/ano=2021/_by_region/" in file for file in input_files)
    corrupt_part_files(table / "ano=2020")
    assert get_national_total(spark, lookups, table, 2021) == ROWS_PER_YEAR


@pytest.mark.parametrize("change", ["replaced", "appended"])
def test_stale_aggregates_fall_back_to_facts_and_only_changed_year_is_recomputed(
    spark, lookups, table, change
):
    preparation.sum_facts_by_region(spark, lookups, facts_dir=str(table))
    mtimes_before = get_file_mtimes(table / "ano=2020")
    if change == "replaced":
        replace_years(make_facts(spark, 2021, deaths=2), str(table), [2021])
    else:
        make_facts(spark, 2021).write.parquet(str(table), "append", "ano")

    assert get_national_total(spark, lookups, table, 2021) == 2 * ROWS_PER_YEAR
    fallback_rows = collect_sorted_rows(
        shares.share_comparison_state(spark, lookups, "State 7", str(table))
    )

    aggregates_df = preparation.sum_facts_by_region(
        spark, lookups, facts_dir=str(table)
    )
    assert collect_sorted_rows(aggregates_df.groupBy("ano").sum("obitos")) == [
        (2020, ROWS_PER_YEAR),
        (2021, 2 * ROWS_PER_YEAR),
    ]
    assert (
        collect_sorted_rows(
            shares.share_comparison_state(spark, lookups, "State 7", str(table))
        )
        == fallback_rows
    )
    assert get_file_mtimes(table / "ano=2020") == mtimes_before


def test_aggregates_without_success_marker_are_ignored(spark, lookups, table):
    preparation.sum_facts_by_region(spark, lookups, facts_dir=str(table))
    (success_marker,) = table.glob("ano=2021/_by_region/*/_SUCCESS")
    success_marker.unlink()
    corrupt_part_files(success_marker.parent)
    assert get_national_total(spark, lookups, table, 2021) == ROWS_PER_YEAR
    assert (
        preparation.sum_facts_by_region(spark, lookups, facts_dir=str(table)).count()
        == 6
    )


def test_aggregates_match_facts_after_each_published_refresh(spark, odd_dir, tmp_path):
    facts_dir = str(tmp_path / "current_facts")
    for cutoff_date in (FEBRUARY, None):
        facts_df = releases.monthly_refresh(
            spark, odd_dir, str(tmp_path), cutoff_date, publish=True
        )
        aggregates_df = preparation.sum_facts_by_region(
            spark, odd_dir, facts_dir=facts_dir
        )
        assert collect_sorted_rows(aggregates_df) == collect_sorted_rows(
            facts_df.groupBy(aggregates_df.columns[:-1]).sum("obitos")
        )


def test_rejects_facts_not_partitioned_by_year(spark, lookups, tmp_path):
    make_facts(spark, 2020).write.parquet(str(tmp_path / "flat"))
    with pytest.raises(ValueError, match="not in folders by year"):
        preparation.sum_facts_by_region(
            spark, lookups, facts_dir=str(tmp_path / "flat")
        )
