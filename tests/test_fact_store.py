"""Tests for partition pruning and data skipping on stored fact tables. All facts and corrupt files are synthetic."""

import gzip
import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from natalens import Selection
from natalens.operators import restatement
from natalens.operators.facts import FACT_KEYS, FILE_KEYS, build_fact_schema
from natalens.plans import (
    choices,
    downloads,
    ingestion,
    preparation,
    releases,
    reports,
    restatements,
)
from natalens.plans.fact_store import FactStore, store_facts
from natalens.sources.headers import MissingColumnsError
from natalens.sources.tables import replace_years
from tests.support import (
    add_file,
    configured,
    make_df,
    sort_rows,
    plan_of,
    collect_sorted_rows,
    write_registry,
)

ROWS_PER_YEAR = 40_000
STATES = [{"uf": f"State {number}", "sigla_uf": f"S{number}"} for number in range(20)]


@pytest.fixture(scope="module")
def lookups(tmp_path_factory) -> str:
    return write_registry(tmp_path_factory.mktemp("lookups"), state_lookup=STATES)


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory) -> Path:
    """Store facts for three years plus a null year and 20 states of 10 municipalities, from input not sorted by place."""
    column_exprs = dict.fromkeys(FACT_KEYS, "'x'") | {
        "ano": f"nullif(int(2020 + id div {ROWS_PER_YEAR}), 2023)",
        "uf": "'S' || id % 20",
        "municipio": "'Town ' || id div 20 % 10",
        "regiao": "'Sul'",
        "tipo_do_obito": "'Fetais'",
        "causabas": "string(id)",
    }
    facts_df = spark.range(4 * ROWS_PER_YEAR).selectExpr(
        *(f"{sql} AS {key}" for key, sql in column_exprs.items()), "1L obitos"
    )
    facts_dir = tmp_path_factory.mktemp("store") / "facts"
    store_facts(facts_df, str(facts_dir))
    return facts_dir


def get_total_and_rows_scanned(report_df: DataFrame) -> tuple[int, int]:
    total = max(row.obitos for row in report_df.collect())
    scan = report_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return total, scan.metrics().apply("numOutputRows").value()


def corrupt_part_files(*directories: Path) -> None:
    for file in (
        file for directory in directories for file in directory.glob("part-*")
    ):
        file.write_bytes(b"unreadable")


def test_place_filter_pushdown_skips_parquet_pages(spark, lookups, table):
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        national_df = reports.icd_report_national(spark, lookups, 2021, str(table))
        state_df = reports.report(
            spark,
            lookups,
            Selection("Fetais", 2021, "Estadual", "State 7"),
            facts_dir=str(table),
        )
        municipal_df = reports.icd_report_municipal(
            spark, lookups, "State 7", "Town 2", 2021, str(table)
        )

        assert "EqualTo(uf,S7)" in plan_of(state_df).partition("PushedFilters")[2]
        assert (
            "EqualTo(municipio,Town 2)"
            in plan_of(municipal_df).partition("PushedFilters")[2]
        )
        assert get_total_and_rows_scanned(national_df) == (ROWS_PER_YEAR, ROWS_PER_YEAR)
        assert get_total_and_rows_scanned(state_df) == (2_000, 2_000)
        assert get_total_and_rows_scanned(municipal_df) == (200, 1_000)


def test_every_job_that_stores_facts_sorts_them_by_place(spark, data_dir, tmp_path):
    for job in (
        preparation.mortality_facts,
        ingestion.facts_from_extracts,
        *[releases.monthly_refresh] * 2,
    ):
        job(spark, data_dir, str(tmp_path))
    part_files = list(tmp_path.glob("*_facts/ano=*/part-*"))
    assert {file.parts[-3] for file in part_files} == {
        "mortality_facts",
        "extract_facts",
        "current_facts",
    }
    for file in part_files:
        places = pq.ParquetFile(file).read(["uf", "municipio"]).drop_null()
        assert places.equals(
            places.sort_by([("uf", "ascending"), ("municipio", "ascending")])
        )


def test_default_report_reads_only_latest_non_empty_year_partition(
    spark, lookups, table, tmp_path
):
    facts_dir = shutil.copytree(table, tmp_path / "facts")
    replace_years(make_df(spark, build_fact_schema(), []), str(facts_dir), [2022])
    corrupt_part_files(
        facts_dir / "ano=2020", facts_dir / "ano=__HIVE_DEFAULT_PARTITION__"
    )

    report_df = reports.icd_report_national(spark, lookups, facts_dir=str(facts_dir))
    extract_df = downloads.download(
        spark, lookups, Selection(), facts_dir=str(facts_dir)
    )

    assert {Path(file).parent.name for file in report_df.inputFiles()} == {"ano=2021"}
    assert report_df.filter("depth = 0").first().obitos == ROWS_PER_YEAR
    assert collect_sorted_rows(extract_df.select("ano", "obitos")) == [
        (2021, ROWS_PER_YEAR)
    ]
    assert reports.icd_report_national(spark, lookups, 1999, str(facts_dir)).isEmpty()


def test_year_bounds_skips_intermediate_partitions(spark, lookups, table, tmp_path):
    facts_dir = shutil.copytree(table, tmp_path / "facts")
    corrupt_part_files(
        facts_dir / "ano=2021", facts_dir / "ano=__HIVE_DEFAULT_PARTITION__"
    )
    assert collect_sorted_rows(choices.year_bounds(spark, lookups, str(facts_dir))) == [
        (2020, 2022)
    ]


@pytest.mark.parametrize(
    ("years", "bounds"),
    [([], (None, None)), ([None], (None, None)), ([999, 2020], (999, 2020))],
)
def test_year_bounds_on_partitioned_and_unpartitioned_tables(
    spark, lookups, tmp_path, years, bounds
):
    facts_df = make_df(
        spark, build_fact_schema(), [{"ano": year, "obitos": 1} for year in years]
    )
    store_facts(facts_df, str(tmp_path / "by_year"))
    facts_df.write.parquet(str(tmp_path / "flat"))
    for layout in ("by_year", "flat"):
        assert collect_sorted_rows(
            choices.year_bounds(spark, lookups, str(tmp_path / layout))
        ) == [bounds]
        assert reports.icd_report_national(
            spark, lookups, facts_dir=str(tmp_path / layout)
        ).isEmpty()


class TestRestating:
    STORED = [
        ("1", 2020, "Vila", "ST", "Fetais", 3),
        ("1", 2020, "VILA", "ST", "Fetais", 3),
        ("1", 2021, "Vila", "ST", "Pós-neonatais", 2),
        ("2", None, None, None, "Fetais", 4),
        ("3", 2020, 'O "Porto",\nSul', "ST", "Pós-neonatais", 100_000),
        ("4", 2020, "Old", "ST", "Fetais", 6),
        ("4", 2020, "Older", "ST", "Fetais", 6),
        (None, 2020, "Ignorado", None, "Fetais", 7),
    ]
    RESTATED = [
        ("1", 2020, "Vila", "ST", "Fetais", 3, True),
        ("1", 2021, "Vila", "ST", "Pós-neonatais", 2, True),
        ("2", None, "Nova", "GV", "Fetais", 4, True),
        *((*row, False) for row in STORED[4:]),
    ]
    SHOWN = ("codigo", "ano", "municipio", "uf", "tipo_do_obito", "obitos")

    def facts(self) -> list[dict]:
        return [
            dict(zip(self.SHOWN, row), regiao=row[3] and "Sul") for row in self.STORED
        ]

    def responses(self, raw_dir: Path, *extra_rows: list) -> str:
        """Write only the ``place_responses`` table to ``raw_dir``. Later responses take precedence."""
        first = [
            [1, "Earlier", "ST", "Sul"],
            [3, 'O "Porto",\nSul', "ST", "Sul"],
            ["2", "Nova", "GV", "Sul"],
        ]
        second = [
            [1, "Earlier row", "ST", "Sul"],
            ["1", "Vila", "ST", "Sul"],
            [2, "No state"],
            [4, "x", None, "Sul"],
        ]
        bodies = (
            json.dumps({"columns": [{}] * 5, "rows": rows})
            for rows in (first, second, extra_rows)
        )
        add_file(
            raw_dir,
            "place_responses",
            [{"response_id": n, "body": body} for n, body in enumerate(bodies)],
        )
        return str(raw_dir)

    def write_files(self, csv_dir: Path, escaped_quote: str) -> str:
        def format_csv_value(value: str | int | None) -> str:
            if isinstance(value, str):
                return f'"{value.replace('"', escaped_quote)}"'
            return {None: "NA", 100_000: "1e+05"}.get(value, str(value))

        csv_dir.mkdir()
        for system, keys in FILE_KEYS.items():
            system_facts = [
                fact
                for fact in self.facts()
                if (fact["tipo_do_obito"] == "Fetais") == (system == "SIM-DOFET")
            ]
            rows = [
                [*keys, "obitos"],
                *([*map(fact.get, keys), fact["obitos"]] for fact in system_facts),
            ]
            text = "".join(",".join(map(format_csv_value, row)) + "\n" for row in rows)
            (csv_dir / f"{system}.csv.gz").write_bytes(gzip.compress(text.encode()))
        return str(csv_dir)

    @pytest.mark.parametrize(
        ("escaped_quote", "task_bytes"),
        [('""', "128m"), ('\\"', "128m"), ('\\"', "800")],
    )
    def test_restates_from_one_gzipped_csv_per_system(
        self, spark, tmp_path, escaped_quote, task_bytes
    ):
        options = {"backslash_quotes": "\\" in escaped_quote}
        raw_dir = self.responses(tmp_path / "raw")
        csv_dir = self.write_files(tmp_path / "files", escaped_quote)
        with configured(spark, {"spark.sql.files.maxPartitionBytes": task_bytes}):
            loaded_df = preparation.mortality_facts(
                spark, raw_dir, fact_files_dir=csv_dir, **options
            )
        restated_df = restatements.restate_fact_places(
            spark, raw_dir, facts_dir=csv_dir, **options
        )
        assert collect_sorted_rows(loaded_df.select(*self.SHOWN)) == sort_rows(
            self.STORED
        )
        assert (
            collect_sorted_rows(restated_df.select(*self.SHOWN, "restated"))
            == self.RESTATED
        )

    def test_missing_columns_error_includes_file_name(self, spark, tmp_path):
        (tmp_path / "short.csv.gz").write_bytes(gzip.compress(b"codigo,obitos\n1,2\n"))
        with pytest.raises(
            MissingColumnsError, match="short.csv.gz lacks the columns ano"
        ):
            choices.year_bounds(spark, str(tmp_path), facts_dir=str(tmp_path))

    def test_in_place_rerun_is_idempotent_and_recovers_from_failure(
        self, spark, tmp_path, monkeypatch
    ):
        raw_dir = self.responses(tmp_path / "raw")
        output_dir = str(tmp_path)
        published_dir = str(tmp_path / "restated_facts")
        store_facts(
            make_df(spark, build_fact_schema(), self.facts()), str(tmp_path / "facts")
        )
        first_run_df = restatements.restate_fact_places(
            spark, raw_dir, output_dir, str(tmp_path / "facts")
        )
        assert (
            collect_sorted_rows(first_run_df.select(*self.SHOWN, "restated"))
            == self.RESTATED
        )
        facts = collect_sorted_rows(first_run_df.drop("restated"))

        rerun_df = restatements.restate_fact_places(
            spark, raw_dir, output_dir, published_dir
        )
        assert collect_sorted_rows(rerun_df) == [(*fact, False) for fact in facts]

        updated_raw_dir = self.responses(tmp_path / "later", [4, "New", "ST", "Sul"])
        original_restate = restatement.restate
        failing_predicate = "isnull(assert_true(obitos != 6, 'stopped'))"
        with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
            patch.setattr(
                restatement,
                "restate",
                lambda *args: original_restate(*args).filter(failing_predicate),
            )
            restatements.restate_fact_places(
                spark, updated_raw_dir, output_dir, published_dir
            )
        assert collect_sorted_rows(FactStore(spark, published_dir).all_years) == facts

        restatements.restate_fact_places(
            spark, updated_raw_dir, output_dir, published_dir
        )
        latest_df = FactStore(spark, published_dir).of_year(2020).filter("codigo = '4'")
        assert collect_sorted_rows(latest_df.select("municipio", "obitos")) == [
            ("New", 6)
        ]
