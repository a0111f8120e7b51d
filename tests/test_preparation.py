import csv
import gzip
import os
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from natalens.domain import FETAL_SYSTEM
from natalens.operators import dimensions, facts
from natalens.plans import choices, links, preparation, quality, releases, reports
from natalens.sources import files
from natalens.sources.headers import MissingColumnsError
from natalens.sources.registry import SCHEMAS, as_certificates
from natalens.streaming import counts
from tests.odd_tables import make_edge_case_tables
from tests.support import assert_matches_sql, make_df, collect_sorted_rows

FETAL_DEATH_CONSUMERS = [
    preparation.classify_fetal_certificates,
    preparation.build_fetal_facts,
    reports.icd_report_national,
    releases.monthly_refresh,
    counts.stream_mortality_facts,
]


@pytest.fixture
def editable_dir(odd_dir, tmp_path) -> Path:
    return Path(shutil.copytree(odd_dir, tmp_path / "raw"))


def rewrite_table(raw_dir: Path, table_name: str, transform) -> None:
    [path] = (raw_dir / f"{table_name}.parquet").iterdir()
    pq.write_table(transform(pq.read_table(path)), path)


def test_fetal_inclusion_requires_at_least_one_criterion(spark):
    included = [
        ("2", None, None),
        ("1", "22", "100"),
        ("1", "21", "500"),
        (None, None, "0500"),
        ("", None, None),
    ]
    excluded = [
        ("1", "21", "499"),
        ("9", "99", "499"),
        ("1", None, "499"),
        (None, None, "XXXX"),
        ("1", "21", "NaN"),
    ]
    rows = [
        {
            "numerodo": certificate_id,
            "gestacao": band,
            "semagestac": weeks,
            "peso": grams,
        }
        for certificate_id, (band, weeks, grams) in enumerate(included + excluded)
    ]
    deaths_df = facts.classify_deaths(
        as_certificates(make_df(spark, SCHEMAS["fetal_deaths"], rows), FETAL_SYSTEM)
    )
    assert collect_sorted_rows(deaths_df.select("numerodo")) == [
        (certificate_id,) for certificate_id in range(len(included))
    ]


def test_icd_dimension_uses_first_matching_range_and_keeps_unmatched_categories(spark):
    chapters_df = make_df(
        spark, SCHEMAS["icd_chapters"], [(1, "C00", "D48", "Capítulo II - [tumores]")]
    )
    groups_df = make_df(
        spark,
        SCHEMAS["icd_groups"],
        [(2, "C00", "C14", "estreito"), (1, "C00", "C97", "largo")],
    )
    categories_df = make_df(
        spark,
        SCHEMAS["icd_categories"],
        [("C10", "Seqüela"), ("D00", None), ("Z00", "x")],
    )
    assert collect_sorted_rows(
        dimensions.icd_dimension(categories_df, chapters_df, groups_df)
    ) == [
        ("C10", " II - (tumores)", "(C00-C97) largo", "C10 Sequela"),
        ("D00", " II - (tumores)", None, None),
        ("Z00", None, None, "Z00 x"),
    ]


def test_code_lists_and_state_lookup_can_be_csv(spark, odd_dir, tmp_path):
    tables = make_edge_case_tables()
    for name in ("icd_chapters", "icd_groups", "icd_categories", "icd_subcategories"):
        with open(
            tmp_path / f"{name}.csv", "w", encoding="utf-8-sig", newline=""
        ) as file:
            columns = [column for column in tables[name][0] if column != "ord"]
            writer = csv.writer(
                file, delimiter=";", lineterminator="\n", quoting=csv.QUOTE_NOTNULL
            )
            writer.writerow(map(str.upper, columns))
            writer.writerows(
                [row[column] for column in columns] for row in tables[name]
            )
    lines = [
        f" {row['uf'] or ''} ,\t{row['sigla_uf'] or ''}"
        for row in tables["state_lookup"]
    ]
    (tmp_path / "state_lookup.csv").write_text(
        "\n".join(["uf , sigla_uf", *lines]), encoding="utf-8"
    )

    for job in (
        preparation.build_icd_dimension,
        preparation.build_icd_subcategory_dimension,
        choices.state_choices,
    ):
        assert_matches_sql(job(spark, str(tmp_path)), job.__name__, odd_dir)


def test_municipalities_are_written_in_code_order_with_nulls_last(
    spark, data_dir, tmp_path
):
    preparation.build_municipality_dimension(spark, data_dir, str(tmp_path))
    part_files = sorted((tmp_path / "municipalities").glob("*.csv"))
    codes = [
        row["codmunres"]
        for path in part_files
        for row in csv.DictReader(path.read_text("utf-8").splitlines())
    ]
    assert codes[-1] == "NA"
    assert codes == sorted(codes, key=lambda code: (code == "NA", code))


def test_column_names_are_normalized_across_part_files(spark, odd_dir, editable_dir):
    original_table = pq.read_table(editable_dir / "fetal_deaths.parquet")
    rewrite_table(editable_dir, "fetal_deaths", lambda arrow_table: arrow_table[:50])
    renamed_table = original_table[50:].rename_columns(
        {"gestacao": "GESTAÇÃO", "peso": "PESO"}
    )
    pq.write_table(
        renamed_table, editable_dir / "fetal_deaths.parquet" / "part-001.parquet"
    )
    classified_df = preparation.classify_fetal_certificates(spark, str(editable_dir))
    assert_matches_sql(classified_df, "classify_fetal_certificates", odd_dir)


def test_missing_column_raises_instead_of_reading_as_null(spark, editable_dir):
    rewrite_table(
        editable_dir,
        "fetal_deaths",
        lambda arrow_table: arrow_table.drop_columns("atestado"),
    )
    with pytest.raises(AnalysisException, match="atestado"):
        links.cause_co_mentions(spark, str(editable_dir))
    rewrite_table(
        editable_dir,
        "fetal_deaths",
        lambda arrow_table: arrow_table.drop_columns("gestacao"),
    )
    for job in FETAL_DEATH_CONSUMERS:
        with pytest.raises(MissingColumnsError, match="gestacao"):
            job(spark, str(editable_dir))


def test_fingerprint_detects_same_size_overwrite_of_nested_file(spark, tmp_path):
    nested_file = tmp_path / "year=2020" / "part-0"
    nested_file.parent.mkdir()
    nested_file.write_text("old")
    os.utime(nested_file, (1, 1))
    fingerprint_before = files.fingerprint(spark, [str(tmp_path)])
    assert files.fingerprint(spark, [str(tmp_path)]) == fingerprint_before
    nested_file.write_text("new")
    assert files.fingerprint(spark, [str(tmp_path)]) != fingerprint_before


def test_union_facts_aligns_by_name_and_nulls_unknown_categories(spark):
    def make_fact_df(system: str, **values: str):
        return make_df(
            spark,
            ", ".join(f"{key} string" for key in (*facts.FILE_KEYS[system], "obitos")),
            [values],
        )

    combined_df = facts.union_facts(
        make_fact_df(
            "SIM-DOFET", grupo_principais="a", faixa_de_peso="≥ 2500 g", racacor="Azul"
        ),
        make_fact_df(
            "SIM-DOINF", grupo_principais="b", faixa_de_peso="leve", racacor="Parda"
        ),
    )
    assert collect_sorted_rows(
        combined_df.select(
            "grupo_principais", "faixa_de_peso", "peso_ordem", "racacor", "raca_ordem"
        )
    ) == [
        ("a", "≥ 2500 g", 4, None, None),
        ("b", None, None, "Parda", 4),
    ]


def test_loads_fact_files_written_by_external_tools(spark, tmp_path):
    for system, dataset in preparation.FACT_FILE_NAMES.items():
        keys = facts.FILE_KEYS[system]
        values = {
            "codigo": "110001",
            "ano": "2020",
            "grupo_principais": f'"{system}"',
            "capitulo_cid10": '" I - a, b"',
        }
        rows = [
            [*(f'"{key}"' for key in keys), '"obitos"'],
            [*(values.get(key, "NA") for key in keys), "3"],
        ]
        (tmp_path / dataset).mkdir()
        with gzip.open(
            tmp_path / dataset / "published.csv.gz", "wt", encoding="utf-8", newline=""
        ) as file:
            file.writelines(",".join(row) + "\r\n" for row in rows)

    loaded_df = preparation.load_fact_files(spark, str(tmp_path))

    assert collect_sorted_rows(
        loaded_df.select(
            "grupo_principais", "codigo", "ano", "capitulo_cid10", "uf", "obitos"
        )
    ) == [
        ("SIM-DOFET", "110001", 2020, " I - a, b", None, 3),
        ("SIM-DOINF", "110001", 2020, " I - a, b", None, 3),
    ]


@pytest.mark.parametrize(
    ("table", "column"),
    [("infant_deaths", "idade"), ("icd_subcategories", "descricao")],
)
def test_rebuild_writes_nothing_if_input_column_is_missing(
    spark, editable_dir, tmp_path, table, column
):
    rewrite_table(
        editable_dir, table, lambda arrow_table: arrow_table.drop_columns(column)
    )
    with pytest.raises(
        MissingColumnsError, match=f"{table} lacks the columns {column}"
    ):
        preparation.rebuild_all_outputs(spark, str(editable_dir), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_rebuild_replaces_stale_outputs_when_inputs_change(
    spark, odd_dir, editable_dir, tmp_path
):
    preparation.rebuild_all_outputs(spark, odd_dir, str(tmp_path / "out"))
    rewrite_table(
        editable_dir, "fetal_deaths", lambda arrow_table: arrow_table.slice(0, 50)
    )
    totals_df = preparation.rebuild_all_outputs(
        spark, str(editable_dir), str(tmp_path / "out")
    )
    assert_matches_sql(totals_df, "rebuild_all_outputs", str(editable_dir))


def test_validation_writes_each_row_unchanged_exactly_once(spark, odd_dir, tmp_path):
    quality.validate_certificates(spark, odd_dir, str(tmp_path))
    validated_df = spark.read.parquet(str(tmp_path / "validated"))
    statuses_df = validated_df.selectExpr("verdict", "failed IS NULL").distinct()
    assert collect_sorted_rows(statuses_df) == [
        ("passed", True),
        ("quarantined", False),
    ]
    for system, table_name in {
        "SIM-DOFET": "fetal_deaths",
        "SIM-DOINF": "infant_deaths",
    }.items():
        raw_df = spark.read.parquet(f"{odd_dir}/{table_name}.parquet")
        assert collect_sorted_rows(
            validated_df.filter(validated_df.sistema == system).select(*raw_df.columns)
        ) == collect_sorted_rows(raw_df)
