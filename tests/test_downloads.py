import csv
from pathlib import Path
from urllib.parse import unquote

from natalens import Selection
from natalens.operators.downloads import download_rows
from natalens.plans import downloads
from tests.support import make_df, sort_rows, collect_sorted_rows


def read_sorted_records(directory: Path) -> list[dict]:
    records = []
    for path in directory.glob("*.csv"):
        with open(path, encoding="utf-8", newline="") as file:
            records += csv.DictReader(file, delimiter=";")
    return sorted(records, key=lambda record: list(record.values()))


def parse_partition_value(partition_dir: Path) -> str:
    return unquote(partition_dir.name.partition("=")[2])


def test_neonatal_rows_are_relabelled_but_not_aggregated(spark):
    df = make_df(
        spark,
        "tipo_do_obito string, obitos int",
        [("Neonatais precoces", 2), ("Neonatais tardios", 2)],
    )
    assert collect_sorted_rows(download_rows(df, "Neonatais")) == [
        ("Neonatais", 2),
        ("Neonatais", 2),
    ]


def test_downloads_are_named_after_type_place_and_year(spark, odd_dir, tmp_path):
    national_df = downloads.icd_download(spark, odd_dir, str(tmp_path))
    municipal_df = downloads.main_cause_download(spark, odd_dir, str(tmp_path))
    assert (
        len(
            read_sorted_records(
                tmp_path / "icd_downloads/obitos_neonatais_nacional2023"
            )
        )
        == national_df.count()
        > 0
    )
    municipal_dir = (
        tmp_path
        / "main_cause_downloads/São Tervino/Vila Brandélia/obitos_fetais_vila_brandelia2023"
    )
    assert len(read_sorted_records(municipal_dir)) == municipal_df.count() > 0


def test_downloads_with_same_name_do_not_overwrite_each_other(spark, odd_dir, tmp_path):
    places = [
        ("São Tervino", "Vila Brandélia"),
        ("São Tervino", "VILA BRANDÉLIA"),
        ("Galvínia", "Vila Brandélia"),
    ]
    selections = [Selection("Fetais", 2023, "Municipal", *place) for place in places]
    requests = [(selection, False) for selection in selections] + [
        (selections[0], True)
    ]
    row_counts = [
        downloads.download(spark, odd_dir, *request, str(tmp_path)).count()
        for request in requests
    ]
    download_dirs = tmp_path.rglob("obitos_fetais_vila_brandelia2023")
    assert sorted(
        len(read_sorted_records(directory)) for directory in download_dirs
    ) == sorted(row_counts)


def test_state_extracts_match_manifest_and_single_download(spark, odd_dir, tmp_path):
    manifest_df = downloads.export_state_files(spark, odd_dir, str(tmp_path))

    extracts = {
        directory: read_sorted_records(directory)
        for directory in (tmp_path / "state_extracts").glob("estado=*/file_name=*")
    }
    assert all(len(list(directory.glob("*.csv"))) == 1 for directory in extracts)
    assert collect_sorted_rows(manifest_df.drop("ano")) == sort_rows(
        (
            parse_partition_value(directory.parent),
            parse_partition_value(directory),
            len(records),
            sum(int(record["obitos"]) for record in records),
        )
        for directory, records in extracts.items()
    )

    file_name = "obitos_neonatais_galvinia2023"
    selection = Selection("Neonatais", 2023, "Estadual", "Galvínia")
    downloads.download(spark, odd_dir, selection, output_dir=str(tmp_path))
    downloaded_records = read_sorted_records(
        tmp_path / "icd_downloads" / "Galvínia" / file_name
    )
    assert (
        extracts[
            tmp_path / "state_extracts" / "estado=Galvínia" / f"file_name={file_name}"
        ]
        == downloaded_records
    )


def test_municipal_extracts_partition_same_name_by_state_and_rerun_removes_stale_files(
    spark, odd_dir, tmp_path
):
    downloads.export_municipal_files(spark, odd_dir, str(tmp_path), year=2022)
    downloads.export_municipal_files(spark, odd_dir, str(tmp_path), year=2023)

    extracts_dir = tmp_path / "municipal_extracts"
    assert all(
        directory.name.endswith("2023")
        for directory in extracts_dir.glob("*/file_name=*")
    )
    places_by_partition = {
        directory.parent.name: {
            (record["uf"], record["municipio"])
            for record in read_sorted_records(directory)
        }
        for directory in extracts_dir.glob(
            "*/file_name=obitos_fetais_vila_brandelia2023"
        )
    }
    assert places_by_partition == {
        "sigla_uf=ST": {("ST", "Vila Brandélia"), ("ST", "VILA BRANDÉLIA")},
        "sigla_uf=GV": {("GV", "Vila Brandélia")},
    }
