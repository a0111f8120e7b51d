import csv
import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings, strategies

from natalens.operators.facts import sum_deaths
from natalens.sources import delimited, scratch, tables
from natalens.sources.headers import normalize_column_names
from natalens.sources.merged_table import MergedTable
from tests.support import (
    configured,
    get_file_mtimes,
    make_df,
    sort_rows,
    collect_sorted_rows,
)

EDGE_CASE_STRINGS = [
    "",
    " ",
    " a ",
    '"',
    'a"b',
    "a,b;c",
    "a\nb",
    "a\r\nb",
    "\r",
    "\\",
    "#a",
    "≥",
    "NA",
    "\\NA",
    " NA",
    None,
]


@pytest.mark.parametrize(("sep", "gzipped"), [(",", False), (",", True), (";", False)])
def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path, sep, gzipped):
    rows = [(value, index, value) for index, value in enumerate(EDGE_CASE_STRINGS)] + [
        (None, None, None)
    ]
    stored_df = delimited.store_csv(
        make_df(spark, "a string, n int, b string", rows),
        str(tmp_path / "t"),
        sep,
        gzipped,
    )
    assert collect_sorted_rows(stored_df) == sort_rows(rows)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.text('NA\\",;\r\n\t é#', max_size=6), min_size=100, max_size=200
    )
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, values):
    rows = list(zip(values, reversed(values), strict=True))
    output_dir = tmp_path_factory.mktemp("csv") / "t"
    assert collect_sorted_rows(
        delimited.store_csv(make_df(spark, "a string, b string", rows), str(output_dir))
    ) == sort_rows(rows)


def test_csv_output_is_readable_by_standard_parser(spark, tmp_path):
    df = make_df(spark, "a string, b string", [(' "x", ≥', None)]).coalesce(1)
    delimited.write_csv(df, str(tmp_path / "t"), gzip=True)
    [part_file] = (tmp_path / "t").glob("*.csv.gz")
    with gzip.open(part_file, "rt", encoding="utf-8", newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [["a", "b"], [' "x", ≥', "NA"]]


def test_read_csv_without_schema_normalizes_headers_and_keeps_codes_as_strings(
    spark, tmp_path
):
    (tmp_path / "places.csv").write_bytes(
        '"CODMUNRES","Município"\r\n012345,"Sul"\r\nNA,"x"\r\n'.encode()
    )
    places_df = delimited.read_csv(spark, str(tmp_path / "places.csv"))
    assert places_df.dtypes == [("codmunres", "string"), ("municipio", "string")]
    assert collect_sorted_rows(places_df) == [("012345", "Sul"), (None, "x")]


def test_read_csv_rejects_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        delimited.read_csv(
            spark, str(tmp_path / "swapped.csv"), "a string, b string"
        ).collect()


def test_code_list_is_numbered_in_line_order(spark, tmp_path):
    path = tmp_path / "groups.csv"
    path.write_text(
        '\ufeffCATINIC;CATFIM;DESCRICAO\r\nU04;U99;"Tipo ""a""; b"\r\nA00;A09; x \r\n',
        encoding="utf-8",
    )
    assert collect_sorted_rows(
        delimited.read_code_list(spark, str(path)).select(
            "ord", "catinic", "catfim", "descricao"
        )
    ) == [
        (1, "U04", "U99", 'Tipo "a"; b'),
        (2, "A00", "A09", " x "),
    ]


def test_normalize_column_names_adds_suffixes_to_duplicates(spark):
    df = (
        spark.range(1)
        .select("id", "id", "id", "id")
        .toDF("PESO", " Peso ", "Obs. (livre)", "peso")
    )
    assert normalize_column_names(df).columns == [
        "peso",
        "peso_2",
        "obs_livre",
        "peso_3",
    ]


def test_replace_years_clears_years_without_new_rows_and_preserves_other_partitions(
    spark, tmp_path
):
    schema = "sistema string, ano int, n int"
    table_dir = tmp_path / "t"
    initial_df = make_df(
        spark,
        schema,
        [
            ("a", 2022, 1),
            ("a", 2023, 2),
            ("b", 2023, 3),
            ("a", 2024, 4),
            ("a", None, 5),
        ],
    )
    tables.write_table(initial_df, str(table_dir), ["sistema", "ano"])
    original_mtimes = get_file_mtimes(table_dir / "sistema=a" / "ano=2022")

    tables.replace_years(
        make_df(spark, schema, [("a", 2023, 9)]),
        str(table_dir),
        [2023, 2024],
        within=["sistema"],
    )

    assert collect_sorted_rows(tables.read_table(spark, str(table_dir), schema)) == [
        ("a", 2022, 1),
        ("a", 2023, 9),
        ("a", None, 5),
    ]
    assert get_file_mtimes(table_dir / "sistema=a" / "ano=2022") == original_mtimes


def test_table_overwrite_ignores_session_partition_overwrite_mode(spark, tmp_path):
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for year in (2022, 2023):
            stored_df = tables.store_table(
                make_df(spark, "ano int, n int", [(year, 1)]),
                str(tmp_path / "t"),
                ["ano"],
            )
    assert collect_sorted_rows(stored_df) == [(2023, 1)]


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            delimited.write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


class TestMergedTable:
    SCHEMA = "ano int, obitos bigint"

    def open(self, spark, table_dir: Path) -> MergedTable:
        return MergedTable(
            spark,
            str(table_dir),
            self.SCHEMA,
            lambda df: sum_deaths(df, "ano"),
            fan_in=3,
        )

    def merge(self, spark, table: MergedTable, *versions: int) -> None:
        for version in versions:
            table.merge(make_df(spark, self.SCHEMA, [(2020, 1), (None, 10)]), version)

    def test_merge_is_idempotent(self, spark, tmp_path):
        table = self.open(spark, tmp_path)
        assert collect_sorted_rows(table.read()) == []
        self.merge(spark, table, 0, 0, 1, 1, 0)
        assert collect_sorted_rows(table.read()) == [(2020, 2), (None, 20)]

    def test_uncommitted_merge_is_ignored_until_retried(self, spark, tmp_path):
        self.merge(spark, self.open(spark, tmp_path), 0, 1)
        (tmp_path / "000001-000001" / "_SUCCESS").unlink()
        reopened_table = self.open(spark, tmp_path)
        assert collect_sorted_rows(reopened_table.read()) == [(2020, 1), (None, 10)]
        self.merge(spark, reopened_table, 1)
        assert collect_sorted_rows(reopened_table.read()) == [(2020, 2), (None, 20)]

    def test_compaction_preserves_counts_and_deletes_only_directories_from_current_instance(
        self, spark, tmp_path
    ):
        self.merge(spark, self.open(spark, tmp_path), 0)
        table = self.open(spark, tmp_path)
        self.merge(spark, table, *range(1, 13))
        assert collect_sorted_rows(table.read()) == [(2020, 13), (None, 130)]
        remaining_dirs = sorted(path.name for path in tmp_path.iterdir())
        assert remaining_dirs == [
            "000000-000000",
            "000000-000008",
            "000009-000011",
            "000012-000012",
        ]


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_temp_folder_uses_cluster_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.new_temp_folder(cluster_session, "x").startswith(
        "hdfs:///shared/natalens-x-"
    )


def test_local_session_without_checkpoint_dir_falls_back_to_temp_dir():
    local_session = make_fake_session("local[2]", {})
    checkpoint_dirs = [None]
    (
        local_session.sparkContext.setCheckpointDir,
        local_session.sparkContext.getCheckpointDir,
    ) = (checkpoint_dirs.append, lambda: checkpoint_dirs[-1])
    temp_dirs = [scratch.new_temp_folder(local_session, "x") for _ in range(2)]
    assert {str(Path(temp_dir).parent) for temp_dir in temp_dirs} == {
        checkpoint_dirs[1]
    }


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_temp_folder(make_fake_session(master, {}), "x")
