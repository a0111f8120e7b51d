"""Tests for ingesting source files and saved responses. All malformed inputs are synthetic."""

from pyspark.sql import functions as F

from natalens.plans import ingestion, reports
from natalens.sources import extracts
from natalens.sources.delimited import read_csv
from natalens.sources.registry import SCHEMAS
from tests.support import (
    configured,
    get_file_mtimes,
    make_df,
    collect_sorted_rows,
    write_registry,
)


def make_source_file_record(
    file_id: int, year: int, content: str, system: str = "SIM-DOFET"
) -> dict:
    return {"file_id": file_id, "sistema": system, "ano": year, "content": content}


def test_maps_fields_by_header_and_quarantines_malformed_lines(spark, tmp_path):
    content = '\ufeff Peso ;"obs";NUMERODO;PESO\r\n 500 ;"a;""b""";"1";9\r\n\r\n"";x;2;9\r\n1;2\r\n1;2;3;"4\r\n'
    raw_dir = write_registry(
        tmp_path / "raw", landed_extracts=[make_source_file_record(7, 2020, content)]
    )

    accepted_df = ingestion.ingest_death_extracts(spark, raw_dir, str(tmp_path))

    assert collect_sorted_rows(
        accepted_df.select("line_no", "numerodo", "peso", "idade")
    ) == [
        (2, "1", " 500 ", None),
        (4, "2", None, None),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "rejected_lines")).drop("sistema", "ano")
    ) == [
        (7, 5, "wrong_field_count", "1;2"),
        (7, 6, "unclosed_quote", '1;2;3;"4'),
    ]


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    content = 'causabas;peso\n"' + 'a;""' * 100_000 + '";1'
    raw_dir = write_registry(
        tmp_path / "raw", landed_extracts=[make_source_file_record(1, 2020, content)]
    )
    assert collect_sorted_rows(
        ingestion.ingest_death_extracts(spark, raw_dir).select("causabas", "peso")
    ) == [('a;"' * 100_000, "1")]


def test_rerun_overwrites_only_requested_year_partitions(spark, tmp_path):
    initial_files = [
        make_source_file_record(1, 2019, "numerodo\n1"),
        make_source_file_record(2, 2020, "numerodo\n2\nbad;line"),
        make_source_file_record(3, 2021, "numerodo\n3", "SIM-DOINF"),
        make_source_file_record(4, 2022, "numerodo\n4", "SIM-DOINF"),
    ]
    output_dir = str(tmp_path / "out")
    ingestion.ingest_death_extracts(
        spark,
        write_registry(tmp_path / "first", landed_extracts=initial_files),
        output_dir,
    )
    mtimes_before = get_file_mtimes(
        tmp_path / "out" / "extracts" / "sistema=SIM-DOFET" / "ano=2019"
    )

    rerun_raw_dir = write_registry(
        tmp_path / "second",
        landed_extracts=[make_source_file_record(5, 2020, "numerodo\n5")],
    )
    ingestion.ingest_death_extracts(
        spark, rerun_raw_dir, output_dir, first_year=2020, last_year=2021
    )

    assert collect_sorted_rows(
        ingestion.read_extracts(spark, output_dir, 2012, 2023).select("numerodo")
    ) == [("1",), ("4",), ("5",)]
    assert collect_sorted_rows(
        ingestion.read_extracts(spark, output_dir, 2020, 2022, "SIM-DOFET").select(
            "numerodo"
        )
    ) == [("5",)]
    assert spark.read.parquet(f"{output_dir}/rejected_lines").isEmpty()
    assert (
        mtimes_before
        and get_file_mtimes(
            tmp_path / "out" / "extracts" / "sistema=SIM-DOFET" / "ano=2019"
        )
        == mtimes_before
    )


def test_unusable_responses_are_reported(spark, tmp_path):
    columns = '"columns": [{}, {}, {}, {}, {}]'
    valid_body = f'{{{columns}, "rows": [[12, "S\\u00e3o", null], ["12", "São"]]}}'
    bodies = [valid_body, valid_body[:-3], '{"error": "timeout"}', None]
    responses = [
        {"response_id": response_id, "body": body}
        for response_id, body in enumerate(bodies)
    ]
    raw_dir = write_registry(tmp_path / "raw", place_responses=responses)

    municipalities_df = ingestion.municipalities_from_responses(
        spark, raw_dir, str(tmp_path)
    )

    assert collect_sorted_rows(municipalities_df) == [("12", "São", None, None)]
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "unusable_responses"))
    ) == [
        ("1", "malformed"),
        ("2", "no_result_set"),
        ("3", "no_body"),
    ]


def test_extracts_cells_only_when_body_is_single_json_object(spark, tmp_path):
    valid_body = '{"columns": [{"name": "a"}, {"name": "b"}], "rows": [[1], [null, " x", "beyond"]]}'
    suffixes = [
        " \n",
        ', "x": 1',
        ", {}",
        "]}",
        ', {"seal": "0"}]}',
        ', "complete": true}',
        " x",
    ]
    responses = [
        {"response_id": response_id, "body": valid_body + suffix}
        for response_id, suffix in enumerate(suffixes)
    ]
    assert collect_sorted_rows(
        ingestion.result_set_cells(
            spark, write_registry(tmp_path, place_responses=responses)
        )
    ) == [
        (0, 1, 1, "a", "1"),
        (0, 1, 2, "b", None),
        (0, 2, 1, "a", None),
        (0, 2, 2, "b", " x"),
    ]


def test_large_file_is_parsed_across_multiple_partitions(spark):
    landed_df = make_df(
        spark,
        SCHEMAS["landed_extracts"],
        [make_source_file_record(1, 2020, "numerodo" + "\n7" * 5_000)],
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_counts = (
            extracts.parse_lines(landed_df, lines_per_task=100)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert len(partition_counts) > 4
    assert sum(line_count for _, line_count in partition_counts) == 5_000


def test_builds_report_from_yearly_files_and_saved_municipalities_without_births(
    spark, tmp_path
):
    lines = [
        "\ufeffPeso;DTOBITO;CODMUNRES;numerodo",
        *(f"900;01012020;12;{n}" for n in range(2, 3_002)),
        "",
        "bad",
    ]
    for year, content in {
        2020: "\r\n".join(lines),
        2021: "dtobito;peso\n01012021;600",
        2030: "peso\n700",
    }.items():
        partition_dir = tmp_path / "delivered" / "sistema=SIM-DOFET" / f"ano={year}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "deaths.csv").write_bytes(content.encode())
    body = '{"columns": [{}, {}, {}, {}, {}], "rows": [[12, "Vila", "ST", "Sul", 5]]}'
    raw_dir = write_registry(
        tmp_path / "raw", place_responses=[{"response_id": 1, "body": body}]
    )
    output_dir = tmp_path / "out"
    ingestion.municipalities_from_responses(spark, raw_dir, str(output_dir))

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        source_dirs = {
            "files_dir": str(tmp_path / "delivered"),
            "places_dir": str(output_dir / "municipalities"),
        }
        facts_df = ingestion.facts_from_extracts(
            spark, raw_dir, str(output_dir), **source_dirs
        )

    assert collect_sorted_rows(facts_df.select("ano", "municipio", "obitos")) == [
        (2020, "Vila", 3_000),
        (2021, None, 1),
    ]
    assert (
        ingestion.read_extracts(spark, str(output_dir), 2020, 2020)
        .filter("line_no = numerodo")
        .count()
        == 3_000
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir / "rejected_lines")).select("line_no", "line")
    ) == [(3_003, "bad")]
    report_df = reports.icd_report_national(
        spark, raw_dir, 2020, facts_dir=str(output_dir / "extract_facts")
    )
    assert report_df.filter("depth = 0").first().obitos == 3_000
