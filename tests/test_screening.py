"""Tests for per-file header validation of tables and delivered extracts. All malformed data is synthetic."""

import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from natalens.plans import ingestion, links, preparation
from natalens.sources.headers import MissingColumnsError
from natalens.sources.registry import SCHEMAS, Registry
from natalens.streaming import counts
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    configured,
    collect_sorted_rows,
    write_registry,
)

COMMON_HEADER = "DTOBITO;codmunres;causabas;Peso;racacor"


def certificates(peso: str = "900") -> pa.Table:
    return make_arrow_table(
        SCHEMAS["fetal_deaths"],
        [{"numerodo": 1, "dtobito": "01012020", "peso": peso}] * 200,
    )


def write_registry_with_files(registry_dir: Path, **extra_files: pa.Table) -> str:
    raw_dir = write_registry(registry_dir, fetal_deaths=certificates().to_pylist())
    for name, table in extra_files.items():
        pq.write_table(
            table,
            registry_dir / "fetal_deaths.parquet" / f"{name.replace('_', ' ')}.parquet",
        )
    return raw_dir


@pytest.mark.parametrize(
    "job", [preparation.rebuild_all_outputs, counts.stream_mortality_facts]
)
def test_missing_required_column_raises_with_file_name(spark, tmp_path, job):
    raw_dir = write_registry_with_files(
        tmp_path / "raw",
        late_delivery=certificates().drop_columns("gestacao"),
        sound=certificates(),
    )
    with pytest.raises(
        MissingColumnsError,
        match=r"lacks the columns gestacao in \S+/late delivery.parquet$",
    ):
        job(spark, raw_dir, str(tmp_path / "out"))
    assert not list(tmp_path.glob("out/**/part-*"))


def test_column_validation_accepts_nulls_header_variants_and_unusual_values(
    spark, tmp_path
):
    renamed_table = (
        certificates()
        .drop_columns("gestacao")
        .append_column("GESTAÇÃO.", pa.array([-9] * 200))
    )
    raw_dir = write_registry_with_files(
        tmp_path, respelled=renamed_table, odd=certificates(peso="\U0010fffd")
    )
    gestation_counts_df = (
        Registry(spark, raw_dir).table("fetal_deaths").groupBy("gestacao").count()
    )
    assert collect_sorted_rows(gestation_counts_df) == [("-9", 200), (None, 400)]


def test_column_validation_reads_only_footers_of_valid_files(spark, tmp_path):
    raw_dir = write_registry_with_files(tmp_path, blanked=certificates())
    parquet_path = tmp_path / "fetal_deaths.parquet" / "blanked.parquet"
    file_bytes = parquet_path.read_bytes()
    footer = file_bytes[-pq.read_metadata(parquet_path).serialized_size - 8 :]
    parquet_path.write_bytes(footer.rjust(len(file_bytes), b"\xff"))
    assert "gestacao" in Registry(spark, raw_dir).table("fetal_deaths").columns


def test_optional_column_missing_from_one_file_fails_only_dependent_jobs(
    spark, tmp_path
):
    raw_dir = write_registry_with_files(
        tmp_path, older=certificates().drop_columns(["atestado", "received_at"])
    )
    assert preparation.classify_fetal_certificates(spark, raw_dir).count() == 400
    assert "received_at" not in Registry(spark, raw_dir).table("fetal_deaths").columns
    with pytest.raises(AnalysisException, match="atestado"):
        links.cause_co_mentions(spark, raw_dir)


def test_screening_validates_files_tracks_schema_drift_and_preserves_bytes(
    spark, tmp_path
):
    deliveries = {
        "SIM-DOINF/ano=2021/refused first.csv": b"peso\n1\n",
        "SIM-DOINF/ano=2021/a.csv": f'\ufeff{COMMON_HEADER};idade\r\n01012021;1;P02;900;4;203\r\n\r\n1;2\r\n;;;;;"'.encode(),
        "SIM-DOFET/ano=2020/other system.csv": f"{COMMON_HEADER};GESTAÇÃO\n01012020;1;P02;900;4;5".encode(),
        "SIM-DOINF/ano=2020/empty.csv": b"",
        "SIM-DOINF/ano=2019/b.csv": f"idade;{COMMON_HEADER};peso;idadeMae\n".encode()
        + b"\xe9",
    }
    for mtime, (name, content) in enumerate(deliveries.items(), start=1):
        path = tmp_path / "delivered" / f"sistema={name}"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (mtime, mtime))
    raw_dir = write_registry(tmp_path / "raw")
    screened_dir = str(tmp_path / "screened_files")

    results = ingestion.screen_extract_files(
        spark, raw_dir, str(tmp_path), str(tmp_path / "delivered")
    ).collect()

    stored_files = (
        spark.read.parquet(screened_dir)
        .selectExpr("*", "binary(content) AS bytes")
        .drop("content")
        .collect()
    )
    names_by_id = {file.file_id: file.file_name for file in stored_files}
    required_columns = "causabas,codmunres,dtobito,idade,peso,racacor"
    assert sorted(
        (
            names_by_id[row.file_id],
            *row[3:6],
            names_by_id.get(row.previous_file_id),
            *row[7:],
        )
        for row in results
    ) == [
        ("a.csv", "admitted", "", 1, None, None, None),
        ("b.csv", "admitted", "", 0, "a.csv", "idade_mae,peso_2", ""),
        ("empty.csv", "refused", required_columns, 0, "a.csv", "", required_columns),
        ("other system.csv", "refused", "semagestac", 1, None, None, None),
        (
            "refused first.csv",
            "refused",
            required_columns.replace("peso,", ""),
            1,
            None,
            None,
            None,
        ),
    ]
    assert {
        f"{file.sistema}/ano={file.ano}/{file.file_name}": file.bytes
        for file in stored_files
    } == deliveries
    assert sorted(
        file.file_name for file in stored_files if file.status == "admitted"
    ) == ["a.csv", "b.csv"]
    facts_df = ingestion.facts_from_extracts(spark, raw_dir, screened_dir=screened_dir)
    assert collect_sorted_rows(facts_df.select("ano", "tipo_do_obito", "obitos")) == [
        (2021, "Neonatais precoces", 1)
    ]


def test_screening_finds_last_accepted_file_across_ranges_of_rejected_files(
    spark, tmp_path
):
    landed_extracts = [
        {
            "file_id": 7 * n % 600,
            "sistema": "SIM-DOINF" if n % 3 else "other",
            "ano": 2020 - n % 5,
            "landed_at": datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=n // 50),
            "content": (
                f"{COMMON_HEADER};idade;extra{n % 4}"
                if n % 10 == 1 and not 100 < n < 450
                else "peso;obs"
            ),
        }
        for n in range(600)
    ]
    raw_dir = write_registry(tmp_path, landed_extracts=landed_extracts)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_matches_sql(
            ingestion.screen_extract_files(spark, raw_dir),
            "screen_extract_files",
            raw_dir,
        )


def test_ingestion_rejects_incomplete_screening_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingestion.ingest_death_extracts(
            spark, str(tmp_path), screened_dir=str(tmp_path)
        )
