"""Tests for incremental schema validation of new files. All certificates and corrupted files are synthetic."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from natalens.sources.headers import MissingColumnsError
from natalens.sources.layouts import SCHEMA_CACHE_SETTING
from natalens.sources.registry import SCHEMAS, Registry
from tests.support import make_arrow_table, collect_sorted_rows

VALID_TABLE = make_arrow_table(
    SCHEMAS["fetal_deaths"], [{"numerodo": 1, "gestacao": "5"}] * 3
)


def write_raw_file(raw_dir: Path, name: str, table: pa.Table = VALID_TABLE) -> Path:
    path = raw_dir / "fetal_deaths.parquet" / f"{name}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)
    return path


def corrupt_preserving_metadata(*paths: Path) -> None:
    """Corrupt files while preserving size and mtime, so the corruption is only detectable by reading them."""
    for path in paths:
        original_stat = path.stat()
        path.write_bytes(b"\xff" * original_stat.st_size)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def columns(spark, raw_dir: Path) -> list[str]:
    return (
        Registry(spark, str(raw_dir), extra_columns=True).table("fetal_deaths").columns
    )


@pytest.fixture
def checked(spark, tmp_path) -> list[Path]:
    source_files = [
        write_raw_file(tmp_path, "january"),
        write_raw_file(tmp_path, "february"),
    ]
    assert columns(spark, tmp_path) == VALID_TABLE.column_names
    return source_files


def test_reads_footers_of_new_files_only(spark, tmp_path, checked):
    corrupt_preserving_metadata(*checked)
    march_file = write_raw_file(
        tmp_path,
        "march [2] {final} 100%",
        VALID_TABLE.append_column("Note", [["x"] * 3]),
    )
    assert columns(spark, tmp_path) == [*VALID_TABLE.column_names, "note"]
    corrupt_preserving_metadata(march_file)
    write_raw_file(tmp_path, "april", VALID_TABLE.drop_columns("gestacao"))
    with pytest.raises(MissingColumnsError, match=r"gestacao in \S+/april.parquet$"):
        columns(spark, tmp_path)


def test_rejected_file_is_accepted_after_correction(spark, tmp_path, checked):
    corrupt_preserving_metadata(*checked)
    write_raw_file(tmp_path, "march")
    write_raw_file(tmp_path, "april", VALID_TABLE.drop_columns("peso"))
    with pytest.raises(MissingColumnsError, match=r"peso in \S+/april.parquet$"):
        columns(spark, tmp_path)
    write_raw_file(tmp_path, "april")
    assert columns(spark, tmp_path) == VALID_TABLE.column_names


def test_overwritten_file_is_revalidated(spark, tmp_path, checked):
    write_raw_file(tmp_path, "january", VALID_TABLE.drop_columns("racacor"))
    with pytest.raises(MissingColumnsError, match=r"racacor in \S+/january.parquet$"):
        columns(spark, tmp_path)


def test_optional_column_is_restored_when_file_missing_it_is_deleted(
    spark, tmp_path, checked
):
    older_file = write_raw_file(tmp_path, "older", VALID_TABLE.drop_columns("atestado"))
    assert "atestado" not in columns(spark, tmp_path)
    older_file.unlink()
    write_raw_file(
        tmp_path, "no rows", VALID_TABLE.drop_columns("gestacao").slice(0, 0)
    )
    assert columns(spark, tmp_path) == VALID_TABLE.column_names


def test_column_names_are_normalized_across_batches(spark, tmp_path, checked):
    for index, header in enumerate(["GESTACAO", "Gestação"]):
        write_raw_file(
            tmp_path,
            f"respelled {index}",
            VALID_TABLE.rename_columns({"gestacao": header}),
        )
        band_counts_df = (
            Registry(spark, str(tmp_path))
            .table("fetal_deaths")
            .groupBy("gestacao")
            .count()
        )
        assert collect_sorted_rows(band_counts_df) == [("5", 9 + 3 * index)]


def test_partition_column_type_is_widened_for_new_values(spark, tmp_path):
    write_raw_file(tmp_path, "lote=1/a")
    write_raw_file(tmp_path, "lote=2/a")
    assert columns(spark, tmp_path)[-1] == "lote"
    write_raw_file(tmp_path, "lote=extra/a")
    partition_values_df = (
        Registry(spark, str(tmp_path), extra_columns=True)
        .table("fetal_deaths")
        .select("lote")
        .distinct()
    )
    assert collect_sorted_rows(partition_values_df) == [("1",), ("2",), ("extra",)]


def test_persisted_schema_cache_avoids_rereading_footers_across_sessions(
    spark, tmp_path
):
    def create_session():
        session = spark.newSession()
        session.conf.set(SCHEMA_CACHE_SETTING, str(tmp_path / "ledger"))
        return session

    source_files = [
        write_raw_file(tmp_path, "january", VALID_TABLE.drop_columns("atestado")),
        write_raw_file(tmp_path, "february"),
    ]
    initial_columns = columns(create_session(), tmp_path)
    corrupt_preserving_metadata(*source_files)
    write_raw_file(tmp_path, "march")
    assert (
        columns(create_session(), tmp_path)
        == columns(create_session(), tmp_path)
        == initial_columns
    )
    assert "atestado" not in initial_columns
    assert len(list(tmp_path.glob("ledger/fetal_deaths/batch=*"))) == 2
