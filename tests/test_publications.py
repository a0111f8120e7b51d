"""Tests for atomically replacing fact files, fact tables and exports through a version pointer."""

from pathlib import Path

import pytest

from natalens.plans import downloads, preparation
from natalens.sources import publications
from tests.support import get_file_mtimes


class SimulatedFailure(Exception):
    pass


def inject_partial_write_failure(monkeypatch, module, writer_name: str) -> None:
    """Patch a writer to write a single row and then raise SimulatedFailure."""
    original_write = getattr(module, writer_name)

    def write_then_fail(df, *args, **kwargs):
        original_write(df.limit(1), *args, **kwargs)
        raise SimulatedFailure

    monkeypatch.setattr(module, writer_name, write_then_fail)


def get_published_file_mtimes(spark, dataset_dir: Path) -> dict[str, int]:
    return get_file_mtimes(Path(publications.current(spark, str(dataset_dir))))


@pytest.mark.parametrize(
    ("export", "dataset"),
    [
        (downloads.export_national_files, "national_extracts"),
        (downloads.export_state_files, "state_extracts"),
        (downloads.export_municipal_files, "municipal_extracts"),
    ],
)
def test_extracts_are_replaced_atomically(
    spark, odd_dir, empty_dir, tmp_path, monkeypatch, export, dataset
):
    manifest_df = export(spark, odd_dir, str(tmp_path), publish=True)
    mtimes_before = get_published_file_mtimes(spark, tmp_path / dataset)
    assert len(mtimes_before) == manifest_df.count() > 0

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        inject_partial_write_failure(patch, downloads, "write_csv")
        export(spark, odd_dir, str(tmp_path))
    assert get_published_file_mtimes(spark, tmp_path / dataset) == mtimes_before

    export(spark, empty_dir, str(tmp_path))
    assert get_published_file_mtimes(spark, tmp_path / dataset) == {}


def test_publish_rejects_existing_unversioned_dataset(spark, odd_dir, tmp_path):
    preparation.build_fetal_facts(spark, odd_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError, match="written in place"):
        preparation.build_fetal_facts(spark, odd_dir, str(tmp_path), publish=True)
    assert get_file_mtimes(tmp_path) == mtimes_before
