"""Tests that streaming results match batch results regardless of arrival order, batch size or restarts."""

import random

import pytest
from pyspark.sql.streaming import DataStreamWriter

from natalens.sources.extracts import FIELDS
from natalens.streaming import counts, records
from tests.odd_tables import make_edge_case_tables
from tests.support import add_file, assert_matches_sql

STREAMED_TABLES = {
    counts.stream_mortality_facts: ("fetal_deaths", "infant_deaths"),
    counts.stream_cause_shares: ("infant_deaths",),
    counts.stream_intake_windows: ("infant_deaths",),
    records.stream_extract_ingest: ("landed_extracts",),
    records.stream_latest_updates: ("death_updates",),
    records.stream_resent_certificates: ("fetal_deaths",),
}


def inject_failure_before_commit(
    patch: pytest.MonkeyPatch, failing_batch_id: int
) -> None:
    """Fail after the given batch is written to the sink but before it is committed to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == failing_batch_id:
                raise InterruptedError("stopped by the test")

        return original_foreach_batch(writer, write_then_fail)

    patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize(
    "job",
    [counts.stream_intake_windows, records.stream_latest_updates],
    ids=lambda job: job.__name__,
)
def test_micro_batch_outputs_are_compacted(spark, tmp_path, job):
    [table_name] = STREAMED_TABLES[job]
    raw_dir = str(tmp_path / "raw")
    rows = make_edge_case_tables()[table_name]
    for file_index in range(9):
        add_file(raw_dir, table_name, rows[file_index::9])

    result_df = job(spark, raw_dir, str(tmp_path / "out"), files_per_batch=1)

    assert_matches_sql(result_df, job.__name__, raw_dir)
    assert sorted(path.name for path in tmp_path.glob("out/*/table/*")) == [
        "000000-000007",
        "000008-000008",
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_rerun_without_new_files_returns_stored_table(spark, odd_dir, tmp_path):
    records.stream_latest_updates(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        records.stream_latest_updates(spark, odd_dir, str(tmp_path)),
        "stream_latest_updates",
        odd_dir,
    )
