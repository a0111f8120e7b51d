"""Check the audit jobs that can be expressed in SQL against their reference queries."""

import pytest

from natalens.llm import queries
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "job",
    [
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.repeated_windows,
    ],
)
def test_job_matches_reference_sql_on_sample_documents(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), job.__name__, data_dir)
