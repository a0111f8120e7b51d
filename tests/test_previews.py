"""Tests comparing sketch- and sample-based estimates with exact results."""

import math
import re
from bisect import bisect_left, bisect_right

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from natalens import expected_sql
from natalens.domain import CAUSE_KEYS
from natalens.operators.estimates import is_sampled
from natalens.plans import previews
from tests.support import configured, plan_of, run_duckdb_query, collect_sorted_rows

CERTIFICATES_SQL = f"({expected_sql.load_statement('certificates')})"
YEAR_SQL = expected_sql.load_statement("year_of_death")
GRAMS_SQL = expected_sql.load_statement("grams")


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_weight_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    sql = f"""SELECT sistema, {YEAR_SQL}, left(codmunres, 2), list_sort(list({GRAMS_SQL})) FROM {CERTIFICATES_SQL}
        WHERE {GRAMS_SQL} > 0 AND {GRAMS_SQL} < 9999 GROUP BY ALL"""
    weights_by_group = {
        row[:3]: row[3] for row in collect_sorted_rows(run_duckdb_query(folder, sql))
    }
    estimates = collect_sorted_rows(previews.approx_weight_quantiles(spark, folder))
    assert [row[:4] for row in estimates] == [
        (*group, len(weights)) for group, weights in weights_by_group.items()
    ]
    for *group, n, p10, p50, p90 in estimates:
        weights = weights_by_group[tuple(group)]
        for quantile, estimate in ((0.1, p10), (0.5, p50), (0.9, p90)):
            min_rank = bisect_left(weights, estimate) + 1
            max_rank = bisect_right(weights, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.001 * n + 1) <= quantile * n <= max_rank + (0.001 * n + 1)
            )


def test_distinct_counts_are_within_three_percent(spark, folder):
    sql = f"""SELECT sistema, period, count(*), count(DISTINCT numerodo), count(DISTINCT codmunres),
            count(DISTINCT causabas)
        FROM (SELECT *, unnest(['all', if({YEAR_SQL} IS NULL, 'unknown', right(dtobito, 4))]) AS period FROM {CERTIFICATES_SQL})
        GROUP BY ALL"""
    estimates = collect_sorted_rows(previews.approx_distinct_coverage(spark, folder))
    for estimate, exact in zip(
        estimates, collect_sorted_rows(run_duckdb_query(folder, sql)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.03)


def test_sample_is_partition_independent_and_includes_duplicates_proportionally(
    spark, tmp_path
):
    certificate_ids = pa.table({"numerodo": [i if i % 3 else 0 for i in range(30_000)]})
    pq.write_table(certificate_ids, tmp_path / "rows.parquet", row_group_size=1_000)

    def collect_sample(seed: int) -> list[tuple]:
        return collect_sorted_rows(
            spark.read.parquet(str(tmp_path)).filter(is_sampled(0.1, seed))
        )

    sampled_rows = collect_sample(1)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        assert sampled_rows == collect_sample(1) != collect_sample(2)
    assert sampled_rows.count((0,)) == pytest.approx(1_000, abs=90)
    assert len(sampled_rows) == pytest.approx(3_000, abs=150)


def test_sampled_cause_shares_uses_single_shuffle(spark, odd_dir):
    plan = plan_of(previews.sampled_cause_shares(spark, odd_dir))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["ano"]
