"""Tests for prefiltering the large side of a join with a Bloom filter."""

from functools import partial

import pytest

from natalens.operators import joins
from natalens.operators.bloom import possible_matches
from natalens.plans import links
from tests.support import (
    assert_matches_sql,
    configured,
    make_df,
    plan_of,
    collect_sorted_rows,
)

ROWS = 200_000


def collect_ids(df) -> set[int]:
    return {row_id for (row_id,) in collect_sorted_rows(df.select("id"))}


@pytest.mark.parametrize(
    ("most_blocks", "share_of_strangers"), [(1_000, 0.005), (50, 0.1)]
)
def test_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, most_blocks, share_of_strangers
):
    candidate_ids = collect_ids(
        possible_matches(
            spark.range(ROWS), spark.range(0, ROWS, 50), ["id"], most_blocks
        )
    )
    matching_ids = set(range(0, ROWS, 50))
    assert matching_ids <= candidate_ids
    assert len(candidate_ids - matching_ids) < share_of_strangers * ROWS


def test_broadcasts_filter_without_shuffling_probe_side(spark, nothing_is_small):
    df = spark.range(ROWS).selectExpr("id", "string(id) AS payload")
    plan = plan_of(joins.prefilter_by_keys(df, spark.range(0, ROWS, 50), ["id"]))
    probe_plan, _, build_plan = plan.partition("BroadcastExchange")
    assert "BroadcastHashJoin" in probe_plan and "Exchange" not in probe_plan
    assert "partial_bit_or" in build_plan


def test_skips_filter_for_too_many_keys_or_mismatched_key_types(spark):
    df = spark.range(ROWS)
    assert possible_matches(df, spark.range(1_000), ["id"], most_blocks=2) is df
    assert (
        possible_matches(df, spark.range(10).selectExpr("int(id) AS id"), ["id"]) is df
    )


def test_handles_composite_keys_with_nulls_duplicates_and_column_name_collisions(spark):
    keys_df = make_df(
        spark, "a string, b double", [("x", 0.0), ("x", 0.0), (None, 2.0), ("", None)]
    )
    expected = [("", None, 1), ("x", -0.0, 1), ("x", -0.0, 1), (None, 2.0, 1)]
    df = make_df(
        spark,
        "a string, b double, _bloom_block int",
        [*expected, ("x", 2.0, 1), ("y", 0.0, 1)],
    )
    assert collect_sorted_rows(possible_matches(df, keys_df, ["a", "b"])) == expected
    assert possible_matches(df, keys_df.limit(0), ["a", "b"]).isEmpty()
    assert possible_matches(df.limit(0), keys_df, ["a", "b"]).isEmpty()


@pytest.mark.parametrize(
    ("threshold", "most_blocks"), [("10m", 1_000), ("-1", 1_000), ("-1", 4), ("-1", 1)]
)
def test_semi_join_is_exact_with_broadcast_bloom_filter_or_no_prefilter(
    spark, monkeypatch, threshold, most_blocks
):
    monkeypatch.setattr(
        joins, "possible_matches", partial(possible_matches, most_blocks=most_blocks)
    )
    df = spark.range(20_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 2 THEN id END AS key"
    )
    keys_df = spark.range(0, 20_000, 40).selectExpr(
        "explode(array(id, id, NULL)) AS key"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        actual = collect_sorted_rows(
            joins.sparse_semi_join(df, keys_df, ["key"]).select("id")
        )
    assert actual == [
        (n,) for n in range(20_000) if n % 3 == 0 or (n % 3 == 2 and n % 40 == 0)
    ]


def test_prefiltering_births_does_not_change_links(spark, data_dir, nothing_is_small):
    assert_matches_sql(
        links.link_deaths_to_births(spark, data_dir), "link_deaths_to_births", data_dir
    )
