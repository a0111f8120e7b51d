"""Joins that handle data skew, where one key accounts for a large share of the rows."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalens.operators.bloom import possible_matches
from natalens.sources.files import get_input_bytes
from natalens.sources.scratch import materialize

_HOT_KEY_SAMPLE_FRACTION = 0.02
_MAX_HOT_LOOKUP_BYTES = 10 * 2**20


def is_input_broadcastable(rows: DataFrame) -> bool:
    """Whether all that the frame reads fits under ``spark.sql.autoBroadcastJoinThreshold``.

    This bounds the frame itself as long as it only filters, labels or aggregates what it reads.
    """
    return (
        get_input_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame with large inputs, so that consumers do not rescan them and its actual size is known."""
    return rows if is_input_broadcastable(rows) else materialize(rows)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a DataFrame of any size to a lookup table that has one or a few rows per key.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. The lookup is broadcast if it is small enough;
    otherwise this falls back to ``skew_join``.
    """
    if is_input_broadcastable(lookup):
        return _join(rows, F.broadcast(lookup), keys, how, nulls_match)
    return skew_join(rows, lookup, keys, how, nulls_match)


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Perform a ``lookup_join`` of two large tables without shuffling a hot key to a single task.

    Rows with non-hot keys use a shuffle join. Rows with hot keys, including null, use a broadcast join against
    the matching subset of the lookup; if that subset is also too large, Spark's own skew handling applies.
    Both branches read the lookup, so it is materialized first if computing it requires a shuffle.
    """
    hot_keys = _find_hot_keys(rows, keys)
    if hot_keys.isEmpty():
        return _join(rows, lookup, keys, how, nulls_match)

    def filter_by_keys(df: DataFrame, hot: bool) -> DataFrame:
        return _join(
            df,
            F.broadcast(hot_keys),
            keys,
            "left_semi" if hot else "left_anti",
            nulls_match=True,
        )

    lookup = materialize(lookup) if _has_shuffle(lookup) else lookup
    hot_lookup = materialize(filter_by_keys(lookup, hot=True))
    if get_input_bytes(hot_lookup) <= _MAX_HOT_LOOKUP_BYTES:
        hot_lookup = F.broadcast(hot_lookup)
    shuffle_joined = _join(
        filter_by_keys(rows, hot=False), lookup, keys, how, nulls_match
    )
    return shuffle_joined.unionByName(
        _join(filter_by_keys(rows, hot=True), hot_lookup, keys, how, nulls_match)
    )


def sparse_semi_join(
    rows: DataFrame, targets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key appears in ``targets``, optimized for a low match rate. Null keys never match.

    The keys are broadcast if small enough. Otherwise a Bloom filter of them is broadcast, so that little more than
    the result is shuffled. If they exceed the filter's capacity, this falls back to ``skew_join``.
    """
    lookup = materialize(targets.select(*keys).dropna().distinct())
    candidates = (
        rows if is_input_broadcastable(lookup) else possible_matches(rows, lookup, keys)
    )
    return lookup_join(
        rows if candidates is rows else materialize(candidates),
        lookup,
        keys,
        "left_semi",
    )


def prefilter_by_keys(
    rows: DataFrame, targets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose key is not in ``targets`` ahead of a shuffle. Small tables are returned unchanged."""
    return (
        rows if is_input_broadcastable(rows) else possible_matches(rows, targets, keys)
    )


def range_join(
    codes: DataFrame, ranges: DataFrame, code_col: str, how: str = "inner"
) -> DataFrame:
    """Join each code to every inclusive range ``catinic`` to ``catfim`` that contains it.

    Ranges are binned by each initial character they span, which allows a hash join instead of a nested loop join.
    Pass distinct codes, not certificates.
    """
    in_range = (F.ascii(code_col) == F.col("initial")) & F.col(code_col).between(
        F.col("catinic"), F.col("catfim")
    )
    return codes.join(explode_ranges_by_initial(ranges), in_range, how).drop("initial")


def explode_ranges_by_initial(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per ``initial`` (the code point of a first character) that it spans."""
    return ranges.withColumn(
        "initial", F.explode(F.sequence(F.ascii("catinic"), F.ascii("catfim")))
    )


def _has_shuffle(rows: DataFrame) -> bool:
    return bool(
        re.search(
            r"\b(Aggregate|Join|Window) ",
            rows._jdf.queryExecution().optimizedPlan().toString(),
        )
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that would fill over a quarter of a shuffle partition (fewer than four keys per partition).

    Frequencies are estimated from a sample, which affects only the join strategy and never the join result.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = rows.select(*keys).sample(
        withReplacement=False, fraction=_HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    key_counts = sample.groupBy(*keys).count()
    sample_size = key_counts.agg(F.sum("count")).scalar()
    return materialize(
        key_counts.filter(F.col("count") * 4 * num_partitions > sample_size).drop(
            "count"
        )
    )


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    if not nulls_match:
        return left.join(right, list(keys), how)
    key_aliases = {key: f"_{key}" for key in keys}
    condition = reduce(
        and_, (F.equal_null(key, alias) for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
