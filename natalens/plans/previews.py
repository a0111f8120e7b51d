"""Approximate profiling jobs for exploring the certificates before building any tables."""

from pyspark.sql import DataFrame, SparkSession

from natalens.domain import INFANT_SYSTEM
from natalens.operators import estimates
from natalens.plans.mart import Mart


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weight percentiles per system, year and state, for finer detail than the four weight bands give."""
    return estimates.weight_quantiles(Mart(spark, data_dir).certificates())


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of certificates, municipalities and cause codes per system, by year and overall."""
    return estimates.distinct_coverage(Mart(spark, data_dir).certificates())


def approx_frequent_place_causes(
    spark: SparkSession, data_dir: str, min_share: float = 0.0002
) -> DataFrame:
    """Find frequent (municipality, cause category) pairs, based on their share of the national count."""
    return estimates.frequent_place_causes(
        Mart(spark, data_dir).certificates(), min_share
    )


def sampled_cause_shares(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the yearly cause shares of infant deaths from a reproducible random sample of the certificates."""
    return estimates.sampled_shares(
        Mart(spark, data_dir).deaths(INFANT_SYSTEM), fraction, seed
    )
