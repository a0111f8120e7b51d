"""Exploratory statistics on the certificates, built from mergeable sketches and samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalens.domain import CAUSE_KEYS
from natalens.functions.fields import icd_category, parse_weight, extract_year_digits
from natalens.functions.ratios import percent
from natalens.operators.quality import with_year_and_state
from natalens.sources.scratch import materialize

_QUANTILE_ACCURACY = 1_000
_SKETCH_BITS = 14
_COUNTED_FIELDS = {
    "certificates": "numerodo",
    "municipalities": "codmunres",
    "causes": "causabas",
}


def weight_quantiles(certificates: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 of known weights per system, year and state, with a rank error of at most 0.1%."""
    keys = ["sistema", "ano", "state_code"]
    known_weights = (
        with_year_and_state(certificates)
        .withColumn("grams", parse_weight("peso"))
        .dropna(subset="grams")
    )
    quantiles = known_weights.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.percentile_approx("grams", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY).alias("q"),
    )
    return quantiles.selectExpr(*keys, "n", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90")


def distinct_coverage(certificates: DataFrame) -> DataFrame:
    """Estimate distinct certificate, municipality and cause counts per system and year, with a standard error of 0.8%.

    The period 'all' merges the yearly HyperLogLog sketches instead of rescanning the rows.
    """
    # Hash the values first, because the sketch ignores empty strings.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(field), F.xxhash64(field)), _SKETCH_BITS
        ).alias(name)
        for name, field in _COUNTED_FIELDS.items()
    ]
    period = F.coalesce(extract_year_digits("dtobito"), F.lit("unknown")).alias(
        "period"
    )
    yearly = certificates.groupBy("sistema", period).agg(
        F.count("*").alias("n_rows"), *sketches
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _COUNTED_FIELDS
    ]
    periods = yearly.withColumn("period", F.explode(F.array("period", F.lit("all"))))
    return periods.groupBy("sistema", "period").agg(
        F.sum("n_rows").alias("n_rows"), *estimates
    )


def frequent_place_causes(certificates: DataFrame, min_share: float) -> DataFrame:
    """Return the (municipality, cause category) pairs that account for at least ``min_share`` of the certificates.

    The code lists bound the number of pairs, so partial aggregation shuffles no more than a sketch would, and is exact.
    """
    complete = certificates.dropna(subset=["codmunres", "causabas"])
    pairs = complete.groupBy("codmunres", icd_category("causabas").alias("causabas"))
    counts = materialize(pairs.agg(F.count("*").alias("obitos")))
    return counts.filter(
        F.try_divide("obitos", counts.agg(F.sum("obitos")).scalar()) >= min_share
    )


def is_sampled(fraction: float, seed: int) -> Column:
    """Return a predicate that selects a deterministic random sample from a Parquet table of certificates.

    The hash includes the file name and row index, so duplicate certificates are sampled independently, and neither
    partitioning nor task retries affect the result.
    """
    row_hash = F.xxhash64(
        F.lit(seed), "numerodo", "_metadata.file_name", "_metadata.row_index"
    )
    return F.pmod(row_hash, F.lit(2**40)) < fraction * 2**40


def sampled_shares(deaths: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Compute the yearly percentages of all fourteen main causes among sampled deaths. Only aggregates are shuffled."""
    sampled = deaths.select(
        "ano",
        F.when(is_sampled(fraction, seed), F.col("grupo_principais")).alias("cause"),
    )
    per_cause = [F.count_if(F.col("cause") == key).alias(key) for key in CAUSE_KEYS]
    yearly = sampled.groupBy("ano").agg(
        F.count("*").alias("n_total"), F.count("cause").alias("n_sampled"), *per_cause
    )
    cause_counts = yearly.unpivot(
        ["ano", "n_total", "n_sampled"], None, "grupo_principais", "obitos"
    )
    share = percent("obitos", "n_sampled").alias("porc_obitos")
    return cause_counts.select("ano", "grupo_principais", "n_total", "n_sampled", share)
