"""Probabilistic record linkage of infant deaths to births, following Fellegi and Sunter (1969).

The m-probabilities (field agreement in true matches) are estimated from deaths that have a birth number, and the
u-probabilities (agreement by chance) from value frequencies. A pair's match weight depends only on which fields
agree and which are missing, so candidate pairs are never generated. Instead, births are counted per match key
(a set of fields and their values) and deaths are joined to these counts. This yields each death's best match and,
by inclusion-exclusion, the summed likelihood ratio of all candidates.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalens.functions.fields import (
    parse_weight,
    parse_date_lenient,
    parse_bounded_int,
)
from natalens.operators.joins import materialize_if_large, lookup_join, sparse_semi_join
from natalens.sources.registry import union_by_name
from natalens.sources.scratch import materialize
from natalens.sources.tables import local_frame

FIELDS = ("born_on", "municipality", "grams", "mother_age", "weeks", "race", "sex")

# Field sets are encoded as bitmasks with one bit per field.
_FIELD_SETS = range(1, 2 ** len(FIELDS))
_PRESENT_MASK_SQL = " + ".join(
    f"if({field} IS NULL, 0, {1 << bit})" for bit, field in enumerate(FIELDS)
)
_EM_ITERATIONS = 50


@dataclass(frozen=True)
class MatchModel:
    """Per-field agreement rates of true (m) and random (u) pairs where both values are present, and the birth count."""

    true_agreement: Mapping[str, float]
    chance_agreement: Mapping[str, float]
    births: int

    def weights(self, field: str) -> tuple[float, float]:
        """Return the agreement and disagreement weights in bits; both are zero if m does not exceed u."""
        m_prob = self.true_agreement[field]
        u_prob = min(self.chance_agreement[field], m_prob)
        return math.log2(m_prob / u_prob), math.log2((1 - m_prob) / (1 - u_prob))

    def pair_weight(self, agreed_mask: int, compared_mask: int) -> float:
        """Return a pair's match weight, given the fields that agree and the fields present in both records."""
        return sum(
            self.weights(field)[field not in _field_names(agreed_mask)]
            for field in _field_names(compared_mask)
        )

    def match_keys(self, min_probability: float) -> list[int]:
        """Return field sets whose agreement reaches ``min_probability``, given a 50% prior that the birth is recorded.

        Sets that omit at most one field are always included, even if no match weight could reach the threshold.
        """
        min_weight = math.log2(
            max(self.births, 1) * min_probability / (1 - min_probability)
        )
        return [
            key
            for key in _FIELD_SETS
            if self.pair_weight(key, key) >= min_weight
            or key.bit_count() >= len(FIELDS) - 1
        ]


def standardize_births(births: DataFrame) -> DataFrame:
    """Return one row per combination of ``FIELDS``, with its birth count (``holders``) and, if unique, ``numerodn``."""
    profiles = (
        births.select("numerodn", *_standardize_fields("res_codigo_adotado"))
        .distinct()
        .groupBy(*FIELDS)
    )
    return profiles.agg(
        F.count("*").alias("holders"),
        F.expr("if(count(*) = 1, min(numerodn), NULL) AS numerodn"),
    )


def standardize_deaths(infant_deaths: DataFrame) -> DataFrame:
    """Return the distinct death certificate versions with standardized ``FIELDS``."""
    return infant_deaths.select(
        "numerodo", "numerodn", *_standardize_fields("codmunres")
    ).distinct()


def fit(deaths: DataFrame, births: DataFrame) -> MatchModel:
    """Fit the model on standardized deaths and births. Counts are smoothed so that no probability is 0 or 1."""
    labelled = deaths.dropna(subset="numerodn")
    by_number = sparse_semi_join(births, labelled, ["numerodn"]).groupBy("numerodn")
    lookup = by_number.agg(
        F.count("*").alias("profiles"),
        *(F.min(field).alias(f"birth_{field}") for field in FIELDS),
    )
    true_pairs = lookup_join(
        labelled,
        materialize_if_large(lookup.filter("profiles = 1")),
        ["numerodn"],
        "inner",
    )
    counts = true_pairs.selectExpr(
        *(f"count({field} = birth_{field}) AS compared_{field}" for field in FIELDS),
        *(f"count_if({field} = birth_{field}) AS agreed_{field}" for field in FIELDS),
    ).first()
    return MatchModel(
        true_agreement={
            f: (counts[f"agreed_{f}"] + 0.9) / (counts[f"compared_{f}"] + 1)
            for f in FIELDS
        },
        chance_agreement=dict.fromkeys(FIELDS, 0.5) | _chance_agreement(deaths, births),
        births=births.agg(F.sum("holders")).first()[0] or 0,
    )


def link(
    deaths: DataFrame,
    births: DataFrame,
    model: MatchModel,
    min_probability: float = 0.9,
) -> DataFrame:
    """Return the most likely birth, its match weight and the ``link`` status for each death certificate number.

    The status is 'probable', 'possible' (needs manual review), 'ambiguous' (several births tie) or 'none'.
    ``probability`` is the posterior of the best candidate, accounting for all other candidates and for the birth
    not being recorded at all. If a certificate has several versions, the best-matching one is used. Birth numbers
    on the death certificates are ignored.
    """
    if not 0 < min_probability < 1:
        raise ValueError("min_probability must lie between 0 and 1")
    versions = _with_profile(deaths.select("numerodo", *FIELDS))
    profiles = materialize_if_large(versions.drop("numerodo").distinct())
    scores = materialize(
        _score_candidates(
            profiles, _with_profile(births), model, model.match_keys(min_probability)
        )
    )
    best_match = F.max(F.struct("match_weight", "birth_numerodn", "evidence")).alias(
        "verdict"
    )
    per_death = (
        lookup_join(versions, scores, ["profile"]).groupBy("numerodo").agg(best_match)
    )
    best_matches = materialize(per_death.select("numerodo", "verdict.*"))

    match_rate = _estimate_match_rate(best_matches)
    normalizer = model.births * (F.col("evidence") + (1 - match_rate) / match_rate)
    link_status = (
        F.when(F.isnull("probability"), "none")
        .when(F.isnull("birth_numerodn"), "ambiguous")
        .when(F.col("probability") >= min_probability, "probable")
        .otherwise("possible")
    )
    scored = best_matches.withColumn(
        "probability", F.try_divide(F.expr("pow(2, match_weight)"), normalizer)
    )
    return scored.select(
        "numerodo",
        "birth_numerodn",
        "match_weight",
        "probability",
        link_status.alias("link"),
    )


def _score_candidates(
    deaths: DataFrame, births: DataFrame, model: MatchModel, keys: Sequence[int]
) -> DataFrame:
    """Return the top match weight, its birth if unique, and the total candidate ``evidence`` per death ``profile``.

    The minimal match keys serve as blocking keys. A record is expanded to a longer key only if every blocking key
    within it has a match on the other side, which rules out most births. Unmatched keys are dropped before any shuffle.
    """
    blocking_keys = [
        key
        for key in keys
        if not any(other != key and other & key == other for other in keys)
    ]
    key_hashes = F.posexplode(
        F.expr(f"array({', '.join(map(_key_hash_sql, blocking_keys))})")
    ).alias("bit", "key")

    def find_hits(records: DataFrame, other_keys: DataFrame) -> DataFrame:
        return materialize(
            sparse_semi_join(records.select("profile", key_hashes), other_keys, ["key"])
        )

    def expand_keys(records: DataFrame, hits: DataFrame) -> DataFrame:
        matched = hits.groupBy("profile").agg(
            F.expr("bit_or(shiftleft(1L, bit)) AS met")
        )
        required = {
            key: sum(
                1 << bit for bit, part in enumerate(blocking_keys) if part & key == part
            )
            for key in keys
        }
        entries = (
            f"{key}, if(met & {mask}L = {mask}L, {_key_hash_sql(key)}, NULL)"
            for key, mask in required.items()
        )
        keyed = records.join(matched, "profile").selectExpr(
            "*", f"explode(map({', '.join(entries)})) AS (agreed, key)"
        )
        return keyed.dropna(subset="key")

    birth_hits = find_hits(births, deaths.select(key_hashes))
    birth_counts = (
        expand_keys(births, birth_hits)
        .groupBy("key", F.col("present").alias("in_birth"))
        .agg(F.sum("holders").alias("holders"), _unique_birth_number("numerodn"))
    )
    candidates = expand_keys(deaths, find_hits(deaths, birth_hits)).join(
        birth_counts.hint("merge"), "key"
    )
    # Small enough to broadcast: at most 3 ** len(FIELDS) rows.
    patterns = F.broadcast(
        local_frame(deaths.sparkSession, *_pattern_table(model, keys))
    )
    scored = candidates.withColumn("compared", F.expr("present & in_birth")).join(
        patterns, ["agreed", "compared"]
    )
    per_weight = scored.groupBy("profile", "match_weight").agg(
        _unique_birth_number("birth_numerodn"),
        F.expr("sum(holders * increment) AS odds"),
    )
    return per_weight.groupBy("profile").agg(
        F.max("match_weight").alias("match_weight"),
        F.max_by("birth_numerodn", "match_weight").alias("birth_numerodn"),
        F.try_divide(F.sum("odds"), F.lit(model.births)).alias("evidence"),
    )


def _pattern_table(model: MatchModel, keys: Sequence[int]) -> tuple[list[tuple], str]:
    """Return the rows and schema of a lookup table with the match weight and ``increment`` per agreement pattern.

    A birth is counted under every key that is a subset of its agreeing fields. The increments of these keys add up
    to the birth's likelihood ratio, so summing count * increment gives the total ratio over all candidates.
    """
    rows = []
    for compared_mask in _FIELD_SETS:
        increments = {}
        for key in (key for key in sorted(keys) if key & compared_mask == key):
            weight = model.pair_weight(key, compared_mask)
            increments[key] = 2**weight - sum(
                value for subset, value in increments.items() if subset & key == subset
            )
            rows.append((key, compared_mask, round(weight, 12), increments[key]))
    return rows, "agreed int, compared int, match_weight double, increment double"


def _unique_birth_number(alias: str) -> Column:
    """Return the group's birth number if all rows share it, otherwise null."""
    is_unique = "count(numerodn) = count(*) AND min(numerodn) = max(numerodn)"
    return F.expr(f"if({is_unique}, min(numerodn), NULL) AS {alias}")


def _estimate_match_rate(best_matches: DataFrame) -> float:
    """Estimate the share of deaths with a recorded birth, using expectation maximisation on an evidence histogram.

    ``evidence`` is the likelihood ratio of a death's candidates when its birth is recorded versus when it is not.
    """
    binned_evidence = F.expr("coalesce(pow(2, round(log2(evidence), 1)), 0)")
    histogram = sorted(best_matches.groupBy(binned_evidence).count().collect())
    rate = 0.5
    for _ in range(_EM_ITERATIONS):
        expected_matches = sum(
            n * rate * evidence / (rate * evidence + 1 - rate)
            for evidence, n in histogram
        )
        rate = (expected_matches + 1) / (sum(n for _, n in histogram) + 2)
    return rate


def _chance_agreement(deaths: DataFrame, births: DataFrame) -> dict[str, float]:
    combined = union_by_name(
        [
            deaths.withColumn("is_death", F.lit(True)),
            births.withColumn("is_birth", F.lit(True)),
        ]
    )
    values = combined.unpivot(
        ["is_death", "is_birth"], list(FIELDS), "field", "value"
    ).dropna(subset="value")
    frequencies = values.groupBy("field", "value").agg(
        F.count("is_death").cast("double").alias("deaths"),
        F.count("is_birth").alias("births"),
    )
    u_prob = F.expr("(sum(deaths * births) + 1) / (sum(deaths) * sum(births) + 2)")
    return dict(frequencies.groupBy("field").agg(u_prob).collect())


def _standardize_fields(municipality_column: str) -> list[Column]:
    """Normalize formatting differences such as leading zeros and check digits, and map 'unknown' codes to null."""
    values = (
        F.unix_date(parse_date_lenient("dtnasc")),
        parse_bounded_int(F.substring(municipality_column, 1, 6), 100_000, 999_998),
        parse_weight("peso"),
        parse_bounded_int("idademae", 8, 70),
        parse_bounded_int("semagestac", 1, 50),
        parse_bounded_int("racacor", 1, 5),
        parse_bounded_int("sexo", 1, 2),
    )
    return [value.alias(field) for field, value in zip(FIELDS, values, strict=True)]


def _with_profile(df: DataFrame) -> DataFrame:
    """Add ``present``, a bitmask of the non-null fields, and ``profile``, a hash of that mask and the field values."""
    return df.withColumn("present", F.expr(_PRESENT_MASK_SQL)).withColumn(
        "profile", F.xxhash64("present", *FIELDS)
    )


def _key_hash_sql(key: int) -> str:
    """Return a SQL expression that hashes the key's fields, or yields null if any of them is missing."""
    return f"if(present & {key} = {key}, xxhash64({key}, {', '.join(_field_names(key))}), NULL)"


def _field_names(field_mask: int) -> list[str]:
    return [field for bit, field in enumerate(FIELDS) if field_mask >> bit & 1]
