"""Rules for classifying deaths by type, weight band, race and main cause."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from natalens import domain


def fetal_inclusion_criteria(
    gestation_band: Column, weeks: Column, grams: Column
) -> dict[str, Column]:
    """Return the three criteria that distinguish a fetal death from a miscarriage; any one is sufficient.

    Gestation band 1 is under 22 weeks; band 9 and week 99 mean unknown.
    """
    return {
        "by_band": gestation_band.isNotNull() & ~gestation_band.isin("1", "9"),
        "by_weeks": (weeks >= 22) & (weeks != 99),
        "by_weight": grams >= 500,
    }


def any_true(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true, treating null as false."""
    return F.coalesce(reduce(or_, conditions), F.lit(False))


def infant_death_type(coded_age: Column | str) -> Column:
    """Classify as early neonatal (< 7 days), late neonatal (< 28 days) or post-neonatal. Age code 2xx is xx days."""
    death_types = [domain.EARLY_NEONATAL, domain.LATE_NEONATAL, domain.POST_NEONATAL]
    return _bucketize(coded_age, 207, 228, death_types)


def weight_band(grams: Column | str) -> Column:
    """Bucket a weight at 1500, 2000 and 2500 g, with inclusive lower bounds."""
    known_band = _bucketize(grams, 1500, 2500, domain.KNOWN_WEIGHT_BANDS)
    return F.coalesce(known_band, F.lit(domain.UNKNOWN_WEIGHT_BAND))


def race_label(code: Column | str) -> Column:
    """Map a race code to its label. Null maps to the unknown label; an unrecognized code maps to null."""
    return _map_values(
        F.coalesce(code, F.lit(domain.UNKNOWN_CODES["racacor"])), domain.RACE_BY_CODE
    )


def main_cause(category: str) -> Column:
    """Map an ICD category, given as a column name or SQL expression, to its main-cause key.

    Ranges spanning several letters are checked per letter, so malformed codes such as 'AX1' do not match A00-B99.
    """
    when_clauses = " ".join(
        f"WHEN {category} BETWEEN '{max(first, letter + '00')}' AND '{min(last, letter + '99')}' "
        f"THEN '{domain.cause_key(first, last)}'"
        for first, last, _ in domain.MAIN_CAUSES
        for letter in map(chr, range(ord(first[0]), ord(last[0]) + 1))
    )
    return F.expr(f"CASE {when_clauses} ELSE '{domain.OTHER_CAUSES}' END")


def main_cause_label(key: Column | str) -> Column:
    return _map_values(key, domain.CAUSE_LABELS)


def collapse_unselected_cause(key: Column, selected: Sequence[str]) -> Column:
    """Keep selected cause keys and map the rest to ``OTHER_CAUSES``."""
    return F.when(key.isin(*selected), key).otherwise(domain.OTHER_CAUSES)


def within_levels(value: Column, levels: Sequence[str]) -> Column:
    """Return the value if it is in ``levels``, otherwise null."""
    return F.when(value.isin(*levels), value)


def level_rank(value: Column, levels: Sequence[str]) -> Column:
    """Return the 1-based position of the value in ``levels``, or null if it is not found."""
    return F.nullif(F.array_position(F.lit(list(levels)), value), F.lit(0)).cast("int")


def _bucketize(
    value: Column | str, first_split: int, last_split: int, labels: Sequence[str]
) -> Column:
    """Label equal-width buckets. Unlike a CASE chain, this evaluates the value once in a pushed-down filter."""
    bucket_index = F.width_bucket(
        value, F.lit(first_split), F.lit(last_split), len(labels) - 2
    )
    return F.get(F.lit(list(labels)), bucket_index.cast("int"))


def _map_values(key: Column | str, mapping: Mapping[str, str]) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )
