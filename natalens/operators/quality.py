"""Data quality checks on raw certificates, and audits of how they are counted in the fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalens import domain
from natalens.functions.classifiers import any_true, fetal_inclusion_criteria
from natalens.functions.fields import (
    parse_date,
    parse_decimal,
    icd_category,
    state_code,
    parse_year,
)
from natalens.functions.ratios import percent
from natalens.operators.dimensions import join_first_matching_range
from natalens.operators.facts import classify_certificates, sum_deaths
from natalens.operators.joins import materialize_if_large, lookup_join

_REPORTED_FIELDS = ("causabas", "peso", "racacor", "semagestac")


def with_year_and_state(certificates: DataFrame) -> DataFrame:
    """Add the year of death and the two-digit state of residence, neither of which needs a dimension join."""
    return certificates.withColumns(
        {"ano": parse_year("dtobito"), "state_code": state_code("codmunres")}
    )


def with_failed_checks(
    certificates: DataFrame, births: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add ``failed``: the comma-separated fields that fail format or code list validation, or null if all pass."""
    places = births.selectExpr(
        "res_codigo_adotado AS codmunres", "true AS _known_place"
    ).distinct()
    causes = categories.selectExpr("cat AS _category", "true AS _known_cause")
    with_category = certificates.withColumn("_category", icd_category("causabas"))
    with_place_flag = lookup_join(
        with_category, materialize_if_large(places), ["codmunres"]
    )
    with_flags = lookup_join(with_place_flag, causes, ["_category"])
    failure_conditions = {
        "dtobito": F.isnull(parse_date("dtobito")),
        "codmunres": F.isnull("_known_place"),
        "causabas": F.isnull("_known_cause"),
        "peso": F.isnotnull("peso") & F.isnull(parse_decimal("peso")),
        "racacor": ~F.col("racacor").isin(*domain.RACE_BY_CODE),
        "idade": (F.col("sistema") == domain.INFANT_SYSTEM)
        & F.isnull(parse_decimal("idade")),
    }
    failed_fields = F.concat_ws(
        ",",
        *(F.when(condition, field) for field, condition in failure_conditions.items()),
    )
    return with_flags.select(
        *certificates.columns, F.nullif(failed_fields, F.lit("")).alias("failed")
    )


def completeness(certificates: DataFrame) -> DataFrame:
    """Count the values that are missing or coded as unknown per system, year, state and field."""
    field_counts = [
        F.struct(
            F.lit(field).alias("field"),
            F.expr(f"count_if(coalesce(trim({field}), '') = '')").alias("n_missing"),
            F.count_if(F.col(field) == domain.UNKNOWN_CODES.get(field)).alias(
                "n_unknown"
            ),
        )
        for field in _REPORTED_FIELDS
    ]
    keys = ["sistema", "ano", "state_code"]
    grouped = with_year_and_state(certificates).groupBy(*keys)
    counts = grouped.agg(
        F.count("*").alias("certificates"), F.array(*field_counts).alias("tallies")
    )
    complete_percent = percent(
        F.expr("certificates - n_missing - n_unknown"), "certificates"
    )
    return counts.select("*", F.inline("tallies")).select(
        *keys,
        "field",
        "certificates",
        "n_missing",
        "n_unknown",
        complete_percent.alias("complete_percent"),
    )


def count_inclusion_outcomes(fetal: DataFrame) -> DataFrame:
    """Count fetal certificates per year, state and outcome of the three inclusion criteria."""
    criteria = fetal_inclusion_criteria(
        F.col("gestacao"), parse_decimal("semagestac"), parse_decimal("peso")
    )
    outcomes = (
        with_year_and_state(fetal)
        .withColumns(criteria)
        .groupBy("ano", "state_code", *criteria)
    )
    return outcomes.agg(
        any_true(map(F.col, criteria)).alias("kept"), F.count("*").alias("certificates")
    )


def find_place_mismatches(deaths: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return the municipality codes of deaths that match zero or multiple dimension rows."""
    codes = _with_match_counts(sum_deaths(deaths, "codmunres"), municipalities)
    return codes.filter("matches != 1").selectExpr(
        "codmunres",
        "matches",
        "obitos",
        "if(matches = 0, 'unmatched', 'multiplied') AS problem",
        "obitos * greatest(matches - 1, 0) AS extra_obitos",
    )


def find_unlisted_causes(
    certificates: DataFrame,
    chapters: DataFrame,
    groups: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Return certificate categories missing from the ICD list, with their first matching chapter and group."""
    listed = categories.select(F.col("cat").alias("causabas"))
    unlisted = lookup_join(
        count_certificates_by_category(certificates), listed, ["causabas"], "left_anti"
    )
    return join_first_matching_range(
        unlisted,
        "causabas",
        chapter_ord=chapters.withColumn("value", F.col("ord")),
        group_ord=groups.withColumn("value", F.col("ord")),
    )


def count_certificates_by_category(certificates: DataFrame) -> DataFrame:
    grouped = certificates.dropna(subset="causabas").groupBy(
        icd_category("causabas").alias("causabas")
    )
    return grouped.agg(F.count("*").alias("certificates"))


def reconcile_counts(certificates: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Count certificates per system and year: received, kept, in the fact table, and visible in national reports."""
    counts_by_code = (
        classify_certificates(certificates)
        .groupBy("sistema", "ano", "codmunres")
        .agg(
            F.count("*").alias("received"),
            F.count_if("kept").alias("kept"),
            F.expr(
                "count_if(kept AND tipo_do_obito IS NOT NULL AND racacor IS NOT NULL) AS classified"
            ),
        )
    )
    return (
        _with_match_counts(counts_by_code, municipalities)
        .groupBy("sistema", "ano")
        .agg(
            F.sum("received").alias("received"),
            F.sum("kept").alias("kept"),
            F.expr("sum(kept * greatest(matches, 1)) AS in_facts"),
            F.expr("sum(classified * matches_in_a_region) AS selectable"),
        )
    )


def compute_duplicate_overcount(certificates: DataFrame) -> DataFrame:
    """Compare death counts per type and year before and after deduplicating to each certificate's latest version.

    Ties on ``received_at`` prefer a version that counts as a death, then year and type in descending order.
    """
    key_columns = ["sistema", "numerodo"]
    outcome_columns = ["kept", "ano", "tipo_do_obito"]
    versions = classify_certificates(certificates).groupBy(
        *key_columns, *outcome_columns
    )
    versions = versions.agg(
        F.count("*").alias("copies"), F.max("received_at").alias("received_at")
    )
    dedup_window = Window.partitionBy(*key_columns).orderBy(
        *map(F.desc, ["received_at", *outcome_columns])
    )
    ranked = versions.withColumn(
        "is_last", F.row_number().over(dedup_window) == 1
    ).filter("kept")
    counts = ranked.groupBy("tipo_do_obito", "ano").agg(
        F.sum("copies").alias("obitos"), F.count_if("is_last").alias("distinct_obitos")
    )
    return counts.withColumn(
        "excess_percent", percent(F.expr("obitos - distinct_obitos"), "distinct_obitos")
    )


def _with_match_counts(counts: DataFrame, municipalities: DataFrame) -> DataFrame:
    match_counts = municipalities.groupBy("codmunres").agg(
        F.count("*").alias("matches"),
        F.count_if(F.col("regiao").isin(*domain.REGIONS)).alias("matches_in_a_region"),
    )
    joined = lookup_join(counts, match_counts, ["codmunres"], nulls_match=True)
    return joined.fillna(0, ["matches", "matches_in_a_region"])
